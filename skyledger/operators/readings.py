"""Deduplication and common transformations for readings.

Runs overlap and the stores are append-only, so a reading (keyed by city, metric and time) is stored once
for every run that fetched it, often with a revised value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    spark_partition_id,
)

from skyledger import schemas
from skyledger.functions.aggregates import max_struct
from skyledger.functions.expressions import built_once
from skyledger.functions.times import (
    HOUR,
    to_utc_date,
    epoch_micros,
    to_micros,
    month_key,
    truncate_to_seconds,
    count_whole_intervals,
)

SERIES_KEY = ("city", "metric")
READING_KEY = (*SERIES_KEY, "event_time")

# Deduplication sorts all rows in a task, at about 150 bytes per row.
MAX_SORTED_ROWS = 2_500_000


def repartition_for_sort(readings_df: DataFrame) -> DataFrame:
    """Repartition stored readings if the session's input splits would give each task too many rows to sort.

    Rows with the same city, date and input partition stay together, which preserves map-side partial
    aggregation without sending a hot city to a single task.
    """
    row_count = readings_df.count()
    if (
        row_count <= MAX_SORTED_ROWS
        or row_count <= MAX_SORTED_ROWS * readings_df.rdd.getNumPartitions()
    ):
        return readings_df
    num_partitions = math.ceil(2 * row_count / MAX_SORTED_ROWS)
    return readings_df.repartition(
        num_partitions, "city", to_utc_date("event_time"), spark_partition_id()
    )


def latest_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest ``ingested_at`` and its ``value``. The largest value breaks ties."""
    latest = max_struct("ingested_at", "value").alias("latest")
    return rows.groupBy(*READING_KEY).agg(latest).select(*READING_KEY, "latest.*")


def latest_copies_for_metrics(rows: DataFrame, *metrics: str) -> DataFrame:
    """Filter to the given metrics and deduplicate with ``latest_copies``."""
    return latest_copies(rows.where(col("metric").isin(*metrics)))


def with_hour_bit(rows: DataFrame, timestamp_micros: Column | None = None) -> DataFrame:
    """Add ``span`` and ``hour_bit``, which losslessly encode ``event_time``, or ``timestamp_micros`` if given.

    A span covers 64 timestamps at hourly intervals, so ``bit_or`` can pack days of a series into one bitmask.
    """
    micros = col("_moment")
    bit_index = pmod(count_whole_intervals(micros, HOUR), lit(64))
    hour_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    micros_df = rows.withColumn(
        "_moment",
        epoch_micros("event_time") if timestamp_micros is None else timestamp_micros,
    )
    return micros_df.withColumns(
        {"span": micros - bit_index * to_micros(HOUR), "hour_bit": hour_bit}
    ).drop("_moment")


def has_hour_bit(bitmask_col: str) -> Column:
    """Check whether a row's ``hour_bit`` is set in ``bitmask_col``. False if the bitmask is null."""
    return coalesce(col(bitmask_col).bitwiseAND(col("hour_bit")) != 0, lit(False))


def drop_sentinels(rows: DataFrame) -> DataFrame:
    """Drop rows holding the sentinel that marks a missing API value."""
    return rows.where(col("value") != schemas.SENTINEL)


def with_event_month(rows: DataFrame) -> DataFrame:
    """Add ``event_month``, the partition column of the analytic tables."""
    return rows.withColumn("event_month", month_key("event_time"))


def to_analytic_schema(records_df: DataFrame) -> DataFrame:
    """Cast records to the analytic schema: single precision, whole seconds, no run column and no null units."""
    return records_df.select(*_analytic_columns())


@built_once
def _analytic_columns() -> list[Column]:
    overrides = {
        "event_time": truncate_to_seconds("event_time"),
        "ingested_at": truncate_to_seconds("ingested_at"),
        "unit": coalesce("unit", lit("")),
    }
    return [
        overrides.get(name, col(name)).cast(dtype).alias(name)
        for name, dtype in schemas.ANALYTIC.items()
    ]


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union all tables, prepending a column with each row's source table name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def compare_row_counts(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each distinct row on both sides, as ``in_left`` and ``in_right``.

    This compares two multisets in a single shuffle, with duplicates aggregated map-side.
    """
    union_df = union_with_label(
        {"left": left_df.select(*columns), "right": right_df.select(*columns)}, "side"
    )
    counts = [
        count_if(col("side") == side).alias(f"in_{side}") for side in ("left", "right")
    ]
    return union_df.groupBy(*columns).agg(*counts)
