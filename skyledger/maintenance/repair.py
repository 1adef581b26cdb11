"""Backfill a store from another source. Only missing rows are appended, so repairs are idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, struct

from skyledger import schemas
from skyledger.functions.times import at
from skyledger.maintenance.months import read_range
from skyledger.operators.readings import (
    READING_KEY,
    compare_row_counts,
    has_hour_bit,
    to_analytic_schema,
    with_hour_bit,
    with_event_month,
)
from skyledger.scratch import materialize_measured
from skyledger.sources.messages import ARRIVAL_ORDER
from skyledger.stores.table import Table

RECORD_KEY = ("run_id", *READING_KEY)


def restore_from_lake(
    analytic: Table, lake_df: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Append and return the distinct lake rows missing from the analytic table, compared at that table's precision.

    Events before ``since`` are skipped to avoid restoring months dropped by retention.
    """
    if since is not None:
        since = since.replace(microsecond=0)
        lake_df = lake_df.where(col("event_time") >= at(since))
    row_counts = compare_row_counts(
        read_range(analytic, since), to_analytic_schema(lake_df), list(schemas.ANALYTIC)
    )
    return analytic.read_load(
        analytic.append(with_event_month(row_counts.where(col("in_left") == 0)))
    )


def replay_into_lake(lake: Table, records: DataFrame) -> DataFrame:
    """Append the earliest message for each record key (run and reading) missing from the lake. Return the new rows."""
    payload_columns = [name for name in schemas.RECORD if name not in RECORD_KEY]
    deduplicated_df = records.groupBy(*RECORD_KEY).agg(
        F.min(struct(*ARRIVAL_ORDER, *payload_columns)).alias("first")
    )
    deduplicated_df, replay_stats = materialize_measured(
        deduplicated_df.select(*RECORD_KEY, "first.*"),
        "replayed",
        since=F.min("event_time"),
        until=F.max("event_time"),
    )
    if not replay_stats["count"]:
        return lake.read().limit(0)
    # A topic retains days of data and the lake retains years, so the time filter skips all but the newest files.
    existing_df = lake.read().where(
        col("event_time").between(at(replay_stats["since"]), at(replay_stats["until"]))
    )
    join_keys = ["run_id", "city", "metric", "span"]
    existing_hour_masks = (
        with_hour_bit(existing_df)
        .groupBy(*join_keys)
        .agg(bit_or("hour_bit").alias("held"))
    )
    missing_df = (
        with_hour_bit(deduplicated_df)
        .join(existing_hour_masks.hint("shuffle_hash"), join_keys, "left")
        .where(~has_hour_bit("held"))
    )
    missing_df, missing_stats = materialize_measured(
        missing_df.select(*schemas.RECORD), "missing"
    )
    return lake.read_load(lake.append(missing_df, row_count=missing_stats["count"]))
