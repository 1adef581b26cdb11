"""Physical table layouts: partitioning, write distribution and sort order."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.expressions import built_once
from skyledger.functions.times import to_utc_date
from skyledger.stores.catalog import EMPTY_PARTITION_VALUE

# Lineage column that identifies the write that added each row.
LOAD_ID = "load_id"

# One task writes this many rows in about a second, so writes up to this size need no skew handling.
SMALL_WRITE_ROWS = 200_000
MIN_TASK_ROWS = 25_000
# Each task sorts its rows before writing, at about 250 bytes per row.
MAX_TASK_ROWS = 1_000_000
ROWS_PER_FILE = 10_000_000
# For tables not partitioned by city, a shuffle is not worth its cost within these bounds.
MAX_UNSHUFFLED_TASK_ROWS = 2 * MAX_TASK_ROWS
MIN_MEAN_FILE_ROWS = 100_000
# Hash partitioning is balanced enough for cities so small that this many fit in one task.
SMALL_CITIES_PER_TASK = 8

# Directory names are limited to 255 bytes, including the column name and three bytes per escaped character.
MAX_LABEL_BYTES = 230
_LABEL_PREFIX_LENGTH = 40
_HASH_SUFFIX_PATTERN = r"~[0-9a-f]{64}\z"

# On a local file system Hadoop writes a checksum file per data file, which is expensive with small per-city files.
# Verify Parquet's page checksums instead. Other file systems are not affected.
_SMALL_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns and sort order within files.

    If ``shuffled`` is False, rows are written without repartitioning. A partition value that is not a valid directory
    name, such as a very long city name, is encoded with a hash suffix, and the original is stored in ``whole_<name>``.
    """

    columns: schemas.Columns
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    shuffled: bool = True
    file_format: str = "parquet"

    @property
    def labels(self) -> list[str]:
        """The names of the string partition columns."""
        return [name for name in self.partition_by if self.columns[name] == "string"]

    @property
    def options(self) -> dict[str, str]:
        """The data source options for reads and writes."""
        return (
            _SMALL_FILE_OPTIONS
            if "city" in self.partition_by and self.file_format == "parquet"
            else {}
        )

    @property
    def stored(self) -> schemas.Columns:
        """The catalog schema: data columns, then ``load_id`` and ``whole_<name>``, then partition columns."""
        data_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partition_by
        }
        internal_columns = dict.fromkeys(
            [LOAD_ID, *(f"whole_{name}" for name in self.labels)], "string"
        )
        return {
            **data_columns,
            **internal_columns,
            **{name: self.columns[name] for name in self.partition_by},
        }

    def restored(self, df: DataFrame) -> DataFrame:
        """Restore the original string partition values, including empty strings, which Spark reads as null."""
        if not self.labels:
            return df
        decoded_columns = {
            name: coalesce(f"whole_{name}", name, lit("")) for name in self.labels
        }
        return df.withColumns(decoded_columns).drop(
            *(f"whole_{name}" for name in decoded_columns)
        )

    def restored_apart(self, df: DataFrame) -> DataFrame:
        """Restore partition values like ``restored``, while preserving partition pruning.

        Spark prunes only on the stored column, so the few partitions with encoded values are scanned separately.
        """
        if not self.labels:
            return df
        maybe_encoded = reduce(
            or_,
            [
                isnull(name) | col(name).rlike(_HASH_SUFFIX_PATTERN)
                for name in self.labels
            ],
        )
        restored_df = self.restored(df.where(maybe_encoded))
        return df.where(~maybe_encoded).select(*restored_df.columns).union(restored_df)

    def shared_out(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Distribute rows across write tasks. Pass ``row_count`` only if ``df`` is cheap to read twice."""
        if not self.shuffled:
            return df
        if row_count is None:
            return self._rebalanced(df)
        if "city" not in self.partition_by:
            return (
                df
                if row_count > SMALL_WRITE_ROWS and self._are_well_placed(df)
                else self._rebalanced(df)
            )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if row_count <= SMALL_WRITE_ROWS:
            # Spark would coalesce so few rows into one task, which would write every city's file sequentially.
            return df.repartition(num_cores, *self.partition_by)
        num_tasks = max(
            min(num_cores, row_count // MIN_TASK_ROWS),
            math.ceil(row_count / MAX_TASK_ROWS),
        )
        return self._in_equal_shares(df, num_tasks)

    def _are_well_placed(self, df: DataFrame) -> bool:
        """Return whether the current partitioning keeps tasks small enough to sort and avoids many small files."""
        file_stats = (
            df.withColumn("_task", spark_partition_id())
            .groupBy("_task", *self.partition_by)
            .count()
        )
        task_stats = file_stats.groupBy("_task").agg(
            F.sum("count").alias("rows"), count("*").alias("files")
        )
        in_bounds = (F.max("rows") <= MAX_UNSHUFFLED_TASK_ROWS) & (
            F.sum("rows") >= F.sum("files") * MIN_MEAN_FILE_ROWS
        )
        return bool(task_stats.agg(in_bounds).first()[0])

    def _in_equal_shares(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Balance skewed cities by hashing rows to positions in [0, total rows) and giving each task an equal range.

        A large city is salted over a range as wide as its row count, duplicates included. A small city hashes to one
        position. This needs only a count by one column, whereas Spark's range partitioning would read entire rows.
        """
        city_counts = (
            df.groupBy("city")
            .count()
            .select(xxhash64("city").alias("_city"), "count")
            .rollup("_city")
        )
        sizes_df = city_counts.agg(F.sum("count").alias("size")).orderBy(
            isnotnull("_city"), desc("size"), "_city"
        )
        if not (largest := sizes_df.take(1 + SMALL_CITIES_PER_TASK * num_tasks)):
            return df
        total_rows = largest.pop(0).size
        skewed_counts = {
            city: size
            for city, size in largest
            if size * SMALL_CITIES_PER_TASK * num_tasks > total_rows
        }
        *range_starts, skewed_total = accumulate(skewed_counts.values(), initial=0)
        ranges = {
            "_city": skewed_counts,
            "_start": range_starts,
            "_size": skewed_counts.values(),
        }
        ranges_table = pa.table(
            {
                name: pa.array(list(values), pa.int64())
                for name, values in ranges.items()
            }
        )
        ranges_df = broadcast(df.sparkSession.createDataFrame(ranges_table))
        position = coalesce(
            col("_start") + pmod(xxhash64(*self.order_by, "_task"), "_size"),
            skewed_total + pmod("_city", lit(max(total_rows - skewed_total, 1))),
        )
        keyed_df = df.withColumns(
            {"_city": xxhash64("city"), "_task": spark_partition_id()}
        )
        assigned_df = keyed_df.join(ranges_df, "_city", "left").select(
            *df.columns, (position * (num_tasks / total_rows)).alias("_share")
        )
        return assigned_df.repartitionById(num_tasks, col("_share").cast("int")).drop(
            "_share"
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition, and by city and day where cities share files. Spark may split oversized groups."""
        keys = (
            [*self.partition_by, "city"]
            if "city" in self.order_by
            else [*self.partition_by]
        )
        if {"city", "event_time"} <= set(self.order_by):
            df = df.withColumn("_event_day", to_utc_date("event_time"))
            keys.append("_event_day")
        return df.hint("rebalance", *map(col, keys))

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Encode partition values, select the stored columns and sort within each task."""
        sort_columns = [*self.partition_by, *self.order_by]
        for name in self.labels:
            df = df.withColumns(_encode_partition_label(name))
        df = df.select(*self.stored)
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df


@built_once
def _encode_partition_label(name: str) -> dict[str, Column]:
    label = col(name)
    num_bytes = octet_length(name)
    escaped_bytes = num_bytes + 2 * regexp_count(label, lit(r"[\p{Cntrl}\p{Punct}]"))
    is_too_long = (3 * num_bytes > MAX_LABEL_BYTES) & (escaped_bytes > MAX_LABEL_BYTES)
    needs_encoding = (
        is_too_long | label.contains("\0") | (label == EMPTY_PARTITION_VALUE)
    )
    prefix = F.replace(substring(label, 1, _LABEL_PREFIX_LENGTH), lit("\0"))
    encoded = concat(prefix, lit("~"), sha2(label, 256))
    return {
        name: when(needs_encoding, encoded).otherwise(label),
        f"whole_{name}": when(needs_encoding, label),
    }


def monthly_layout(columns: schemas.Columns) -> Layout:
    """Return a layout partitioned by month and sorted by city, time and metric, for data skipping on city."""
    sort_columns = tuple(
        column for column in ("city", "event_time", "metric") if column in columns
    )
    return Layout({**columns, "event_month": "int"}, ("event_month",), sort_columns)


def daily_layout(columns: schemas.Columns) -> Layout:
    """Return a layout partitioned by day and sorted by city, for tables where new data affects only a few days."""
    return Layout({**columns, "day": "date"}, ("day",), ("city",))


def bucketed_layout(layout: Layout) -> Layout:
    """Subpartition a layout by ``bucket``, a hash of some key, so that buckets can be updated independently."""
    return replace(
        layout,
        columns={**layout.columns, "bucket": "int"},
        partition_by=(*layout.partition_by, "bucket"),
    )


ANALYTIC = monthly_layout(schemas.ANALYTIC)
LAKE = Layout(schemas.RECORD, ("city", "domain"), ("event_time", "metric"))
ARCHIVE = monthly_layout(schemas.RECORD)
LANDING = Layout(schemas.PAYLOAD, shuffled=False)
TOPIC = Layout(
    {**schemas.MESSAGE, "origin_partition": "bigint", "origin_offset": "bigint"},
    shuffled=False,
)
POSITIONS = Layout(schemas.CONSUMER_OFFSET, shuffled=False)
PAYLOAD_QUARANTINE = Layout({**schemas.PAYLOAD, "reason": "string"})
DEAD_LETTERS = Layout({**schemas.MESSAGE, "reason": "string"})
PRODUCED_RUNS = Layout(
    {"feed": "string", "run_id": "string", "produced_count": "bigint"}, shuffled=False
)
LOADED_RUNS = Layout(
    {"topic": "string", "run_id": "string", "loaded_count": "bigint"}, shuffled=False
)
HELD_MESSAGES = Layout(
    {**schemas.MESSAGE, **schemas.RECORD, "reason": "string"}, shuffled=False
)
RUN_LOG = Layout(
    {**schemas.FEED_RUN, "city_count": "bigint", "failed_cities": "bigint"},
    shuffled=False,
)
