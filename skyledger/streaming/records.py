"""Stateful processing of record streams: deduplication and interval joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from skyledger import schemas
from skyledger.functions.times import HOUR, to_utc_date
from skyledger.operators.readings import READING_KEY, with_event_month
from skyledger.session import cached, get_shuffle_partitions
from skyledger.sources.feeds import AIR_QUALITY, HOURLY_WEATHER
from skyledger.sources.messages import decode_metric_records, decode_valid_records
from skyledger.sources.runs import RUN
from skyledger.stores.layouts import LOAD_ID, daily_layout, monthly_layout
from skyledger.stores.table import Load
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.job import StreamJob


class UniqueRecords:
    """Records deduplicated by run and reading key, with no limit on how late a duplicate may arrive."""

    def __init__(self, warehouse: Warehouse):
        columns = {
            "topic": "string",
            **schemas.select_columns(
                schemas.RECORD, "run_id", *READING_KEY, "value", "ingested_at"
            ),
        }
        self.table = warehouse.table("unique_records", monthly_layout(columns))

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the job that appends new records, tracking previously seen keys in Spark's state store.

        ``dropDuplicates`` would shuffle every duplicate of a key to a single task, whereas an aggregation combines
        them map-side first. A key is new if it has been seen with only one batch timestamp. Taking the minimum
        rather than an arbitrary duplicate keeps the output deterministic when a batch is retried.
        """
        records_df = decode_valid_records(messages_df).withColumn(
            "batch_time", current_timestamp()
        )
        deduplicated_df = records_df.groupBy(*RUN, *READING_KEY).agg(
            F.min(struct("ingested_at", "value")).alias("copy"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return StreamJob(
            with_event_month(deduplicated_df.where("is_new").select("*", "copy.*")),
            self.table.append,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the deduplicated records as of the last batch."""
        return self.table.read().drop("event_month")


class Pm25WithWind:
    """Interval join of PM2.5 and wind-speed messages on run, city and event time, appended at most ``within`` apart.

    A stream-stream join would send all duplicates of a key to one task and drop data older than its watermark.
    Instead, both sides are stored in a table partitioned by append date, and each batch is joined only to the
    partitions in range. Duplicates are aggregated to counts before the join, then expanded across many tasks.
    """

    COPIES_PER_TASK = 100_000
    KEY = ("run_id", "city", "event_time")
    METRICS = {AIR_QUALITY.topic: "pm2_5", HOURLY_WEATHER.topic: "wind_speed_kmh"}

    def __init__(self, warehouse: Warehouse, within: timedelta = 48 * HOUR):
        self.within = within
        key_columns = schemas.select_columns(schemas.RECORD, *self.KEY)
        input_columns = {
            **key_columns,
            "metric": "string",
            "value": "double",
            "appended_at": schemas.TIMESTAMP_TYPE,
        }
        output_columns = {
            **key_columns,
            **dict.fromkeys(self.METRICS.values(), "double"),
        }
        self.sides = warehouse.table(
            "pm25_with_wind_sides", daily_layout(input_columns)
        )
        self.table = warehouse.table("pm25_with_wind", monthly_layout(output_columns))

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the job that appends each joined pair as soon as both of its messages have arrived."""
        records_df = decode_metric_records(messages_df, self.METRICS).withColumn(
            "day", to_utc_date("appended_at")
        )
        return StreamJob(
            records_df.select(*self.sides.layout.columns), self._join_batch
        )

    def read(self) -> DataFrame:
        """Return the joined pairs as of the last batch."""
        return self.table.read().drop("event_month")

    def _join_batch(self, batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            min_time, max_time = batch_df.agg(
                F.min("appended_at"), F.max("appended_at")
            ).first()
            if min_time is None:
                return
            in_date_range = col("day").between(
                (min_time - self.within).date(), (max_time + self.within).date()
            )
            history_df = (
                self.sides.read_with_loads()
                .where(in_date_range & (col(LOAD_ID) != load.id))
                .drop(LOAD_ID)
            )
            pairs_df = self._pairs(
                batch_df, batch_df.unionByName(history_df)
            ).unionByName(self._pairs(history_df, batch_df))
            self.table.append(with_event_month(self._spelled_out(pairs_df)), load)
            self.sides.append(batch_df, load)

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        def count_records(df: DataFrame, metric: str, prefix: str) -> DataFrame:
            counts_df = (
                df.where(col("metric") == metric)
                .groupBy(*self.KEY, "value", "appended_at")
                .count()
            )
            return counts_df.toDF(*self.KEY, metric, f"{prefix}_at", f"{prefix}_copies")

        air_df = count_records(left_df, "pm2_5", "air")
        wind_df = count_records(right_df, "wind_speed_kmh", "wind")
        return air_df.join(wind_df, list(self.KEY)).where(
            F.abs(col("air_at") - col("wind_at")) <= lit(self.within)
        )

    def _spelled_out(self, pairs_df: DataFrame) -> DataFrame:
        pair_columns = [*self.KEY, *self.METRICS.values()]
        copies = col("copies")
        chunk_start = col("first")
        counts_df = pairs_df.groupBy(*pair_columns).agg(
            F.sum(col("air_copies") * col("wind_copies")).alias("copies")
        )
        chunks_df = counts_df.withColumn(
            "first", explode(sequence(lit(1), copies, lit(self.COPIES_PER_TASK)))
        )
        # An explicit partition count stops AQE from coalescing these few small rows back into one partition.
        repartitioned_df = chunks_df.repartition(
            get_shuffle_partitions(pairs_df.sparkSession), *pair_columns, chunk_start
        )
        copy_index = explode(
            sequence(chunk_start, least(chunk_start + self.COPIES_PER_TASK - 1, copies))
        )
        return repartitioned_df.withColumn("copy", copy_index).select(*pair_columns)
