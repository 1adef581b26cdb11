"""Materialized views that are updated incrementally after every micro-batch of a topic.

Late messages must be included however late they are, so no watermark could ever evict these aggregates from a
state store. State is kept in tables instead, partitioned by day and by a hash of the city or run. Each batch is
pre-aggregated and merged into the affected partitions. Other partitions are not read.

A view's number of ``buckets`` is fixed by its first batch. Aim for a few hundred megabytes per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    when,
    window,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.aggregates import max_struct, metric_value
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import to_utc_date, start_of_day
from skyledger.operators.joins import SizedDataFrame
from skyledger.operators.readings import READING_KEY, SERIES_KEY, latest_copies
from skyledger.plans.dashboards import (
    HEAT_MAP_METRICS,
    KPI_METRICS,
    heat_map_means,
    aggregate_by_day_and_city,
)
from skyledger.plans.run_checks import arrival_status
from skyledger.schemas import TIMESTAMP_TYPE
from skyledger.scratch import materialize
from skyledger.session import cached
from skyledger.sources.feeds import AIR_QUALITY, CURRENT_WEATHER
from skyledger.sources.messages import decode_metric_records, decode_valid_records
from skyledger.sources.runs import RUN, waiting_runs
from skyledger.stores.layouts import Layout, daily_layout, bucketed_layout
from skyledger.stores.table import Load, Table
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.job import StreamJob

BUCKETS = 16

Transform = Callable[[DataFrame], DataFrame]


class MaterializedView(Protocol):
    """A stored result that is maintained incrementally from a message stream."""

    table: Table

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view."""

    def read(self) -> DataFrame:
        """Return the view as of the last batch."""


def _bucket_id(table: Table, buckets: int, *keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(table.fixed_setting("buckets", buckets))).cast(
        "int"
    )


def _upsert_by(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda existing_df, new_df: existing_df.join(
        new_df, list(keys), "left_anti"
    ).unionByName(new_df)


def _build_aggregate_merge_job(
    records_df: DataFrame,
    table: Table,
    buckets: int,
    keys: Sequence[str],
    **measures: Column,
) -> StreamJob:
    """Build a job that maintains ``table`` as ``records_df`` aggregated by ``keys``, which must include the city.

    The measures must output the same columns they read, so that they apply to both raw batches and earlier aggregates.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "bucket").agg(*alias_columns(measures))

    def merge_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(aggregate(batch_df)) as updates_df:
            table.merge(
                updates_df,
                lambda existing_df, new_df: aggregate(existing_df.unionByName(new_df)),
                load,
            )

    return StreamJob(
        records_df.withColumn("bucket", _bucket_id(table, buckets, "city")), merge_batch
    )


def _build_summary_refresh_job(
    records_df: DataFrame,
    detail_table: Table,
    preaggregate: Transform,
    summary_table: Table,
    summarize: Transform,
    buckets: int,
) -> StreamJob:
    """Build a job that maintains non-mergeable aggregates, such as distinct counts, by day and city.

    Each batch is pre-aggregated and appended to ``detail_table``. The affected groups are then recomputed and
    upserted into ``summary_table``.
    """
    bucket = _bucket_id(summary_table, buckets, "city")
    group_keys = ["day", "city"]

    def refresh_summary(batch_df: DataFrame, load: Load) -> None:
        with cached(
            preaggregate(batch_df).withColumns(
                {"day": to_utc_date("event_time"), "bucket": bucket}
            )
        ) as updates_df:
            detail_table.append(updates_df, load)
            affected_df = detail_table.read_beside(updates_df).join(
                updates_df.select(*group_keys).distinct(), group_keys, "left_semi"
            )
            summary_df = materialize(
                summarize(preaggregate(affected_df)).withColumn("bucket", bucket),
                "cells",
            )
        summary_table.merge(summary_df, _upsert_by(*group_keys), load)

    return StreamJob(records_df, refresh_summary)


class LatestSnapshots:
    """The latest current-weather value per city and metric. Late messages with an older event time have no effect."""

    ORDER = ("event_time", "ingested_at", "value")

    def __init__(self, warehouse: Warehouse, buckets: int = BUCKETS):
        self.buckets = buckets
        self.columns = schemas.select_columns(schemas.RECORD, *SERIES_KEY, *self.ORDER)
        self.table = warehouse.table(
            "latest_snapshots",
            bucketed_layout(Layout(self.columns, order_by=SERIES_KEY)),
        )

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view."""
        records_df = decode_valid_records(messages_df, CURRENT_WEATHER.topic)
        latest = max_struct(*self.ORDER)
        measures = {name: latest[name] for name in self.ORDER}
        return _build_aggregate_merge_job(
            records_df.select(*self.columns),
            self.table,
            self.buckets,
            SERIES_KEY,
            **measures,
        )

    def read(self) -> DataFrame:
        """Return the snapshots as of the last batch."""
        return self.table.read().drop("bucket")


class KpiWindows:
    """The maximum of each KPI per city over sliding event-time windows."""

    def __init__(
        self,
        warehouse: Warehouse,
        length: str = "24 hours",
        slide: str = "6 hours",
        buckets: int = BUCKETS,
    ):
        self.length = length
        self.slide = slide
        self.buckets = buckets
        columns = {
            "city": "string",
            "window_start": TIMESTAMP_TYPE,
            **dict.fromkeys(KPI_METRICS, "double"),
        }
        self.table = warehouse.table(
            "kpi_windows", bucketed_layout(daily_layout(columns))
        )

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view."""
        windowed_df = decode_valid_records(messages_df, CURRENT_WEATHER.topic).select(
            "city",
            window("event_time", self.length, self.slide).start.alias("window_start"),
            *[metric_value(name).alias(name) for name in KPI_METRICS],
        )
        windowed_df = windowed_df.withColumn("day", to_utc_date("window_start"))
        measures = {name: F.max(name) for name in KPI_METRICS}
        return _build_aggregate_merge_job(
            windowed_df,
            self.table,
            self.buckets,
            ["day", "city", "window_start"],
            **measures,
        )

    def read(self) -> DataFrame:
        """Return the KPIs as of the last batch, with missing metrics filled with 0.

        Missing metrics are stored as null so that a later negative value can still become the maximum.
        """
        return self.table.read().drop("day", "bucket").fillna(0.0, list(KPI_METRICS))


class Pm25Alerts:
    """One alert per city and day on which any PM2.5 reading exceeded a limit. Downward revisions do not retract alerts."""

    def __init__(self, warehouse: Warehouse, limit: float = 55, buckets: int = BUCKETS):
        self.limit, self.buckets = limit, buckets
        exceedance_columns = {
            "city": "string",
            "event_time": TIMESTAMP_TYPE,
            "appended_at": TIMESTAMP_TYPE,
            "value": "double",
        }
        alert_columns = {
            "city": "string",
            "raised_at": TIMESTAMP_TYPE,
            "first_event_time": TIMESTAMP_TYPE,
            "hours_over": "bigint",
        }
        self.excesses = warehouse.table(
            "pm25_excesses", bucketed_layout(daily_layout(exceedance_columns))
        )
        self.table = warehouse.table(
            "pm25_alerts",
            bucketed_layout(daily_layout({**alert_columns, "peak_value": "double"})),
        )

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view."""
        exceedances_df = decode_metric_records(
            messages_df, {AIR_QUALITY.topic: "pm2_5"}
        ).where(col("value") > self.limit)
        exceedances_df = exceedances_df.select(
            "city", "event_time", "appended_at", "value"
        )
        return _build_summary_refresh_job(
            exceedances_df,
            self.excesses,
            self._per_time,
            self.table,
            self._per_day,
            self.buckets,
        )

    def read(self) -> DataFrame:
        """Return the alerts as of the last batch."""
        return self.table.read().select(
            "city", "day", "raised_at", "first_event_time", "hours_over", "peak_value"
        )

    @staticmethod
    def _per_time(exceedances_df: DataFrame) -> DataFrame:
        return exceedances_df.groupBy("city", "event_time").agg(
            F.min("appended_at").alias("appended_at"), F.max("value").alias("value")
        )

    @staticmethod
    def _per_day(exceedances_df: DataFrame) -> DataFrame:
        return aggregate_by_day_and_city(
            exceedances_df,
            F.min("appended_at").alias("raised_at"),
            F.min("event_time").alias("first_event_time"),
            count("*").alias("hours_over"),
            F.max("value").alias("peak_value"),
        )


class LiveHeatMap:
    """The air-quality heat map, computed from the latest version of each reading so later runs correct earlier ones."""

    def __init__(self, warehouse: Warehouse, buckets: int = BUCKETS):
        self.buckets = buckets
        self.columns = schemas.select_columns(
            schemas.RECORD, *READING_KEY, "ingested_at", "value"
        )
        cell_columns = {"city": "string", "avg_pm2_5": "double", "avg_ozone": "double"}
        self.copies = warehouse.table(
            "heat_map_copies", bucketed_layout(daily_layout(self.columns))
        )
        self.table = warehouse.table(
            "heat_map", bucketed_layout(daily_layout(cell_columns))
        )

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view.

        Pollutants that are not displayed only determine whether a cell exists, so they collapse to a placeholder row.
        """
        is_displayed = col("metric").isin(*HEAT_MAP_METRICS)
        placeholders = {
            "metric": lit(""),
            "event_time": start_of_day(to_utc_date("event_time")),
        }
        records_df = decode_valid_records(messages_df, AIR_QUALITY.topic).select(
            *self.columns
        )
        records_df = records_df.withColumns(
            {
                name: when(is_displayed, col(name)).otherwise(value)
                for name, value in placeholders.items()
            }
        )
        return _build_summary_refresh_job(
            records_df,
            self.copies,
            latest_copies,
            self.table,
            self._cells,
            self.buckets,
        )

    def read(self) -> DataFrame:
        """Return the heat map as of the last batch."""
        return self.table.read().select("day", "city", "avg_pm2_5", "avg_ozone")

    @staticmethod
    def _cells(readings_df: DataFrame) -> DataFrame:
        return aggregate_by_day_and_city(readings_df, *heat_map_means())


class RunStatus:
    """Tracks whether all messages of each run awaiting load have arrived on its topic, and whether they were on time."""

    def __init__(
        self, warehouse: Warehouse, runs_df: DataFrame, buckets: int = BUCKETS
    ):
        self.runs, self.buckets = runs_df, buckets
        arrival_columns = {
            "topic": "string",
            "run_id": "string",
            "appended_at": TIMESTAMP_TYPE,
            "messages": "bigint",
        }
        progress_columns = {
            "arrived_count": "bigint",
            "first_at": TIMESTAMP_TYPE,
            "completed_at": TIMESTAMP_TYPE,
            "status": "string",
        }
        status_columns = {"feed": "string", "run_id": "string", **progress_columns}
        self.arrivals = warehouse.table(
            "run_arrivals", bucketed_layout(Layout(arrival_columns, order_by=RUN))
        )
        self.table = warehouse.table(
            "run_status", bucketed_layout(Layout(status_columns))
        )

    def follow(self, messages_df: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the view.

        Messages are counted for all runs because they arrive before a run is published. Calling this method
        syncs the table with the run log immediately. After that, each batch recomputes only the runs it contains.
        """
        bucket = _bucket_id(self.table, self.buckets, "run_id")
        pending_runs = SizedDataFrame.written(waiting_runs(self.runs), "waiting")

        def compute_status(
            arrivals_df: DataFrame, runs: SizedDataFrame
        ) -> SizedDataFrame:
            status_df = arrival_status(arrivals_df, runs).withColumn("bucket", bucket)
            return SizedDataFrame.written(
                status_df, "status", buckets=collect_set("bucket")
            )

        def update_status(batch_df: DataFrame, load: Load) -> None:
            with cached(
                batch_df.groupBy(*batch_df.columns).agg(count("*").alias("messages"))
            ) as counts_df:
                self.arrivals.append(counts_df, load)
                affected_runs = SizedDataFrame.written(
                    pending_runs.joined_to(
                        counts_df.select(*RUN, "bucket").distinct(), RUN
                    ),
                    "touched",
                )
            if affected_runs.count:
                updated_statuses = compute_status(
                    self.arrivals.read_beside(affected_runs.rows), affected_runs
                )
                self.table.merge(
                    updated_statuses.rows, _upsert_by("feed", "run_id"), load
                )

        all_statuses = compute_status(self.arrivals.read(), pending_runs)
        stale_buckets_df = (
            self.table.read()
            .select("bucket")
            .where(~col("bucket").isin(all_statuses.measures["buckets"]))
        )
        self.table.drop_partitions(stale_buckets_df.distinct().collect())
        self.table.replace_partitions(all_statuses.rows)
        return StreamJob(
            decode_valid_records(messages_df).select(
                *RUN, "appended_at", bucket.alias("bucket")
            ),
            update_status,
        )

    def read(self) -> DataFrame:
        """Return the run statuses as of the last batch."""
        return self.table.read().drop("bucket")
