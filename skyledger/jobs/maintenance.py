"""Table maintenance jobs. Each runs on a copy of the stored tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from skyledger.jobs.copies import copy_analytic_tables, copy_lake, count_rows_per_month
from skyledger.maintenance.derived import DailyRollup, LatestReadings
from skyledger.maintenance.lake import archive_before, compact
from skyledger.maintenance.months import apply_retention, read_range
from skyledger.maintenance.repair import replay_into_lake, restore_from_lake
from skyledger.maintenance.rollback import find_bad_runs, roll_back
from skyledger.operators.readings import union_with_label, with_event_month
from skyledger.plans.history import latest_with_copy_count
from skyledger.scratch import materialize
from skyledger.sources.dataset import Dataset, Location
from skyledger.sources.feeds import AIR_QUALITY, HOURLY_WEATHER
from skyledger.sources.messages import decode_valid_records
from skyledger.stores.table import Load
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.replay import split_by_time

_FIRST_BATCH = Load("topic", 0)


def monthly_retention(
    spark: SparkSession, data_dir: Location, cutoff: date = date(2026, 2, 10)
) -> DataFrame:
    """Drop each analytic table's month partitions that end before the cutoff. Return row counts before and after."""
    tables = copy_analytic_tables(Dataset(spark, data_dir), Warehouse.scratch(spark))
    before_df = materialize(count_rows_per_month(tables, "rows_before"), "rows-before")
    for table in tables.values():
        apply_retention(table, cutoff)
    counts_df = before_df.join(
        count_rows_per_month(tables, "rows_after"),
        ["table_name", "event_month"],
        "left",
    )
    rows_after = col("rows_after")
    return counts_df.select(
        *before_df.columns,
        rows_after.isNull().alias("dropped"),
        zeroifnull(rows_after).alias("rows_after"),
    )


def time_range_extract(
    spark: SparkSession,
    data_dir: Location,
    since: datetime = datetime(2026, 1, 30, 6),
    until: datetime = datetime(2026, 2, 2, 6),
) -> DataFrame:
    """Export all rows with ``since <= event_time < until``, pruning month partitions outside the range."""
    warehouse = Warehouse.scratch(spark)
    tables = copy_analytic_tables(Dataset(spark, data_dir), warehouse)
    df = union_with_label(
        {name: read_range(table, since, until) for name, table in tables.items()}
    )
    extract_df = df.select(
        "table_name", "event_time", "city", "metric", "value", "unit", "ingested_at"
    )
    return warehouse.save("extract", extract_df)


def lake_compaction(
    spark: SparkSession, data_dir: Location, appends: int = 3
) -> DataFrame:
    """Load the lake in several appends, compact the resulting files and return statistics per partition."""
    df = Dataset(spark, data_dir).air_quality_lake()
    split_fractions = [i / appends for i in range(1, appends)]
    lake = copy_lake(
        Warehouse.scratch(spark), *split_by_time(df, "ingested_at", split_fractions)
    )
    before_df = compact(lake).select(
        "city", "domain", col("files").alias("files_before")
    )
    file_run_stats_df = (
        lake.read_with_files()
        .groupBy("city", "domain", "file_name", "run_id")
        .agg(
            count("*").alias("rows"),
            F.sum("value").alias("total"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    after_df = file_run_stats_df.groupBy("city", "domain").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("run_id").alias("run_count"),
        F.sum("total").alias("value_sum"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
        count_distinct("file_name").alias("files_after"),
    )
    return after_df.join(before_df, ["city", "domain"]).select(
        *after_df.columns[:-1], "files_before", "files_after"
    )


def lake_archive(
    spark: SparkSession, data_dir: Location, cutoff: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Move lake rows older than the cutoff to the archive and return a summary of archived and live rows per city."""
    warehouse = Warehouse.scratch(spark)
    lake = copy_lake(warehouse, Dataset(spark, data_dir).air_quality_lake())
    archive = warehouse.archive(AIR_QUALITY.topic)
    archive_before(lake, archive, cutoff)
    is_live = col("place") == "live"
    return (
        union_with_label(
            {"archive": archive.read().drop("event_month"), "live": lake.read()},
            "place",
        )
        .groupBy("city", "domain")
        .agg(
            count_if(~is_live).alias("archived_rows"),
            count_if(is_live).alias("live_rows"),
            F.max(when(~is_live, col("event_time"))).alias("last_archived_time"),
            F.min(when(is_live, col("event_time"))).alias("first_live_time"),
        )
    )


def bad_run_rollback(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Roll back incomplete or duplicated air-quality runs in both stores and return row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    (analytic,) = copy_analytic_tables(data, warehouse, [AIR_QUALITY]).values()
    lake = copy_lake(warehouse, data.air_quality_lake())
    join_keys = ["store", "city", "event_month"]

    def count_rows(count_col: str) -> DataFrame:
        stores = {"analytic": analytic.read(), "lake": with_event_month(lake.read())}
        counts_by_store = {
            store: df.groupBy("city", "event_month").count()
            for store, df in stores.items()
        }
        return union_with_label(counts_by_store, "store").withColumnRenamed(
            "count", count_col
        )

    before_df = materialize(count_rows("rows_before"), "rows-before")
    roll_back(
        warehouse,
        AIR_QUALITY.name,
        find_bad_runs(lake.read(), data.runs(), AIR_QUALITY.name),
    )
    counts_df = before_df.join(count_rows("rows_after"), join_keys, "left").fillna(
        0, ["rows_after"]
    )
    rows_removed = col("rows_before") - col("rows_after")
    return counts_df.select(
        *join_keys, "rows_before", rows_removed.alias("rows_removed"), "rows_after"
    )


def analytic_restore_from_lake(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Repair the air-quality table by appending missing rows from the lake. Return the appended rows."""
    data = Dataset(spark, data_dir)
    (table,) = copy_analytic_tables(
        data, Warehouse.scratch(spark), [AIR_QUALITY]
    ).values()
    return restore_from_lake(table, data.air_quality_lake())


def replay_topic_into_lake(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Replay the air-quality topic into its lake to recover from lost offsets. Return the records that were missing."""
    data = Dataset(spark, data_dir)
    lake = copy_lake(Warehouse.scratch(spark), data.air_quality_lake())
    return replay_into_lake(
        lake, decode_valid_records(data.messages(), AIR_QUALITY.topic)
    )


def latest_readings_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Deduplicate overlapping hourly weather loads and write a table with the latest row per reading."""
    latest_df = with_event_month(
        latest_with_copy_count(Dataset(spark, data_dir).hourly_weather())
    )
    return Warehouse.scratch(spark).save("latest_readings", latest_df, monthly=True)


def latest_readings_upsert(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Upsert the air-quality topic into a table with one row per reading. Return each row with its merge action."""
    data = Dataset(spark, data_dir)
    target = LatestReadings(Warehouse.scratch(spark), "latest_air_quality")
    target.initialize(data.air_quality())
    target.upsert(
        decode_valid_records(data.messages(), AIR_QUALITY.topic), _FIRST_BATCH
    )
    return target.actions(_FIRST_BATCH)


def incremental_daily_rollup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Incrementally update a daily rollup from the hourly weather topic and return it with refreshed rows flagged."""
    data = Dataset(spark, data_dir)
    rollup = DailyRollup(Warehouse.scratch(spark), "daily_weather")
    rollup.initialize(data.hourly_weather())
    rollup.fold_in(
        decode_valid_records(data.messages(), HOURLY_WEATHER.topic), _FIRST_BATCH
    )
    return rollup.read(_FIRST_BATCH)
