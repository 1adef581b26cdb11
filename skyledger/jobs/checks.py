"""Data quality and monitoring jobs for payloads, topics and stores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from skyledger.operators.readings import READING_KEY, union_with_label
from skyledger.plans import estimates, payload_checks, quality, run_checks, store_checks
from skyledger.session import run_concurrently, spread
from skyledger.sources.dataset import Dataset, Location
from skyledger.sources.feeds import AIR_QUALITY, BUILT_IN_FEEDS, HOURLY_WEATHER
from skyledger.sources.messages import (
    MESSAGE_ID,
    dead_letters,
    decode,
    offset_segment,
    decode_valid_records,
)
from skyledger.sources.payloads import PositionalParser
from skyledger.stores.warehouse import Warehouse

CHECKED_AT = datetime(2026, 3, 1)


def payload_quarantine(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Quarantine raw payloads that yield no records and return the rejection reason for each."""
    data = Dataset(spark, data_dir)
    quarantine = Warehouse.scratch(spark).payload_quarantine()
    validated_df = PositionalParser(data.feeds()).vet(data.payloads(), data.cities())
    quarantine.append(validated_df.where(col("reason").isNotNull()))
    return quarantine.read().select("fetch_id", "feed", "run_id", "city", "reason")


def payload_window_check(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Check that each hourly response covers the requested date range, to detect stale responses and backfills."""
    return payload_checks.window_coverage(
        Dataset(spark, data_dir).payloads(), BUILT_IN_FEEDS
    )


def payload_series_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Audit each hourly feed and field for missing, short or long arrays and nulls, which ingestion drops silently."""
    data = Dataset(spark, data_dir)
    return payload_checks.series_alignment(data.payloads(), data.feeds())


def payload_schema_drift(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the fields and units observed in API responses, including those missing from the registry."""
    data = Dataset(spark, data_dir)
    return payload_checks.schema_drift(data.payloads(), data.feeds())


def api_health_by_day(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count failed requests, invalid responses and cities with no data, per feed and day."""
    data = Dataset(spark, data_dir)
    return payload_checks.daily_api_health(data.payloads(), data.cities(), data.feeds())


def run_states_by_day(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count runs by feed, day and state, including days on which the scheduler started no runs."""
    return run_checks.daily_run_states(Dataset(spark, data_dir).runs())


def message_dead_letters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write raw messages that cannot be loaded to a dead-letter table and return the rejection reason for each."""
    decoded_df = decode(spread(Dataset(spark, data_dir).messages(), offset_segment()))
    dead_letter_df = Warehouse.scratch(spark).save(
        "dead_letters", dead_letters(decoded_df)
    )
    return dead_letter_df.select(
        *MESSAGE_ID,
        "reason",
        octet_length("msg_value").cast("bigint").alias("value_bytes"),
    )


def run_completeness_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare each run's produced count with its topic records to detect incomplete, resent and unlogged runs."""
    data = Dataset(spark, data_dir)
    return run_checks.topic_completeness(
        decode_valid_records(data.messages()), data.runs()
    )


def loaded_run_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find finished air-quality runs with missing, partial or duplicate lake data, regardless of scheduler state."""
    data = Dataset(spark, data_dir)
    return run_checks.lake_completeness(
        data.air_quality_lake(), data.runs(), AIR_QUALITY.name
    )


def topic_partition_lag(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report consumer lag and key skew per topic partition, to help decide whether to add partitions."""
    data = Dataset(spark, data_dir)
    return run_checks.partition_lag(data.messages(), data.offsets())


def approx_heavy_message_keys(
    spark: SparkSession, data_dir: Location, share: float = 0.05
) -> DataFrame:
    """Find hot keys: cities that account for at least ``share`` of a topic's messages and cause partition skew."""
    return estimates.find_heavy_hitters(
        Dataset(spark, data_dir).messages(), share, share / 10
    )


def sink_reconciliation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report mismatches between the air-quality table and its lake, per city and ingestion date."""
    data = Dataset(spark, data_dir)
    return store_checks.reconcile(data.air_quality(), data.air_quality_lake())


def city_freshness(
    spark: SparkSession, data_dir: Location, as_of: datetime = CHECKED_AT
) -> DataFrame:
    """Classify each city as fresh, stale or never loaded in each analytic table."""
    data = Dataset(spark, data_dir)
    return store_checks.freshness(data.analytic_tables(), data.cities(), as_of)


def missing_hour_ranges(
    spark: SparkSession, data_dir: Location, run_date: date = CHECKED_AT.date()
) -> DataFrame:
    """Find gaps in the hourly series, with the lookback in days needed to backfill each on ``run_date``."""
    hourly_tables = Dataset(spark, data_dir).analytic_tables(
        HOURLY_WEATHER.name, AIR_QUALITY.name
    )
    return store_checks.missing_hours(hourly_tables, run_date)


def backfill_request_plan(
    spark: SparkSession, data_dir: Location, run_date: date = CHECKED_AT.date()
) -> DataFrame:
    """Plan the API requests to backfill all gaps in the hourly series, one per affected feed and city."""
    data = Dataset(spark, data_dir)
    return store_checks.backfill_requests(
        missing_hour_ranges(spark, data_dir, run_date), data.cities(), data.feeds()
    )


def late_arrival_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the lag in days from event time to ingestion, to show when a month is safe to compact or archive."""
    return store_checks.arrival_lags(Dataset(spark, data_dir).analytic_tables())


def approx_distinct_readings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the number of stored rows per distinct reading, by analytic table and month."""
    return estimates.estimate_distinct_counts(
        Dataset(spark, data_dir).analytic_tables()
    )


def implausible_readings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write valid analytic rows to a screened table and quarantine out-of-range rows. Return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    df = union_with_label(Dataset(spark, data_dir).analytic_tables()).withColumn(
        "reason", quality.range_violation_reason()
    )
    is_valid = col("reason").isNull()
    _, invalid_df = run_concurrently(
        spark,
        [
            lambda: warehouse.save(
                "screened_readings", df.where(is_valid).drop("reason"), monthly=True
            ),
            lambda: warehouse.save("implausible_readings", df.where(~is_valid)),
        ],
    )
    return invalid_df.select(
        "table_name", *READING_KEY, "ingested_at", "value", "reason"
    )


def unit_harmonization(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the hourly weather table in standard units and return the rows that had a non-standard unit."""
    df = quality.convert_to_standard_units(Dataset(spark, data_dir).hourly_weather())
    flagged_df = (
        Warehouse.scratch(spark)
        .save("harmonized_weather", df, monthly=True)
        .where(col("status").isNotNull())
    )
    return flagged_df.select(
        *READING_KEY, "ingested_at", "stored_unit", "stored_value", "value", "status"
    )


def stuck_series(
    spark: SparkSession, data_dir: Location, min_readings: int = 8
) -> DataFrame:
    """Find weather series that stay constant for hours, which suggests a faulty source."""
    return quality.find_flatlines(
        Dataset(spark, data_dir).hourly_weather(), min_readings
    )


def snapshot_vs_hourly(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join each weather snapshot to the latest hourly value in the preceding two hours, to cross-check the feeds."""
    data = Dataset(spark, data_dir)
    return quality.join_snapshots_to_hourly(
        data.current_weather(), data.hourly_weather()
    )
