"""Jobs that supply data for the dashboard's cards and charts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import dashboards
from skyledger.sources.dataset import Dataset, Location

AS_OF = datetime(2026, 2, 28, 12)


def current_kpi_cards(
    spark: SparkSession, data_dir: Location, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's maximum temperature, humidity and wind speed since one day before ``as_of``."""
    return dashboards.kpi_cards(Dataset(spark, data_dir).current_weather(), as_of)


def latest_snapshot_cards(
    spark: SparkSession, data_dir: Location, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's latest weather snapshot up to ``as_of``, flagging those more than a day old."""
    return dashboards.snapshot_cards(Dataset(spark, data_dir).current_weather(), as_of)


def daily_avg_temperature(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return mean temperature per day and city, newest day first."""
    return dashboards.daily_temperature(Dataset(spark, data_dir).hourly_weather())


def daily_precipitation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return total precipitation per day and city without deduplicating readings, newest day first."""
    return dashboards.daily_precipitation(Dataset(spark, data_dir).hourly_weather())


def pm25_latest_readings(
    spark: SparkSession, data_dir: Location, rows: int = 3000
) -> DataFrame:
    """Return the most recent PM2.5 rows across all cities."""
    return dashboards.latest_pm25(Dataset(spark, data_dir).air_quality(), rows)


def air_quality_heat_map(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return mean PM2.5 and mean ozone per day and city, newest day first."""
    return dashboards.air_quality_heat_map(Dataset(spark, data_dir).air_quality())


def table_row_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the rows in each analytic table as a sanity check after a run."""
    return dashboards.row_counts(Dataset(spark, data_dir).analytic_tables())
