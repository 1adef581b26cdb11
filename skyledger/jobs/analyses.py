"""Analytics jobs: reading history, weather summaries and air quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import air_quality, estimates, history, weather
from skyledger.sources.dataset import Dataset, Location
from skyledger.stores.warehouse import Warehouse


def precipitation_overcount(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the precipitation overcount caused by overlapping loads, with the deduplicated daily total."""
    return history.precipitation_overcount(Dataset(spark, data_dir).hourly_weather())


def reading_revision_history(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every version of each air-quality reading with its validity interval."""
    return history.revision_history(Dataset(spark, data_dir).air_quality())


def readings_as_of(
    spark: SparkSession, data_dir: Location, as_of: datetime = datetime(2026, 2, 25, 12)
) -> DataFrame:
    """Return a point-in-time view of the air-quality lake, showing which readings were revised after ``as_of``."""
    return history.known_as_of(Dataset(spark, data_dir).air_quality_lake(), as_of)


def forecast_error_by_lead(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute weather forecast error against the values reported by later runs, by metric and lead time in hours."""
    return history.forecast_errors(Dataset(spark, data_dir).hourly_weather())


def daily_weather_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize weather by city and day after deduplicating overlapping loads."""
    return weather.daily_summary(Dataset(spark, data_dir).hourly_weather())


def hour_of_day_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute exact quartiles of each weather metric by city and hour of day."""
    return weather.daily_cycle(Dataset(spark, data_dir).hourly_weather())


def short_gap_interpolation(
    spark: SparkSession, data_dir: Location, max_gap_hours: int = 6
) -> DataFrame:
    """Interpolate values for short gaps in the hourly weather series so that charts are continuous."""
    return weather.interpolate_gaps(
        Dataset(spark, data_dir).hourly_weather(), max_gap_hours
    )


def city_hour_wide_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write a wide table of weather and air quality with one row per city and hour, partitioned by month."""
    data = Dataset(spark, data_dir)
    wide_df = weather.city_hours(data.hourly_weather(), data.air_quality())
    return Warehouse.scratch(spark).save("city_hours", wide_df, monthly=True)


def approx_metric_percentiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate monthly percentiles of each metric over all stored rows, for chart scales and alert thresholds."""
    return estimates.estimate_percentiles(Dataset(spark, data_dir).analytic_tables())


def monthly_metric_rollup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Roll up each pollutant by month and city, by month, and overall."""
    return air_quality.monthly_rollup(Dataset(spark, data_dir).air_quality())


def air_quality_rolling_means(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 and 8-hour ozone means used to assess air quality."""
    return air_quality.rolling_means(Dataset(spark, data_dir).air_quality())


def daily_air_quality_index(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute an air-quality index (1 to 6) per city and day from all five pollutants, with the dominant pollutant."""
    return air_quality.daily_index(Dataset(spark, data_dir).air_quality())


def pm25_episodes(
    spark: SparkSession, data_dir: Location, above: float = 35
) -> DataFrame:
    """Find episodes of high PM2.5 in each city, with their duration, peak and mean."""
    return air_quality.pollution_episodes(Dataset(spark, data_dir).air_quality(), above)


def most_polluted_cities(
    spark: SparkSession, data_dir: Location, places: int = 10
) -> DataFrame:
    """Return each day's top cities by mean PM2.5, with their rank on the previous day."""
    return air_quality.daily_ranking(Dataset(spark, data_dir).air_quality(), places)


def weather_pollution_correlation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the correlation between each pollutant and each weather metric, per city."""
    data = Dataset(spark, data_dir)
    return air_quality.weather_correlation(data.hourly_weather(), data.air_quality())


def robust_metric_baselines(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the baseline level and spread of each pollutant per city by iteratively removing outliers."""
    return air_quality.clipped_baselines(Dataset(spark, data_dir).air_quality())


def nearest_pm25_fill(
    spark: SparkSession, data_dir: Location, radius_km: float = 100
) -> DataFrame:
    """Impute missing values in the PM2.5 heat map from the nearest city with data for that day."""
    data = Dataset(spark, data_dir)
    return air_quality.impute_from_nearest_city(
        data.air_quality(), data.cities(), radius_km
    )


def smog_regions(
    spark: SparkSession, data_dir: Location, above: float = 25, link_km: float = 75
) -> DataFrame:
    """Group neighbouring polluted cities into regional smog events for each day."""
    data = Dataset(spark, data_dir)
    return air_quality.smog_regions(data.air_quality(), data.cities(), above, link_km)
