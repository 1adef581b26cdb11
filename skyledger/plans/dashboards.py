"""Dashboard queries. They read the analytic tables as stored, without deduplication or unit conversion."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from skyledger.functions.aggregates import (
    max_struct,
    max_or_default,
    mean_or_nan,
    metric_value,
)
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import DAY, at, to_utc_date
from skyledger.operators.readings import union_with_label

KPI_METRICS = ("temperature_c", "humidity_pct", "wind_speed_kmh")
SNAPSHOT_METRICS = (*KPI_METRICS, "precipitation_mm")
HEAT_MAP_METRICS = ("pm2_5", "ozone")


def aggregate_by_day_and_city(rows: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by UTC date of ``event_time`` and city."""
    return rows.groupBy(to_utc_date("event_time").alias("day"), "city").agg(*measures)


def heat_map_means() -> list[Column]:
    """Return the mean PM2.5 and mean ozone expressions for the heat map."""
    return [
        mean_or_nan(metric_value(metric)).alias(f"avg_{metric}")
        for metric in HEAT_MAP_METRICS
    ]


def _sort_by_day_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("day"), "city")


def kpi_cards(
    current: DataFrame, as_of: datetime, missing: float | None = 0
) -> DataFrame:
    """Return each city's KPI maxima since one day before ``as_of``. Absent metrics default to ``missing``."""
    recent = current.where(col("event_time") >= at(as_of - DAY))
    max_exprs = [
        max_or_default(metric_value(name), missing).alias(name) for name in KPI_METRICS
    ]
    return recent.groupBy("city").agg(*max_exprs).orderBy("city")


def snapshot_cards(current: DataFrame, as_of: datetime) -> DataFrame:
    """Return each city's latest snapshot at or before ``as_of``. Missing metrics are null, not forward-filled."""
    latest_exprs = [
        max_struct(
            "event_time", "ingested_at", "value", where=col("metric") == name
        ).alias(name)
        for name in SNAPSHOT_METRICS
    ]
    readings_as_of = current.where(col("event_time") <= at(as_of))
    snapshot_time = col("snapshot_time")
    values = {
        name: when(col(name).event_time == snapshot_time, col(name).value)
        for name in SNAPSHOT_METRICS
    }
    return (
        readings_as_of.groupBy("city")
        .agg(F.max("event_time").alias("snapshot_time"), *latest_exprs)
        .select(
            "city",
            snapshot_time,
            *alias_columns(values),
            (snapshot_time < at(as_of - DAY)).alias("stale"),
        )
    )


def daily_temperature(hourly: DataFrame) -> DataFrame:
    """Return the mean temperature per day and city."""
    temperatures = hourly.where(col("metric") == "temperature_c")
    return _sort_by_day_desc(
        aggregate_by_day_and_city(temperatures, avg("value").alias("avg_temperature_c"))
    )


def daily_precipitation(hourly: DataFrame) -> DataFrame:
    """Sum precipitation per day and city, including duplicates: an hour loaded by four runs counts four times."""
    precipitation = hourly.where(col("metric") == "precipitation_mm")
    return _sort_by_day_desc(
        aggregate_by_day_and_city(
            precipitation, F.sum("value").alias("total_precipitation_mm")
        )
    )


def daily_trends(hourly: DataFrame) -> DataFrame:
    """Compute daily temperature and precipitation in a single scan. If a day has only one, the other is null."""
    return aggregate_by_day_and_city(
        hourly.where(col("metric").isin("temperature_c", "precipitation_mm")),
        avg(metric_value("temperature_c")).alias("avg_temperature_c"),
        F.sum(metric_value("precipitation_mm")).alias("total_precipitation_mm"),
    )


def latest_pm25(air_quality: DataFrame, rows: int = 3000) -> DataFrame:
    """Return the latest PM2.5 rows across all cities. City and value break ties so the limit is deterministic."""
    readings = air_quality.where(col("metric") == "pm2_5").select(
        "event_time", "city", col("value").alias("pm2_5")
    )
    return readings.orderBy(desc("event_time"), "city", desc("pm2_5")).limit(rows)


def air_quality_heat_map(air_quality: DataFrame) -> DataFrame:
    """Return mean PM2.5 and ozone for every day and city with any data. Missing pollutants are NaN."""
    return _sort_by_day_desc(aggregate_by_day_and_city(air_quality, *heat_map_means()))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table without reading any columns."""
    return union_with_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )
