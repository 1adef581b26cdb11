"""Analyses of repeatedly ingested readings: revision history, point-in-time queries and forecast accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, sqrt, when

from skyledger.functions.aggregates import max_struct
from skyledger.functions.times import HOUR, at, epoch_micros, count_whole_intervals
from skyledger.operators.joins import hot_keys, salted_join
from skyledger.operators.ordering import GroupOrder
from skyledger.operators.readings import (
    READING_KEY,
    repartition_for_sort,
    latest_copies,
    drop_sentinels,
)
from skyledger.plans.dashboards import aggregate_by_day_and_city

# Days at or below this total count as dry, where the overcount ratio is meaningless.
DRY_THRESHOLD_MM = 0.01


def is_forecast() -> Column:
    """Return a condition that is true for rows ingested before their event time."""
    return col("event_time") > col("ingested_at")


def latest_with_copy_count(rows: DataFrame) -> DataFrame:
    """Deduplicate to each reading's latest value, unit and ``ingested_at``, with its row count as ``copies``."""
    latest = max_struct("ingested_at", "value", "unit").alias("latest")
    grouped = (
        repartition_for_sort(rows)
        .groupBy(*READING_KEY)
        .agg(latest, count("*").alias("copies"))
    )
    return grouped.select(
        *READING_KEY, "latest.value", "latest.unit", "latest.ingested_at", "copies"
    )


def precipitation_overcount(hourly: DataFrame) -> DataFrame:
    """Compare precipitation totals before and after deduplication, per day and city."""
    readings = hourly.where(col("metric") == "precipitation_mm").groupBy(
        "city", "event_time"
    )
    readings = readings.agg(
        count("*").alias("copies"),
        F.sum("value").alias("total"),
        max_struct("ingested_at", "value").alias("latest"),
    )
    latest_total = col("latest_total_mm")
    return aggregate_by_day_and_city(
        readings,
        F.sum("copies").alias("stored_rows"),
        F.sum("total").alias("stored_total_mm"),
        count("*").alias("latest_rows"),
        F.sum("latest.value").alias("latest_total_mm"),
    ).withColumn(
        "overcount_ratio",
        when(latest_total > DRY_THRESHOLD_MM, col("stored_total_mm") / latest_total),
    )


def revision_history(rows: DataFrame, order: GroupOrder | None = None) -> DataFrame:
    """Build each reading's SCD Type 2 history: numbered versions valid from ``ingested_at`` until the value changes."""
    return (
        order or GroupOrder.fitted_to(rows, READING_KEY, ["ingested_at"])
    ).applied_to(rows, _build_versions)


def _build_versions(rows: DataFrame, order: GroupOrder) -> DataFrame:
    loads = rows.groupBy(*READING_KEY, "ingested_at").agg(F.max("value").alias("value"))
    changes = order.previous(loads, "value", "value_before").where(
        ~col("value").eqNullSafe(col("value_before"))
    )
    versions = order.following(
        order.running_total(changes, lit(1), "version_no"), "ingested_at", "valid_to"
    )
    return versions.select(
        *READING_KEY,
        col("version_no").cast("int"),
        "value",
        col("ingested_at").alias("valid_from"),
        "valid_to",
    )


def known_as_of(lake: DataFrame, as_of: datetime) -> DataFrame:
    """Return each reading's latest record ingested by ``as_of``, flagging values that have since been revised."""
    order_cols = ("ingested_at", "value", "run_id")
    versions = lake.groupBy(*READING_KEY).agg(
        max_struct(*order_cols, where=col("ingested_at") <= at(as_of)).alias("then"),
        max_struct("ingested_at", "value").alias("now"),
    )
    readings_as_of = versions.where(isnotnull("then")).select(
        *READING_KEY, "then.*", "now"
    )
    is_revised = col("now.value") != col("value")
    return readings_as_of.select(
        *READING_KEY,
        "value",
        "ingested_at",
        "run_id",
        is_forecast().alias("is_forecast"),
        is_revised.alias("revised"),
    )


def forecast_errors(hourly: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE against actuals, per metric and lead time in whole hours."""
    readings = drop_sentinels(hourly)
    actuals = latest_copies(readings.where(~is_forecast())).select(
        *READING_KEY, col("value").alias("actual")
    )
    forecasts = readings.where(is_forecast()).select(
        *READING_KEY, "ingested_at", "value"
    )
    lead_hours = -count_whole_intervals(
        epoch_micros("ingested_at") - epoch_micros("event_time"), HOUR
    )
    error = col("value").cast("double") - col("actual").cast("double")
    return (
        salted_join(
            forecasts.distinct(), actuals, READING_KEY, hot_keys(forecasts, READING_KEY)
        )
        .groupBy("metric", lead_hours.cast("int").alias("lead_hours"))
        .agg(
            count("*").alias("pair_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
