"""Data quality checks for out-of-range values, non-standard units, flatlines and discrepancies between feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnotnull, last, struct, when

from skyledger import schemas
from skyledger.functions.aggregates import lookup_by_metric, max_struct
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import HOUR, from_epoch_micros, to_micros
from skyledger.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    latest_copies,
    union_with_label,
)
from skyledger.operators.series import block_window, find_streaks, with_lookback

# Physically plausible minimum and maximum for each metric.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "wind_speed_kmh": (0, 400),
    "precipitation_mm": (0, 400),
    "surface_pressure_hpa": (300, 1100),
    **dict.fromkeys(schemas.POLLUTANTS, (0, 2000)),
}

# The unit implied by each metric's name, and conversions from the other units the API returns.
STANDARD_UNITS = {"temperature_c": "°C", "wind_speed_kmh": "km/h"}
UNIT_CONVERSIONS = {
    ("temperature_c", "°F"): lambda value: (value - 32) * 5 / 9,
    ("wind_speed_kmh", "mph"): lambda value: value * 1.609344,
    ("wind_speed_kmh", "m/s"): lambda value: value * 3.6,
}


def range_violation_reason() -> Column:
    """Return ``sentinel``, ``too_low`` or ``too_high`` for a value outside its metric's range, otherwise null."""
    value = col("value")
    lower_bound = lookup_by_metric(
        {metric: low for metric, (low, _) in PLAUSIBLE_RANGES.items()}
    )
    upper_bound = lookup_by_metric(
        {metric: high for metric, (_, high) in PLAUSIBLE_RANGES.items()}
    )
    below_range_reason = when(value == schemas.SENTINEL, "sentinel").otherwise(
        "too_low"
    )
    return when(value < lower_bound, below_range_reason).when(
        value > upper_bound, "too_high"
    )


def convert_to_standard_units(df: DataFrame) -> DataFrame:
    """Convert ``value`` to a double in the standard unit, keeping the original in ``stored_value`` and ``stored_unit``.

    ``status`` is ``converted``, ``assumed`` (no unit was given), ``unknown`` (the value becomes null), or
    null if no conversion was needed.
    """
    value = col("value").cast("double")
    unit = col("unit")
    standard_unit = lookup_by_metric(STANDARD_UNITS)
    conversions = [
        when((col("metric") == metric) & (unit == source_unit), convert(value))
        for (metric, source_unit), convert in UNIT_CONVERSIONS.items()
    ]
    converted = coalesce(*conversions)
    is_nonstandard = unit != standard_unit
    status = (
        when(converted.isNotNull(), "converted")
        .when(unit == "", "assumed")
        .otherwise("unknown")
    )
    return df.withColumns(
        {
            "stored_unit": unit,
            "stored_value": col("value"),
            "value": when(is_nonstandard & (unit != ""), converted).otherwise(value),
            "unit": coalesce(standard_unit, unit),
            "status": when(is_nonstandard, status),
        }
    )


def find_flatlines(hourly: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find streaks of consecutive hours with the same value. Precipitation is excluded because dry days are normal."""
    readings = latest_copies(hourly.where(col("metric") != "precipitation_mm"))
    flatlines = find_streaks(
        readings, SERIES_KEY, HOUR, HOUR, min_readings, same_value=True
    )
    return flatlines.select(
        *SERIES_KEY,
        "start_time",
        "end_time",
        "reading_count",
        col("peak_value").alias("value"),
    )


def join_snapshots_to_hourly(
    current: DataFrame, hourly: DataFrame, tolerance: timedelta = 2 * HOUR
) -> DataFrame:
    """As-of join each snapshot reading to the latest hourly reading at most ``tolerance`` before it.

    Both feeds are unioned into one series and hourly readings are forward-filled, which avoids a range join.
    """
    combined = union_with_label({"hourly": hourly, "snapshot": current}, "feed")
    latest_by_feed = {
        feed: max_struct("ingested_at", "value", where=col("feed") == feed).value
        for feed in ("hourly", "snapshot")
    }
    readings = combined.groupBy(*READING_KEY).agg(*alias_columns(latest_by_feed))
    window = block_window(SERIES_KEY).rowsBetween(Window.unboundedPreceding, 0)
    last_hourly = last(
        when(isnotnull("hourly"), struct("tick", "hourly")), ignorenulls=True
    ).over(window)
    matched = when(col("tick") - col("last.tick") <= to_micros(tolerance), col("last"))
    return (
        with_lookback(readings, tolerance)
        .withColumn("last", last_hourly)
        .where(col("own") & col("snapshot").isNotNull())
        .select(
            *READING_KEY,
            col("snapshot").alias("snapshot_value"),
            from_epoch_micros(matched.tick).alias("hourly_time"),
            matched.hourly.alias("hourly_value"),
            (col("snapshot").cast("double") - matched.hourly.cast("double")).alias(
                "difference"
            ),
        )
    )
