"""Weather aggregations over readings deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hour,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from skyledger import schemas
from skyledger.functions.aggregates import max_struct, metric_value
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import HOUR, epoch_micros, from_epoch_micros, to_micros
from skyledger.operators.ordering import GroupOrder, exact_quantiles
from skyledger.operators.readings import (
    SERIES_KEY,
    latest_copies,
    union_with_label,
    drop_sentinels,
)
from skyledger.operators.series import block_window, with_lookback
from skyledger.plans.dashboards import aggregate_by_day_and_city

QUARTILES = {"p25": (1, 4), "p50": (1, 2), "p75": (3, 4)}

# Interpolated values below this magnitude are floating-point error and are set to zero.
_EPSILON = 1e-9


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Compute min/mean/max temperature, mean humidity, max wind speed and total precipitation per day and city."""
    temperature = metric_value("temperature_c")
    return aggregate_by_day_and_city(
        drop_sentinels(latest_copies(hourly)),
        count(temperature).alias("temperature_readings"),
        F.min(temperature).alias("min_temperature_c"),
        avg(temperature).alias("avg_temperature_c"),
        F.max(temperature).alias("max_temperature_c"),
        avg(metric_value("humidity_pct")).alias("avg_humidity_pct"),
        F.max(metric_value("wind_speed_kmh")).alias("max_wind_speed_kmh"),
        F.sum(metric_value("precipitation_mm")).alias("total_precipitation_mm"),
    )


def city_hours(hourly: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Pivot weather metrics and pollutants to one row per city and event time, using a single shuffle."""
    metrics_by_feed = {"weather": schemas.WEATHER_METRICS, "air": schemas.POLLUTANTS}
    latest_values = {
        metric: max_struct(
            "ingested_at",
            "value",
            where=(col("feed") == feed) & (col("metric") == metric),
        ).value
        for feed in metrics_by_feed
        for metric in metrics_by_feed[feed]
    }
    return (
        union_with_label({"weather": hourly, "air": air_quality}, "feed")
        .groupBy("city", "event_time")
        .agg(*alias_columns(latest_values))
    )


def daily_cycle(hourly: DataFrame) -> DataFrame:
    """Compute exact quartiles of each city's metrics by UTC hour of day."""
    hour_of_day = hour("event_time")
    order = GroupOrder.fitted_to(
        hourly.withColumn("hour_of_day", hour_of_day),
        [*SERIES_KEY, "hour_of_day"],
        ["value"],
    )
    readings = drop_sentinels(latest_copies(hourly)).withColumn(
        "hour_of_day", hour_of_day
    )
    return exact_quantiles(readings, order, QUARTILES)


def interpolate_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return linearly interpolated rows for the missing hours in gaps of up to ``max_gap_hours``.

    Precipitation is excluded because rain in one hour is a poor predictor of the next.
    """
    is_on_the_hour = epoch_micros("event_time") % to_micros(HOUR) == 0
    readings = drop_sentinels(
        latest_copies(
            hourly.where(is_on_the_hour & (col("metric") != "precipitation_mm"))
        )
    )
    gap_hours = col("gap_hours")
    step = col("step")
    start_value = col("before.value").cast("double")
    end_value = col("value").cast("double")
    interpolated = start_value + (end_value - start_value) * step / (gap_hours + 1)
    return (
        with_lookback(readings, (max_gap_hours + 1) * HOUR)
        .withColumn(
            "before", lag(struct("tick", "value")).over(block_window(SERIES_KEY))
        )
        .withColumn(
            "gap_hours",
            ((col("tick") - col("before.tick")) / to_micros(HOUR) - 1).cast("int"),
        )
        .where(col("own") & gap_hours.between(1, max_gap_hours))
        .withColumn("step", explode(sequence(lit(1), gap_hours)))
        .select(
            *SERIES_KEY,
            from_epoch_micros(
                col("before.tick") + step.cast("bigint") * to_micros(HOUR)
            ).alias("event_time"),
            when(F.abs(interpolated) < _EPSILON, 0.0)
            .otherwise(interpolated)
            .alias("value"),
            gap_hours,
        )
    )
