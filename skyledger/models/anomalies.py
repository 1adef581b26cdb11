"""Detect hours whose values are individually plausible but jointly anomalous, such as high PM2.5 with low PM10.

Each city is modelled as a multivariate normal distribution, and each hour is scored by its Mahalanobis
distance over the available metrics. Spark aggregates the moments and joins them back to the hourly rows,
which are then scored in batches within each partition.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from skyledger.functions.expressions import built_once, with_columns_evaluated_once
from skyledger.models import mahalanobis
from skyledger.operators.joins import join_dimension
from skyledger.plans.quality import PLAUSIBLE_RANGES, convert_to_standard_units
from skyledger.plans.weather import city_hours
from skyledger.schemas import POLLUTANTS
from skyledger.scratch import materialize
from skyledger.session import ship_modules_with_tasks

# Precipitation is excluded: it is usually zero, so any rainfall would be flagged as an anomaly.
SYMMETRIC_METRICS = ("temperature_c", "humidity_pct", "surface_pressure_hpa")
SKEWED_METRICS = ("wind_speed_kmh", *POLLUTANTS)
METRICS = (*SYMMETRIC_METRICS, *SKEWED_METRICS)

# If a city has fewer hours than this for a metric, its estimates are shrunk toward the pooled profile of all cities.
FULL_HISTORY_HOURS = 48
# Corresponds to a false positive rate of 1 in 10,000 hours if the metrics are exactly normal.
ANOMALY_THRESHOLD = 3.72


def build_hourly_features(hourly: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Build a ``values`` array per city and hour in ``METRICS`` order, with skewed metrics log-transformed.

    Out-of-range values are handled by the range check and treated as missing here, so that one faulty source
    does not mask anomalies in the others.
    """
    hours_df = city_hours(
        convert_to_standard_units(hourly), convert_to_standard_units(air_quality)
    )
    in_range_columns = {
        name: when(col(name).between(*PLAUSIBLE_RANGES[name]), col(name))
        for name in METRICS
    }
    values = array(*SYMMETRIC_METRICS, *[log1p(name) for name in SKEWED_METRICS])
    return hours_df.withColumns(in_range_columns).select(
        "city", "event_time", values.alias("values")
    )


def fit_profiles(features_df: DataFrame) -> DataFrame:
    """Compute each city's metric ``means`` and the upper triangle of their ``covariances``.

    Short histories are shrunk toward the pooled profile of all cities, more strongly the shorter they are.
    A constant metric gets a null mean, which excludes it from the model.
    """
    pooled_moments = features_df.agg(*_moment_aggregates()).first()
    pooled_columns = {
        f"all_{name}": lit(pooled_moments[name])
        for name in ("means", "covariances", "varies")
    }
    return (
        features_df.groupBy("city")
        .agg(*_moment_aggregates())
        .withColumns(pooled_columns)
        .select("city", *_mixture_moments())
    )


@built_once
def _moment_aggregates() -> list[Column]:
    values = [get("values", index) for index in range(len(METRICS))]
    moments = {
        "shares": [
            least(count(value) / FULL_HISTORY_HOURS, lit(1.0)) for value in values
        ],
        "varies": [F.min(value) < F.max(value) for value in values],
        "means": [zeroifnull(avg(value)) for value in values],
        "covariances": [
            zeroifnull(covar_pop(*pair))
            for pair in combinations_with_replacement(values, 2)
        ],
    }
    return [array(*columns).alias(name) for name, columns in moments.items()]


@built_once
def _mixture_moments() -> list[Column]:
    """Return the moments of a mixture weighting the city by ``shares`` and the pooled profile by ``1 - shares``."""
    weights = col("shares")
    mean_diffs = zip_with(
        "means", "all_means", lambda city_mean, pooled_mean: city_mean - pooled_mean
    )
    row_indices, col_indices = (
        lit(list(indices))
        for indices in zip(*combinations_with_replacement(range(len(METRICS)), 2))
    )

    def blend_mean(city_mean: Column, i: Column) -> Column:
        has_variance = when(weights[i] < 1, col("all_varies")[i]).otherwise(
            col("varies")[i]
        )
        return when(has_variance, city_mean - (1 - weights[i]) * mean_diffs[i])

    def blend_covariance(city_cov: Column, i: Column) -> Column:
        weight = least(weights[row_indices[i]], weights[col_indices[i]])
        return weight * city_cov + (1 - weight) * (
            col("all_covariances")[i]
            + weight * mean_diffs[row_indices[i]] * mean_diffs[col_indices[i]]
        )

    return [
        transform("means", blend_mean).alias("means"),
        transform("covariances", blend_covariance).alias("covariances"),
    ]


def score_hours(
    features_df: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``metric_count``, ``score``, ``is_anomaly``, ``suspect_metric`` and ``unscored_reason`` to every hour.

    The score is on a standard normal scale regardless of the number of metrics (Wilson and Hilferty, 1931).
    The suspect metric has the largest standardized residual given the other metrics. Both are null, and
    ``is_anomaly`` is false, when ``unscored_reason`` is ``no_profile`` or ``too_few_metrics``.
    """
    ship_modules_with_tasks(mahalanobis.distances)
    distance_udf = arrow_udf(
        mahalanobis.distances, "count int, squared double, suspect int"
    )
    metric_count = col("distance.count")
    inverse_count = try_divide(lit(1), metric_count)
    variance = inverse_count * 2 / 9
    score = F.round(
        (cbrt(col("distance.squared") * inverse_count) - (1 - variance))
        / sqrt(variance),
        6,
    )
    moment_sizes = {
        "means": len(METRICS),
        "covariances": len(METRICS) * (len(METRICS) + 1) // 2,
    }
    moments = [
        coalesce(name, array_repeat(lit(None).cast("double"), size))
        for name, size in moment_sizes.items()
    ]
    distances_df = with_columns_evaluated_once(
        join_dimension(features_df, profiles, ["city"], "left"),
        distance=distance_udf("city", "values", *moments),
    )
    is_scored = metric_count >= 2
    return distances_df.select(
        *features_df.columns,
        metric_count.alias("metric_count"),
        when(is_scored, score).alias("score"),
        (is_scored & (score > threshold)).alias("is_anomaly"),
        when(is_scored, get(lit(list(METRICS)), col("distance.suspect"))).alias(
            "suspect_metric"
        ),
        when(isnull("means"), "no_profile")
        .when(~is_scored, "too_few_metrics")
        .alias("unscored_reason"),
    )


def fit_robust_profiles(
    features_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit profiles, then refit without the anomalies, which would otherwise mask themselves by inflating the variance."""
    scored_df = score_hours(
        features_df, materialize(fit_profiles(features_df), "profiles"), threshold
    )
    inliers_df = scored_df.select(
        "city", when(~col("is_anomaly"), col("values")).alias("values")
    )
    return fit_profiles(materialize(inliers_df, "hours"))
