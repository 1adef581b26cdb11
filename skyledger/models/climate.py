"""Cluster cities by median temperature and humidity."""

from __future__ import annotations

import math
import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from skyledger.functions.aggregates import metric_value
from skyledger.operators.ordering import GroupOrder, exact_quantiles
from skyledger.operators.readings import SERIES_KEY, latest_copies
from skyledger.scratch import materialize_measured
from skyledger.session import cached

METRICS = ("temperature_c", "humidity_pct")
MEDIAN_COLUMNS = tuple(f"median_{metric}" for metric in METRICS)

POINTS_PER_TASK = 1_000_000
MAX_ATTEMPTS = 5
# Minimum explained variance ratio required to accept a clustering attempt.
EXPLAINED = 0.5


class PoorClusterFit(UserWarning):
    """Issued when the best clustering found explains less than ``EXPLAINED`` of the variance."""


def compute_city_medians(hourly: DataFrame) -> DataFrame:
    """Return the lower median of temperature and of humidity for each city that reports both."""
    readings_df = hourly.where(col("metric").isin(*METRICS))
    medians_df = exact_quantiles(
        latest_copies(readings_df),
        GroupOrder.fitted_to(readings_df, SERIES_KEY, ["value"]),
        {"value": (1, 2)},
    )
    return (
        medians_df.groupBy("city")
        .agg(
            *[
                F.max(metric_value(m)).alias(name)
                for m, name in zip(METRICS, MEDIAN_COLUMNS)
            ]
        )
        .dropna()
    )


def cluster_cities_by_climate(hourly: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each city's medians and its k-means ``cluster`` on their z-scores, numbered from the coldest centroid.

    No cluster is empty, and every city is assigned to its nearest centroid. If the cities do not cluster well,
    the best clustering found is returned with a ``PoorClusterFit`` warning.
    """
    moments = {f"mean_{name}": avg(name) for name in MEDIAN_COLUMNS} | {
        f"sd_{name}": stddev_pop(name) for name in MEDIAN_COLUMNS
    }
    medians_df, stats = materialize_measured(
        compute_city_medians(hourly), "medians", **moments
    )
    if not stats["count"]:
        return medians_df.withColumn("cluster", lit(0))
    # Round so that floating-point differences caused by summation order cannot affect the result.
    scaling_params = [
        (round(stats[f"mean_{name}"], 9), round(stats[f"sd_{name}"], 9))
        for name in MEDIAN_COLUMNS
    ]
    z_scores = [
        (col(name).cast("double") - mean) / (sd or 1.0)
        for name, (mean, sd) in zip(MEDIAN_COLUMNS, scaling_params)
    ]
    total_variance = stats["count"] * sum(sd > 0 for _, sd in scaling_params)

    # Collapse identical points into one weighted point. Fixed partitioning and ordering make seeded initialization reproducible.
    points = medians_df.groupBy(array(*z_scores).alias("point")).agg(
        count("*").alias("cities")
    )
    points = points.repartition(
        math.ceil(stats["count"] / POINTS_PER_TASK), "point"
    ).sortWithinPartitions("point")
    with cached(points):
        centroids = [row.point for row in points.limit(num_clusters + 1).collect()]
        if len(centroids) > num_clusters:
            centroids = _fit_k_means(points, num_clusters, total_variance)
    return medians_df.withColumn(
        "cluster", _nearest_centroid_index(z_scores, sorted(centroids))
    )


def _fit_k_means(
    points: DataFrame, num_clusters: int, total_variance: float
) -> list[list[float]]:
    """Fit centroids with Lloyd's algorithm, restarting with a new seed if the explained variance is too low."""
    vectors = points.select(array_to_vector("point").alias("features"), "cities")
    attempts = []
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-9,
            maxIter=300,
            initSteps=3,
            weightCol="cities",
        ).fit(vectors)
        cost, centroids = run_lloyd_iterations(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
        )
        if cost <= (1 - EXPLAINED) * total_variance:
            return centroids
        attempts.append((cost, centroids))
    cost, centroids = min(attempts)
    warnings.warn(
        f"{num_clusters} clusters explain only {1 - cost / total_variance:.0%} of the variance",
        PoorClusterFit,
        3,
    )
    return centroids


def run_lloyd_iterations(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm until ``num_clusters`` centroids converge, and return ``(cost, centroids)``.

    An empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    coordinates = [col("point")[axis] for axis in range(len(MEDIAN_COLUMNS))]
    weight = col("cities")
    while True:
        squared_distance = array_min(_squared_distances(coordinates, centroids))
        cluster_stats = points.groupBy(
            _nearest_centroid_index(coordinates, centroids)
        ).agg(
            array(
                *[
                    F.sum(coordinate * weight) / F.sum(weight)
                    for coordinate in coordinates
                ]
            ).alias("mean"),
            F.sum(squared_distance * weight).alias("cost"),
            F.max(struct(squared_distance, "point")).alias("farthest"),
        )
        clusters = sorted(cluster_stats.collect())
        new_centroids = [cluster.mean for cluster in clusters]
        if len(new_centroids) < num_clusters:
            new_centroids.append(max(cluster.farthest for cluster in clusters).point)
        elif max(map(math.dist, new_centroids, centroids)) < 1e-8:
            return sum(cluster.cost for cluster in clusters), centroids
        centroids = new_centroids


def _squared_distances(
    coordinates: list[Column], centroids: list[list[float]]
) -> Column:
    return array(
        *[
            sum(F.pow(x - c, 2) for x, c in zip(coordinates, centroid))
            for centroid in centroids
        ]
    )


def _nearest_centroid_index(
    coordinates: list[Column], centroids: list[list[float]]
) -> Column:
    distances = _squared_distances(coordinates, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
