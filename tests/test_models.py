"""Tests that evaluate the models on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from skyledger.functions.times import at
from skyledger.jobs import models
from skyledger.models import anomalies, climate
from skyledger.models.climate import MEDIAN_COLUMNS, cluster_cities_by_climate
from skyledger.models.mahalanobis import precision_matrices
from skyledger.models.pm25 import Pm25Model, build_pm25_examples
from skyledger.models.temperature import DayAheadModel, build_day_ahead_examples
from skyledger.sources.dataset import Dataset
from tests.building import to_multiset, hour, readings
from tests.comparing import assert_same_rows, connect_duckdb

LATEST_CTE = """
    WITH latest AS (
        SELECT city, metric, event_time, arg_max(value, (ingested_at, value)) AS value
        FROM (FROM hourly_weather_metrics UNION ALL FROM air_quality_metrics) GROUP BY ALL
    )
"""
HELD_OUT_TEMPERATURES_SQL = """
    SELECT city, now.event_time, now.value AS actual, earlier.value AS baseline
    FROM latest AS now JOIN latest AS earlier USING (city, metric)
    WHERE metric = 'temperature_c' AND now.event_time = earlier.event_time + INTERVAL 24 HOUR
        AND now.value BETWEEN -90 AND 60 AND earlier.value BETWEEN -90 AND 60 AND now.event_time >= '2026-02-22'
"""
HELD_OUT_PM25_SQL = """
    SELECT city, event_time, air.value AS actual,
        avg(air.value) FILTER (event_time < '2026-02-22') OVER (PARTITION BY city) AS baseline
    FROM latest AS air JOIN latest AS wind USING (city, event_time)
    WHERE air.metric = 'pm2_5' AND air.value BETWEEN 0 AND 1000
        AND wind.metric = 'wind_speed_kmh' AND wind.value BETWEEN 0 AND 400
    QUALIFY event_time >= '2026-02-22' AND baseline IS NOT NULL
"""
CITY_MEDIANS_SQL = """
    SELECT city, quantile_disc(value, 0.5) FILTER (metric = 'temperature_c') AS median_temperature_c,
        quantile_disc(value, 0.5) FILTER (metric = 'humidity_pct') AS median_humidity_pct
    FROM latest GROUP BY city HAVING median_temperature_c + median_humidity_pct IS NOT NULL
"""


def run_reference_query(data_dir, query):
    return connect_duckdb(data_dir).sql(LATEST_CTE + query).to_arrow_table()


@pytest.fixture(scope="module")
def data(spark, sample_data):
    return Dataset(spark, str(sample_data / "sf0.1"))


def error_ratio(predictions_df):
    pdf = predictions_df.toPandas()
    assert len(pdf) > 10_000 and np.isfinite(pdf.predicted).all()
    return (pdf.predicted - pdf.actual).abs().mean() / (
        pdf.baseline - pdf.actual
    ).abs().mean()


def test_day_ahead_model_beats_persistence_baseline_and_can_be_reloaded(
    spark, data, tmp_path
):
    predictions_df = models.temperature_day_ahead_model(
        spark, data.folder, model_path=str(tmp_path / "model")
    )
    assert_same_rows(
        predictions_df.drop("predicted").toArrow(),
        run_reference_query(data.folder, HELD_OUT_TEMPERATURES_SQL),
    )
    assert error_ratio(predictions_df) <= 0.95
    held_out_df = build_day_ahead_examples(data.hourly_weather()).where(
        col("event_time") >= at(models.TRAIN_UNTIL)
    )
    assert to_multiset(
        DayAheadModel.load(str(tmp_path / "model")).predict(held_out_df)
    ) == to_multiset(predictions_df)


def test_day_ahead_features_do_not_leak_last_24_hours(spark):
    def build_latest_example(recent_value):
        values = [recent_value if n > 48 else n % 7 for n in range(73)]
        rows = [
            {"metric": "temperature_c", "event_time": hour(n), "value": value}
            for n, value in enumerate(values)
        ]
        return (
            build_day_ahead_examples(readings(spark, rows))
            .drop("actual")
            .orderBy(desc("event_time"))
            .first()
        )

    assert build_latest_example(-20) == build_latest_example(40)


def test_pm25_model_beats_city_mean_baseline_and_needs_only_weather_features(
    spark, data, tmp_path
):
    predictions_df = models.pm25_from_weather_model(
        spark, data.folder, model_path=str(tmp_path / "model")
    )
    assert_same_rows(
        predictions_df.drop("predicted").toArrow(),
        run_reference_query(data.folder, HELD_OUT_PM25_SQL),
    )
    assert error_ratio(predictions_df) <= 0.85
    examples_df = build_pm25_examples(data.hourly_weather(), data.air_quality())
    features_df = examples_df.where(col("event_time") >= at(models.TRAIN_UNTIL)).drop(
        "actual"
    )
    rescored_df = Pm25Model.load(spark, str(tmp_path / "model")).predict(features_df)
    assert to_multiset(rescored_df, "city", "event_time", "predicted") == to_multiset(
        predictions_df, "city", "event_time", "predicted"
    )


def test_climate_clusters_are_compact_and_deterministic(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    clusters = models.city_climate_clusters(spark, str(data_dir)).toArrow()
    assert_same_rows(
        clusters.drop_columns("cluster"),
        run_reference_query(data_dir, CITY_MEDIANS_SQL),
    )
    points, labels = (
        clusters.select(MEDIAN_COLUMNS).to_pandas().to_numpy(float),
        clusters["cluster"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= (points**2).sum() / 2
    assert_same_rows(
        cluster_cities_by_climate(
            Dataset(spark, str(data_dir)).hourly_weather().repartition(3)
        ).toArrow(),
        clusters,
    )


def test_each_distinct_climate_gets_own_cluster_when_fewer_than_k(spark):
    rows = [
        {"city": city, "metric": metric, "value": value}
        for city, temperature in {"a": 5.0, "b": 5.0, "c": -5.0}.items()
        for metric, value in (("temperature_c", temperature), ("humidity_pct", 50.0))
    ]
    clusters_df = cluster_cities_by_climate(
        readings(spark, [*rows, {"city": "no humidity", "metric": "temperature_c"}])
    )
    assert set(to_multiset(clusters_df, "city", "cluster")) == {
        ("a", 1),
        ("b", 1),
        ("c", 0),
    }


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points_df = spark.sql(
        "SELECT array(double(x), 0D) AS point, 1 AS cities FROM VALUES 0, 1, 10, 30 AS cities(x)"
    )
    cost, centroids = climate.run_lloyd_iterations(
        points_df, [[0.0, 0.0], [99.0, 99.0]], 3
    )
    assert (cost, sorted(centroids)) == (0.5, [[0.5, 0], [10, 0], [30, 0]])


def test_clustering_warns_on_low_explained_variance(spark, sample_data, monkeypatch):
    monkeypatch.setattr(climate, "EXPLAINED", 0.999)
    monkeypatch.setattr(climate, "MAX_ATTEMPTS", 1)
    with pytest.warns(climate.PoorClusterFit, match="explain only"):
        clusters_df = models.city_climate_clusters(spark, str(sample_data / "sf0.01"))
    assert len(to_multiset(clusters_df, "cluster")) == 4


def test_flags_multivariate_anomaly_with_individually_normal_values(spark):
    rng, values = random.Random(5), {}
    for n in range(300):
        pm25 = rng.uniform(10, 60)
        values[n] = {
            "pm2_5": pm25,
            "pm10": 2 * pm25 * rng.uniform(0.95, 1.05),
            "ozone": pm25 * rng.uniform(0.9, 1.1),
        }
    values[100] = {"pm2_5": 55.0, "pm10": 25.0, "ozone": 55.0}
    values[101] = {"pm2_5": 55.0, "pm10": -999.0}
    values[102] = {"pm2_5": 55.0, "ozone": 55.0}
    values[103] = {"pm2_5": 55.0}
    rows = [
        {"event_time": hour(n), "metric": name, "value": values[n][name]}
        for n in values
        for name in values[n]
    ]
    features_df = anomalies.build_hourly_features(
        readings(spark, []), readings(spark, [*rows, {"city": "too new"}])
    )
    scored = anomalies.score_hours(
        features_df, anomalies.fit_robust_profiles(features_df)
    ).collect()
    assert len(scored) == 301
    unscored = {
        (row.city, row.event_time, row.unscored_reason)
        for row in scored
        if row.score is None
    }
    single_metric_hours = (
        ("Aldby", hour(101)),
        ("Aldby", hour(103)),
        ("too new", hour(0)),
    )
    assert unscored == {
        (*city_hour, "too_few_metrics") for city_hour in single_metric_hours
    }
    assert [
        (row.event_time, row.suspect_metric) for row in scored if row.is_anomaly
    ] == [(hour(100), "pm10")]


def test_city_with_short_history_is_scored_using_pooled_statistics(spark):
    rng, rows = random.Random(6), []
    for city, num_hours in {"old": 400, "new": 47, "newest": 1}.items():
        for n in range(num_hours):
            pm25 = rng.uniform(10, 60)
            values = {
                "pm2_5": pm25,
                "pm10": pm25 * (0.5 if city == "newest" else rng.uniform(1.9, 2.1)),
            }
            rows += [
                {"city": city, "event_time": hour(n), "metric": m, "value": v}
                for m, v in values.items()
            ]
    features_df = anomalies.build_hourly_features(
        readings(spark, []), readings(spark, rows)
    )
    profiles_df = anomalies.fit_robust_profiles(features_df).where("city != 'old'")
    assert to_multiset(
        anomalies.score_hours(features_df, profiles_df),
        "city",
        "is_anomaly",
        "unscored_reason",
    ) == {
        ("old", False, "no_profile"): 400,
        ("new", False, None): 47,
        ("newest", True, None): 1,
    }


def test_precision_matrix_inverts_covariance_of_observed_variables():
    covariance = np.array([[4.0, 1.0, 0.5], [1.0, 9.0, -1.0], [0.5, -1.0, 2.0]])
    observed = np.array([True, False, True])
    (precision,) = precision_matrices(
        covariance[np.triu_indices(3)][None], observed[None]
    )
    expected = np.zeros((3, 3))
    expected[np.ix_(observed, observed)] = np.linalg.inv(
        covariance[np.ix_(observed, observed)]
    )
    np.testing.assert_allclose(precision, expected, atol=1e-12)
