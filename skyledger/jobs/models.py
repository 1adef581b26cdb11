"""Model training jobs. Prediction jobs save their model to ``model_path``, by default a new shared scratch path."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import at
from skyledger.models import anomalies
from skyledger.models.climate import cluster_cities_by_climate
from skyledger.models.pm25 import Pm25Model, build_pm25_examples
from skyledger.models.temperature import (
    DayAheadModel,
    build_day_ahead_examples,
    fit_forecast_corrections,
)
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.dataset import Dataset, Location

TRAIN_UNTIL = datetime(2026, 2, 22)


def _train_test_split(
    examples_df: DataFrame, train_until: datetime
) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(examples_df, "examples")
    is_train = col("event_time") < at(train_until)
    return examples_df.where(is_train), examples_df.where(~is_train)


def city_climate_clusters(
    spark: SparkSession, data_dir: Location, clusters: int = 4
) -> DataFrame:
    """Cluster cities by median temperature and humidity to reduce the number of series in a chart."""
    return cluster_cities_by_climate(
        Dataset(spark, data_dir).hourly_weather(), clusters
    )


def forecast_bias_fit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit a linear bias correction to each city's temperature forecasts and report the error before and after."""
    return fit_forecast_corrections(Dataset(spark, data_dir).hourly_weather())


def temperature_day_ahead_model(
    spark: SparkSession,
    data_dir: Location,
    train_until: datetime = TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train a model to predict temperature 24 hours ahead and return its predictions on the test set."""
    train_df, test_df = _train_test_split(
        build_day_ahead_examples(Dataset(spark, data_dir).hourly_weather()), train_until
    )
    model = DayAheadModel.fit(train_df)
    model.save(model_path or new_scratch_path(spark, "day-ahead-model"))
    return model.predict(test_df)


def pm25_from_weather_model(
    spark: SparkSession,
    data_dir: Location,
    train_until: datetime = TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train a model to estimate PM2.5 from weather features and return its predictions on the test set."""
    data = Dataset(spark, data_dir)
    train_df, test_df = _train_test_split(
        build_pm25_examples(data.hourly_weather(), data.air_quality()), train_until
    )
    model = Pm25Model.fit(train_df)
    model.save(model_path or new_scratch_path(spark, "pm25-model"))
    return model.predict(test_df).select(
        "city", "event_time", "actual", "baseline", "predicted"
    )


def reading_anomaly_model(
    spark: SparkSession, data_dir: Location, model_path: str | None = None
) -> DataFrame:
    """Fit a multivariate profile of each city's weather and pollutants and return an anomaly score for every hour."""
    data = Dataset(spark, data_dir)
    path = model_path or new_scratch_path(spark, "anomaly-model")
    features_df = materialize(
        anomalies.build_hourly_features(data.hourly_weather(), data.air_quality()),
        "hours",
    )
    anomalies.fit_robust_profiles(features_df).write.parquet(path)
    return anomalies.score_hours(features_df, spark.read.parquet(path)).drop("values")
