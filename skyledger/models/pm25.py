"""Estimate PM2.5 from the same hour's weather during air-quality feed outages."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    expm1,
    hour,
    lit,
    log1p,
    sin,
    when,
)

from skyledger.models.linear import DIGITS, clamp, fit_linear, linear_prediction
from skyledger.operators.joins import join_dimension
from skyledger.plans.quality import PLAUSIBLE_RANGES
from skyledger.plans.weather import city_hours
from skyledger.scratch import materialize

MAX_PM25 = 1000


def build_pm25_examples(hourly: DataFrame, air_quality: DataFrame) -> DataFrame:
    """Return hourly rows per city with in-range PM2.5 (``actual``) and wind speed, along with precipitation."""
    weather_metrics = ["wind_speed_kmh", "precipitation_mm"]
    hours_df = city_hours(
        hourly.where(col("metric").isin(weather_metrics)),
        air_quality.where(col("metric") == "pm2_5"),
    )
    is_valid = col("pm2_5").between(0, MAX_PM25) & col("wind_speed_kmh").between(
        *PLAUSIBLE_RANGES["wind_speed_kmh"]
    )
    return hours_df.where(is_valid).select(
        "city", "event_time", col("pm2_5").alias("actual"), *weather_metrics
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Wind and rain reduce PM2.5 multiplicatively, so the model uses a log scale."""
    precipitation = col("precipitation_mm")
    hour_angle = hour("event_time") * (2 * math.pi / 24)
    return {
        "wind": log1p("wind_speed_kmh"),
        "rain": log1p(
            when(
                precipitation.between(*PLAUSIBLE_RANGES["precipitation_mm"]),
                precipitation,
            )
        ),
        "sin_day": sin(hour_angle),
        "cos_day": cos(hour_angle),
        "sin_half_day": sin(2 * hour_angle),
        "cos_half_day": cos(2 * hour_angle),
    }


def _features() -> dict[str, Column]:
    """Centre each feature on its city mean. Missing values become 0, which is equivalent to mean imputation."""
    return {
        name: coalesce(feature - col(f"mean_{name}"), lit(0.0))
        for name, feature in _feature_columns().items()
    }


@dataclass(frozen=True)
class Pm25Model:
    """A fixed-effects model with a table of per-city intercepts and regression coefficients shared by all cities."""

    levels: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, training_df: DataFrame) -> Pm25Model:
        """Fit the model on the output of ``build_pm25_examples``. The input is scanned twice."""
        columns_to_average = {
            "level": log1p("actual"),
            **{f"mean_{name}": feature for name, feature in _feature_columns().items()},
        }
        city_means = training_df.groupBy("city").agg(
            avg("actual").alias("baseline"),
            *[
                F.round(avg(column), DIGITS).alias(name)
                for name, column in columns_to_average.items()
            ],
        )
        city_means = materialize(city_means, "pm25-levels")
        centred_label = log1p("actual") - col("level")
        return cls(
            city_means,
            fit_linear(
                join_dimension(training_df, city_means, ["city"]),
                _features(),
                centred_label,
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Pm25Model:
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{path}/levels"),
            LinearRegressionModel.load(f"{path}/regression"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.levels.write.parquet(f"{path}/levels")
        self.regression.save(f"{path}/regression")

    def predict(self, hours_df: DataFrame) -> DataFrame:
        """Add ``baseline`` (the city's training mean) and ``predicted``. Rows for cities unseen in training are dropped."""
        prediction = expm1(
            col("level") + linear_prediction(self.regression, _features())
        )
        return join_dimension(hours_df, self.levels, ["city"]).select(
            *hours_df.columns,
            "baseline",
            clamp(prediction, 0.0, float(MAX_PM25)).alias("predicted"),
        )
