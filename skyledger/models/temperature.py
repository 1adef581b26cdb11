"""Temperature models: per-city forecast bias correction and day-ahead prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
)

from skyledger.functions.aggregates import max_struct
from skyledger.functions.times import DAY, to_utc_date, epoch_micros, to_micros
from skyledger.models.linear import clamp, fit_linear, linear_prediction
from skyledger.operators.readings import latest_copies_for_metrics
from skyledger.plans.history import is_forecast
from skyledger.plans.quality import PLAUSIBLE_RANGES, STANDARD_UNITS

METRIC = "temperature_c"

# Lookback windows, in days, for the trailing mean temperature at each time of day.
HISTORY_DAYS = (3, 21)
# A day-over-day change above this many degrees is more likely a data error than real weather.
MAX_CHANGE = 10.0


def fit_forecast_corrections(hourly_df: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Fit a per-city least-squares regression of each hour's observed value on its latest forecast."""
    valid_df = hourly_df.where(
        (col("metric") == METRIC)
        & (col("unit") == STANDARD_UNITS[METRIC])
        & col("value").between(*PLAUSIBLE_RANGES[METRIC])
    )
    pairs_df = valid_df.groupBy("city", "event_time").agg(
        max_struct("ingested_at", "value", where=is_forecast())
        .value.cast("double")
        .alias("forecast"),
        max_struct("ingested_at", "value", where=~is_forecast())
        .value.cast("double")
        .alias("actual"),
    )
    # Regress on the error instead of the actual value to avoid catastrophic cancellation for accurate forecasts.
    forecast = col("forecast")
    error = col("actual") - col("forecast")
    error_slope = try_divide(covar_pop(error, forecast), var_pop(forecast))
    rmse_before = sqrt(avg(error * error))
    residual_variance = greatest(
        var_pop(error) - error_slope * covar_pop(error, forecast), lit(0.0)
    )
    city_fits = pairs_df.where(error.isNotNull()).groupBy("city")
    city_fits = city_fits.agg(
        count("*").alias("pair_count"),
        (1 + error_slope).alias("slope"),
        (avg(error) - error_slope * avg(forecast)).alias("intercept"),
        rmse_before.alias("rmse_before"),
        least(sqrt(residual_variance), rmse_before).alias("rmse_after"),
        (F.min(forecast) < F.max(forecast)).alias("varies"),
    )
    return city_fits.where((col("pair_count") >= min_pairs) & col("varies")).drop(
        "varies"
    )


def build_day_ahead_examples(hourly_df: DataFrame) -> DataFrame:
    """Pair each plausible reading (``actual``) with the one exactly a day earlier (``baseline``) and trailing means.

    Readings without a baseline are dropped. Windows are partitioned by time of day, so each frame
    has one row per calendar day and only includes readings that are at least 24 hours old.
    """
    valid_df = latest_copies_for_metrics(hourly_df, METRIC).where(
        col("value").between(*PLAUSIBLE_RANGES[METRIC])
    )
    time_of_day = pmod(epoch_micros("event_time"), lit(to_micros(DAY)))
    daily_window = Window.partitionBy("city", time_of_day).orderBy(
        unix_date(to_utc_date("event_time"))
    )
    return valid_df.select(
        "city",
        "event_time",
        col("value").alias("actual"),
        F.max("value").over(daily_window.rangeBetween(-1, -1)).alias("baseline"),
        *[
            avg("value")
            .over(daily_window.rangeBetween(-days, -1))
            .alias(f"usual_{days}")
            for days in HISTORY_DAYS
        ],
    ).where(col("baseline").isNotNull())


def _clamped_change_from_baseline(column: str) -> Column:
    return clamp(col(column).cast("double") - col("baseline"), -MAX_CHANGE, MAX_CHANGE)


@dataclass(frozen=True)
class DayAheadModel:
    """A persistence forecast with partial reversion to that hour's trailing mean. Has no per-city parameters."""

    regression: LinearRegressionModel

    @staticmethod
    def _features() -> dict[str, Column]:
        return {
            f"usual_{days}": _clamped_change_from_baseline(f"usual_{days}")
            for days in HISTORY_DAYS
        }

    @classmethod
    def fit(cls, examples_df: DataFrame) -> DayAheadModel:
        """Train the model on the output of ``build_day_ahead_examples``."""
        return cls(
            fit_linear(
                examples_df, cls._features(), _clamped_change_from_baseline("actual")
            )
        )

    @classmethod
    def load(cls, path: str) -> DayAheadModel:
        """Load a saved model."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Score the output of ``build_day_ahead_examples``.

        Returns ``city``, ``event_time``, ``actual``, ``baseline`` and ``predicted`` for each example.
        """
        predicted = col("baseline") + linear_prediction(
            self.regression, self._features()
        )
        return examples_df.select(
            "city", "event_time", "actual", "baseline", predicted.alias("predicted")
        )
