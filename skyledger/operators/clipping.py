"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from skyledger.functions.expressions import alias_columns
from skyledger.scratch import materialize, materialize_measured

WINDOW_VALUES = 100_000

# Keep values exactly on the threshold, regardless of floating-point error in the standard deviation.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-9

# A function that adds group-level aggregates to every row.
_AddTotals = Callable[[DataFrame, dict[str, Column]], DataFrame]


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    max_passes: int,
    max_window_values: int = WINDOW_VALUES,
) -> DataFrame:
    """Sigma-clip each group and return its ``count``, ``kept``, ``passes`` and final ``mean`` and ``spread``.

    Each pass removes values more than ``sigmas`` population standard deviations from the mean of the
    remaining values. ``passes`` counts only the passes that removed something.

    All passes run on a histogram of ``value``. Groups with at most ``max_window_values`` distinct values
    complete every pass after a single shuffle; larger groups stay distributed across the cluster and
    compute their statistics with aggregations and joins.
    """
    keys = list(keys)
    histogram_df = df.groupBy(*keys, col("value").cast("double").alias("value")).count()
    histogram_df = materialize(
        histogram_df.withColumns({"kept": col("count"), "discarded_in": lit(0)}),
        "histogram",
    )
    sizes_df = histogram_df.groupBy(*keys).count()
    large_keys_df, stats = materialize_measured(
        sizes_df.where(col("count") > max_window_values).select(*keys), "large-groups"
    )
    clipper = _SigmaClipper(keys, sigmas, max_passes)
    if not stats["count"]:
        return clipper.of_small_groups(histogram_df)
    small_groups_df = clipper.of_small_groups(
        histogram_df.join(large_keys_df, keys, "left_anti")
    )
    return small_groups_df.unionByName(
        clipper.of_large_groups(histogram_df.join(large_keys_df, keys, "left_semi"))
    )


class _SigmaClipper:
    """Runs clipping passes over a histogram in which ``kept`` is a value's count, or 0 once it has been clipped."""

    def __init__(self, keys: list[str], sigmas: float, max_passes: int):
        self.keys = keys
        self.numbers = range(1, max_passes + 1)
        weight, value = col("kept"), col("value")
        self.mean = col("_total") / col("_kept")
        self.spread = sqrt(col("_squares") / col("_kept"))
        # Use two-pass variance (mean first, then squared deviations) to avoid losing precision when the mean is large.
        self.sums = {"_kept": F.sum(weight), "_total": F.sum(weight * value)}
        self.squares = {
            "_squares": F.sum(weight * (value - self.mean) * (value - self.mean))
        }
        self.too_far = (weight > 0) & (
            F.abs(value - self.mean)
            > sigmas * _THRESHOLD_TOLERANCE_FACTOR * self.spread
        )
        self.still_kept = when(self.too_far, 0).otherwise(weight)

    def of_small_groups(self, histogram_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        # Repartition explicitly: Spark sizes partitions by bytes and would run all these passes in very few tasks.
        num_partitions = int(
            histogram_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        histogram_df = histogram_df.repartition(num_partitions, *self.keys)

        def add_aggregates(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
            return df.withColumns(
                {
                    name: agg_expr.over(group_window)
                    for name, agg_expr in aggregates.items()
                }
            )

        for pass_number in self.numbers:
            histogram_df = self._one_pass(histogram_df, pass_number, add_aggregates)
        return self._summary(histogram_df, add_aggregates)

    def of_large_groups(self, histogram_df: DataFrame) -> DataFrame:
        def add_aggregates(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
            return df.join(
                materialize(
                    df.groupBy(*self.keys).agg(*alias_columns(aggregates)), "totals"
                ),
                self.keys,
            )

        for pass_number in self.numbers:
            clipped_df = self._one_pass(histogram_df, pass_number, add_aggregates)
            histogram_df, stats = materialize_measured(
                clipped_df, "clipped", last=F.max("discarded_in")
            )
            if stats["last"] != pass_number:
                break
        return self._summary(histogram_df, add_aggregates)

    def _with_moments(
        self, histogram_df: DataFrame, add_aggregates: _AddTotals
    ) -> DataFrame:
        return add_aggregates(add_aggregates(histogram_df, self.sums), self.squares)

    def _one_pass(
        self, histogram_df: DataFrame, pass_number: int, add_aggregates: _AddTotals
    ) -> DataFrame:
        discarded_in = coalesce(when(self.too_far, pass_number), "discarded_in")
        return self._with_moments(histogram_df, add_aggregates).select(
            *self.keys,
            "value",
            "count",
            self.still_kept.alias("kept"),
            discarded_in.alias("discarded_in"),
        )

    def _summary(
        self, histogram_df: DataFrame, add_aggregates: _AddTotals
    ) -> DataFrame:
        grouped = self._with_moments(histogram_df, add_aggregates).groupBy(*self.keys)
        return grouped.agg(
            F.sum("count").alias("count"),
            F.sum("kept").alias("kept"),
            F.max("discarded_in").alias("passes"),
            F.max(self.mean).alias("mean"),
            F.max(self.spread).alias("spread"),
        )
