"""Least-squares regression without an intercept, using Spark ML on named columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

# Just enough regularization to keep the normal equations solvable with constant or collinear features.
RIDGE_PENALTY = 1e-6
# Floating-point sums depend on summation order. Round coefficients to this many decimals for reproducibility.
DIGITS = 9


def fit_linear(
    training_df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearRegressionModel:
    """Fit in a single pass using the normal equations. All coefficients are 0 if the input is empty."""
    columns = {**features, "label": label}
    numeric_df = training_df.select(
        *[column.cast("double").alias(name) for name, column in columns.items()]
    )
    # An all-zero row does not affect a fit without an intercept, and ensures Spark ML never gets an empty input.
    zero_row_df = training_df.sparkSession.range(1, numPartitions=1).select(
        *[lit(0.0) for _ in columns]
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(numeric_df.union(zero_row_df))
    return LinearRegression(
        solver="normal", fitIntercept=False, regParam=RIDGE_PENALTY
    ).fit(assembled_df)


def linear_prediction(
    model: LinearRegressionModel, features: Mapping[str, Column]
) -> Column:
    """Return the prediction as a column expression, which unlike ``transform`` runs entirely in generated code."""
    weights = [round(float(weight), DIGITS) for weight in model.coefficients]
    return sum(
        weight * feature
        for weight, feature in zip(weights, features.values(), strict=True)
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds so that outliers cannot dominate a fit. Nulls are preserved."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
