"""Aggregation helpers for long-format tables, which have one row per city, time and metric."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)


def metric_value(metric: str) -> Column:
    """Return ``value`` for rows matching ``metric`` and null otherwise, for conditional aggregation."""
    return when(col("metric") == metric, col("value"))


def lookup_by_metric(values_by_metric: Mapping[str, object]) -> Column:
    """Look up a constant by the row's metric, returning null for unmapped metrics."""
    return coalesce(
        *[
            when(col("metric") == metric, lit(value))
            for metric, value in values_by_metric.items()
        ]
    )


def max_or_default(values: Column, default: float | None) -> Column:
    """Return the maximum of a single-precision column, or ``default`` if it has no non-null values."""
    return coalesce(F.max(values), lit(default).cast("float"))


def mean_or_nan(values: Column) -> Column:
    """Return the mean, or NaN if there are no non-null values. Heat maps render NaN as a blank cell."""
    return coalesce(avg(values), lit(float("nan")))


def max_struct(*columns: str, where: Column | None = None) -> Column:
    """Return the maximum struct of ``columns``, compared in the given order.

    Unlike a ranking window, this is partially aggregated before the shuffle, regardless of key skew.
    """
    row = struct(*columns)
    return F.max(row if where is None else when(where, row))


def checksum(*columns: Column | str, where: Column | None = None) -> Column:
    """Sum row hashes into an order-independent checksum that detects missing, duplicated or modified rows."""
    row_hash = xxhash64(*columns) if where is None else when(where, xxhash64(*columns))
    # Wide decimal sums are slow, so split the hash into three chunks. Each can be summed as a long over 4 trillion rows.
    chunks = {
        shift: shiftright(row_hash, shift).bitwiseAND(2**21 - 1) for shift in (0, 21)
    }
    chunks[42] = shiftright(row_hash, 42)
    low, middle, high = (
        F.sum(chunk).cast("decimal(19,0)") * 2**shift for shift, chunk in chunks.items()
    )
    return coalesce((low + middle + high).cast("decimal(38,0)"), lit(0))
