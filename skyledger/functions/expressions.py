"""Helpers that reduce the cost of building and evaluating large column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column expression builder per SparkContext.

    Every column operation is a call into the JVM. For a parser these calls add up to a second, a cost that a
    streaming query would otherwise incur in every micro-batch.
    """
    cached_build = lru_cache(maxsize=32)(lambda spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), body)[0]


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same
    text repeatedly. A generator acts as an optimization barrier.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))
