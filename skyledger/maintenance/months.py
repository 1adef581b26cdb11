"""Time-range reads and retention for month-partitioned analytic tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.times import at, to_naive_utc, month_key_from_date
from skyledger.stores.table import Table


def read_range(
    table: Table, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return the rows with ``since <= event_time < until``.

    Spark cannot prune month partitions from an ``event_time`` predicate, so each bound also filters ``event_month``.
    """
    df = table.read()
    event_month = col("event_month")
    event_time = col("event_time")
    if since is not None:
        df = df.where(
            (event_month >= month_key_from_date(to_naive_utc(since)))
            & (event_time >= at(since))
        )
    if until is not None:
        df = df.where(
            (
                event_month
                <= month_key_from_date(to_naive_utc(until) - timedelta(microseconds=1))
            )
            & (event_time < at(until))
        )
    return df


def expired_months(table: Table, cutoff: date) -> list[int]:
    """Return the table's months that end before the cutoff. The month containing the cutoff is retained in full."""
    months_df = (
        table.read()
        .where(col("event_month") < month_key_from_date(cutoff))
        .select("event_month")
        .distinct()
    )
    return sorted(row.event_month for row in months_df.collect())


def apply_retention(table: Table, cutoff: date) -> list[int]:
    """Drop expired month partitions and return the dropped months. Other partitions are unaffected."""
    months = expired_months(table, cutoff)
    table.drop_partitions([month] for month in months)
    return months
