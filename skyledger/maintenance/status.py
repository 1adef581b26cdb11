"""Read-only warehouse status report for operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.plans.store_checks import table_status
from skyledger.sources.feeds import BUILT_IN_FEEDS, TABLE_SUFFIX, TOPIC_SUFFIX
from skyledger.stores.warehouse import Warehouse


def warehouse_status(
    warehouse: Warehouse,
    cities: DataFrame,
    as_of: datetime,
    feeds: Sequence[str] = tuple(BUILT_IN_FEEDS),
) -> DataFrame:
    """Return the ``table_status`` of each feed's analytic table. Missing tables are treated as empty."""
    topics = {feed + TABLE_SUFFIX: feed + TOPIC_SUFFIX for feed in feeds}
    tables = {name: warehouse.analytic(topic).read() for name, topic in topics.items()}
    dead_letters = {
        name: warehouse.dead_letters(topic).read() for name, topic in topics.items()
    }
    return table_status(tables, dead_letters, cities, as_of)
