"""Adapter for running the built-in jobs against warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.sources.dataset import Dataset
from skyledger.sources.feeds import BUILT_IN_FEEDS, TABLE_SUFFIX, TOPIC_SUFFIX
from skyledger.stores.positions import LOADER_GROUP, Positions
from skyledger.stores.run_log import RunLog
from skyledger.stores.topics import TableTopics, Topics
from skyledger.stores.warehouse import Warehouse


@dataclass(frozen=True)
class WarehouseTables:
    """A warehouse-backed ``TableSource``. Only ``cities`` and ``feed_fields`` come from the ``registry`` directory."""

    warehouse: Warehouse
    registry: str
    topics: Topics | None = None
    feeds: Sequence[str] = tuple(BUILT_IN_FEEDS)

    def table(self, name: str, columns: schemas.Columns) -> DataFrame:
        """Read the warehouse equivalent of an input table. The result is empty if nothing has been written yet."""
        return self._rows(name, columns).select(*columns)

    def _rows(self, name: str, columns: schemas.Columns) -> DataFrame:
        warehouse = self.warehouse
        topics = [feed + TOPIC_SUFFIX for feed in self.feeds]
        for suffix, get_store in (
            (TABLE_SUFFIX, warehouse.analytic),
            ("_lake", warehouse.lake),
        ):
            if name.endswith(suffix):
                return get_store(name.removesuffix(suffix) + TOPIC_SUFFIX).read()
        match name:
            case "api_payloads":
                return warehouse.landing().read()
            case "feed_runs":
                return RunLog(warehouse).read()
            case "topic_messages":
                return (self.topics or TableTopics(warehouse)).read(topics)
            case "consumer_offsets":
                return reduce(
                    DataFrame.union,
                    [
                        Positions(warehouse, topic, LOADER_GROUP).committed()
                        for topic in topics
                    ],
                )
        return Dataset(warehouse.spark, self.registry).table(name, columns)
