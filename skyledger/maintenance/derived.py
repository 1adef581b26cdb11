"""Tables derived from the readings, maintained incrementally by merging in new records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from skyledger import schemas
from skyledger.functions.aggregates import max_struct
from skyledger.functions.times import to_utc_date
from skyledger.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    repartition_for_sort,
    latest_copies,
    to_analytic_schema,
    with_event_month,
)
from skyledger.scratch import materialize
from skyledger.stores.layouts import LOAD_ID, Layout, monthly_layout
from skyledger.stores.table import Load
from skyledger.stores.warehouse import Warehouse

_INITIAL_LOAD = Load("initial", 0)


class LatestReadings:
    """A month-partitioned table with one row per reading. Records from overlapping runs are upserted."""

    COLUMNS = schemas.select_columns(
        schemas.ANALYTIC, *READING_KEY, "value", "ingested_at"
    )

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(
            name, monthly_layout({**self.COLUMNS, "inserted_by": "string"})
        )

    def initialize(self, analytic_df: DataFrame) -> None:
        """Populate the empty table from an analytic table."""
        latest_df = latest_copies(repartition_for_sort(analytic_df))
        self.table.append(
            with_event_month(latest_df).withColumn(
                "inserted_by", lit(_INITIAL_LOAD.id)
            ),
            _INITIAL_LOAD,
        )

    def upsert(self, records: DataFrame, load: Load) -> None:
        """Upsert records, keeping the latest version of each reading. Only affected month partitions are rewritten."""
        incoming_df = materialize(
            with_event_month(latest_copies(to_analytic_schema(records))), "incoming"
        )
        self.table.merge(
            incoming_df.withColumn("inserted_by", lit(load.id)), self._newer_wins, load
        )

    def actions(self, load: Load) -> DataFrame:
        """Return all rows with their ``action`` in the latest merge, ``load``: ``inserted``, ``updated`` or ``kept``."""
        is_new = col("inserted_by") == load.id
        is_changed = col(LOAD_ID) == load.id
        action = when(is_new, "inserted").when(is_changed, "updated").otherwise("kept")
        return self.table.read_with_loads().select(
            *self.COLUMNS, action.alias("action")
        )

    @staticmethod
    def _newer_wins(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        existing_df = repartition_for_sort(existing_df)
        incoming_df = repartition_for_sort(incoming_df)
        # Break ties in favour of the existing row to preserve its load ID.
        combined_df = existing_df.withColumn("is_stored", lit(True)).unionByName(
            incoming_df.withColumn("is_stored", lit(False))
        )
        merged_df = combined_df.groupBy(*READING_KEY, "event_month").agg(
            max_struct("ingested_at", "value", "is_stored", LOAD_ID).alias("winner"),
            max_by("inserted_by", "is_stored").alias("inserted_by"),
        )
        return merged_df.select("*", "winner.*")


class DailyRollup:
    """Count, min, max and mean value per day, city and metric, over all stored rows including duplicates."""

    KEY = ("day", *SERIES_KEY)
    LAYOUT = Layout(
        {
            "day": "date",
            "city": "string",
            "metric": "string",
            "row_count": "bigint",
            "min_value": "float",
            "max_value": "float",
            "value_sum": "double",
            "event_month": "int",
        },
        partition_by=("event_month",),
        order_by=KEY,
    )

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, self.LAYOUT)

    def initialize(self, analytic_df: DataFrame) -> None:
        """Populate the empty table from an analytic table."""
        self.table.append(self._summary(analytic_df), _INITIAL_LOAD)

    def fold_in(self, records: DataFrame, load: Load) -> None:
        """Merge records into the rollup. A ``load`` that was already applied is skipped to avoid double counting."""
        self.table.merge(
            materialize(self._summary(records), "increments"), self._added, load
        )

    def read(self, load: Load) -> DataFrame:
        """Return the rollup with a ``refreshed`` flag on the rows affected by the latest merge, ``load``."""
        return self.table.read_with_loads().select(
            *self.KEY,
            "row_count",
            "min_value",
            "max_value",
            (col("value_sum") / col("row_count")).alias("avg_value"),
            (col(LOAD_ID) == load.id).alias("refreshed"),
        )

    @staticmethod
    def _summary(df: DataFrame) -> DataFrame:
        value = col("value").cast("float")
        return (
            with_event_month(df)
            .groupBy(to_utc_date("event_time").alias("day"), *SERIES_KEY, "event_month")
            .agg(
                count("*").alias("row_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.sum(value).alias("value_sum"),
            )
        )

    @classmethod
    def _added(cls, existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            increments_df.withColumn("is_new", lit(True))
        )
        return combined_df.groupBy(*cls.KEY, "event_month").agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("value_sum").alias("value_sum"),
            max_by(LOAD_ID, "is_new").alias(LOAD_ID),
        )
