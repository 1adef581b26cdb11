"""Read a deployment's input tables, stored as Parquet under one directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol, runtime_checkable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.session import (
    LOCAL_DISK_SETTINGS,
    SCAN_SETTINGS,
    SHUFFLE_SETTINGS,
    SPLIT_SIZE_KEY,
    is_local,
    set_defaults,
)
from skyledger.sources.feeds import (
    BUILT_IN_FEEDS,
    TABLE_SUFFIX,
    FeedRegistry,
    read_feeds,
)


@runtime_checkable
class TableSource(Protocol):
    """A source of input tables other than a directory, such as a warehouse."""

    def table(self, name: str, columns: schemas.Columns) -> DataFrame:
        """Read the given columns of the named table."""


# The location of a job's input tables.
Location = str | TableSource


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a directory, using the table's declared schema.

    Applies ``SHUFFLE_SETTINGS``, plus ``SCAN_SETTINGS`` if no split size is configured and ``LOCAL_DISK_SETTINGS``
    if both the session and the directory are local. Existing session settings are never overridden.
    """

    spark: SparkSession
    folder: Location

    def __post_init__(self) -> None:
        is_folder = not isinstance(self.folder, TableSource)
        if (
            is_folder
            and is_local(self.spark)
            and urlsplit(str(self.folder)).scheme in ("", "file")
        ):
            set_defaults(self.spark, LOCAL_DISK_SETTINGS)
        if self.spark.conf.get(SPLIT_SIZE_KEY, None) is None:
            set_defaults(self.spark, SCAN_SETTINGS)
        set_defaults(self.spark, SHUFFLE_SETTINGS)

    def path(self, name: str) -> str | None:
        """Return a table's path, or None if the dataset is backed by a ``TableSource``."""
        return (
            None
            if isinstance(self.folder, TableSource)
            else f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )

    def table(self, name: str, columns: schemas.Columns) -> DataFrame:
        """Read the named table with the given schema."""
        if isinstance(self.folder, TableSource):
            return self.folder.table(name, columns)
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(self.path(name))

    def cities(self) -> DataFrame:
        """Read the registered cities and their coordinates."""
        return self.table("cities", schemas.CITY)

    def feeds(self) -> FeedRegistry:
        """Read the feed registry."""
        return read_feeds(self.table("feed_fields", schemas.FEED_FIELD))

    def runs(self) -> DataFrame:
        """Read the scheduler's run log."""
        return self.table("feed_runs", schemas.FEED_RUN)

    def payloads(self, *feeds: str) -> DataFrame:
        """Read the raw API responses, optionally filtered by feed."""
        payloads = self.table("api_payloads", schemas.PAYLOAD)
        return payloads.where(col("feed").isin(*feeds)) if feeds else payloads

    def messages(self, *topics: str) -> DataFrame:
        """Read the topic messages, optionally filtered by topic."""
        messages = self.table("topic_messages", schemas.MESSAGE)
        return messages.where(col("topic").isin(*topics)) if topics else messages

    def offsets(self) -> DataFrame:
        """Read the loader's committed offsets."""
        return self.table("consumer_offsets", schemas.CONSUMER_OFFSET)

    def current_weather(self) -> DataFrame:
        """Read the analytic table of weather snapshots."""
        return self.table("current_weather_metrics", schemas.ANALYTIC)

    def hourly_weather(self) -> DataFrame:
        """Read the analytic table of hourly weather."""
        return self.table("hourly_weather_metrics", schemas.ANALYTIC)

    def air_quality(self) -> DataFrame:
        """Read the analytic table of hourly pollutant readings."""
        return self.table("air_quality_metrics", schemas.ANALYTIC)

    def air_quality_lake(self) -> DataFrame:
        """Read the lake table of hourly pollutant readings."""
        return self.table("air_quality_lake", schemas.RECORD)

    def analytic_tables(self, *feeds: str) -> dict[str, DataFrame]:
        """Return the given feeds' analytic tables, keyed by table name. Defaults to all built-in feeds."""
        table_names = [feed + TABLE_SUFFIX for feed in feeds or BUILT_IN_FEEDS]
        return {name: self.table(name, schemas.ANALYTIC) for name in table_names}
