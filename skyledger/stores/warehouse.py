"""Access to a deployment's tables, which share one catalog database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.readings import with_event_month
from skyledger.scratch import new_scratch_path
from skyledger.session import configure_listing_parallelism
from skyledger.sources.feeds import TABLE_SUFFIX, TOPIC_SUFFIX
from skyledger.stores import layouts
from skyledger.stores.catalog import CatalogEntry, safe_identifier, quote_literal
from skyledger.stores.table import VERSIONS_SUFFIX, Table, list_active_files


def table_prefix(topic: str) -> str:
    """Return a topic's table name prefix: its feed name, sanitized for the catalog."""
    return safe_identifier(
        topic.removesuffix(TOPIC_SUFFIX)
        if topic.endswith(TOPIC_SUFFIX)
        else f"topic {topic}"
    )


class Warehouse:
    """Provides access to the tables in a database. Create an instance with ``open`` or ``scratch``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        lake_format: str = "parquet",
    ):
        if safe_identifier(database) != database:
            raise ValueError(f"{database!r} is not a plain lower-case database name")
        if not location.startswith("/") and ":/" not in location:
            raise ValueError(f"{location!r} is neither an absolute path nor a URI")
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.lake_format = lake_format
        self._is_scratch = False
        configure_listing_parallelism(spark)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str,
        lake_format: str = "parquet",
    ) -> Warehouse:
        """Open a persistent warehouse, creating it at ``location`` on first use. Requires a persistent catalog.

        Its tables are external, so jobs never delete their files; see ``superseded_files``.
        """
        warehouse = cls(spark, database, location, lake_format)
        if not spark.catalog.databaseExists(database):
            warehouse._claim_location()
            warehouse._create_database()
        catalog_location = spark.catalog.getDatabase(database).locationUri
        if (
            urlsplit(catalog_location).path.rstrip("/")
            != urlsplit(warehouse.location).path
        ):
            raise ValueError(
                f"the database {database} lies at {catalog_location}, not at {location}"
            )
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse in shared cluster storage. Dropped partitions are deleted immediately."""
        warehouse = cls(
            spark, f"skyledger_{uuid4().hex}", new_scratch_path(spark, "warehouse")
        )
        warehouse._is_scratch = True
        warehouse._create_database()
        return warehouse

    def table(self, name: str, layout: layouts.Layout) -> Table:
        """Return the table with the given name and layout."""
        return Table(
            self.spark,
            f"{self.database}.{name}",
            f"{self.location}/{name}",
            layout,
            self._is_scratch,
        )

    def save(self, name: str, df: DataFrame, monthly: bool = False) -> DataFrame:
        """Append ``df`` to a table with its schema, optionally partitioned by month, and read the new rows back."""
        columns = dict(df.dtypes)
        table = self.table(
            name,
            layouts.monthly_layout(columns) if monthly else layouts.Layout(columns),
        )
        return table.read_load(
            table.append(with_event_month(df) if monthly else df)
        ).select(*columns)

    def analytic(self, topic: str) -> Table:
        """Return a topic's dashboard table: single-precision values, partitioned by month."""
        return self.table(table_prefix(topic) + TABLE_SUFFIX, layouts.ANALYTIC)

    def lake(self, topic: str) -> Table:
        """Return a topic's lake table: full-precision records with run IDs, partitioned by city and domain."""
        return self.table(
            f"{table_prefix(topic)}_lake",
            replace(layouts.LAKE, file_format=self.lake_format),
        )

    def archive(self, topic: str) -> Table:
        """Return a topic's archive of old lake rows, partitioned by month."""
        return self.table(f"{table_prefix(topic)}_archive", layouts.ARCHIVE)

    def dead_letters(self, topic: str) -> Table:
        """Return a topic's dead-letter table: raw messages that failed to load, with the failure reason."""
        return self.table(f"{table_prefix(topic)}_dead_letters", layouts.DEAD_LETTERS)

    def loaded_runs(self, topic: str) -> Table:
        """Return a topic's table of loaded message counts per run and write."""
        return self.table(f"{table_prefix(topic)}_loaded_runs", layouts.LOADED_RUNS)

    def loaded_counts(self, topics: Sequence[str]) -> DataFrame:
        """Return ``loaded_count`` per topic and run, summed over all writes."""
        counts_df = reduce(
            DataFrame.union, [self.loaded_runs(topic).read() for topic in topics]
        )
        return counts_df.groupBy("topic", "run_id").agg(
            F.sum("loaded_count").alias("loaded_count")
        )

    def run_log(self) -> Table:
        """Return the log of state transitions for runs that were published and loaded as separate tasks."""
        return self.table("feed_runs", layouts.RUN_LOG)

    def landing(self) -> Table:
        """Return the landing table of raw API responses."""
        return self.table("api_payloads", layouts.LANDING)

    def payload_quarantine(self) -> Table:
        """Return the quarantine table: raw payloads that produced no records, with the reason."""
        return self.table("payload_quarantine", layouts.PAYLOAD_QUARANTINE)

    def produced_runs(self) -> Table:
        """Return the table of published message counts per run and write."""
        return self.table("produced_runs", layouts.PRODUCED_RUNS)

    def superseded_files(self) -> DataFrame:
        """Return ``file_path`` and ``file_size`` of files in the Parquet table directories that hold no current rows.

        They are safe to delete once all earlier queries have finished. Call this only while no writes are in progress.
        """
        superseded_df = schemas.empty(
            self.spark, {"file_path": "string", "file_size": "bigint"}
        )
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        for name in [
            table.name
            for table in self.spark.catalog.listTables(self.database)
            if not table.isTemporary
        ]:
            if name.endswith("_lake") and self.lake_format != "parquet":
                continue
            try:
                listing_df = reader.load(
                    f"{self.location}/{{{name},{name}{VERSIONS_SUFFIX}}}"
                )
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            active_df = list_active_files(
                CatalogEntry(
                    self.spark, f"{self.database}.{name}", f"{self.location}/{name}"
                )
            )
            files_df = listing_df.select("_metadata.file_path", "_metadata.file_size")
            superseded_df = superseded_df.union(
                files_df.join(active_df, "file_path", "left_anti")
            )
        return superseded_df

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {quote_literal(self.location)}"
        )

    def _claim_location(self) -> None:
        """Write a marker to prevent duplicate loads through a catalog that is unaware of the existing files."""
        try:
            self.spark.sql(f"SELECT {quote_literal(self.database)}").write.text(
                f"{self.location}/_warehouse"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            raise RuntimeError(
                f"{self.location} holds a warehouse, but this session's catalog has no database {self.database}; "
                "connect to the metastore that it was created in"
            ) from error
