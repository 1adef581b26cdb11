"""A catalog table with idempotent writes.

Plain Parquet tables have no transactions, so two mechanisms are used instead. First, every row carries the
``load_id`` of the write that added it, so a retried append adds only the missing rows. Second, files are never
overwritten: replacement partitions are written to a new version directory, then swapped in through the catalog.
Progress is tracked in table properties. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, regexp_replace

from skyledger import schemas
from skyledger.functions.aggregates import checksum
from skyledger.session import get_small_file_session
from skyledger.stores.catalog import (
    CatalogEntry,
    Partition,
    safe_identifier,
    quote_literal,
)
from skyledger.stores.layouts import LOAD_ID, Layout

# Maximum number of partitions listed in an IN filter. Above this, use a range filter and a semi join.
MAX_LISTED_PARTITIONS = 2_000
# Replacement data is written to a sibling directory, named after the table with this suffix.
VERSIONS_SUFFIX = ".versions"

# The version being swapped in; empty if no replacement is pending.
_INCOMING_PROPERTY = "skyledger.incoming"
# The last version for which all superseded partitions were dropped.
_CLEARED_PROPERTY = "skyledger.cleared"
# Spark redacts the value of any property whose key matches this pattern (e.g. "hourly" contains "url").
_REDACTION_PATTERN = re.compile("url|secret|password|token|accesskey")


@dataclass(frozen=True)
class Load:
    """The idempotency key of a write: a writer and an increasing sequence number, which is reused on retry."""

    writer: str
    number: int

    @property
    def id(self) -> str:
        """The ``load_id`` of the rows written by this load."""
        return f"{self.writer}:{self.number}"

    def part(self, name: str) -> Load:
        """Return a sub-load that is written and retried independently."""
        return Load(f"{self.writer}/{name}", self.number)


class Table:
    """A table that is created on first write and reads as empty until then."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        layout: Layout,
        managed: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.layout = layout
        self._entry = CatalogEntry(spark, name, location, layout.partition_by, managed)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._entry.exists()

    def create_if_absent(self) -> None:
        """Create the table if it does not exist."""
        self._entry.create_if_absent(
            self.layout.stored, self.layout.file_format, self.layout.options
        )

    def read(self) -> DataFrame:
        """Read the table's declared columns."""
        return self.read_with_loads().drop(LOAD_ID)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows inserted or last updated by the given load."""
        return self.read_with_loads().where(col(LOAD_ID) == load_id).drop(LOAD_ID)

    def read_with_loads(self) -> DataFrame:
        """Read the table with ``load_id``. An interrupted replacement is read as if it had completed."""
        columns = [*self.layout.columns, LOAD_ID]
        if not self.exists():
            return schemas.empty(self.spark, self.layout.stored).select(*columns)
        df = self._in_own_session(
            self.layout.restored_apart(self._scan()).select(*columns)
        )
        version = self._entry.properties().get(_INCOMING_PROPERTY)
        if not version:
            return df
        incoming_df = self._read_version(version).select(*columns)
        partition_cols = list(self.layout.partition_by)
        if not partition_cols:
            return incoming_df
        return incoming_df.unionByName(
            df.join(
                incoming_df.select(*partition_cols).distinct(),
                partition_cols,
                "left_anti",
            )
        )

    def read_with_files(
        self, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table with each row's ``load_id``, ``partition``, ``file_name`` and ``row_index``.

        A partition is identified by its stored values as strings. If ``partitions`` is given, only those are read.
        """
        self._ready_to_write()
        stored_df = self._scan() if partitions is None else self._scan_of(partitions)
        with_metadata_df = stored_df.select(
            "*", self._partition(), "_metadata.file_name", "_metadata.row_index"
        )
        return self._in_own_session(self.layout.restored(with_metadata_df))

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows, with their ``load_id``, from the partitions affected by ``rows``."""
        self._ready_to_write()
        partition_cols = list(self.layout.partition_by)
        if not partition_cols:
            return self.read_with_loads()
        partitions_df = rows.select(*partition_cols).distinct()
        partition_rows = (
            partitions_df.select(self._partition())
            .coalesce(1)
            .take(MAX_LISTED_PARTITIONS + 1)
        )
        partitions = [row.partition for row in partition_rows]
        if len(partitions) <= MAX_LISTED_PARTITIONS and not self.layout.labels:
            return self._scan_of(partitions).select(*self.layout.columns, LOAD_ID)
        stored_df = self.read_with_loads()
        for column in partition_cols:
            stored_df = stored_df.where(
                col(column).between(
                    *partitions_df.agg(F.min(column), F.max(column)).first()
                )
            )
        return stored_df.join(partitions_df, partition_cols, "left_semi")

    def append(
        self, rows: DataFrame, load: Load | None = None, row_count: int | None = None
    ) -> str:
        """Append rows and return their ``load_id``. Retrying a ``load`` adds only the missing rows.

        Passing ``row_count``, or a bound on it, allows an extra pass over the rows to plan the write distribution.
        """
        load_id = load.id if load else uuid4().hex
        missing_df = self.begin(load, rows.select(*self.layout.columns))
        self.insert(missing_df.withColumn(LOAD_ID, lit(load_id)), row_count)
        return load_id

    def add_counts(self, rows: DataFrame, count: str, load: Load | None = None) -> None:
        """Append sums of ``count`` grouped by the other columns. A retry may count more, and appends only the delta."""
        rows = rows.select(*self.layout.columns)
        if load and self.has_begun(load):
            rows = rows.union(self.read_load(load.id).withColumn(count, -col(count)))
        self.begin(load, rows)
        deltas_df = rows.groupBy(*rows.drop(count).columns).agg(
            F.sum(count).alias(count), F.min(count).alias("least")
        )
        should_write = (col(count) != 0) | (col("least") == 0)
        self.insert(
            deltas_df.where(should_write).withColumn(
                LOAD_ID, lit(load.id if load else uuid4().hex)
            )
        )

    def begin(self, load: Load | None, rows: DataFrame) -> DataFrame:
        """Mark ``load`` as started and return the ``rows`` not already written by a previous attempt."""
        properties = self._ready_to_write()
        if load is None:
            return rows
        if _last_load_number(load.writer, properties) >= load.number:
            written_df = self.read_load(load.id).select(*rows.columns)
            return rows if written_df.isEmpty() else rows.exceptAll(written_df)
        self.note(load)
        return rows

    def insert(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Append rows that already have a ``load_id`` column. Call ``begin`` first."""
        self.layout.in_file_order(
            self.layout.shared_out(rows, row_count)
        ).write.insertInto(self.name)

    def replace_partitions(
        self,
        rows: DataFrame,
        load: Load | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        ``rows`` may be derived from this table, and any existing ``load_id`` is preserved. ``verify`` receives
        the staged rows and can raise to abort with the table unchanged. ``load`` is recorded atomically with
        the commit. If ``shuffle`` is False, rows are written without repartitioning.
        """
        if self.layout.file_format != "parquet":
            raise ValueError(
                f"{self.name} is a {self.layout.file_format} table; use that format's own upkeep"
            )
        self._ready_to_write()
        if not self._entry.may_drop_partitions():
            raise ValueError(f"{self.name} must be an external table")
        version = uuid4().hex
        if LOAD_ID not in rows.columns:
            rows = rows.withColumn(LOAD_ID, lit(load.id if load else version))
        rows = self.layout.in_file_order(
            self.layout.shared_out(rows) if shuffle else rows
        )
        writer = rows.write.options(**self.layout.options).partitionBy(
            *self.layout.partition_by
        )
        writer.parquet(self._folder_of(version))
        if verify:
            verify(self._read_version(version))
        self._entry.set_properties(
            {
                _INCOMING_PROPERTY: version,
                **({_load_property_key(load.writer): load.number} if load else {}),
            }
        )
        self._switch_to(version)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: Load,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing, rows)``, once per ``load``.

        Both arguments to ``merge_fn`` include ``load_id``. If the table is partitioned, ``rows`` is read twice.
        """
        if _last_load_number(load.writer, self._ready_to_write()) < load.number:
            self.replace_partitions(
                merge_fn(
                    self.read_beside(rows), rows.withColumn(LOAD_ID, lit(load.id))
                ),
                load,
            )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Remove all rows in the given partitions. Their files are deleted only if the table is managed."""
        self._ready_to_write()
        if self._entry.managed:
            self._entry.drop_partitions(partitions)
            return
        # Point at an empty location: after a real drop, a late row would re-register the old directory and its files.
        for partition in partitions:
            self._entry.set_location(self._folder_of(uuid4().hex), partition)

    def last_load(self, writer: str) -> int:
        """Return the highest load number recorded for a writer, or -1 if there is none."""
        return _last_load_number(
            writer, self._entry.properties() if self.exists() else {}
        )

    def has_begun(self, load: Load) -> bool:
        """Return whether any attempt at ``load`` may have written to the table."""
        return self.last_load(load.writer) >= load.number

    def has_finished(self, load: Load, rows: DataFrame) -> bool:
        """Return whether ``load`` already wrote exactly these rows. Uses count and checksum to avoid shuffling them."""
        if not self.has_begun(load):
            return False
        columns = list(self.layout.columns)
        # Hashing skips nulls, so include a null indicator for each column.
        aggregates = F.count("*"), checksum(*columns, *map(isnull, columns))
        written_stats = self.read_load(load.id).agg(*aggregates).first()
        return written_stats[0] > 0 and written_stats == rows.agg(*aggregates).first()

    def fixed_setting(self, name: str, value: int) -> int:
        """Return an immutable setting that the stored data depends on, initializing it to ``value`` on first use."""
        key = f"skyledger.{name}"
        properties = self._ready_to_write()
        if key not in properties:
            self._entry.set_properties({key: value})
        return int(properties.get(key, value))

    def note(self, load: Load) -> None:
        """Record ``load`` as its writer's latest, in one catalog update."""
        self._entry.set_properties({_load_property_key(load.writer): load.number})

    def _ready_to_write(self) -> dict[str, str]:
        """Create the table or complete an interrupted replacement, as needed, and return the table properties."""
        if not self.exists():
            self.create_if_absent()
            return {}
        properties = self._entry.properties()
        if version := properties.get(_INCOMING_PROPERTY):
            self._switch_to(
                version, is_cleared=properties.get(_CLEARED_PROPERTY) == version
            )
        return properties

    def _switch_to(self, version: str, is_cleared: bool = False) -> None:
        """Point the catalog at a version. Drops are recorded before any add, so a retry never drops new partitions."""
        if not self.layout.partition_by:
            self._entry.set_location(self._folder_of(version))
        else:
            locations = self._partition_folders(version)
            if not is_cleared:
                self._entry.drop_partitions(locations)
                self._entry.set_properties({_CLEARED_PROPERTY: version})
            self._entry.add_partitions(locations)
        self._entry.set_properties({_INCOMING_PROPERTY: ""})

    def _partition(self) -> Column:
        values = [
            coalesce(col(column).cast("string"), lit(""))
            for column in self.layout.partition_by
        ]
        return array(*values).alias("partition")

    def _scan(self) -> DataFrame:
        """Scan the stored rows, using ``get_small_file_session`` if the table is partitioned by city."""
        session = (
            get_small_file_session(self.spark)
            if "city" in self.layout.partition_by
            else self.spark
        )
        return replace(self._entry, spark=session).scan()

    def _in_own_session(self, rows: DataFrame) -> DataFrame:
        """Rebind a ``_scan`` result to the table's session, so that downstream operations use its configuration."""
        if rows.sparkSession is self.spark:
            return rows
        return schemas.empty(self.spark, dict(rows.dtypes)).union(rows)

    def _scan_of(self, partitions: Sequence[Partition]) -> DataFrame:
        """Scan only the given partitions. Per-column filters let the metastore prune before listing partitions."""
        # Use a string key: Spark evaluates IN as a set lookup for strings, but as a linear search for arrays.
        key_sql = ", ".join(
            f"hex(coalesce(CAST({column} AS string), ''))"
            for column in self.layout.partition_by
        )
        keys = ", ".join(
            quote_literal("/".join(value.encode().hex().upper() for value in values))
            for values in partitions
        )
        df = self._scan().where(
            f"concat_ws('/', {key_sql}) IN ({keys})" if partitions else "false"
        )
        for column, values in zip(self.layout.partition_by, map(set, zip(*partitions))):
            literals = ", ".join(
                f"CAST({quote_literal(value)} AS {self.layout.columns[column]})"
                for value in sorted(values)
            )
            df = df.where(
                f"{column} IN ({literals})"
                + (f" OR {column} IS NULL" if "" in values else "")
            )
        return df

    def _partition_folders(self, version: str) -> dict[Partition, str]:
        depth = len(self.layout.partition_by)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._folder_of(version))
        )
        paths = (
            files_df.select(regexp_replace("_metadata.file_path", "/[^/]*$", ""))
            .coalesce(1)
            .distinct()
            .collect()
        )
        locations = [unquote(path) for (path,) in paths]
        return {
            tuple(
                unquote(segment.partition("=")[2])
                for segment in location.split("/")[-depth:]
            ): location
            for location in locations
        }

    def _folder_of(self, version: str) -> str:
        return f"{self.location}{VERSIONS_SUFFIX}/{version}"

    def _read_version(self, version: str) -> DataFrame:
        reader = self.spark.read.options(**self.layout.options).schema(
            schemas.to_ddl(self.layout.stored)
        )
        return self.layout.restored(reader.parquet(self._folder_of(version)))


def list_active_files(entry: CatalogEntry) -> DataFrame:
    """Return the ``file_path`` of every file that contains current rows of a Parquet table."""
    if entry.properties().get(_INCOMING_PROPERTY):
        raise RuntimeError(
            f"a replacement in {entry.name} was stopped midway; run its job again first"
        )
    return entry.scan().select("_metadata.file_path").distinct()


def _load_property_key(writer: str) -> str:
    name = safe_identifier(writer)
    return f"skyledger.load.{name.encode().hex() if _REDACTION_PATTERN.search(name) else name}"


def _last_load_number(writer: str, properties: Mapping[str, str]) -> int:
    return int(properties.get(_load_property_key(writer), -1))
