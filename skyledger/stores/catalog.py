"""Catalog DDL used by the stores to manage table definitions, properties and partitions."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

PARTITIONS_PER_STATEMENT = 500

# The partition value that Spark substitutes for an empty string.
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# The values of one partition, in the order of the table's partition columns.
Partition = Sequence[object]


def safe_identifier(name: str) -> str:
    """Return ``name`` if it is a plain lower-case identifier, otherwise a sanitized name with a unique hash suffix."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name):
        return name
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower())[:40]
    return f"x{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def quote_literal(value: object) -> str:
    """Quote a value as a SQL string literal. Also escapes ``{`` to prevent ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", str(value)) + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """A table in the session catalog.

    Dropping a partition deletes its files if the table is ``managed``, and leaves them in place if the
    table is external.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: Sequence[str] = ()
    managed: bool = False

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def may_drop_partitions(self) -> bool:
        """Return False for a managed table created elsewhere, where a drop would delete files we do not own."""
        return (
            self.managed
            or self.spark.catalog.getTable(self.name).tableType == "EXTERNAL"
        )

    def create_if_absent(
        self, columns: schemas.Columns, file_format: str, options: Mapping[str, str]
    ) -> None:
        """Create the table if it does not exist."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schemas.to_ddl(columns)}) USING {file_format}"
        ]
        if options:
            clauses.append(f"OPTIONS ({_format_assignments(options)})")
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if not self.managed:
            clauses.append(f"LOCATION {quote_literal(self.location)}")
        self.spark.sql(" ".join(clauses))

    def scan(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions, such as a stream's, are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, object]) -> None:
        """Set multiple table properties in a single statement."""
        self._alter(f"SET TBLPROPERTIES ({_format_assignments(properties)})")

    def set_location(self, location: str, partition: Partition = ()) -> None:
        """Set the location of the table or one of its partitions."""
        self._alter(
            f"{self._spec(partition) if partition else ''} SET LOCATION {quote_literal(location)}"
        )

    def add_partitions(self, locations: Mapping[Partition, str]) -> None:
        """Register partitions at the given locations, skipping any that already exist."""
        clauses = (
            f"{self._spec(partition)} LOCATION {quote_literal(path)}"
            for partition, path in locations.items()
        )
        for chunk in _chunks(clauses):
            self._alter("ADD IF NOT EXISTS " + " ".join(chunk))

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions if they exist."""
        for chunk in _chunks(map(self._spec, partitions)):
            self._alter("DROP IF EXISTS " + ", ".join(chunk))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _spec(self, partition: Partition) -> str:
        values = [
            quote_literal(str(value) or EMPTY_PARTITION_VALUE) for value in partition
        ]
        return f"PARTITION ({', '.join(map(' = '.join, zip(self.partition_by, values, strict=True)))})"


def _format_assignments(values: Mapping[str, object]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in values.items()
    )


def _chunks(clauses: Iterator[str]) -> Iterator[list[str]]:
    while chunk := list(islice(clauses, PARTITIONS_PER_STATEMENT)):
        yield chunk
