"""Rewrite table partitions in bounded batches.

Each batch is written, verified against the partition statistics and committed independently. The application holds at
most one batch of partitions, and an interruption between batches leaves each partition unchanged or fully rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from skyledger.functions.aggregates import checksum
from skyledger.scratch import materialize_measured
from skyledger.stores.layouts import LOAD_ID
from skyledger.stores.table import Table

PARTITIONS_PER_BATCH = 1_000


class VerificationError(RuntimeError):
    """Raised when written rows do not match the source rows. They have not replaced any existing data."""


class Fingerprint(NamedTuple):
    """The row count and ``checksum`` of a dataset."""

    rows: int
    checksum: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Fingerprint:
        """Compute the fingerprint of ``df`` over the given columns."""
        row_count, total_checksum = df.agg(count("*"), checksum(*columns)).first()
        return cls(row_count, int(total_checksum))

    def verify(self, df: DataFrame, columns: Sequence[str], what: str) -> None:
        """Raise ``VerificationError`` if ``df`` does not match this fingerprint."""
        actual = self.of(df, columns)
        if actual != self:
            raise VerificationError(
                f"{what}: expected (rows, checksum) {tuple(self)}, found {tuple(actual)}"
            )


def get_content_columns(table: Table) -> list[str]:
    """Return the columns that a rewrite must preserve."""
    return [*table.layout.columns, LOAD_ID]


def iter_partition_batches(
    partition_stats: DataFrame, batch_size: int
) -> Iterator[list[Row]]:
    """Yield materialized partition statistics in batches of up to ``batch_size`` rows, ordered by ``partition``."""
    remaining_df = partition_stats
    while batch := remaining_df.orderBy("partition").take(batch_size):
        yield batch
        if len(batch) < batch_size:
            return
        remaining_df = partition_stats.where(
            col("partition") > lit(batch[-1].partition)
        )


def verify_and_replace_partitions(
    table: Table, batch: Sequence[Row], df: DataFrame, shuffle: bool = False
) -> None:
    """Replace a batch's partitions with ``df`` if the written data matches the batch's total ``rows`` and ``checksum``."""
    expected = Fingerprint(
        sum(entry.rows for entry in batch), sum(int(entry.checksum) for entry in batch)
    )
    verify = partial(
        expected.verify,
        columns=get_content_columns(table),
        what=f"rewritten rows of {table.name}",
    )
    table.replace_partitions(df, verify=verify, shuffle=shuffle)


class RowDeletion:
    """Delete rows by rewriting only the affected partitions. ``mark_removed`` adds the ``is_removed`` flag to stored rows."""

    def __init__(self, table: Table, mark_removed: Callable[[DataFrame], DataFrame]):
        self.table, self.marked = table, mark_removed
        columns = get_content_columns(table)
        is_removed = col("is_removed")
        partition_stats = (
            mark_removed(table.read_with_files())
            .groupBy("partition")
            .agg(
                count_if(is_removed).alias("removed_rows"),
                checksum(*columns, where=is_removed).alias("removed_checksum"),
                count_if(~is_removed).alias("rows"),
                checksum(*columns, where=~is_removed).alias("checksum"),
                F.min(when(is_removed, col("event_time"))).alias("earliest"),
            )
        )
        aggregates = {
            "rows": F.sum("removed_rows"),
            "checksum": F.sum("removed_checksum"),
            "earliest": F.min("earliest"),
        }
        self._touched, totals = materialize_measured(
            partition_stats.where(col("removed_rows") > 0), "touched", **aggregates
        )
        self.removed = Fingerprint(totals["rows"] or 0, int(totals["checksum"] or 0))
        self.earliest = totals["earliest"]

    def apply(self, partitions_per_batch: int = PARTITIONS_PER_BATCH) -> int:
        """Delete the flagged rows and return the number deleted."""
        for batch in iter_partition_batches(self._touched, partitions_per_batch):
            if partitions_to_rewrite := [entry for entry in batch if entry.rows]:
                existing_df = self.table.read_with_files(
                    [entry.partition for entry in partitions_to_rewrite]
                )
                verify_and_replace_partitions(
                    self.table,
                    partitions_to_rewrite,
                    self.marked(existing_df).where(~col("is_removed")),
                )
            self.table.drop_partitions(
                entry.partition for entry in batch if not entry.rows
            )
        return self.removed.rows
