"""Lake compaction and archival. Both run in partition batches and verify their output before deleting old data."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    from_json,
    lit,
    map_from_entries,
    pmod,
    try_element_at,
    xxhash64,
)

from skyledger.functions.aggregates import checksum
from skyledger.functions.times import at, month_key_from_date
from skyledger.maintenance.waves import (
    PARTITIONS_PER_BATCH,
    Fingerprint,
    RowDeletion,
    get_content_columns,
    verify_and_replace_partitions,
    iter_partition_batches,
)
from skyledger.operators.readings import with_event_month
from skyledger.scratch import materialize, materialize_measured
from skyledger.stores.layouts import ROWS_PER_FILE
from skyledger.stores.table import Table

# Only compact partitions above this multiple of their target file count, so a small append cannot trigger a large rewrite.
MAX_FRAGMENTATION_RATIO = 1.25


def compact(
    lake: Table,
    rows_per_file: int = ROWS_PER_FILE,
    partitions_per_batch: int = PARTITIONS_PER_BATCH,
) -> DataFrame:
    """Compact partitions that have too many files for their row count. Large partitions are split across tasks.

    Returns each partition's ``rows`` and ``files`` counts before compaction.
    """
    partition_columns = list(lake.layout.partition_by)
    columns = get_content_columns(lake)
    partition_stats = materialize(
        lake.read_with_files()
        .groupBy("partition", *partition_columns, "file_name")
        .agg(count("*").alias("rows"), checksum(*columns).alias("checksum"))
        .groupBy("partition")
        .agg(
            *[F.max(name).alias(name) for name in partition_columns],
            count("*").alias("files"),
            F.sum("rows").alias("rows"),
            F.sum("checksum").alias("checksum"),
            ceil(F.sum("rows") / rows_per_file).alias("target_files"),
        ),
        "inventory",
    )
    for batch in iter_partition_batches(
        partition_stats.where(
            col("files") > col("target_files") * MAX_FRAGMENTATION_RATIO
        ),
        partitions_per_batch,
    ):
        large_partitions = [
            {"key": entry.partition, "value": entry.target_files}
            for entry in batch
            if entry.target_files > 1
        ]
        map_entries = from_json(
            lit(json.dumps(large_partitions)),
            "array<struct<key:array<string>,value:int>>",
        )
        target_file_counts = map_from_entries(map_entries)
        file_no = pmod(
            xxhash64("file_name", "row_index"),
            try_element_at(target_file_counts, "partition"),
        )
        num_tasks = max(
            lake.spark.sparkContext.defaultParallelism,
            sum(entry.rows for entry in batch) // rows_per_file,
        )
        batch_df = lake.read_with_files([entry.partition for entry in batch]).select(
            *columns, file_no.alias("file_no")
        )
        verify_and_replace_partitions(
            lake, batch, batch_df.repartition(num_tasks, *partition_columns, "file_no")
        )
    return partition_stats.select(*partition_columns, "rows", "files")


def archive_before(
    lake: Table,
    archive: Table,
    cutoff: datetime,
    partitions_per_batch: int = PARTITIONS_PER_BATCH,
) -> int:
    """Move rows with an ``event_time`` before the cutoff to the archive and return the number moved.

    Rows keep their ``load_id``, so a rerun can distinguish an already archived row from an identical
    row in a later load.
    """
    is_expired = col("event_time") < at(cutoff)
    deletion = RowDeletion(lake, lambda df: df.withColumn("is_removed", is_expired))
    if not deletion.removed.rows:
        return 0
    _add_to_archive(
        archive,
        lake.read_with_loads().where(is_expired),
        deletion.removed,
        month_key_from_date(deletion.earliest),
    )
    return deletion.apply(partitions_per_batch)


def _add_to_archive(
    archive: Table, df: DataFrame, added_fingerprint: Fingerprint, first_month: int
) -> None:
    """Append the rows not yet archived and verify that the archive grew by exactly those rows."""
    columns = df.columns

    def read_archive() -> DataFrame:
        return (
            archive.read_with_loads()
            .where(col("event_month") >= first_month)
            .select(*columns)
        )

    initial_fingerprint = Fingerprint.of(read_archive(), columns)
    if initial_fingerprint.rows:
        df, missing_stats = materialize_measured(
            df.exceptAll(read_archive()), "unarchived", checksum=checksum(*columns)
        )
        added_fingerprint = Fingerprint(
            missing_stats["count"], int(missing_stats["checksum"])
        )
    archive.insert(archive.begin(None, with_event_month(df)))
    expected = Fingerprint(
        initial_fingerprint.rows + added_fingerprint.rows,
        initial_fingerprint.checksum + added_fingerprint.checksum,
    )
    expected.verify(read_archive(), columns, f"archived rows of {archive.name}")
