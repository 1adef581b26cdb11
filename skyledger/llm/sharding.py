"""Split documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by key, then by id. Each pass picks probes (candidate splitters) in that order, sums the exact
bytes between them across all partitions, and adds probes around each boundary that is not yet within tolerance. These
passes read only the key, id and size of each document. Full documents are shuffled once, after the splitters are known.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from skyledger.llm.batches import prepare_workers
from skyledger.llm.tables import unique_column_name
from skyledger.scratch import materialize_measured
from skyledger.session import get_shuffle_partitions

SAMPLES_PER_BOUNDARY = 32
# Shards are split into parts, one per task. This caps the probe count, and thus the histogram collected to the driver.
MAX_PARTS = 32_768
# Boundaries within a shard only balance load across tasks, so they may be off by this fraction of a part.
PART_TOLERANCE = 0.1

_INT64_MIN = -(2**63)

Position = tuple[int, int]


@dataclass(frozen=True, order=True)
class Bucket:
    """A histogram bucket from probe ``start`` to the next non-empty bucket, with its ranges, size and offsets."""

    start: Position
    keys: tuple[int, int]
    ids: tuple[int, int]
    size: int
    size_before: int = 0
    rows_before: int = 0

    @property
    def has_one_key(self) -> bool:
        """Whether all documents in the bucket share the same key."""
        return self.keys[0] == self.keys[1]

    @property
    def is_divisible(self) -> bool:
        """Whether another probe could split the bucket."""
        return not self.has_one_key or self.ids[0] != self.ids[1]

    def probes(self, count: int) -> set[Position]:
        """Return evenly spaced probes over the key range, or over the id range if the bucket has a single key."""
        low, high = self.ids if self.has_one_key else self.keys
        split_points = {low + 1 + (high - low) * i // count for i in range(count)}
        return {
            (self.keys[0], point) if self.has_one_key else (point, _INT64_MIN)
            for point in split_points
        }


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.0001,
    group_tolerance: float = 0.01,
) -> DataFrame:
    """Add or replace ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (contiguous index in the shard).

    Documents are range-partitioned by the integer ``key``. It defaults to a hash of the text, which randomizes the
    corpus order and co-locates identical texts. Each boundary is within ``tolerance`` (a fraction of the shard size)
    of its target offset, or as close as document boundaries allow. Documents sharing a key stay in one shard unless
    that would put a boundary off by more than ``group_tolerance``, in which case they are split by ``doc_id``.

    A null text has size 1, and null keys and ids sort first. Rows with the same key and id get adjacent slots.
    Shards may be empty if there are few documents. All rows and all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    key = coalesce(
        (xxhash64("text") if key is None else key).cast("long"), lit(_INT64_MIN)
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(_INT64_MIN))
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    sizes_df = documents.select(
        key.alias("key"), doc_id.alias("id"), size.alias("size")
    )

    parts_per_shard = math.ceil(
        min(get_shuffle_partitions(spark), MAX_PARTS) / num_shards
    )
    starts = _find_part_starts(
        sizes_df, num_shards, parts_per_shard, tolerance, group_tolerance
    )
    first_slots = [
        start.rows_before - starts[i - i % parts_per_shard].rows_before
        for i, start in enumerate(starts)
    ]

    key_col = unique_column_name(documents, "key")
    part_col = unique_column_name(documents, "part")
    keyed_df = documents.withColumns({key_col: key, "size": size})
    partitioned_df = keyed_df.withColumn(
        part_col,
        _bucket_index(spark, [start.start for start in starts], col(key_col), doc_id),
    )
    partitioned_df = partitioned_df.repartitionById(len(starts), part_col)
    first_slot = from_json(lit(str(first_slots)), "array<long>")[col(part_col)]
    slot = (
        first_slot
        + row_number().over(Window.partitionBy(part_col).orderBy(key_col, "doc_id"))
        - 1
    )
    return partitioned_df.withColumns(
        {"shard": floor(col(part_col) / parts_per_shard).cast("int"), "slot": slot}
    ).drop(key_col, part_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard with each file sorted by slot, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_part_starts(
    sizes_df: DataFrame,
    num_shards: int,
    parts_per_shard: int,
    tolerance: float,
    group_tolerance: float,
) -> list[Bucket]:
    """Refine the histogram until all boundaries are resolved, and return the first bucket of each part."""
    sizes_df, stats = materialize_measured(sizes_df, "outline", **_extent_aggregates())
    total_bytes = stats["size"] or 0
    buckets = [
        Bucket(
            (_INT64_MIN, _INT64_MIN),
            (stats["key"], stats["last_key"]),
            (stats["id"], stats["last_id"]),
            total_bytes,
        )
    ]
    starts: dict[int, Bucket] = {}
    while True:
        byte_offsets = [bucket.size_before for bucket in buckets]
        probes = {(_INT64_MIN, _INT64_MIN)}
        unresolved = Counter()
        for part in range(num_shards * parts_per_shard) - starts.keys():
            target_offset = total_bytes * part // (num_shards * parts_per_shard)
            index = bisect_right(byte_offsets, target_offset) - 1
            target_bucket, candidates = buckets[index], buckets[index : index + 2]
            nearest = min(
                candidates, key=lambda bucket: abs(bucket.size_before - target_offset)
            )
            max_error = group_tolerance if target_bucket.has_one_key else tolerance
            if part % parts_per_shard:
                max_error = PART_TOLERANCE / parts_per_shard
            if (
                target_bucket.is_divisible
                and abs(nearest.size_before - target_offset)
                > max_error * total_bytes / num_shards
            ):
                unresolved[target_bucket] += 1
                probes.update(candidate.start for candidate in candidates)
            else:
                starts[part] = nearest
        if not unresolved:
            return _clamp_parts_to_shards(
                [starts[part] for part in range(num_shards * parts_per_shard)],
                parts_per_shard,
            )
        for bucket, num_boundaries in unresolved.items():
            probes |= bucket.probes(SAMPLES_PER_BOUNDARY * num_boundaries)
        buckets = _build_histogram(sizes_df, sorted(probes))


def _clamp_parts_to_shards(
    starts: Sequence[Bucket], parts_per_shard: int
) -> list[Bucket]:
    """Clamp part boundaries to their shard, whose boundary may have moved past them to avoid splitting a key."""
    shard_starts = sorted(starts[::parts_per_shard])
    clamped = []
    for shard, (shard_start, shard_end) in enumerate(
        pairwise([*shard_starts, max(starts)])
    ):
        inner_starts = starts[
            shard * parts_per_shard + 1 : (shard + 1) * parts_per_shard
        ]
        clamped += [
            shard_start,
            *sorted(min(max(start, shard_start), shard_end) for start in inner_starts),
        ]
    return clamped


def _extent_aggregates() -> dict[str, Column]:
    return {
        "key": F.min("key"),
        "last_key": F.max("key"),
        "id": F.min("id"),
        "last_id": F.max("id"),
        "size": F.sum("size"),
    }


def _build_histogram(sizes_df: DataFrame, probes: Sequence[Position]) -> list[Bucket]:
    bucketed_df = sizes_df.withColumn(
        "probe", _bucket_index(sizes_df.sparkSession, probes, col("key"), col("id"))
    )
    histogram_df = bucketed_df.groupBy("probe").agg(
        F.count("*"), *_extent_aggregates().values()
    )
    buckets, size_before, rows_before = [], 0, 0
    for probe_index, row_count, min_key, max_key, min_id, max_id, size in sorted(
        histogram_df.collect()
    ):
        buckets.append(
            Bucket(
                probes[probe_index],
                (min_key, max_key),
                (min_id, max_id),
                size,
                size_before,
                rows_before,
            )
        )
        size_before = size_before + size
        rows_before = rows_before + row_count
    return buckets


def _bucket_index(
    spark: SparkSession, probes: Sequence[Position], key: Column, doc_id: Column
) -> Column:
    """Return the index of the last probe at or before each row's ``(key, doc_id)``. ``probes`` must be sorted."""
    prepare_workers(spark)
    encoded_probes = _to_sortable_bytes(np.array(probes, np.int64))

    @arrow_udf("int")
    def locate(keys: pa.Array, ids: pa.Array) -> pa.Array:
        positions = _to_sortable_bytes(
            np.column_stack([keys.to_numpy(), ids.to_numpy()])
        )
        return pa.array(
            np.searchsorted(encoded_probes, positions, side="right") - 1, pa.int32()
        )

    return locate(key, doc_id)


def _to_sortable_bytes(pairs: np.ndarray) -> np.ndarray:
    """Encode pairs of signed 64-bit integers as order-preserving byte strings."""
    return (pairs ^ np.int64(_INT64_MIN)).astype(">i8").view("S16").ravel()
