"""Near-duplicate clustering with MinHash LSH: banding finds candidates, and exact Jaccard similarity verifies them.

Documents with identical shingle sets are deduplicated first. Those that match on a whole signature band then share a
*bucket*. A bucket is never expanded into all of its pairs. Instead, a few members are chosen as *pivots*. Each is
compared with the members outside its own connected component and then removed, and a bucket is resolved once all of
its members are in one component. A group of near duplicates of any size therefore costs a few comparisons per member,
and no edge within a bucket is lost.

Documents that only share a passage, and near duplicates close to the threshold, do not merge this way. Those still
unresolved after the first pivots are re-bucketed by the positional prefix filter (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008), which loses no edges and prunes most of them without any comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    BatchFunction,
    map_text_batches,
    map_text_batches_with_state,
    struct_array,
)
from skyledger.llm.words import RaggedArray, shingle_sets
from skyledger.operators.components import connected_components
from skyledger.operators.joins import SizedDataFrame, join_dimension
from skyledger.scratch import materialize, materialize_measured

# The value of every coordinate in the signature of an empty set.
EMPTY_MINHASH_VALUE = np.iinfo(np.uint32).max

# To limit skew in the pivot join, large buckets are salted into splits of about this many members per join key.
MEMBERS_PER_SPLIT = 32
PIVOT_GROWTH = 16


class Signature(Protocol):
    """A MinHash scheme whose ``bands * band_rows`` coordinates are 32-bit integers."""

    bands: int
    band_rows: int

    def signer(self) -> Callable[[RaggedArray], np.ndarray]:
        """Return a function that maps shingle sets to signatures, one row per set."""


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their sets of ``width``-word shingles have a Jaccard index of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity is a percentage above 0"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the threshold, using integer arithmetic."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size.cast("long") + other_size) * self.percent
        )


def find_similarity_components(
    documents: DataFrame, signature: Signature, similarity: Similarity
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component.

    Every edge is verified on the full shingle sets. A pair with Jaccard index ``j`` is missed only if it shares no
    band, which happens with probability ``(1 - j ** band_rows) ** bands``.
    """
    sketches = materialize(
        _compute_sketches(documents, signature, similarity.width), "sketches"
    )
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("size") > 0))
    members = _find_candidate_buckets(valid_sketches)
    sets = _candidate_shingle_sets(documents, members, similarity.width)
    roots = connected_components(
        _verified_pivot_edges(members, sets, similarity).unionByName(
            _exact_duplicate_edges(valid_sketches)
        ),
        [],
    )

    sets = materialize(
        _filter_to_members(
            sets,
            _find_unresolved_members(
                members.where(~col("is_pivot")), roots, similarity
            ),
        ),
        "shingles",
    )
    members = _prefix_buckets(sets, similarity)
    for iteration in count(1):
        random_fraction = pmod(xxhash64("doc_id", lit(iteration)), lit(2**40)) / 2**40
        is_pivot = col("is_smallest") | (
            random_fraction * col("crowd") < float(PIVOT_GROWTH**iteration)
        )
        unresolved = _find_unresolved_members(members, roots, similarity)
        members, metrics = materialize_measured(
            unresolved.withColumn("is_pivot", is_pivot), "members"
        )
        if not metrics["count"]:
            break
        roots = connected_components(
            _verified_pivot_edges(members, sets, similarity), [], roots
        )
        members = members.where(~col("is_pivot"))

    with_roots = roots.joined_to(
        sketches.select("doc_id", "size"), ["doc_id"], "left", node="doc_id"
    )
    return with_roots.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def _compute_sketches(
    documents: DataFrame, signature: Signature, width: int
) -> DataFrame:
    """Compute each document's shingle set ``size``, a ``digest`` of the set, and its LSH ``buckets``, one per band."""
    shape = (signature.bands, signature.band_rows)

    def make_sketch_fn() -> BatchFunction:
        compute_signatures = signature.signer()
        weights = np.random.default_rng(0).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            bands = compute_signatures(sets).reshape(-1, *shape).astype(
                np.uint64
            ) + np.uint64(1)
            buckets = (bands * weights).sum(axis=2).view(np.int64)
            return struct_array(
                size=sets.lengths,
                digest=pa.array(
                    [xxhash.xxh3_128_digest(row) for row in sets], pa.binary()
                ),
                buckets=RaggedArray(
                    buckets.ravel(), np.arange(len(sets) + 1) * signature.bands
                ).to_arrow(),
            )

        return sketch_batch

    return_type = "size long, digest binary, buckets array<long>"
    sketch_col = map_text_batches_with_state(
        documents.sparkSession, "text", return_type, make_sketch_fn
    )
    return documents.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the lowest-id document with the same shingle set."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("copies")
    )
    duplicate_groups = SizedDataFrame.written(groups.where(col("copies") > 1), "copies")
    duplicates = duplicate_groups.joined_to(
        sketches.select("digest", col("doc_id").alias("node")), ["digest"]
    )
    return duplicates.select("node", "other")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one distinct set. Each bucket's pivot is its lowest-id document.

    ``crowd`` is the bucket size, and ``reach`` is an upper bound on the shingles a member can share with another.
    """
    distinct_sketches = sketches.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), any_value("buckets").alias("buckets")
    )
    entries = materialize(distinct_sketches.drop("digest"), "sketches").select(
        explode("buckets").alias("bucket"), "doc_id", "size"
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("doc_id").alias("first")
    )
    members = SizedDataFrame.written(
        buckets.where(col("crowd") > 1), "buckets"
    ).joined_to(entries, ["bucket"])
    flagged_members = materialize(
        members.withColumn("is_pivot", col("doc_id") == col("first")).drop("first"),
        "members",
    )
    singleton_cols = {
        "class": col("doc_id"),
        "is_outsider": lit(True),
        "outsiders": col("crowd"),
    }
    return flagged_members.withColumns({**singleton_cols, "reach": col("size")})


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    member_ids = SizedDataFrame.written(
        members.select("doc_id").distinct(), "candidates"
    )
    return member_ids.joined_to(rows, ["doc_id"], "left_semi")


def _candidate_shingle_sets(
    documents: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for documents that share a bucket. Texts are shuffled only for very large candidate sets."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return RaggedArray(sets.values.view(np.int64), sets.bounds).to_arrow()

    shingles = map_text_batches(
        documents.sparkSession, "text", "array<long>", shingle_batch
    )
    candidates = _filter_to_members(documents.select("doc_id", "text"), members)
    return materialize(
        candidates.select("doc_id", shingles.alias("shingles")), "shingles"
    )


def _verified_pivot_edges(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges (``node``, ``other``) between each bucket's pivots and its members in other components."""
    # Outsiders (members outside the largest component) take the first splits. A pivot in the largest component is
    # replicated to those splits only.
    outsider_splits = _num_splits(col("outsiders"))
    largest_component_splits = _num_splits(col("crowd") - col("outsiders"))
    is_outsider = col("is_outsider")
    doc_hash = xxhash64("doc_id")
    salt = when(is_outsider, pmod(doc_hash, outsider_splits)).otherwise(
        outsider_splits + pmod(doc_hash, largest_component_splits)
    )
    pivot_splits = outsider_splits + when(
        is_outsider, largest_component_splits
    ).otherwise(0)
    pivots = members.where("is_pivot").select(
        "bucket",
        explode(sequence(lit(0), pivot_splits - 1)).alias("share"),
        struct("doc_id", "class", "size", "reach").alias("pivot"),
    )
    pivot = col("pivot")
    candidate_pairs = (
        members.withColumn("share", salt)
        .join(pivots, ["bucket", "share"])
        .where(col("class") != pivot["class"])
        .where(~col("is_pivot") | (col("doc_id") > pivot["doc_id"]))
        .where(
            similarity.is_reached(
                least("reach", pivot["reach"]), col("size"), pivot["size"]
            )
        )
    )
    distinct_pairs = candidate_pairs.groupBy(
        "doc_id", pivot["doc_id"].alias("other")
    ).agg(F.max("crowd").alias("crowd"))
    pairs = distinct_pairs.select(
        "doc_id", "other", pmod(doc_hash, _num_splits(col("crowd"))).alias("share")
    )
    return _confirmed(SizedDataFrame.written(pairs, "pairs"), sets, similarity)


def _num_splits(member_count: Column) -> Column:
    return ceil(member_count / MEMBERS_PER_SPLIT)


def _confirmed(
    pairs: SizedDataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs whose full sets meet the threshold. A pivot's set is shuffled once per split, not per pair."""
    pivot_splits = pairs.rows.select("other", "share").distinct()
    pivots = join_dimension(
        sets.toDF("other", "other_shingles"), pivot_splits, ["other"], size=pairs.size
    )
    paired_sets = pairs.joined_to(sets, ["doc_id"]).join(pivots, ["other", "share"])
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    matches = paired_sets.where(
        similarity.is_reached(overlap, F.size("shingles"), F.size("other_shingles"))
    )
    return matches.select(col("doc_id").alias("node"), "other")


def _find_unresolved_members(
    members: DataFrame, roots: SizedDataFrame, similarity: Similarity
) -> DataFrame:
    """Return members of buckets that still span several components. An *outsider* is not in its bucket's largest."""
    with_roots = roots.joined_to(
        members.select("bucket", "doc_id", "size", "reach"),
        ["doc_id"],
        "left",
        node="doc_id",
    )
    with_components = with_roots.withColumn("class", coalesce("root", "doc_id")).drop(
        "root"
    )
    component_stats = with_components.groupBy("bucket", "class").agg(
        F.count("*").alias("count"), F.min(struct("size", "doc_id")).alias("smallest")
    )
    largest_component = F.max(struct("count", "class"))
    smallest_doc = col("smallest")
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("count").alias("crowd"),
        (F.sum("count") - largest_component["count"]).alias("outsiders"),
        largest_component["class"].alias("largest"),
        F.min(smallest_doc).alias("smallest"),
    )
    unresolved = SizedDataFrame.written(
        buckets.where(col("outsiders") > 0), "buckets"
    ).joined_to(with_components, ["bucket"])
    flag_cols = {
        "is_outsider": col("class") != col("largest"),
        "is_smallest": col("doc_id") == smallest_doc["doc_id"],
    }
    can_match = similarity.is_reached(col("reach"), col("size"), smallest_doc["size"])
    return (
        unresolved.where(can_match).withColumns(flag_cols).drop("largest", "smallest")
    )


def _prefix_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Re-bucket documents by prefix filtering: one bucket per shingle that could be a matching pair's rarest in common.

    The pair's overlap is then at most ``reach``, the number of a document's shingles that are at least as frequent.
    """
    shingles = sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("bucket"),
    )
    shared_shingles = SizedDataFrame.written(
        shingles.groupBy("bucket").count().where(col("count") > 1), "shared-shingles"
    )
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    ranked = shared_shingles.joined_to(shingles, ["bucket"]).select(
        "bucket", "doc_id", "size", max_overlap.alias("reach")
    )
    return materialize(
        ranked.where(similarity.is_reached(col("reach"), col("size"), col("reach"))),
        "members",
    )
