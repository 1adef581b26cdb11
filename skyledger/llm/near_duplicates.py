"""Near-duplicate removal by circulant MinHash (Li and Li, "C-MinHash", 2022)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from skyledger.llm.banding import (
    EMPTY_MINHASH_VALUE,
    Similarity,
    find_similarity_components,
)
from skyledger.llm.tables import join_decisions
from skyledger.llm.words import RaggedArray
from skyledger.operators.joins import SizedDataFrame

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash using only two permutations of the ``2 ** dimension_bits`` positions that shingles are hashed to.

    The initial permutation shuffles a set. Signature element ``k`` is the minimum over that set of the second
    permutation, rotated by ``k``. With the default bands, the miss rate at similarity 0.8 is about 1 in 8 million.
    """

    bands: int = 40
    band_rows: int = 5
    dimension_bits: int = 20
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant (rotated) permutation."""
        rng = np.random.default_rng(self.seed)
        positions = np.arange(2**self.dimension_bits, dtype=np.uint32)
        return rng.permutation(positions), rng.permutation(positions)

    def signer(self) -> Callable[[RaggedArray], np.ndarray]:
        """Return a function that computes one signature row per shingle set."""
        num_hashes = self.bands * self.band_rows
        initial_perm, circulant_perm = self.permutations()
        # A position's values under all rotations are contiguous, so one lookup covers every signature element.
        rotations = sliding_window_view(
            np.resize(circulant_perm, len(circulant_perm) + num_hashes - 1), num_hashes
        )

        def compute_signatures(shingle_sets: RaggedArray) -> np.ndarray:
            permuted_sets = RaggedArray(
                initial_perm[
                    shingle_sets.values >> np.uint64(64 - self.dimension_bits)
                ],
                shingle_sets.bounds,
            )
            signatures = np.full(
                (len(shingle_sets), num_hashes), EMPTY_MINHASH_VALUE, np.uint32
            )
            for signature, positions in zip(signatures, permuted_sets):
                for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                    batch_min = rotations[
                        positions[start : start + _SHINGLE_BATCH_SIZE]
                    ].min(axis=0)
                    np.minimum(signature, batch_min, out=signature)
            return signatures

        return compute_signatures


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``, which is the one kept.
    Documents with no words, null text or a null ID match nothing, and a null ID gives a null component.
    Rows that share an ID are treated as one document and get the same result. Other columns are ignored.
    """
    components_df = find_similarity_components(documents, minhash, similarity)
    return components_df.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns, deduplicated by non-null ``doc_id``."""
    components_df = find_near_duplicates(documents, similarity, minhash).where(
        col("doc_id").isNotNull()
    )
    duplicates_df = (
        components_df.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    decisions = SizedDataFrame.written(
        duplicates_df.drop("count"), "duplicates", repeated=count_if("kept")
    )
    joined_df, keep_one_col = join_decisions(documents, col("doc_id"), decisions)
    deduplicated_df = joined_df.where(col(keep_one_col).isNull())
    if decisions.measures["repeated"]:
        deduplicated_df = deduplicated_df.union(
            joined_df.where(col(keep_one_col)).dropDuplicates(["doc_id"])
        )
    return deduplicated_df.drop(keep_one_col)
