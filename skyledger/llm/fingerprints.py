"""MinHash fingerprints (Broder, 1997): signatures of a few hundred bytes for estimating text similarity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sequence, size, substring

from skyledger.llm.banding import (
    EMPTY_MINHASH_VALUE,
    Similarity,
    find_similarity_components,
)
from skyledger.llm.batches import map_text_batches
from skyledger.llm.words import RaggedArray, shingle_sets

_COORDINATE_BYTES = 4
_SHINGLE_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures with one universal hash function per coordinate.

    ``x -> (a * x + b) mod 2 ** 64`` with an odd ``a`` permutes the shingle hashes. A coordinate is the upper 32 bits
    of the minimum permuted value. With the default bands, the false negative rate at similarity 0.8 is 1 in 20,000.
    """

    bands: int = 25
    band_rows: int = 5
    seed: int = 0

    def permutations(self) -> list[tuple[np.uint64, np.uint64]]:
        """Return the hash coefficients ``a`` and ``b`` for each coordinate."""
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.bands * self.band_rows, 2), np.uint64
        )
        return [(a | np.uint64(1), b) for a, b in coefficients]

    def signer(self) -> Callable[[RaggedArray], np.ndarray]:
        """Return a function that maps shingle sets to signatures, one row per set."""
        permutations = self.permutations()

        def compute_signatures(sets: RaggedArray) -> np.ndarray:
            signatures = np.full(
                (len(sets), len(permutations)), EMPTY_MINHASH_VALUE, np.uint32
            )
            doc_indices = sets.spread(np.arange(len(sets)))
            # Blocks span document boundaries so that they fit in the CPU cache regardless of text length.
            for start in range(0, len(doc_indices), _SHINGLE_BATCH_SIZE):
                block = slice(start, start + _SHINGLE_BATCH_SIZE)
                shingles = sets.values[block]
                doc_starts = np.flatnonzero(np.diff(doc_indices[block], prepend=-1))
                permuted = np.empty_like(shingles)
                min_hashes = np.empty((len(permutations), len(doc_starts)), np.uint64)
                for (a, b), coordinate in zip(permutations, min_hashes):
                    np.multiply(shingles, a, out=permuted)
                    permuted += b
                    np.minimum.reduceat(permuted, doc_starts, out=coordinate)
                rows = doc_indices[block][doc_starts]
                signatures[rows] = np.minimum(
                    signatures[rows], min_hashes.T >> np.uint64(32)
                )
            return signatures

        return compute_signatures


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    width: int = 5,
    signature: MinHash = MinHash(),
) -> DataFrame:
    """Add or replace fingerprint columns. ``columns`` maps output to input, by default ``fingerprint`` to ``text``.

    A fingerprint is the signature of the ``width``-word shingles of the whole text, as big-endian 32-bit integers.
    It depends only on the text and the parameters, so it can be stored and compared across runs. Null, empty and
    blank texts all get the fingerprint of the empty set. All rows and other columns are preserved.
    """
    compute_signatures = signature.signer()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, compute_signatures(shingle_sets(texts, width)).astype(">u4")),
            pa.binary(),
        )

    # Add all columns in a single projection so that they share one Python worker.
    column_pairs = (columns or {"fingerprint": "text"}).items()
    return df.withColumns(
        {
            output_col: map_text_batches(
                df.sparkSession, text_col, "binary", fingerprint_batch
            )
            for output_col, text_col in column_pairs
        }
    )


def estimate_jaccard(fingerprint: Column | str, other: Column | str) -> Column:
    """Estimate the Jaccard index of two texts as the fraction of coordinates on which their fingerprints match."""

    def coordinate_matches(start: Column) -> Column:
        return substring(fingerprint, start, _COORDINATE_BYTES) == substring(
            other, start, _COORDINATE_BYTES
        )

    starts = sequence(lit(1), length(fingerprint), lit(_COORDINATE_BYTES))
    return (
        size(F.filter(starts, coordinate_matches))
        * _COORDINATE_BYTES
        / length(fingerprint)
    )


def cluster_similar_documents(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    signature: MinHash = MinHash(),
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each row, clustering by LSH banding with exact Jaccard verification.

    A cluster is a connected component of similar documents, and ``class_id`` is its minimum id. A text with no words
    forms a singleton cluster, a null id gets a null ``class_id``, and rows with the same id share a cluster.
    """
    components = find_similarity_components(documents, signature, similarity)
    return components.select("doc_id", col("component_id").alias("class_id"))
