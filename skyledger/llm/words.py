"""Split batches of texts into words and word shingles. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once per value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``per_value``, an integer array aligned with ``values``."""
        return np.diff(prefix_sums(per_value)[self.bounds])

    def remaining(self) -> np.ndarray:
        """Return, for each value, the number of values left in its row, including itself."""
        return self.spread(self.bounds[1:]) - np.arange(len(self.values))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        return RaggedArray(self.values[mask], prefix_sums(mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the batch vocabulary and each text's words as indices into it.

    This dictionary encoding lets callers process each distinct word only once per batch.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        words if empty_index < 0 else words.where(words.values != empty_index)
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct ``width``-word shingles of each ASCII-lowercased text as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.values]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    remaining = words.remaining()
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)] * (remaining > offset)
    shingles = RaggedArray(hashes, words.bounds).where(
        remaining >= words.spread(np.minimum(words.lengths, width))
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)
