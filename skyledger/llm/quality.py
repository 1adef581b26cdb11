"""Quality filtering using symbol and repetition counts and a line-level content/boilerplate classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    floor,
    posexplode,
    split,
    xxhash64,
)

from skyledger.llm.batches import map_text_batches, struct_array
from skyledger.llm.crf import LinearChainCRF, fit_crf
from skyledger.llm.tables import with_struct_fields
from skyledger.llm.words import RaggedArray, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

LINE_FEATURES = (
    "bias",
    "words",
    "word_length",
    "odd_words",
    "symbols",
    "capitals",
    "stutter",
    "repeats",
    "is_duplicate",
    "is_unfinished",
    "is_at_edge",
)

_TRAINING_CHAIN_LENGTH = 32
_TRAINING_RUN_LENGTH = 4


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and content thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class _LineStats:
    """Line statistics for a batch of texts. ``chars`` and ``features`` cover only lines with at least one word."""

    has_words: RaggedArray
    chars: RaggedArray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LinearChainCRF:
    """Train a content/boilerplate line classifier from document-level ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``max_lines`` lines from ``max_documents`` documents, sampled by ID hash. Each line inherits its
    document's label. Short runs of lines from different documents are concatenated into chains so that the model
    also sees label transitions. Null labels are ignored. Unless both classes are present, the model classifies
    every line as content.
    """
    id_hash = xxhash64("doc_id")
    valid_labels_df = labels.select(
        "doc_id", (col("quality") > 0).alias("is_content")
    ).dropna()
    sampled_labels_df = valid_labels_df.orderBy(id_hash, "is_content").limit(
        max_documents
    )
    sample_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features = map_text_batches(
        documents.sparkSession, "text", "array<array<double>>", _extract_line_features
    )
    lines_df = sample_df.select(
        "doc_id", "is_content", posexplode(features).alias("line", "features")
    )
    # Take runs of lines round-robin across documents, so that one long document cannot dominate the sample.
    training_rows = (
        lines_df.orderBy(floor(col("line") / _TRAINING_RUN_LENGTH), id_hash, "line")
        .limit(max_lines)
        .collect()
    )
    if len({row.is_content for row in training_rows}) < 2:
        return LinearChainCRF(np.zeros(len(LINE_FEATURES)), np.zeros((2, 2)))
    num_chains = -(-len(training_rows) // _TRAINING_CHAIN_LENGTH)
    return fit_crf(
        np.resize(
            [row.features for row in training_rows],
            (num_chains, _TRAINING_CHAIN_LENGTH, len(LINE_FEATURES)),
        ),
        np.resize(
            [row.is_content for row in training_rows],
            (num_chains, _TRAINING_CHAIN_LENGTH),
        ),
    )


def assess_quality(
    documents: DataFrame, model: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the following quality columns, in one pass over the full texts and without a shuffle.

    - ``n_words``, ``word_chars`` and ``n_symbols`` (characters matching ``SYMBOL_PATTERN``)
    - ``n_dup_lines``: lines with at least one word that duplicate an earlier line
    - ``n_repeat_words``: words in any trigram that occurs more than once
    - ``content_lines``: the predicted label for each line, false for blank lines
    - ``content_share``: the fraction of ``word_chars`` in content lines
    - ``base_failed``: too few words or too much repetition; ``kept``: not ``base_failed`` and has enough content

    Null text is treated as empty: all its counts are 0 and it is not kept. Rows are assessed independently, and all
    rows and other columns are preserved.
    """

    def assess_batch(texts: pa.Array) -> pa.Array:
        stats = _compute_line_stats(texts)
        is_content = model.decode(stats.features, stats.chars.bounds)
        content_mask = np.zeros(len(stats.has_words.values), bool)
        content_mask[stats.has_words.values] = is_content
        return struct_array(
            **stats.counts,
            content_lines=RaggedArray(content_mask, stats.has_words.bounds).to_arrow(),
            content_share=stats.chars.sums(stats.chars.values * is_content)
            / np.maximum(stats.counts["word_chars"], 1),
        )

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_lines array<boolean>, content_share double"
    )
    assessed_df = with_struct_fields(
        documents,
        map_text_batches(documents.sparkSession, "text", schema, assess_batch),
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    is_kept = ~base_failed & (col("content_share") >= rules.min_content_share)
    return assessed_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def content_text() -> Column:
    """Return the text of an assessed document with boilerplate and blank lines removed."""
    return array_join(
        F.filter(split("text", "\n"), lambda _, index: col("content_lines")[index]),
        "\n",
    )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    stats = _compute_line_stats(texts)
    line_features = RaggedArray(
        stats.features.ravel(), np.arange(len(stats.features) + 1) * len(LINE_FEATURES)
    ).to_arrow()
    return pa.ListArray.from_arrays(stats.chars.bounds.astype(np.int32), line_features)


def _compute_line_stats(texts: pa.Array) -> _LineStats:
    raw_lines = pc.split_pattern(texts, "\n")
    vocabulary, words_by_line = split_words(raw_lines.flatten())
    has_words = RaggedArray(
        words_by_line.lengths > 0, raw_lines.offsets.to_numpy().astype(np.int64)
    )
    words_by_text = RaggedArray(
        words_by_line.values, words_by_line.bounds[has_words.bounds]
    )
    line_codes = raw_lines.flatten().dictionary_encode().indices.to_numpy()
    lines = RaggedArray(line_codes, has_words.bounds).where(has_words.values)
    word_codes = words_by_line.values
    line_starts = words_by_line.bounds[:-1][has_words.values]
    word_counts = words_by_line.lengths[has_words.values]

    def lookup_per_word(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[word_codes]

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, line_starts, dtype=np.int64)

    char_counts = sum_per_line(lookup_per_word(pc.utf8_length(vocabulary)))
    symbol_counts = sum_per_line(
        lookup_per_word(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN))
    )
    repeat_counts = sum_per_line(_in_repeated_window(words_by_text))
    is_duplicate = _is_repeat(lines)
    is_alphabetic = pc.utf8_is_alpha(pc.utf8_trim(vocabulary, ".,;:?()\"'"))
    ends_sentence = pc.match_substring_regex(
        vocabulary.take(word_codes[line_starts + word_counts - 1]), r"""[.?!]["')]?$"""
    )
    remaining_lines = lines.remaining()
    features = {
        "bias": np.ones(len(word_counts)),
        "words": np.log(word_counts) / 3 - 1,
        "word_length": np.log(char_counts / word_counts / 5),
        "odd_words": 1 - sum_per_line(lookup_per_word(is_alphabetic)) / word_counts,
        "symbols": np.minimum(symbol_counts / word_counts, 1),
        "capitals": sum_per_line(lookup_per_word(pc.utf8_is_upper(vocabulary)))
        / word_counts,
        "stutter": sum_per_line(
            (word_codes == np.roll(word_codes, -1)) & (words_by_line.remaining() > 1)
        )
        / word_counts,
        "repeats": repeat_counts / word_counts,
        "is_duplicate": is_duplicate,
        "is_unfinished": ~ends_sentence.to_numpy(zero_copy_only=False),
        "is_at_edge": (remaining_lines == 1)
        | (remaining_lines == lines.spread(lines.lengths)),
    }
    counts_per_line = {
        "n_words": word_counts,
        "word_chars": char_counts,
        "n_symbols": symbol_counts,
        "n_dup_lines": is_duplicate,
        "n_repeat_words": repeat_counts,
    }
    return _LineStats(
        has_words,
        RaggedArray(char_counts, lines.bounds),
        np.column_stack([features[name] for name in LINE_FEATURES]),
        {name: lines.sums(values) for name, values in counts_per_line.items()},
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair of codes as a zero-based integer, in order of first occurrence."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _is_repeat(rows: RaggedArray) -> np.ndarray:
    """Return a mask of the codes that already occurred earlier in the same row."""
    codes = _factorize_pairs(rows.spread(np.arange(len(rows))), rows.values)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_codes = words.spread(np.arange(len(words)))[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_codes = _factorize_pairs(ngram_codes, words.values[starts + offset])
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
