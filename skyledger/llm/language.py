"""Compression-based language identification (Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard dictionary of raw sample text. The predicted language is the one whose dictionary
compresses the text best, and the margin over the runner-up is the confidence score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    BatchFunction,
    map_text_batches_with_state,
    struct_array,
)
from skyledger.llm.tables import with_struct_fields

UNDETERMINED = "und"

PASSAGE_CHARS = 256
# Compress in windows, because a long text would soon match against itself rather than the dictionary.
WINDOW_BYTES = 4096
# Lazy matching of at least six bytes: shorter matches occur by chance in every language and only add noise.
COMPRESSION_LEVEL = 6
MIN_MATCH = 6

_LETTER_PATTERN = r"\p{L}"
_TO_SPACES = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
_DIGITS_AND_PUNCTUATION = (digits + punctuation).encode()


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionary content, keyed by language."""

    dictionaries: Mapping[str, bytes]


def fit_language_model(
    documents: DataFrame, passages: int = 1024, max_languages: int = 256
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from up to ``passages`` samples of ``PASSAGE_CHARS`` characters.

    Each passage comes from a different text. Texts and offsets are sampled by hash, so the model is deterministic.
    Rows with a null language or no letters are ignored. Only the ``max_languages`` most frequent labels are
    learned, which bounds the sample size.
    """
    labelled_df = documents.select("doc_id", "lang", "text").where(
        col("lang").isNotNull()
    )
    counts_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    # Downsample to a small multiple of the sample size before the shuffle, however common a language is.
    hash_bucket = pmod(xxhash64("doc_id", "text"), col("count"))
    sampled_df = labelled_df.join(broadcast(counts_df), "lang").where(
        when(hash_bucket < 4 * passages, col("text").rlike(_LETTER_PATTERN))
    )
    start = (
        pmod(xxhash64("text"), greatest(length("text") - PASSAGE_CHARS, lit(1))).cast(
            "int"
        )
        + 1
    )
    passages_df = sampled_df.select(
        "lang", substring("text", start, PASSAGE_CHARS).alias("passage")
    ).distinct()
    shuffled = sort_array(collect_list(struct(xxhash64("passage"), "passage")))
    samples_df = passages_df.groupBy("lang").agg(
        array_join(F.slice(shuffled, 1, passages)["passage"], " ")
    )
    return LanguageModel(
        {
            lang: _normalize_texts(pa.array([sample]))[0]
            for lang, sample in sorted(samples_df.collect())
        }
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, using only the full text and without a shuffle.

    ``score`` is the fraction of bytes that the best dictionary saves over the second best, or over an empty one if
    there is no other. A prediction is ``rejected`` if its score is below ``min_margin``. Ties resolve to the first
    language by name, with score 0. A text that is null or has no letters is ``UNDETERMINED`` and rejected, with
    score 0. If the model has no languages, all other texts are also ``UNDETERMINED``, but are not rejected. All rows
    and other columns are preserved.
    """
    languages = sorted(model.dictionaries)
    labels = pa.array([*languages, UNDETERMINED])

    def build_predictor() -> BatchFunction:
        dictionaries = [model.dictionaries[language] for language in languages]
        compressors = [
            _build_compressor(content)
            for content in dictionaries + [b""] * (2 - len(dictionaries))
        ]

        def predict_batch(texts: pa.Array) -> pa.Array:
            sizes = _compressed_sizes(_normalize_texts(texts), compressors)
            best_index = sizes[:, : max(len(languages), 1)].argmin(axis=1)
            runner_up_size = np.partition(sizes, 1, axis=1)[:, 1]
            margin = 1 - sizes[np.arange(len(sizes)), best_index] / runner_up_size
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            return struct_array(
                lang_pred=labels.take(np.where(has_letter, best_index, len(languages))),
                score=margin * has_letter,
                rejected=~has_letter | (margin < (min_margin if languages else 0)),
            )

        return predict_batch

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        documents,
        map_text_batches_with_state(
            documents.sparkSession, "text", schema, build_predictor
        ),
    )


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Drop rows with a rejected prediction and fill null ``lang`` values with the prediction. No columns are added."""
    wrapped_df = documents.select("text", struct("*").alias("document"))
    accepted_df = identify_language(wrapped_df, model, min_margin).where(
        ~col("rejected")
    )
    filled_document = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    return accepted_df.select(filled_document.alias("document")).select("document.*")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and remove ASCII digits and punctuation, so that formatting does not bias the prediction."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" "
        + text.translate(_TO_SPACES, _DIGITS_AND_PUNCTUATION).replace(b"  ", b" ")
        + b" "
        for text in lowercased
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, min_match=MIN_MATCH, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per compressor."""
    windows_by_text = [
        [
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        for text in texts
    ]
    return np.column_stack(
        [
            [
                sum(len(compressor.compress(window)) for window in windows)
                for windows in windows_by_text
            ]
            for compressor in compressors
        ]
    )
