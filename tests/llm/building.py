"""Builders and helpers for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ("ka", "mo", "ri", "tu", "na", "shi", "ko", "ya", "mi", "wa", "no", "ze"),
    "ul": (
        "ul",
        "brö",
        "sten",
        "gard",
        "vik",
        "thor",
        "äl",
        "fjel",
        "und",
        "sky",
        "berg",
        "os",
    ),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\u00a0b\u2003c \x1c d",
    "😀 İß 湖\x00 é e\u0301",
    "\ufeff.\n\n.\n",
)

# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "size",
    "key",
    "_key",
    "_fields",
    "_decision",
    "_secrets",
    "_part",
    "score",
    "kept",
    "count",
    "a.b",
    "c`d",
)


def generate_text(
    seed: object, num_words: int, lang: str = "ka", words_per_line: int = 15
) -> str:
    """Generate sentences of random words, one sentence per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def documents(spark: SparkSession, rows: Iterable[str | None | Mapping]) -> DataFrame:
    """Build a document DataFrame from texts or column mappings. ``doc_id`` defaults to the zero-based row index."""
    normalized_rows = [
        row if isinstance(row, Mapping) else {"text": row} for row in rows
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, **row} for doc_id, row in enumerate(normalized_rows)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for every name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    """Return the shingles of a text as tuples of ASCII-lowercased words."""
    words = [word.encode().lower().decode() for word in split_words(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold_percent: int = 80
) -> dict[int, int]:
    """Map each text's index to the smallest index in its connected component of the Jaccard similarity graph."""
    shingle_sets, labels = [make_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for j, right in enumerate(shingle_sets):
        for i, left in enumerate(shingle_sets[:j]):
            if (
                right
                and labels[i] != labels[j]
                and 100 * len(right & left) >= threshold_percent * len(right | left)
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return dict(enumerate(labels))


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
