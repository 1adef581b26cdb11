"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input schema. See the underlying operators for how nulls, duplicates and empty tables
are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.language import fit_language_model, filter_identified_languages
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.packing import pack_pieces
from skyledger.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER,
    TRAINING_MIX,
)
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.tables import read_table
from skyledger.llm.tokens import tokenize_documents, resolve_tokenizer_path
from skyledger.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on labeled documents and drop documents whose language cannot be identified."""
    return filter_identified_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, leaving the rest of the document unchanged."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original document ID."""
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of 16-bit ``ids`` and assign sequences and offsets for ``assemble_sequences``."""
    chunks = tokenize_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        id_bytes=2,
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
