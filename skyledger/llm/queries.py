"""Predefined jobs that each run an operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from skyledger.llm.banding import Similarity
from skyledger.llm.language import fit_language_model, identify_language
from skyledger.llm.mixing import MixConfig, plan_mix
from skyledger.llm.near_duplicates import find_near_duplicates
from skyledger.llm.packing import pack_pieces
from skyledger.llm.quality import assess_quality, fit_line_model
from skyledger.llm.sharding import shard_documents
from skyledger.llm.tables import read_table
from skyledger.llm.tokens import tokenize_documents, resolve_tokenizer_path
from skyledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_words,
)

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SHARDS = 8
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a tree model that detects hosts with blocked words."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_words(pages)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across ``SHARDS`` shards of nearly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shard_documents(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate component, using an 80% similarity threshold on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(width=4, percent=80)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``TRAINING_MIX`` samples from each document, with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using a line model fit on the ``labels`` table."""
    documents = read_table(spark, data_dir, "documents")
    assessed_df = assess_quality(
        documents, fit_line_model(documents, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_language(
        documents, fit_language_model(documents.where(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum replacing its token IDs."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
