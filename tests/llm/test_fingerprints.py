"""Tests for MinHash fingerprints, using synthetic texts."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.fingerprints import (
    MinHash,
    estimate_jaccard,
    cluster_similar_documents,
    with_fingerprints,
)
from skyledger.llm.words import shingle_sets
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    make_shingles,
    with_conflicting_columns,
)


def test_signature_values_are_minimum_hashes_across_blocks():
    minhash = MinHash(bands=2, band_rows=2)
    shingles = shingle_sets(
        pa.array(["a b", "", generate_text(1, 70_000), "", generate_text(2, 30)]), 5
    )
    expected = [
        [
            min(
                ((int(a) * x + int(b)) % 2**64 for x in row.tolist()), default=2**64 - 1
            )
            >> 32
            for a, b in minhash.permutations()
        ]
        for row in shingles
    ]
    assert minhash.signer()(shingles).tolist() == expected


def test_jaccard_estimate_is_close_to_exact_value(spark):
    words = generate_text(1, 1000).split()
    other_words = generate_text(2, 1000).split()
    original = " ".join(words)
    texts = [
        " ".join(words[:prefix_len] + other_words[prefix_len:])
        for prefix_len in range(0, 1001, 100)
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, texts).withColumn("original", lit(original))
    )
    estimates_df = with_fingerprints(fingerprints_df, {"other": "original"}).select(
        "text", estimate_jaccard("fingerprint", "other")
    )
    for text, estimate in estimates_df.collect():
        shingles = make_shingles(text, 5)
        original_shingles = make_shingles(original, 5)
        exact = len(shingles & original_shingles) / len(shingles | original_shingles)
        assert estimate == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 125) ** 0.5
        )


def test_fingerprints_are_deterministic_across_batches(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 99)] * 3)
    ).repartition(5)
    fingerprints = {
        (row.text, bytes(row.fingerprint))
        for row in with_fingerprints(docs_df).collect()
    }
    assert len(fingerprints) == len(EDGE_CASE_TEXTS) + 1
    assert {
        text for text, fingerprint in fingerprints if fingerprint == b"\xff" * 500
    } == set(EDGE_CASE_TEXTS[:3])
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_lsh_band_join_matches_brute_force_clusters(spark):
    variants = [
        generate_text(seed, num_words)
        for seed in range(20)
        for num_words in (90, 120, 135, 150, 300)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS]
    clusters_df = cluster_similar_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    assert dict(clusters_df.collect()) == brute_force_components(texts, 5)
