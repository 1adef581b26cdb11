"""Tests for near-duplicate detection, checked against brute-force comparison of synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import banding
from skyledger.llm.banding import Similarity
from skyledger.llm.near_duplicates import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from skyledger.llm.queries import near_duplicate_components
from skyledger.llm.statements import NEAR_DUPLICATE_COMPONENTS
from skyledger.llm.words import shingle_sets
from skyledger.operators import joins
from tests.building import to_multiset
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    make_shingles,
    with_conflicting_columns,
)


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def find_components(spark, texts, *args):
    return dict(
        find_near_duplicates(documents(spark, texts), *args)
        .select("doc_id", "component_id")
        .collect()
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record how many candidate pairs have their full shingle sets compared at each step."""
    counts = []
    original_confirmed = banding._confirmed

    def spy_confirmed(pairs, *args):
        counts.append(pairs.count)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(banding, "_confirmed", spy_confirmed)
    return counts


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\u00a0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashed = [row.tolist() for row in shingle_sets(pa.array(texts), width)]
    unhashed = [make_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(dimension_bits=16)
    shingles = shingle_sets(pa.array([generate_text(1, 1500)]), 5)
    initial_perm, circulant_perm = minhash.permutations()
    positions = initial_perm[shingles.values >> np.uint64(48)]
    assert minhash.signer()(shingles).tolist() == [
        [np.roll(circulant_perm, -shift)[positions].min() for shift in range(200)]
    ]


def test_job_matches_reference_sql(spark, corpus):
    expected = connect_duckdb(corpus).sql(NEAR_DUPLICATE_COMPONENTS).to_arrow_table()
    assert_same_rows(near_duplicate_components(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_thresholds_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    at_threshold = [
        make_numbered_words(0, 104, "a"),
        make_numbered_words(0, 84, "a"),
        make_numbered_words(0, 104, "b"),
        make_numbered_words(0, 83, "b"),
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 300, 10)]
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *at_threshold,
        *chain,
        long_text,
        long_text + " more",
    ]
    random.Random(1).shuffle(texts)
    assert find_components(spark, texts) == brute_force_components(texts, 5)


def test_finds_all_duplicates_when_all_documents_share_one_bucket(spark):
    texts = [
        make_numbered_words(start, start + 40, f"g{group}-")
        for group in range(70)
        for start in (0, 2, 20)
    ]
    single_bucket_minhash = CirculantMinHash(bands=1, band_rows=1, dimension_bits=1)
    assert find_components(
        spark, texts, Similarity(), single_bucket_minhash
    ) == brute_force_components(texts, 5)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, compared_pairs
):
    texts = [f"{make_numbered_words(0, 100)} own{doc_id}" for doc_id in range(3000)] + [
        generate_text(1, 50)
    ] * 2000
    assert find_components(spark, texts) == {
        doc_id: 0 if doc_id < 3000 else 3000 for doc_id in range(5000)
    }
    assert sum(compared_pairs) < 4 * 3000


def test_borderline_duplicates_are_clustered_exactly_without_comparing_all_pairs(
    spark, compared_pairs
):
    rng, texts = random.Random(2), []
    for _ in range(900):
        words = make_numbered_words(0, 150).split()
        for position in rng.sample(range(150), rng.randint(1, 7)):
            words[position] = f"edit{rng.randrange(30)}"
        texts.append(" ".join(words))
    assert find_components(spark, texts) == brute_force_components(texts, 5)
    assert sum(compared_pairs) < 50 * 900


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, compared_pairs):
    texts = [
        f"{make_numbered_words(0, 100)} {make_numbered_words(0, 15 + doc_id % 20, f'd{doc_id}-')}"
        for doc_id in range(1500)
    ]
    texts.append(texts[700] + " more")
    assert find_components(spark, texts) == {
        **{doc_id: doc_id for doc_id in range(1500)},
        1500: 700,
    }
    assert sum(compared_pairs) < 20 * 1500


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    ids_and_texts = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in ids_and_texts]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "_decision") == {
        (doc_id, "theirs"): 1 for doc_id in (3, None, 8, 9)
    }


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
