"""Tests for tokenization and sequence packing, using synthetic and sample documents."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_bins,
)
from skyledger.llm.queries import TOKENIZER, packed_pieces
from skyledger.llm.tokens import Encoder, tokenize_documents, resolve_tokenizer_path
from tests.building import to_multiset
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


def expected_chunks(texts, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start // chunk_size, start, np.array(
                ids[start : start + chunk_size], "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(COUNTS, st.integers(0, 60))
def test_best_fit_combination_is_optimal(counts, capacity):
    best_fit = find_best_fit_combination(sorted(counts.items(), reverse=True), capacity)
    totals = [
        np.dot(list(counts), quantities)
        for quantities in product(*[range(count + 1) for count in counts.values()])
    ]
    assert best_fit <= Counter(counts) and sum(best_fit.elements()) == max(
        total for total in totals if total <= capacity
    )


@settings(deadline=None, database=None)
@given(COUNTS, st.sampled_from([1, 10**12]))
def test_bin_plan_assigns_each_piece_exactly_once_at_any_scale(counts, scale):
    counts, packed_counts = {
        length: count * scale for length, count in counts.items()
    }, Counter()
    for combination, num_bins in plan_bins(counts, 30):
        assert sum(combination.elements()) <= 30
        packed_counts.update(
            {length: copies * num_bins for length, copies in combination.items()}
        )
    assert packed_counts == counts


def test_bin_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([3, 3, 2, 2, 2, 2]), 7)) == 2
    )


@pytest.mark.parametrize(
    ("name", "goes_by_words"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, goes_by_words):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        " ",
        "\n",
        "\u0301",
        "ΟΔΟΣ",
        "'s",
        "it",
        "42",
        "<|endoftext|>",
    ]
    fragments += ["\x85", "!?", "\u1100", "\u1161"]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    assert encoder.goes_by_words == goes_by_words
    for size in (0, 1, 12, 12, 0, 12, 12):
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(60)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, corpus, corpus_texts
):
    rows = packed_pieces(spark, corpus).collect()
    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids))
        for *chunk_key, ids in expected_chunks(corpus_texts.items(), 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_edge_case_and_duplicate_documents_can_be_unpacked(spark):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 30_000)]),
        (None, "no id"),
    ] * 2
    docs_df = with_conflicting_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts])
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_documents(docs_df, resolve_tokenizer_path(TOKENIZER), 64, 0)
        ),
        64,
    )
    unpacked = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    )
    assert unpacked == Counter(
        (doc_id, ids) for doc_id, *_, ids in expected_chunks(texts, 64)
    )


def test_skewed_lengths_are_packed_identically_regardless_of_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 40, 30) AS length"
    )
    packed_df = pack_pieces(pieces_df, 100)
    assert validate_and_count_sequences(packed_df.collect(), 100) == 10_000
    assert to_multiset(pack_pieces(pieces_df.repartition(3), 100)) == to_multiset(
        packed_df
    )
    with pytest.raises(ValueError, match="10000 pieces"):
        pack_pieces(pieces_df, 39)


def test_packing_handles_empty_input(spark):
    assert pack_pieces(
        tokenize_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER), 64, 0
        ),
        64,
    ).isEmpty()


def test_raises_when_token_ids_would_overflow_id_bytes(spark):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER), 64, 0, id_bytes=1
        )
