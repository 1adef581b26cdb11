"""Tests for mixing sources to target weights, using synthetic data."""

import re
from collections import Counter
from itertools import cycle

import pytest

from skyledger.llm.mixing import MixConfig, mix_sources, plan_mix
from skyledger.llm.queries import TRAINING_MIX, source_mix
from skyledger.operators import joins
from tests.building import to_multiset
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)


def expected_training_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            source: (budget - sum(targets.values())) * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, weights = targets | capped, {
            source: w for source, w in weights.items() if source not in capped
        }


def assert_is_training_mix(plan):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = expected_training_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_job_meets_all_targets_without_python_udfs(
    spark, corpus, corpus_texts, plan_of
):
    plan_df = source_mix(spark, corpus)
    plan = plan_df.collect()
    assert sorted(row[:2] for row in plan) == [
        (doc_id, len(split_words(text))) for doc_id, text in corpus_texts.items()
    ]
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_is_training_mix(plan)
    assert not re.search("Python|Arrow", plan_of(plan_df))


def test_assigns_weights_in_code_point_order_and_includes_edge_case_rows(spark):
    source_counts = {None: 3, "": 40, "a": 1, "B": 200, "\uffff": 25, "😀": 60, "-": 9}
    rows = [
        {"source": source, "text": "w " * (n % 9)}
        for source, count in source_counts.items()
        for n in range(count)
    ]
    rows += [
        {"source": "odd", "text": text, "doc_id": None}
        for text in (*EDGE_CASE_TEXTS, "w " * 300)
    ] * 2
    plan = plan_mix(
        with_conflicting_columns(documents(spark, rows)), TRAINING_MIX
    ).collect()
    assert len(plan) == len(rows)
    assert_is_training_mix(plan)


def test_skewed_source_is_sampled_to_target_regardless_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 10 = 0, 'rare', 'hot') AS source"
    )
    config = MixConfig({"hot": 7, "rare": 1}, budget=0.4)
    plan_df = plan_mix(docs_df, config)
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "hot": 7000,
        "rare": 1000,
    }
    assert (
        to_multiset(plan_mix(docs_df.repartition(3), config))
        == to_multiset(plan_df)
        != to_multiset(plan_mix(docs_df, MixConfig(config.weights, 0.4, seed=1)))
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_mix_emits_planned_copies_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        {"source": ("a", "unlisted", None)[n % 3], "text": "w " * n} for n in range(60)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, rows + [{"doc_id": None, "source": "a", "text": "w " * 99_999}] * 2
        )
    )
    config = MixConfig({"a": 2, None: 1}, budget=1.8, max_epochs=3)
    mixed_df = mix_sources(docs_df, config)
    planned_copies = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_copies[row.doc_id, row.source, "theirs"] += row.copies
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and to_multiset(mixed_df, "doc_id", "source", "size") == +planned_copies
    )
    assert {source for _, source, _ in +planned_copies} == {"a", None}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), TRAINING_MIX).isEmpty()
    assert to_multiset(plan_mix(documents(spark, [None]), TRAINING_MIX)) == {
        (0, None, 0, 0, 0.0, 0): 1
    }
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
