"""Tests for sharding by histogram sort, using synthetic documents."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyledger.llm.queries import document_shards
from skyledger.llm.sharding import shard_documents, write_shards
from tests.building import to_multiset
from tests.llm.building import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def shard_sizes(rows):
    """Assert that each shard's slots are contiguous, and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_job_balances_shard_sizes_and_colocates_duplicates(spark, corpus, corpus_texts):
    rows = document_shards(spark, corpus).collect()
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    sizes = shard_sizes(rows)
    assert sorted(sizes) == list(range(8))
    assert all(
        abs(size - sizes.total() / 8) <= max(row.size for row in rows)
        for size in sizes.values()
    )
    assert len({(corpus_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(corpus_texts.values())
    )


def test_skewed_key_is_range_partitioned_within_tolerance(spark):
    docs_df = spark.range(-20_000, 20_000).selectExpr(
        "id * id * id * 100000 AS doc_id", "repeat('é', id % 7) AS text"
    )
    sharded_rows = shard_documents(docs_df, 5, col("doc_id"), tolerance=0.001).collect()
    sizes = shard_sizes(sharded_rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 5] * 5, rel=0.002)
    assert sorted(sharded_rows, key=lambda row: (row.shard, row.slot)) == sorted(
        sharded_rows
    )


def test_oversized_duplicate_group_is_split_across_shards(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'the same', string(id)) AS text"
    )
    sharded_df = shard_documents(docs_df, 8)
    sizes = shard_sizes(sharded_df.collect())
    assert list(sizes.values()) == pytest.approx([sizes.total() / 8] * 8, rel=0.02)
    assert to_multiset(shard_documents(docs_df.repartition(3), 8)) == to_multiset(
        sharded_df
    )


def test_small_group_stays_in_one_shard_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    docs_df = session.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id BETWEEN 430 AND 599, 430, id) AS topic"
    )
    assert shard_sizes(
        shard_documents(docs_df, 2, col("topic"), group_tolerance=0.2).collect()
    ) == {0: 430, 1: 570}


@pytest.mark.parametrize("count", [0, 1, 3, 30])
def test_assigns_every_row_a_slot_for_small_and_edge_case_inputs(spark, count):
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for text in ("x" * 3_000_000, *EDGE_CASE_TEXTS)
        for doc_id in (None, 2**63 - 1)
    ]
    docs_df = with_conflicting_columns(documents(spark, (edge_cases * 2)[:count]))
    sharded_df = shard_documents(docs_df, 4)
    assert to_multiset(sharded_df, "doc_id", "text", "_key", "`a.b`") == to_multiset(
        docs_df, "doc_id", "text", "_key", "`a.b`"
    )
    assert set(shard_sizes(sharded_df.collect())) <= {0, 1, 2, 3}


def test_documents_are_shuffled_once_and_written_in_slot_order(
    spark, tmp_path, plan_of
):
    sharded_df = shard_documents(documents(spark, map(str, range(500))), 3)
    assert plan_of(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_file = {
        file: pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    }
    assert {file.parent.name for file in slots_by_file} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert sum(map(len, slots_by_file.values())) == 500 and all(
        slots == sorted(slots) for slots in slots_by_file.values()
    )
