"""Tests for the corpus pipeline and its stages. The documents and the password in them are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.queries import TOKENIZER
from skyledger.llm.tokens import resolve_tokenizer_path
from skyledger.scratch import materialize
from tests.building import to_multiset
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        {"text": generate_text(n, 100, lang), "lang": lang, "source": lang}
        for n in range(20)
        for lang in ("ka", "ul")
    ]
    dirty_texts = {
        100: clean_rows[0]["text"],
        101: clean_rows[2]["text"] + " kamo",
        102: generate_text("leak", 100) + ' password = "hunter2hunter2"',
        **dict(enumerate(EDGE_CASE_TEXTS[:3], 200)),
    }
    rows = clean_rows + [
        {"doc_id": doc_id, "text": text} for doc_id, text in dirty_texts.items()
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + [{"doc_id": 5, **clean_rows[5]}])
    )
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(40), 5, 100, 101, 102])
    assert (
        id_counts["near_dedup"]
        == id_counts["secret_scan"]
        == Counter([*range(40), 102])
    )
    redacted = dirty_texts[102].replace("hunter2hunter2", "[REDACTED]")
    assert [row.text for row in sorted(outputs["secret_scan"])] == [
        *(row["text"] for row in clean_rows),
        redacted,
    ]
    assert (
        id_counts["source_mix"].keys() < id_counts["secret_scan"].keys()
        and max(id_counts["source_mix"].values()) == 2
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    packed = [
        (row.doc_id, np.frombuffer(row.ids, "<u2").tolist())
        for row in outputs["packing"]
    ]
    assert sorted(packed) == sorted(
        (row.doc_id, [*tokenizer.encode(row.text).ids, 0])
        for row in outputs["source_mix"]
    )


def test_pipeline_runs_end_to_end_on_sample_corpus(spark, sample_data):
    packed_df = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    lengths = to_multiset(
        packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")
    )
    assert lengths.total() > 50 and max(lengths) == (2048,)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
