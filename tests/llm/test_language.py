"""Tests for language identification, using sample documents and two synthetic languages."""

import zlib

import pytest
from pyspark.sql.functions import expr

from skyledger.llm.language import (
    fit_language_model,
    identify_language,
    filter_identified_languages,
)
from skyledger.llm.queries import language_predictions
from skyledger.llm.tables import read_table
from tests.building import to_multiset
from tests.llm.building import (
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    {"lang": lang, "text": generate_text(seed, 80, lang)}
    for seed in range(150)
    for lang in ("ka", "ul")
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS))


def predicted(spark, model, texts):
    predictions = index_by_id(
        identify_language(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    return [
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected)
        for doc_id in range(len(texts))
    ]


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs_df = read_table(spark, corpus, "documents")
    predictions_df = language_predictions(spark, corpus)
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs_df.count() and sum(correct) >= 0.97 * len(correct)
    mislabeled_df = docs_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang)")
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(language_predictions(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )


def test_prediction_uses_full_text_and_ignores_formatting(spark, model):
    texts = [
        generate_text("a", 30, "ul").upper().replace(" ", " ### "),
        generate_text("b", 3000, "ka") + generate_text("c", 300_000, "ul"),
    ]
    assert predicted(spark, model, texts) == [("ul", False)] * 2


def test_rejects_low_margin_and_marks_text_without_letters_undetermined(spark, model):
    unknown_script = "湖水很深 山路很长 " * 3
    assert predicted(spark, model, [unknown_script]) == [("ka", True)]
    assert (
        predicted(spark, model, [None, "", " \n", "12 + 3 😀"]) == [("und", True)] * 4
    )


def test_dictionaries_are_bounded_deterministic_and_deduplicated(spark):
    edge_cases = [
        {"lang": "empty"},
        {"lang": "digits", "text": "123"},
        {"text": "no language"},
    ]
    docs_df = documents(
        spark,
        TRAINING_ROWS + edge_cases + [{"lang": "ka", "text": "one copied text"}] * 100,
    )
    model = fit_language_model(docs_df, passages=20)
    assert (
        list(model.dictionaries) == ["ka", "ul"]
        and model.dictionaries["ka"].count(b"copied") <= 1
    )
    assert all(4000 < len(content) < 6000 for content in model.dictionaries.values())
    assert (
        fit_language_model(
            with_conflicting_columns(docs_df).repartition(3), passages=20
        )
        == model
    )


def test_predicts_with_single_language_or_untrained_model(spark):
    texts = [generate_text("a", 50, "ka"), "湖水很深"]
    assert predicted(
        spark, fit_language_model(documents(spark, TRAINING_ROWS[::2])), texts
    ) == [("ka", False), ("ka", True)]
    untrained = fit_language_model(documents(spark, []))
    assert predicted(spark, untrained, [*texts, None]) == [
        ("und", False),
        ("und", False),
        ("und", True),
    ]


def test_filter_drops_rejected_documents_and_fills_missing_language(spark, model):
    text = generate_text("a", 50, "ul")
    docs_df = with_conflicting_columns(
        documents(spark, [text, {"text": text, "lang": "given"}, None, "湖水很深"])
    )
    filtered_df = filter_identified_languages(docs_df.union(docs_df), model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "lang", "score") == {
        (0, "ul", "theirs"): 2,
        (1, "given", "theirs"): 2,
    }
    assert filter_identified_languages(documents(spark, []), model).isEmpty()
