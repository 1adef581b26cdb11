"""Tests for URL classification with rules and gradient-boosted trees, using synthetic URLs."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit, when

from skyledger.llm.boosting import BoostingParams, fit_trees
from skyledger.llm.queries import URL_RULES, url_verdicts
from skyledger.llm.statements import URL_RULE_MATCHES
from skyledger.llm.url_filter import (
    entropy,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from tests.building import to_multiset, make_df
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.building import index_by_id, generate_text, with_conflicting_columns


def pages(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return make_df(spark, {"page_id": "bigint", "url": "string"}, rows)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(label_by_words(pages(spark, [])))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "https://a.EXAMPLE.net/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?next=http://b.net/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org/fr/\n#/": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://planet/"
        + "x" * 200_000: ("planet", "/" + "x" * 200_000, None, "allow"),
        **dict.fromkeys(["example.net/", "", "://", None], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(pages(spark, expected)).withColumn(
        "host", lit(1)
    )
    classified_df = classify_urls(pages_df.union(pages_df), URL_RULES, untrained).drop(
        "block_score"
    )
    assert to_multiset(classified_df) == {
        (page_id, *verdict): 2 for page_id, verdict in enumerate(expected.values())
    }
    assert classify_urls(pages(spark, []), {}, untrained).isEmpty()


def test_job_applies_rules_and_falls_back_to_model(spark, corpus, plan_of):
    classified_df = url_verdicts(spark, corpus)
    rule_verdicts_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    ).drop("block_score")
    assert_same_rows(
        rule_verdicts_df.toArrow(),
        connect_duckdb(corpus).sql(URL_RULE_MATCHES).to_arrow_table(),
    )
    model_verdicts_df = classified_df.where("rule IS NULL").select(
        col("host").rlike("casino|bets|adult|ads-|pills|spam"), "verdict"
    )
    assert set(map(tuple, model_verdicts_df.collect())) == {
        (True, "block"),
        (False, "allow"),
    }
    assert not re.search("Python|Arrow", plan_of(classified_df))


def test_model_detects_unseen_randomly_generated_hosts(spark):
    rng = random.Random(1)

    def make_url(page_id):
        words = re.findall("[a-z]+", generate_text(page_id, 4).lower())
        if page_id % 2:
            host = "".join(
                rng.choices(
                    "abcdefghijklmnopqrstuvwxyz0123456789-", k=rng.randint(6, 16)
                )
            )
            suffix = rng.choice(["test", "test", "example"])
            query = "?a=1&b=2" * rng.randint(0, 1)
            return f"http://{host}.{suffix}/{words[0]}{query}"
        return f"http://{words[0]}.{rng.choice(['example'] * 5 + ['test'])}/{'/'.join(words[rng.randint(1, 3):])}"

    pages_df = pages(spark, map(make_url, range(1500))).withColumn(
        "blocked", col("page_id") % 2 == 1
    )
    model = fit_url_model(pages_df.where("page_id < 1000"), BoostingParams(trees=6))
    predictions = index_by_id(
        classify_urls(pages_df.where("page_id >= 1000"), {}, model)
    )
    assert (
        sum(
            (row.verdict == "block") == page_id % 2
            for page_id, row in predictions.items()
        )
        >= 0.95 * 500
    )


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    train_df = spark.range(400).selectExpr(
        "int(id % 20) AS x", "int(id DIV 20) AS y", "(x < 6) != (y < 13) AS label"
    )
    params = BoostingParams(trees=3, depth=2)
    model = fit_trees(train_df, ["x", "y"], "label", params)
    assert train_df.where((model.probability() > 0.5) != col("label")).isEmpty()
    assert fit_trees(train_df.repartition(3), ["x", "y"], "label", params) == model


def test_leaf_value_is_newton_step_on_logistic_loss(spark):
    train_df = spark.range(8).selectExpr("int(id DIV 4) AS x", "id >= 4 AS label")
    (tree,) = fit_trees(
        train_df, ["x"], "label", BoostingParams(trees=1, learning_rate=1)
    ).trees
    assert tree.splits == {1: ("x", 0)} and tree.values == {
        2: -2 / (1 + 1),
        3: 2 / (1 + 1),
    }


def test_entropy_is_in_bits_per_character(spark):
    expected = {"": 0, "aaaa": 0, "ab": 1, "a😀a😀": 1, "abc": math.log2(3)}
    assert dict(
        pages(spark, expected).select("url", entropy(col("url"))).collect()
    ) == pytest.approx(expected)
