"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import math
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, transform

from skyledger.llm import randomness
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

HEX_SECRET = "3fa85f6457174562b3fc2c963f66afa6"
KEY = "q7Zp0Lm4Xv9RtB2yKc8WnH5sJd1GfA6u"


def expected_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (regex, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("0f1e" * 16, "symbols"),
        ("abcdef" * 6, "kinds"),
        ("08192a3b4c5d6e7f" * 3, "runs"),
        ("0123456789abcdef" * 3, "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, test):
    p_values = randomness.p_values(col("text"), lit(randomness.ENCODINGS["hex"]))
    assert documents(spark, [token]).select(p_values).first()[0][test] < 0.001


def test_tail_probabilities_are_close_to_exact_values(spark):
    z_scores_df = spark.range(-8, 30).select((col("id") / 4).alias("z"))
    tails_df = z_scores_df.select(
        "z",
        randomness.normal_tail(col("z")),
        randomness.chi_squared_tail(F.abs("z"), lit(4)),
    )
    for z, normal, chi_squared in tails_df.collect():
        assert normal == pytest.approx(NormalDist().cdf(-z), abs=2e-5)
        assert chi_squared == pytest.approx(
            math.exp(-abs(z) / 2) * (1 + abs(z) / 2), abs=0.01
        )


def test_random_token_flags_match_weighted_benjamini_hochberg(spark):
    rng, fdr = random.Random(3), 0.4
    alphabets = (randomness.ENCODINGS["base62"], "aeioutnsrhT1Zq7", "aeB3")
    sampled_tokens = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(18, 30)))
        for _ in range(48)
    ]
    texts = [" ".join(sampled_tokens[start::4]) for start in range(4)]
    tokens = split("text", " ")
    result_cols = transform(
        tokens, randomness.randomness
    ), randomness.flag_random_tokens(tokens, fdr)
    for words, p_values, flags in (
        documents(spark, texts).select(tokens, *result_cols).collect()
    ):
        scores = [
            None if p is None else p * (len(word) / 20) ** 2
            for word, p in zip(words, p_values)
        ]
        sorted_scores = sorted(score for score in scores if score is not None)
        threshold = max(
            (
                p
                for rank, p in enumerate(sorted_scores, 1)
                if p <= fdr * rank / len(sorted_scores)
            ),
            default=-1,
        )
        assert flags == [score is not None and score > threshold for score in scores]
