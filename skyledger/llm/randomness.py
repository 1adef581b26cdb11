"""Distinguish random tokens, such as keys, from words, names and paths, using only column expressions.

A token's encoding is inferred from its characters. All tests share the same null hypothesis: that the characters
were drawn uniformly and independently from that encoding's alphabet. A token is considered random unless the
tests reject this hypothesis.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    log2,
    position,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.functions.expressions import let

# Encodings and their alphabets, smallest first. Each alphabet is sorted by code point.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}

# Character classes whose frequencies distinguish words: digits, vowels, upper- and lowercase consonants, punctuation.
CHAR_CLASSES = ("0-9", "AEIOUaeiou", "B-DF-HJ-NP-TV-Z", "b-df-hj-np-tv-z", "+/_-")

# Below these thresholds, the tests have too little statistical power for a pass to be meaningful.
MIN_LENGTH = 20
MIN_BITS = 96


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that covers the token. Single-case and capitalized words give null."""
    alphabet = when(token.rlike(r"^(?:[A-Z]?[a-z]+|[A-Z]+)\z"), lit(None))
    for symbols in ENCODINGS.values():
        alphabet = alphabet.when(token.rlike(rf"^[{symbols}]+\z"), symbols)
    return alphabet


def p_values(token: Column, alphabet: Column) -> Column:
    """Test a token and return a struct of the p-values ``symbols``, ``kinds``, ``runs`` and ``serial``."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")
    centred_ranks = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )

    def multiply_adjacent(values: Column) -> Column:
        num_pairs = size(values) - 1
        return zip_with(
            F.slice(values, 1, num_pairs),
            F.slice(values, 2, num_pairs),
            lambda left, right: left * right,
        )

    def run_tests(products: Column) -> Column:
        # Adjacent symbols are on opposite sides of the alphabet's midpoint if and only if their product is negative.
        crossings = size(F.filter(products, lambda product: product < 0))
        runs_z = (F.abs(2.0 * crossings - (length - 1)) - 1) / sqrt(length - 1)
        serial_z = (
            F.abs(_total(products))
            / ((alphabet_size * alphabet_size - 1) / 12)
            / sqrt(length - 1)
        )
        return struct(
            _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
            _char_class_uniformity_p_value(token, alphabet).alias("kinds"),
            least(2 * normal_tail(runs_z), lit(1.0)).alias("runs"),
            least(2 * normal_tail(serial_z), lit(1.0)).alias("serial"),
        )

    return let(let(centred_ranks, multiply_adjacent), run_tests)


def randomness(token: Column) -> Column:
    """Combine the p-values of all tests by Simes' rule. Return null if the token has no encoding or is too short."""

    def combine_p_values(results: Column) -> Column:
        sorted_p_values = sort_array(
            array(
                results["symbols"], results["kinds"], results["runs"], results["serial"]
            )
        )
        return array_min(
            transform(sorted_p_values, lambda p, index: p * 4 / (index + 1))
        )

    def score_if_testable(alphabet: Column) -> Column:
        is_testable = (F.length(token) >= MIN_LENGTH) & (
            F.length(token) * log2(F.length(alphabet)) >= MIN_BITS
        )
        return when(is_testable, let(p_values(token, alphabet), combine_p_values))

    return let(infer_alphabet(token), score_if_testable)


def flag_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    """Flag each token in an array that is testable and whose null hypothesis of randomness is not rejected.

    Uses the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006), which keeps the expected
    fraction of truly random tokens among the rejections below the given rate. Weights are inversely proportional to
    squared length: the tests rarely miss structure in a long token, so it needs little of the error budget.
    """

    def compute_weighted_p_value(token: Column) -> Column:
        return randomness(token) * F.pow(F.length(token) / MIN_LENGTH, 2)

    def find_step_up_threshold(sorted_scores: Column) -> Column:
        significant = F.filter(
            sorted_scores,
            lambda p, index: p
            <= false_discovery_rate * (index + 1) / size(sorted_scores),
        )
        return coalesce(array_max(significant), lit(-1.0))

    def flag_above_threshold(scores: Column) -> Column:
        threshold = let(sort_array(array_compact(scores)), find_step_up_threshold)
        return let(
            threshold,
            lambda cutoff: transform(
                scores, lambda p: coalesce(p > cutoff, lit(False))
            ),
        )

    return let(transform(tokens, compute_weighted_p_value), flag_above_threshold)


def normal_tail(z: Column) -> Column:
    """Approximate the probability that a standard normal variable exceeds ``z`` (Abramowitz and Stegun, 26.2.16)."""

    def approximate_tail(value: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(value))
        density = exp(-value * value / 2) / math.sqrt(2 * math.pi)
        upper_tail = density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        return when(value >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the probability that a chi-squared variable exceeds ``statistic`` (Wilson-Hilferty)."""
    variance = 2 / (9 * dof)
    return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the symbol counts.

    A key is often shorter than its alphabet. The statistic is then more skewed than the asymptotic distribution, so
    it is compared against a chi-squared distribution matched to its exact first three moments.
    """
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    centred_statistic = (
        _total(squared_counts) * alphabet_size / length - length - (alphabet_size - 1)
    )
    scale = 1 + (alphabet_size - 6) / (2 * length)
    matched_dof = (alphabet_size - 1) * (1 - 1 / length) / (scale * scale)
    return let(
        matched_dof, lambda dof: chi_squared_tail(dof + centred_statistic / scale, dof)
    )


def _char_class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's test over ``CHAR_CLASSES``. Pooling symbols gives power on short tokens too."""

    def compute_frequency(text: Column, char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", "")) / F.length(text)

    def compute_p_value(cells: Column) -> Column:
        terms = transform(
            cells,
            lambda cell: F.pow(cell["found"] - cell["expected"], 2) / cell["expected"],
        )
        dof = size(cells) - 1
        return when(
            dof > 0, chi_squared_tail(F.length(token) * _total(terms), dof)
        ).otherwise(1.0)

    frequencies = [
        struct(
            compute_frequency(token, char_class).alias("found"),
            compute_frequency(alphabet, char_class).alias("expected"),
        )
        for char_class in CHAR_CLASSES
    ]
    return let(
        F.filter(array(*frequencies), lambda cell: cell["expected"] > 0),
        compute_p_value,
    )
