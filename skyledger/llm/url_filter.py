"""Allow or block URLs by rule, falling back to boosted trees on URL features when no rule matches.

Parsing, training and scoring use column expressions and aggregations only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    try_divide,
    when,
)

from skyledger.functions.expressions import (
    built_once,
    with_columns_evaluated_once,
    let,
    alias_columns,
)
from skyledger.llm.boosting import BINS, BoostingParams, Ensemble, to_bin, fit_trees
from skyledger.operators.joins import SizedDataFrame

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of gambling, adult, pharma spam and tracking sites.
UNWANTED_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "lottery",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)

# Pseudo-count that smooths each suffix's block rate toward the global rate, limiting target leakage for rare suffixes.
_PRIOR_URLS = 20
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    text, pattern = coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)"
    return {
        "host": translate(
            regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase
        ),
        "path": regexp_extract(text, pattern, 2),
    }


def label_by_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak labels in place of reviewed ones: a ``url`` is ``blocked`` if any word of its host is a keyword."""
    host_words = split(split_url(col("url"))["host"], "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with the training set's block statistics per host suffix and file extension."""

    trees: Ensemble
    suffixes: SizedDataFrame
    blocked_share: float


def fit_url_model(
    labelled_df: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train on all rows with a non-null ``url`` and boolean ``blocked`` label, without deduplicating them.

    If there are no such rows, the model allows every URL.
    """
    urls = _with_url_parts(labelled_df.select("url", "blocked").dropna())
    by_suffix = urls.select(
        explode(array(*_SUFFIX_COLUMNS)).alias("suffix"), "blocked"
    ).groupBy("suffix")
    suffix_stats = SizedDataFrame.written(
        by_suffix.agg(count("*").alias("seen"), count_if("blocked").alias("hits")),
        "suffixes",
        share=try_divide(F.sum("hits"), F.sum("seen")),
    )
    base_rate = suffix_stats.measures["share"] or 0.0
    train_df, feature_cols = _with_features(urls, suffix_stats, base_rate)
    return UrlModel(
        fit_trees(train_df, feature_cols, "blocked", params), suffix_stats, base_rate
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` for each page.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to ``ALLOW`` or ``BLOCK``. A rule matches URLs
    on that host or its subdomains whose path starts with the prefix. The longest matching rule applies, with ties
    going to the first. If none matches, ``rule`` is null and the verdict comes from the model. A null URL is scored
    as an empty string. Other columns are ignored.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule says either {ALLOW!r} or {BLOCK!r}")
    urls, _ = _with_features(
        _with_url_parts(pages.select("page_id", "url")),
        model.suffixes,
        model.blocked_share,
    )
    scored_df = urls.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "block_score": model.trees.probability(),
        }
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    blocked_by_model = when(col("rule").isNull(), col("block_score") > block_threshold)
    verdict = when(
        blocked_by_model.otherwise(col("rule").isin(block_rules)), BLOCK
    ).otherwise(ALLOW)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        return when(host_matches & col("path").startswith(slash + path), rule)

    return coalesce(
        *map(match_rule, sorted(rules, key=len, reverse=True)), lit(None).cast("string")
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add host, path and suffix columns. Path suffixes keep the leading dot so both kinds can share a lookup table."""
    parsed_df = df.select("*", *alias_columns(split_url(col("url")))).withColumn(
        "url", coalesce("url", lit(""))
    )
    extension = lower(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1))
    return parsed_df.withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "path_suffix": concat(lit("."), extension),
        }
    )


def _with_features(
    urls: DataFrame, suffix_stats: SizedDataFrame, base_rate: float
) -> tuple[DataFrame, list[str]]:
    features = dict(_lexical_features())
    for suffix in _SUFFIX_COLUMNS:
        urls = suffix_stats.joined_to(
            urls,
            [suffix],
            "left",
            suffix=suffix,
            seen=f"{suffix}_seen",
            hits=f"{suffix}_hits",
        )
        num_urls, num_blocked = (
            coalesce(f"{suffix}_{stat}", lit(0)) for stat in ("seen", "hits")
        )
        features[f"{suffix}_rate"] = to_bin(
            BINS * (num_blocked + _PRIOR_URLS * base_rate) / (num_urls + _PRIOR_URLS)
        )
        features[f"{suffix}_popularity"] = to_bin(log2(num_urls + 1))
    return with_columns_evaluated_once(urls, **features), list(features)


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character, or 0 if it is empty."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return when(
        text != "",
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term),
    ).otherwise(0.0)


@built_once
def _lexical_features() -> dict[str, Column]:
    """Build the binned lexical URL features, scaled to make use of the bin range."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, regex: str) -> Column:
        return regexp_count(text, lit(regex))

    features = {
        "path_depth": count_matches(path, "[^/]+"),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "host_suffix_length": length("host_suffix"),
        "parameters": count_matches(query, "[^&;]+"),
    }
    for name, text in {"url": url, "host": host, "path": path, "query": query}.items():
        features[f"{name}_length"] = 6 * log2(length(text) + 1)
    for name, text in {"url": url, "host": host}.items():
        features[f"{name}_digit_ratio"] = BINS * try_divide(
            count_matches(text, "[0-9]"), length(text)
        )
        features[f"{name}_entropy"] = 10 * entropy(text)
    return {name: to_bin(value) for name, value in features.items()}
