"""Mixing sources to target weights by systematic sampling (Madow, 1949), using only DataFrame operations.

Within a source, the cumulative sum of expected copy counts assigns each document an interval. After adding a
single random offset, a document is emitted once for each integer in its interval. Because documents are sorted by
size, a source's sampled word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skyledger.llm.tables import unique_column_name, join_decisions
from skyledger.llm.words import WORD_PATTERN
from skyledger.operators.joins import SizedDataFrame
from skyledger.operators.ordering import GroupOrder
from skyledger.scratch import materialize, materialize_measured
from skyledger.session import get_shuffle_partitions

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(24,12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a corpus, with sizes measured in words.

    ``weights`` is either a mapping from source (None for null) to weight, where unlisted sources get weight 0, or a
    sequence cycled over the sources in code point order, null last. The total budget, ``budget`` times the corpus size,
    is allocated by weight. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, source-level ``source_size`` and ``target``, and ``copies``.

    Null text counts as zero words, null is treated as its own source, and sources with no words are not sampled.
    Rows with the same ID, source and text are all counted and get the same number of copies. Other columns are
    ignored. The plan is deterministic for the given documents and config.
    """
    expanded_df = _sample_copy_counts(documents, config).withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    )
    return expanded_df.select(
        "identity.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each document as many times as its copy count in ``plan_mix``, preserving all columns."""
    sampled_df = (
        _sample_copy_counts(documents, config)
        .where(col("copies") > 0)
        .select("identity", "copies")
    )
    joined_df, copies_col = join_decisions(
        documents, _document_key(), SizedDataFrame.written(sampled_df, "copies")
    )
    index_col = unique_column_name(joined_df, "copy")
    return joined_df.withColumn(index_col, explode(sequence(lit(1), copies_col))).drop(
        index_col, copies_col
    )


def _source_key() -> Column:
    """Build a non-null key for the source that sorts the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-"))


def _document_key() -> Column:
    return struct("doc_id", xxhash64(_source_key(), "text").alias("content"))


def _sample_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes_df = documents.select(
        _document_key().alias("identity"), "source", word_count.alias("size")
    )
    distinct_df, metrics = materialize_measured(
        sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("repeats")), "sizes"
    )
    distinct_df = distinct_df.withColumns(
        {"key": _source_key(), "lot": xxhash64(lit(config.seed), "identity")}
    )

    with_targets_df = _compute_source_targets(distinct_df, config).joined_to(
        distinct_df, ["key"]
    )
    rows_per_slice = metrics["count"] // get_shuffle_partitions(documents.sparkSession)
    order = GroupOrder.fitted_to(distinct_df, ["key"], ["size", "lot"], rows_per_slice)
    cumulative_df = order.running_total(with_targets_df, col("expected"), "up_to")
    offset = (pmod(xxhash64(lit(config.seed), "key"), lit(10**12)) / 10**12).cast(
        _DECIMAL_TYPE
    )
    end = col("up_to") + offset
    return cumulative_df.withColumn(
        "copies", (floor(end) - floor(end - col("expected"))).cast("long")
    )


def _compute_source_targets(documents: DataFrame, config: MixConfig) -> SizedDataFrame:
    """Compute each source's size, target word count and ``expected`` number of copies per document."""
    sizes_df = documents.groupBy("key").agg(
        F.sum(col("size") * col("repeats")).alias("source_size")
    )
    sources, metrics = materialize_measured(
        sizes_df, "sources", words=F.sum("source_size")
    )
    sources = _with_weights(sources, config.weights)
    words_per_weight = _solve_words_per_weight(
        sources, config.budget * (metrics["words"] or 0), config.max_epochs
    )
    target = least(
        words_per_weight * col("weight"), float(config.max_epochs) * col("source_size")
    )
    expected_copies = coalesce(try_divide(target, "source_size"), lit(0.0)).cast(
        _DECIMAL_TYPE
    )
    targets_df = sources.select(
        "key", "source_size", target.alias("target"), expected_copies.alias("expected")
    )
    return SizedDataFrame.written(targets_df, "targets")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["-" if source is None else f"+{source}" for source in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "key"), lit(0.0))
        )
    single_group_df = materialize(sources.withColumn("all", lit(True)), "sources")
    ranked_df = GroupOrder.fitted_to(single_group_df, ["all"], ["key"]).running_total(
        single_group_df, lit(1), "rank"
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return materialize(
        ranked_df.select(*sources.columns, weight.alias("weight")), "sources"
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Solve by water-filling: allocate by weight, cap sources at their limit, and repeat until no more are capped."""
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (
            words_per_weight * col("weight") >= float(max_epochs) * col("source_size")
        )
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_capped_count = capped_count
