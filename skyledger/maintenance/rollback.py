"""Roll back partially loaded or double-loaded runs from both stores so they can be re-ingested without duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    isnotnull,
    lit,
    nvl,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.times import (
    SECOND,
    epoch_micros,
    to_micros,
    count_whole_intervals,
)
from skyledger.maintenance.waves import PARTITIONS_PER_BATCH, RowDeletion
from skyledger.operators.joins import SizedDataFrame
from skyledger.operators.readings import SERIES_KEY, has_hour_bit, with_hour_bit
from skyledger.sources.feeds import TOPIC_SUFFIX
from skyledger.stores.layouts import Layout
from skyledger.stores.warehouse import Warehouse, table_prefix


def find_bad_runs(lake_df: DataFrame, runs: DataFrame, feed: str) -> DataFrame:
    """Return the IDs of runs with fewer distinct readings in the lake than produced, or at least twice as many rows."""
    produced_counts = (
        runs.where((col("feed") == feed) & (col("produced_count") > 0))
        .groupBy("run_id")
        .agg(
            F.min("produced_count").alias("least"),
            F.max("produced_count").alias("most"),
        )
    )
    span_stats = (
        with_hour_bit(lake_df)
        .groupBy("run_id", *SERIES_KEY, "span")
        .agg(count("*").alias("rows"), bit_or("hour_bit").alias("hours"))
    )
    reading_count = when(isnotnull("city") & isnotnull("metric"), bit_count("hours"))
    stored_counts = span_stats.groupBy("run_id").agg(
        F.sum("rows").alias("rows"), zeroifnull(F.sum(reading_count)).alias("readings")
    )
    is_bad = (col("readings") < col("most")) | (col("rows") >= 2 * col("least"))
    return stored_counts.join(produced_counts, "run_id").where(is_bad).select("run_id")


def roll_back(
    warehouse: Warehouse,
    feed: str,
    run_ids: DataFrame,
    partitions_per_batch: int = PARTITIONS_PER_BATCH,
) -> dict[str, int]:
    """Delete the given runs from a feed's lake and analytic table, and return the number of rows deleted from each.

    The analytic table has no ``run_id``. Its rows are deleted if their reading key and ingestion time match a lake row
    being deleted and no retained one. It is therefore processed first, while those lake rows still exist. Run IDs are
    persisted until both stores are done, so the next call also completes an interrupted rollback.
    """
    topic = feed + TOPIC_SUFFIX
    lake = warehouse.lake(topic)
    pending_rollbacks = warehouse.table(
        f"{table_prefix(topic)}_rollback", Layout({"run_id": "string"}, shuffled=False)
    )
    runs = _materialize_removal_keys(
        run_ids.select("run_id").union(pending_rollbacks.read()).distinct()
    )
    if not runs.count:
        return {"analytic": 0, "lake": 0}
    pending_rollbacks.replace_partitions(runs.rows)

    copies = SizedDataFrame.written(
        _find_copies_exclusive_to_runs(runs, lake.read()), "copies"
    )
    removed_counts = {
        "analytic": RowDeletion(
            warehouse.analytic(topic), _build_copy_removal_marker(copies)
        ).apply(partitions_per_batch),
        "lake": RowDeletion(lake, _build_run_removal_marker(runs)).apply(
            partitions_per_batch
        ),
    }
    pending_rollbacks.replace_partitions(runs.rows.limit(0))
    return removed_counts


def _find_copies_exclusive_to_runs(
    runs: SizedDataFrame, lake_df: DataFrame
) -> DataFrame:
    """Return, for each ``copy`` key, a bitmask of the ``hours`` that appear only in the given runs."""
    is_removed = col("is_removed")
    hour_bit = col("hour_bit")
    removed_mask, retained_mask = (
        bit_or(when(condition, hour_bit).otherwise(0))
        for condition in (is_removed, ~is_removed)
    )
    exclusive_mask = removed_mask.bitwiseAND(bitwise_not(retained_mask)).alias("hours")
    return (
        _with_copy_keys(_build_run_removal_marker(runs)(lake_df))
        .groupBy("copy")
        .agg(exclusive_mask)
        .where(col("hours") != 0)
    )


def _with_copy_keys(df: DataFrame) -> DataFrame:
    """Add ``hour_bit`` and the join keys ``fetch`` (city, ingestion second) and ``copy`` (fetch, metric, span)."""
    event_seconds, ingested_seconds = (
        count_whole_intervals(epoch_micros(name), SECOND)
        for name in ("event_time", "ingested_at")
    )
    keyed_df = with_hour_bit(df, event_seconds * to_micros(SECOND)).withColumn(
        "fetch", struct("city", ingested_seconds.alias("at"))
    )
    # Rows with a null event time share the null span and a default bit, so they match each other.
    return keyed_df.withColumns(
        {"copy": struct("fetch", "metric", "span"), "hour_bit": nvl("hour_bit", lit(1))}
    )


def _build_copy_removal_marker(
    copies: SizedDataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that sets ``is_removed`` on rows matching ``copies``.

    If ``copies`` is too large to broadcast but its ``fetch`` keys are not, only rows with those keys are shuffled.
    """

    def mark_removed(df: DataFrame) -> DataFrame:
        return copies.joined_in_one_pass(df, ["copy"], "left").withColumn(
            "is_removed", has_hour_bit("hours")
        )

    if copies.is_small:
        return lambda df: mark_removed(_with_copy_keys(df))
    fetch_keys = SizedDataFrame.written(
        copies.rows.select("copy.fetch").distinct(), "fetches"
    )
    if not fetch_keys.is_small:
        return lambda df: mark_removed(_with_copy_keys(df))

    def mark_removed_with_prefilter(df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            fetch_keys.joined_to(_with_copy_keys(df), ["fetch"], how)
            for how in ("left_semi", "left_anti")
        )
        return (
            mark_removed(matched_df)
            .drop("hours")
            .unionByName(unmatched_df.withColumn("is_removed", lit(False)))
        )

    return mark_removed_with_prefilter


def _materialize_removal_keys(keys: DataFrame) -> SizedDataFrame:
    return SizedDataFrame.written(keys.withColumn("is_removed", lit(True)), "to-remove")


def _build_run_removal_marker(runs: SizedDataFrame) -> Callable[[DataFrame], DataFrame]:
    return lambda df: runs.joined_to(df, ["run_id"], "left").fillna(
        False, ["is_removed"]
    )
