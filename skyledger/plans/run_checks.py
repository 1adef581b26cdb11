"""Run completeness checks that reconcile the topics and the lake with the scheduler's run log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from skyledger.functions.times import to_utc_date, epoch_micros, to_micros
from skyledger.operators.joins import SizedDataFrame, join_dimension
from skyledger.operators.ordering import GroupOrder
from skyledger.operators.readings import READING_KEY
from skyledger.sources.runs import LOAD_DEADLINE, RUN, logged_runs
from skyledger.stores.positions import PARTITION

RUN_STATES = ("queued", "published", "success", "failed")


def _join_counts_to_run_log(
    records: DataFrame, run_log: DataFrame, join_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count records and distinct readings per run, then full outer join the counts to the run log."""
    counts = records.groupBy(*join_keys).agg(
        count("*").alias(count_col),
        count_distinct(*READING_KEY).alias("distinct_count"),
    )
    return counts.join(run_log, list(join_keys), "full").fillna(
        0, [count_col, "distinct_count"]
    )


def topic_completeness(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare produced and arrived counts for every run that is pending load or has valid messages on a topic."""
    state = col("state")
    produced = col("produced_count")
    arrived = col("arrived_count")
    status = (
        when(state.isNull(), "unlogged")
        .when(produced.isNull(), "unfinished")
        .when(arrived < produced, "short")
        .when(arrived > produced, "surplus")
        .otherwise("complete")
    )
    run_counts = _join_counts_to_run_log(
        records, logged_runs(runs), RUN, "arrived_count"
    )
    runs_to_report = run_counts.where((arrived > 0) | (state == "published"))
    return runs_to_report.select(
        *RUN, produced, arrived, "distinct_count", status.alias("status")
    )


def lake_completeness(lake: DataFrame, runs: DataFrame, feed: str) -> DataFrame:
    """Compare produced and stored counts for every finished run of a feed and every run in its lake.

    The ``short`` status uses the distinct reading count so that duplicate rows cannot mask missing ones.
    """
    state = col("state")
    produced = col("produced_count")
    stored = col("stored_count")
    finished_runs = logged_runs(
        runs.where((col("feed") == feed) & state.isin("success", "failed"))
    )
    status = (
        when(state.isNull(), "unlogged")
        .when(produced.isNull(), "unfinished")
        .when((stored == 0) & (produced > 0), "missing")
        .when(col("distinct_count") < produced, "short")
        .when(stored > produced, "surplus")
        .otherwise("complete")
    )
    run_counts = _join_counts_to_run_log(
        lake, finished_runs, ["run_id"], "stored_count"
    )
    return run_counts.select(
        "run_id", state, produced, stored, "distinct_count", status.alias("status")
    )


def arrival_status(
    arrivals: DataFrame,
    pending_runs: SizedDataFrame,
    deadline: timedelta = LOAD_DEADLINE,
) -> DataFrame:
    """Report when each pending run's last expected message arrived and whether it met the deadline.

    ``arrivals`` holds a ``messages`` count per run and ``appended_at``, which may be split across several rows.
    """
    arrivals = pending_runs.joined_to(
        arrivals.select(*RUN, "appended_at", "messages"), RUN
    )
    per_timestamp = arrivals.groupBy(*RUN, "produced_count", "appended_at").agg(
        F.sum("messages").alias("messages")
    )
    running_totals = GroupOrder.fitted_to(arrivals, RUN, ["appended_at"]).running_total(
        per_timestamp, col("messages"), "so_far"
    )
    progress = running_totals.groupBy(*RUN).agg(
        F.sum("messages").alias("arrived_count"),
        F.min("appended_at").alias("first_at"),
        F.min(when(col("so_far") >= col("produced_count"), col("appended_at"))).alias(
            "completed_at"
        ),
    )
    elapsed = epoch_micros("completed_at") - epoch_micros("first_at")
    status = (
        when(elapsed.isNull(), "incomplete")
        .when(elapsed <= to_micros(deadline), "on_time")
        .otherwise("overdue")
    )
    joined = pending_runs.rows.join(progress, list(RUN), "left").fillna(
        0, ["arrived_count"]
    )
    return joined.select(
        "feed",
        "run_id",
        "arrived_count",
        "first_at",
        "completed_at",
        status.alias("status"),
    )


def daily_run_states(runs: DataFrame) -> DataFrame:
    """Count runs by state per feed and day, zero-filling days without runs between a feed's first and last run."""
    daily_counts = runs.groupBy("feed", to_utc_date("started_at").alias("day")).agg(
        count("*").alias("run_count"),
        *[count_if(col("state") == state).alias(state) for state in RUN_STATES],
        F.sum("produced_count").alias("produced_count"),
    )
    date_spine = daily_counts.groupBy("feed").agg(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return date_spine.join(daily_counts, ["feed", "day"], "left").fillna(0)


def partition_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Report consumer lag, committed offset expiry and the most frequent key's share per topic partition."""
    offset = col("msg_offset")
    committed_offset = col("committed_offset")
    is_pending = committed_offset.isNull() | (offset >= committed_offset)
    messages_with_offsets = join_dimension(
        messages.drop("msg_value"), offsets, PARTITION, "left"
    )
    per_key = messages_with_offsets.groupBy(
        *PARTITION, committed_offset, "msg_key"
    ).agg(
        count("*").alias("messages"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
        count_if(is_pending).alias("pending"),
        F.min(when(is_pending, col("appended_at"))).alias("oldest"),
    )
    top_key_count = F.max(
        when(col("msg_key").isNotNull(), col("messages")).otherwise(0)
    )
    return per_key.groupBy(*PARTITION).agg(
        F.sum("messages").alias("message_count"),
        (F.max("highest") + 1).alias("end_offset"),
        F.max(committed_offset).alias("committed_offset"),
        F.sum("pending").alias("pending_count"),
        F.min("oldest").alias("oldest_pending_at"),
        coalesce(F.max(committed_offset) < F.min("lowest"), lit(False)).alias(
            "expired"
        ),
        (top_key_count / F.sum("messages")).alias("top_key_share"),
    )


def with_key_position(messages: DataFrame) -> DataFrame:
    """Add ``key_position``, a 1-based row number per topic and key ordered by offset, or null for null keys."""
    keyed = messages.withColumn("key", coalesce(F.hex("msg_key"), lit("none")))
    order = GroupOrder.fitted_to(
        keyed, ["topic", "key"], ["msg_offset", "partition_no"]
    )
    numbered = order.running_total(keyed, lit(1), "key_position").drop("key")
    return numbered.withColumn(
        "key_position", when(col("msg_key").isNotNull(), col("key_position"))
    )
