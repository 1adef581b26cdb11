"""Single-pass approximate aggregations using mergeable sketches. Only one sketch per task and group is shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    unhex,
    xxhash64,
)

from skyledger.operators.readings import READING_KEY, union_with_label, with_event_month

PERCENTILE_FRACTIONS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A sketch of 2**14 hashes is exact up to that many distinct values and has a 0.8% standard error above that.
DISTINCT_LOG_SIZE = 14
# A frequent-items sketch of this size has a count error below 0.3% of the total item count.
MAX_TRACKED_KEYS = 1024


def estimate_percentiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and approximate percentiles of all stored values per table, metric and month."""
    group_keys = ["table_name", "metric", "event_month"]
    percentiles = percentile_approx(
        "value", list(PERCENTILE_FRACTIONS.values()), PERCENTILE_ACCURACY
    )
    stats = (
        with_event_month(union_with_label(tables))
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), percentiles.alias("found"))
    )
    percentile_cols = [
        get("found", index).alias(name)
        for index, name in enumerate(PERCENTILE_FRACTIONS)
    ]
    return stats.select(*group_keys, "row_count", *percentile_cols)


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the number of distinct readings and cities per table and month."""

    def approx_distinct(*columns: str) -> Column:
        sketch = theta_sketch_agg(xxhash64(*columns), DISTINCT_LOG_SIZE)
        return theta_sketch_estimate(sketch).cast("bigint")

    return (
        with_event_month(union_with_label(tables))
        .groupBy("table_name", "event_month")
        .agg(
            count("*").alias("row_count"),
            approx_distinct(*READING_KEY).alias("approx_readings"),
            approx_distinct("city").alias("approx_cities"),
        )
        .withColumn("copies_per_reading", col("row_count") / col("approx_readings"))
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.05, margin: float = 0.005
) -> DataFrame:
    """Find keys with at least ``min_share`` of a topic's keyed messages. May include keys up to ``margin`` below."""
    threshold = min_share - margin
    top_k = math.ceil(1 / threshold)
    # The sketch takes strings; hex encoding prevents collisions between keys that are not valid UTF-8.
    frequent_keys = call_function(
        "approx_top_k", F.hex("msg_key"), lit(top_k), lit(max(top_k, MAX_TRACKED_KEYS))
    )
    by_topic = messages.where(col("msg_key").isNotNull()).groupBy("topic")
    return (
        by_topic.agg(
            count("*").alias("keyed_messages"), frequent_keys.alias("frequent")
        )
        .select("topic", "keyed_messages", inline("frequent"))
        .where(col("count") >= threshold * col("keyed_messages"))
        .select(
            "topic",
            make_valid_utf8(unhex("item").cast("string")).alias("msg_key"),
            col("count").alias("approx_count"),
            "keyed_messages",
        )
    )
