"""Compare operators with brute-force Python implementations, using thresholds low enough to trigger skew handling."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, upper

from skyledger.functions.times import HOUR, to_micros
from skyledger.operators.clipping import sigma_clip
from skyledger.operators.joins import hot_keys, join_dimension, salted_join
from skyledger.operators.ordering import GroupOrder, exact_quantiles
from skyledger.operators.readings import READING_KEY
from skyledger.operators.sampling import SAMPLES_PER_SLICE, sample_for_slicing
from skyledger.operators.series import find_streaks, trailing_means
from skyledger.plans.history import revision_history
from skyledger.scratch import materialize
from tests.building import to_multiset, column, make_df, hour, readings

VALUES = {"key": "string", "place": "int", "value": "double"}


def make_groups_df(spark, groups):
    rows = [
        {"key": key, "place": n, "value": value}
        for key in groups
        for n, value in enumerate(groups[key])
    ]
    return make_df(spark, VALUES, rows)


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        "hot": [float(rng.randrange(300)) for _ in range(2000)],
        "small": [2.0, 1.0, 2.0],
        "single": [5.0],
    }


@pytest.fixture
def series():
    rng = random.Random(2)
    hours = accumulate(rng.choices([0.25, 1, 2, 3, 4, 60], [2, 30, 2, 2, 2, 1], k=500))
    values = accumulate(
        range(500), lambda value, _: value if rng.random() < 0.8 else rng.randrange(3)
    )
    return [
        {"event_time": hour(n), "value": float(value)}
        for n, value in zip(hours, values)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_all_join_strategies_match_plain_join(spark, groups, how):
    fact_df = make_groups_df(spark, groups)
    dim_df = make_df(
        spark, {"key": "string"}, [{"key": key} for key in ("hot", "small", "unused")]
    )
    dim_df = dim_df.withColumn("label", upper("key"))
    hot_df = hot_keys(fact_df, ["key"], min_slice_rows=100)
    expected = to_multiset(fact_df.join(dim_df, "key", how))
    assert column(hot_df, "key") == ["hot"]
    assert to_multiset(salted_join(fact_df, dim_df, ["key"], hot_df, how)) == expected
    assert to_multiset(join_dimension(fact_df, dim_df, ["key"], how)) == expected
    assert (
        to_multiset(join_dimension(fact_df, dim_df, ["key"], how, broadcast_bytes=0))
        == expected
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = materialize(
        session.range(0, 4000, 1, 8).select(lit(key).cast("string").alias("key")),
        "facts",
    )
    dim_df = materialize(
        session.sql("VALUES ('hot', 1), ('other', 2) AS t(key, label)"), "dimension"
    )
    joined_df = salted_join(
        fact_df, dim_df, ["key"], hot_keys(fact_df, ["key"], min_slice_rows=100), "left"
    )
    assert to_multiset(joined_df) == {(key, key and 1): 4000}
    assert (
        max(to_multiset(joined_df.withColumn("task", spark_partition_id())).values())
        <= 2000
    )


def test_running_total_lag_and_lead_span_slice_boundaries_of_hot_group(spark, groups):
    df = make_groups_df(spark, groups)
    order = GroupOrder.fitted_to(df, ["key"], ["place"], min_slice_rows=100)
    assert [row.key for row in order.cuts.collect()] == ["hot"]
    result_df = order.running_total(df, col("value"), "so_far", group_total="total")
    result_df = order.following(
        order.previous(result_df, "value", "before"), "value", "after"
    )
    assert to_multiset(result_df) == Counter(
        (key, position, value, running_total, sum(values), prev_value, next_value)
        for key, values in groups.items()
        for position, (value, running_total, prev_value, next_value) in enumerate(
            zip(values, accumulate(values), [None, *values], [*values[1:], None])
        )
    )


@pytest.mark.parametrize("slice_rows", [1500, 700, 32])
def test_row_numbers_are_independent_of_slice_count(spark, slice_rows):
    positions = [None, *range(1999)]
    df = make_df(
        spark, VALUES, [{"key": "hot", "place": position} for position in positions]
    )
    order = GroupOrder.fitted_to(df, ["key"], ["place"], slice_rows)
    assert order.cuts is not None
    assert to_multiset(order.running_total(df, lit(1), "n"), "n", "place") == Counter(
        enumerate(positions, 1)
    )


@pytest.mark.parametrize(
    ("partitions", "slices"), [(8, 4096), (10_000, 10_000), (1_000_000, 32_768)]
)
def test_slice_count_scales_with_shuffle_partitions_within_bounds(
    spark, partitions, slices
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    sample_df = sample_for_slicing(session.range(10_000_000), min_slice_rows=1)
    assert sample_df.count() / SAMPLES_PER_SLICE == pytest.approx(slices, rel=0.02)


def test_exact_quantiles_match_nearest_rank_values(spark, groups):
    df = make_groups_df(spark, groups)
    order = GroupOrder.fitted_to(df, ["key"], ["value"], min_slice_rows=100)
    assert to_multiset(
        exact_quantiles(df, order, {"p25": (1, 4), "p50": (1, 2)})
    ) == Counter(
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(len(values) / denominator) - 1]
                for denominator in (4, 2)
            ],
        )
        for key, values in groups.items()
    )


def test_revision_history_of_hot_key_is_independent_of_slicing(spark, series):
    versions = [
        {"ingested_at": row["event_time"], "value": row["value"]} for row in series
    ]
    df = readings(spark, [*versions, *versions[:50], {"city": "quiet"}])
    order = GroupOrder.fitted_to(df, READING_KEY, ["ingested_at"], min_slice_rows=20)
    assert order.cuts is not None
    assert to_multiset(revision_history(df, order)) == to_multiset(revision_history(df))


@pytest.mark.parametrize("min_readings", [1, 4])
@pytest.mark.parametrize(
    ("min_step", "max_step", "same_value"),
    [(HOUR, HOUR, True), (timedelta(0), 3 * HOUR, False)],
)
def test_streaks_are_merged_across_time_blocks(
    spark, series, min_step, max_step, same_value, min_readings
):
    streaks = [series[:1]]
    for prev_row, row in zip(series, series[1:]):
        gap_in_range = (
            min_step <= row["event_time"] - prev_row["event_time"] <= max_step
        )
        if not gap_in_range or (same_value and row["value"] != prev_row["value"]):
            streaks.append([])
        streaks[-1].append(row)
    expected = Counter()
    for streak in streaks:
        peak = max(streak, key=lambda row: row["value"])
        mean = sum(row["value"] for row in streak) / len(streak)
        if len(streak) >= min_readings:
            start = streak[0]["event_time"]
            end = streak[-1]["event_time"]
            expected[
                start, end, len(streak), peak["value"], peak["event_time"], mean
            ] += 1
    result_df = find_streaks(
        readings(spark, series),
        ["city"],
        min_step,
        max_step,
        min_readings,
        same_value,
        block=5 * HOUR,
    )
    assert to_multiset(result_df.drop("city")) == expected


def test_trailing_means_use_time_windows_and_keep_precision_after_large_spike(
    spark, series
):
    series[10]["value"] = 2.0**100
    result_rows = trailing_means(
        readings(spark, series), ["city"], lit(to_micros(8 * HOUR))
    ).collect()
    assert len(result_rows) == len(series)
    for row in result_rows:
        window = [
            point["value"]
            for point in series
            if row.event_time - 8 * HOUR < point["event_time"] <= row.event_time
        ]
        assert (row.window_count, row.window_mean) == (
            len(window),
            pytest.approx(statistics.mean(window)),
        )


@pytest.mark.parametrize("window_values", [10, 10_000])
def test_sigma_clip_removes_outliers_iteratively(spark, window_values):
    rng = random.Random(3)
    groups = {
        "never_settles": [rng.gauss(0, 1) for _ in range(200)]
        + [10.0**power for power in range(2, 9)],
        "constant_but_one": [0.5] * 30 + [-999.0],
        "high_and_steady": [1e9 + n % 3 for n in range(60)],
        "on_the_limit": [0.0] * 9 + [10.0],
        "single": [7.0],
    }
    result_rows = sigma_clip(
        make_groups_df(spark, groups), ["key"], 3, 3, window_values
    ).collect()
    assert len(result_rows) == len(groups)
    for row in result_rows:
        values, passes = groups[row.key], 0
        for _ in range(3):
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
            values, passes = inliers, passes + (len(inliers) < len(values))
        expected = (
            len(groups[row.key]),
            len(values),
            passes,
            statistics.mean(values),
            statistics.pstdev(values),
        )
        assert tuple(row)[1:] == pytest.approx(expected, rel=1e-9), row.key
