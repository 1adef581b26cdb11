"""Compare sketch estimates with exact counts, at a cardinality high enough to force approximation."""

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from skyledger.functions.times import from_epoch_micros
from skyledger.plans import estimates

NUM_ROWS = 200_000


@pytest.fixture
def table(spark):
    """Return 100,000 readings for 20,000 cities, each stored twice. Values are a permutation of ``range(NUM_ROWS)``."""
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        (row_id % 20_000).cast("string").alias("city"),
        lit("pm2_5").alias("metric"),
        from_epoch_micros(row_id % 100_000).alias("event_time"),
        (row_id * 7919 % NUM_ROWS).cast("float").alias("value"),
    )


def test_percentiles_are_input_values_within_rank_tolerance(table):
    (row,) = estimates.estimate_percentiles({"t": table}).collect()
    assert row.row_count == NUM_ROWS
    for name, fraction in estimates.PERCENTILE_FRACTIONS.items():
        assert row[name].is_integer() and row[name] / NUM_ROWS == pytest.approx(
            fraction, abs=0.002
        )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(table):
    base, doubled = (
        estimates.estimate_distinct_counts({"a": table, "b": table.union(table)})
        .orderBy("table_name")
        .collect()
    )
    assert (base.approx_readings, base.approx_cities) == pytest.approx(
        (100_000, 20_000), rel=0.05
    )
    assert (doubled.approx_readings, doubled.approx_cities) == (
        base.approx_readings,
        base.approx_cities,
    )
    assert doubled.copies_per_reading == 2 * NUM_ROWS / base.approx_readings


def test_finds_heavy_hitters_in_long_tailed_distribution(spark):
    bucket = col("id") % 100
    key = (
        when(bucket < 33, "湖")
        .when(bucket < 38, "just heavy")
        .when(col("id") % 1000 >= 961, "light")
    )
    keyed_df = spark.range(NUM_ROWS).select(
        coalesce(key, col("id").cast("string")).cast("binary").alias("msg_key")
    )
    messages_df = keyed_df.union(spark.range(NUM_ROWS).select(lit(None))).withColumn(
        "topic", lit("t")
    )
    heavy_hitters = estimates.find_heavy_hitters(messages_df).collect()
    assert {row.keyed_messages for row in heavy_hitters} == {NUM_ROWS}
    expected = {"湖": 0.33 * NUM_ROWS, "just heavy": 0.05 * NUM_ROWS}
    assert {row.msg_key: row.approx_count for row in heavy_hitters} == pytest.approx(
        expected, abs=0.01 * NUM_ROWS
    )
