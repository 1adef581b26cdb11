"""Tests for the aggregations and shuffles in a rollback. All test data is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from skyledger import schemas
from skyledger.functions.aggregates import checksum
from skyledger.maintenance.rollback import find_bad_runs, roll_back
from skyledger.operators import joins
from skyledger.operators.readings import with_event_month
from tests.building import to_multiset, column, make_df, hour, readings, records

TOPIC = "air_quality_raw"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 100, -1])
def test_rollback_materializes_time_spans_instead_of_individual_readings(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    bad_rows = [
        {"run_id": "bad", "event_time": event_time}
        for event_time in [*map(hour, range(200)), None]
    ]
    overlapping_rows = [{"event_time": hour(n)} for n in (0, 63, 64)]
    analytic_only_rows = [
        {"event_time": hour(0.5)},
        {"event_time": hour(200)},
        {"metric": None},
        {"city": "b"},
    ]
    analytic = warehouse.analytic(TOPIC)
    lake = warehouse.lake(TOPIC)
    analytic.append(
        with_event_month(readings(spark, bad_rows[:-1] + analytic_only_rows))
    )
    lake.append(records(spark, bad_rows + overlapping_rows))
    row_counts = []
    original_materialize = joins.materialize_measured

    def spy_materialize(*args, **kwargs):
        df, metrics = original_materialize(*args, **kwargs)
        row_counts.append(metrics["count"])
        return df, metrics

    monkeypatch.setattr(joins, "materialize_measured", spy_materialize)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert roll_back(warehouse, "air_quality", records(spark, bad_rows[:1])) == {
        "analytic": 197,
        "lake": 201,
    }
    assert to_multiset(analytic.read().drop("event_month")) == to_multiset(
        readings(spark, overlapping_rows + analytic_only_rows)
    )
    assert max(row_counts) <= 6


def test_find_bad_runs_deduplicates_at_microsecond_precision_and_ignores_null_keys(
    spark,
):
    timestamps = [
        hour(0),
        hour(0) + timedelta(microseconds=1),
        *map(hour, range(1, 66)),
        datetime(1969, 12, 31, 23, 30),
    ]
    rows = [
        *({"event_time": event_time} for event_time in [*timestamps, hour(0), None]),
        {"metric": None},
    ]
    produced_counts = {"whole": len(timestamps), "short": len(timestamps) + 1}
    run_log = [
        {"feed": "air_quality", "run_id": run_id, "produced_count": count}
        for run_id, count in produced_counts.items()
    ]
    lake_df = records(
        spark, [{**row, "run_id": run_id} for row in rows for run_id in produced_counts]
    )
    assert column(
        find_bad_runs(
            lake_df, make_df(spark, schemas.FEED_RUN, run_log), "air_quality"
        ),
        "run_id",
    ) == ["short"]


def test_checksum_equals_exact_sum_of_hashes(spark):
    df = spark.range(1000)
    is_even = col("id") % 2 == 0
    hashes = [row[0] for row in df.orderBy("id").select(xxhash64("id")).collect()]
    checksums = df.agg(
        checksum("id"), checksum("id", where=is_even), checksum("id", where=lit(False))
    ).first()
    assert tuple(checksums) == (sum(hashes), sum(hashes[::2]), 0)
