"""Tests for the per-row cost of analytic table writes and status checks. All test data is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from skyledger import schemas
from skyledger.plans.store_checks import table_status
from skyledger.stores import layouts
from tests.building import CITIES, to_multiset, make_df, hour, readings


@pytest.mark.parametrize(
    ("count", "months", "is_shuffled"),
    [(1_000_000, 3, False), (1_000_000, 12, True), (5_000_000, 3, True)],
)
def test_analytic_write_shuffles_only_to_avoid_small_files_or_large_sorts(
    spark, capsys, count, months, is_shuffled
):
    columns = {
        "city": lit("a"),
        "event_time": lit(hour(0)),
        "event_month": 202601 + col("id") % months,
    }
    layouts.ANALYTIC.shared_out(
        spark.range(count, numPartitions=2).withColumns(columns), count
    ).explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled


def test_table_status_aggregates_by_city_before_union(spark, capsys):
    tables = {
        "a": readings(spark, [{}, {}, {"city": "unlisted"}]),
        "b": readings(spark, [{"ingested_at": hour(-1)}]),
    }
    status_df = table_status(
        tables, tables, make_df(spark, schemas.CITY, CITIES), hour(24)
    )
    status_df.explain()
    assert "HashAggregate(keys=[city#" in capsys.readouterr().out
    assert to_multiset(status_df) == {
        ("a", 3, hour(24), 3, 1, 0, 1): 1,
        ("b", 1, hour(-1), 1, 0, 1, 1): 1,
    }
