"""Tests that rows sorted per task stay bounded regardless of the session's split size. All test data is synthetic."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.maintenance.derived import LatestReadings
from skyledger.operators.readings import repartition_for_sort
from skyledger.plans.history import latest_with_copy_count
from skyledger.stores.layouts import Layout
from skyledger.stores.table import Load
from tests.building import to_multiset, column, hour, readings, records


@pytest.fixture
def one_large_split(spark, monkeypatch):
    """Return two versions each of 200 readings in one partition, with the sort limit set to 100 rows per task."""
    monkeypatch.setattr("skyledger.operators.readings.MAX_SORTED_ROWS", 100)
    rows = [
        {"city": f"c{n}", "value": version, "ingested_at": hour(version)}
        for n in range(200)
        for version in (1, 2)
    ]
    return readings(spark, rows).coalesce(1)


def test_repartition_for_sort_applies_only_to_oversized_partitions(one_large_split):
    assert (
        max(
            column(
                repartition_for_sort(one_large_split)
                .groupBy(spark_partition_id())
                .count(),
                "count",
            )
        )
        <= 100
    )
    small_partitions_df = one_large_split.repartition(4)
    assert repartition_for_sort(small_partitions_df) is small_partitions_df


def test_deduplication_repartitions_oversized_input(one_large_split, capsys):
    latest_df = latest_with_copy_count(one_large_split)
    latest_df.explain(extended=True)
    assert re.search(
        r"RepartitionByExpression .*, 8$", capsys.readouterr().out, re.MULTILINE
    )
    assert to_multiset(latest_df, "value", "copies") == {(2, 2): 200}


def test_initialize_and_upsert_repartition_oversized_input(
    spark, warehouse, one_large_split, monkeypatch, capsys
):
    original_shared_out = Layout.shared_out
    target = LatestReadings(warehouse, "latest")
    load = Load("topic", 0)

    def explain_and_repartition(layout, df, *args):
        df.explain(extended=True)
        return original_shared_out(layout, df, *args)

    monkeypatch.setattr(Layout, "shared_out", explain_and_repartition)
    target.initialize(one_large_split)
    assert re.search(
        r"RepartitionByExpression .*, 8$", capsys.readouterr().out, re.MULTILINE
    )
    target.upsert(
        records(spark, [{"city": "c0", "value": 3}, {"city": "new", "value": 4}]), load
    )
    assert re.search(
        r"RepartitionByExpression .*, 4$", capsys.readouterr().out, re.MULTILINE
    )
    assert to_multiset(target.actions(load), "value", "action") == {
        (2, "kept"): 199,
        (3, "updated"): 1,
        (4, "inserted"): 1,
    }
