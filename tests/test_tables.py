"""Tests that table writes can be interrupted at any point and safely retried."""

from collections import Counter
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from skyledger.operators.readings import with_event_month
from skyledger.stores import table as tables
from skyledger.stores.catalog import CatalogEntry, safe_identifier
from skyledger.stores.table import Load
from skyledger.stores.warehouse import Warehouse
from tests.building import (
    EDGE_CASE_NAMES,
    to_multiset,
    column,
    hour,
    readings,
    records,
    stopping,
    list_stored_files,
)

TOPIC = "air_quality_raw"


def test_table_reads_as_empty_before_first_write(warehouse):
    table = warehouse.analytic(TOPIC)
    assert table.read().isEmpty() and not table.exists()
    assert dict(table.read().dtypes) == table.layout.columns


def test_city_filter_prunes_lake_partitions(spark, warehouse):
    lake = warehouse.lake(TOPIC)
    unsafe_names = ["", "long " * 60, "only like a stand-in~" + "0" * 64]
    lake.append(records(spark, [{"city": city} for city in [*"abcdef", *unsafe_names]]))
    for city in ["a", *unsafe_names]:
        city_df = lake.read().where(col("city") == city)
        assert column(city_df, "city") == [city]
        assert len(city_df.inputFiles()) <= 1 + len(unsafe_names)


def test_analytic_files_are_partitioned_by_month_and_sorted(spark, warehouse):
    rows = [
        {"city": city, "event_time": hour(n), "metric": metric}
        for n in (50, 47, 48, 1)
        for metric in ("pm2_5", "ozone")
        for city in "ba"
    ]
    table = warehouse.analytic(TOPIC)
    table.append(with_event_month(readings(spark, rows)))
    assert {file.parent.name for file in list_stored_files(table)} == {
        "event_month=202601",
        "event_month=202602",
    }
    for file in list_stored_files(table):
        sort_keys = [
            (row["city"], row["event_time"], row["metric"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("listed", [1, tables.MAX_LISTED_PARTITIONS])
def test_reads_matching_partitions_regardless_of_listing_limit(
    spark, warehouse, monkeypatch, listed
):
    monkeypatch.setattr(tables, "MAX_LISTED_PARTITIONS", listed)
    table = warehouse.analytic(TOPIC)
    df = with_event_month(
        readings(spark, [{"event_time": hour(n)} for n in (0, 48, 999)])
    )
    table.append(df)
    assert column(
        table.read_beside(df.where("event_month != 202602")), "event_month"
    ) == [202601, 202603]
    assert table.read_beside(df.limit(0)).isEmpty()


def test_retried_load_appends_only_missing_rows(spark, warehouse):
    lake = warehouse.lake(TOPIC)
    rows = [{"value": 1.0, "unit": None}] * 3 + [{"value": 2.0}]
    lake.append(records(spark, rows[:2]), Load("hourly_weather", 0))
    for _ in range(2):
        lake.append(records(spark, rows), Load("hourly_weather", 0))
    assert column(lake.read(), "value") == [1, 1, 1, 2]
    lake.append(records(spark, rows), Load("hourly_weather", 1))
    assert lake.read().count() == 8


def test_append_replace_and_drop_handle_edge_case_city_names(spark, any_warehouse):
    lake = any_warehouse.lake(TOPIC)
    df = records(spark, [{"city": city, "value": 1.0} for city in EDGE_CASE_NAMES])
    lake.append(df)
    lake.replace_partitions(
        lake.read().where(col("city") != "Aldby").withColumn("value", lit(2.0))
    )
    lake.append(df)
    expected_after_replace = Counter(
        (city, 1.0 if city == "Aldby" else 2.0) for city in EDGE_CASE_NAMES
    )
    assert to_multiset(
        lake.read(), "city", "value"
    ) == expected_after_replace + to_multiset(df, "city", "value")
    lake.drop_partitions((city, "air_quality") for city in EDGE_CASE_NAMES[1:])
    assert column(lake.read(), "city") == ["Aldby", "Aldby"]


@pytest.mark.parametrize(
    ("method", "done", "values"),
    [
        ("set_properties", False, [1, 1]),
        ("drop_partitions", False, [1, 2]),
        ("drop_partitions", True, [1, 2]),
        ("add_partitions", True, [1, 2]),
    ],
)
def test_interrupted_partition_replacement_is_atomic(
    spark, any_warehouse, method, done, values
):
    lake = any_warehouse.lake(TOPIC)
    lake.append(records(spark, [{"city": city, "value": 1.0} for city in "ab"]))
    with stopping(CatalogEntry, method, done=done):
        lake.replace_partitions(records(spark, [{"city": "a", "value": 2.0}]))
    assert column(lake.read(), "value") == values
    lake.append(records(spark, [{"city": "a", "value": 3.0}]))
    assert column(spark.table(lake.name), "value") == [*values, 3]


def test_persistent_warehouse_retains_and_lists_superseded_files(spark, lasting):
    lake = lasting.lake(TOPIC)
    lasting.landing().create_if_absent()
    lake.append(
        records(
            spark, [{"city": city} for city in ("kept / 湖", "replaced", "dropped")]
        )
    )
    original_files = list_stored_files(lake)
    lake.replace_partitions(records(spark, [{"city": "replaced", "value": 2.0}]))
    lake.drop_partitions([("dropped", "air_quality")])
    lake.append(records(spark, [{"city": "dropped", "value": 3.0}]))
    assert original_files < list_stored_files(lake)
    assert to_multiset(lake.read(), "city", "value") == {
        ("kept / 湖", 12.5): 1,
        ("replaced", 2.0): 1,
        ("dropped", 3.0): 1,
    }
    superseded_paths = sorted(
        f"file:{file}" for file in original_files if "kept" not in str(file)
    )
    assert column(lasting.superseded_files(), "file_path") == superseded_paths


def test_open_rejects_existing_warehouse_not_registered_in_catalog(spark, lasting):
    assert (
        Warehouse.open(spark, lasting.database, lasting.location).database
        == lasting.database
    )
    with pytest.raises(RuntimeError, match="metastore"):
        Warehouse.open(spark, f"other_{uuid4().hex}", lasting.location)


def test_open_rejects_mismatched_warehouse_location(spark, lasting):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse.open(spark, lasting.database, f"{lasting.location}-other")


def test_replace_partitions_rejects_managed_table_in_persistent_warehouse(
    spark, lasting
):
    lake = lasting.lake(TOPIC)
    df = records(spark, [{}])
    df.withColumn("load_id", lit("theirs")).write.partitionBy(
        "city", "domain"
    ).saveAsTable(lake.name)
    with pytest.raises(ValueError, match="external"):
        lake.replace_partitions(df)


def test_safe_identifier_avoids_name_collisions():
    assert safe_identifier("air_quality") == "air_quality"
    assert (
        len(
            {
                safe_identifier(name)
                for name in ("soil", "Soil", "so il", "so_il", "so.il")
            }
        )
        == 5
    )


def test_lake_detects_corruption_without_sidecar_files(spark, any_warehouse):
    lake = any_warehouse.lake(TOPIC)
    lake.append(records(spark, [{"city": "appended"}]))
    lake.replace_partitions(records(spark, [{"city": "replaced"}]))
    files = sorted(list_stored_files(lake))
    assert len(files) == 2 and all(
        list(file.parent.iterdir()) == [file] for file in files
    )
    # Simulate corruption by flipping one bit in the last byte of the first column chunk.
    chunk = pq.ParquetFile(files[0]).metadata.row_group(0).column(0)
    content = bytearray(files[0].read_bytes())
    content[
        (chunk.dictionary_page_offset or chunk.data_page_offset)
        + chunk.total_compressed_size
        - 1
    ] ^= 1
    files[0].write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        lake.read().collect()


def test_has_finished_requires_same_load_and_identical_rows(spark, warehouse):
    lake = warehouse.lake(TOPIC)
    load = Load("loader", 0)
    rows = [{"unit": None, "source": "a"}, {}]
    lake.append(records(spark, rows), load)
    assert lake.has_finished(load, records(spark, rows[::-1]))
    assert not lake.has_finished(Load("loader", 1), records(spark, rows))
    for mismatched_rows in ([*rows, {}], [{"unit": "a", "source": None}, {}]):
        assert not lake.has_finished(load, records(spark, mismatched_rows))
