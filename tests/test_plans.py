"""Query plan tests for performance at scale: pruning, shuffle counts and data skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, rand, repeat, spark_partition_id

from skyledger.jobs import dashboards
from skyledger.maintenance.months import read_range
from skyledger.operators.joins import join_dimension
from skyledger.operators.readings import latest_copies, with_event_month
from skyledger.scratch import get_scratch_dir
from skyledger.sources.dataset import Dataset
from skyledger.sources.messages import decode_valid_records
from skyledger.stores import layouts
from tests.building import hour, readings


@pytest.fixture
def data(spark, sample_data):
    return Dataset(spark, str(sample_data / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def write_and_read_parquet(df, directory):
    df.repartition(df.sparkSession.sparkContext.defaultParallelism).write.parquet(
        str(directory / "rows")
    )
    return df.sparkSession.read.parquet(str(directory / "rows"))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_trend_query_pushes_down_metric_filter_and_prunes_columns(spark, data, plan_of):
    plan = plan_of(dashboards.daily_avg_temperature(spark, data.folder))
    assert "EqualTo(metric,temperature_c)" in plan
    assert (
        "ReadSchema: struct<event_time:timestamp_ntz,city:string,metric:string,value:float>"
        in plan
    )


def test_latest_readings_query_avoids_global_sort(spark, data, plan_of):
    plan = plan_of(dashboards.pm25_latest_readings(spark, data.folder))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_read_range_prunes_month_partitions(spark, warehouse, plan_of):
    table = warehouse.analytic("air_quality_raw")
    table.append(with_event_month(readings(spark, [{}])))
    plan = plan_of(read_range(table, hour(0), hour(48)))
    assert re.search(r"PartitionFilters: .*>= 202601\).*<= 202601\)", plan)


def test_deduplication_uses_partial_aggregation_and_one_shuffle(data, plan_of):
    plan = plan_of(latest_copies(data.hourly_weather()))
    assert "partial_max" in plan and count_shuffles(plan) == 1


def test_decoding_parses_json_once_without_shuffle(data, tmp_path, plan_of):
    plan = plan_of(
        decode_valid_records(
            write_and_read_parquet(data.messages(), tmp_path), "air_quality_raw"
        ).where("value > 1")
    )
    assert plan.count("from_json(") == 1 and count_shuffles(plan) == 0
    assert "EqualTo(topic,air_quality_raw)" in plan


def test_non_broadcast_dimension_join_distributes_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(2_000_000, numPartitions=1).withColumn("city", lit("hot"))
    cities_df = session.range(1).select(
        concat(lit("hot"), repeat(lit("x"), col("id"))).alias("city")
    )
    assert (
        get_max_partition_fraction(
            join_dimension(facts_df, cities_df, ["city"], broadcast_bytes=0)
        )
        < 0.3
    )


def test_lake_write_distributes_identical_rows_across_tasks(spark):
    df = spark.range(8000, numPartitions=8).withColumns(
        dict.fromkeys(layouts.LAKE.columns, lit(1))
    )
    assert (
        get_max_partition_fraction(
            layouts.LAKE.shared_out(df, row_count=8 * layouts.ROWS_PER_FILE)
        )
        < 0.3
    )


def test_lake_write_splits_skewed_city_when_row_count_is_unknown(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = session.range(400_000, numPartitions=8).withColumns(
        {"city": lit("hot"), "domain": lit("weather")}
    )
    assert (
        get_max_partition_fraction(
            layouts.LAKE.shared_out(df).where(rand() * col("id") >= 0)
        )
        < 0.3
    )


def make_mock_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_on_cluster_requires_configured_checkpoint_dir():
    assert (
        get_scratch_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_mock_session("yarn", {}))
