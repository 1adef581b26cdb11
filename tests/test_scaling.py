"""Tests that total work scales at most linearly and task size stays bounded. All test data is synthetic."""

import re

from pyspark.sql.functions import col, lit, rand, sha2

from skyledger import schemas
from skyledger.sources.dataset import Dataset
from skyledger.sources.feeds import HOURLY_WEATHER
from skyledger.stores import layouts
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.job import StreamJob
from skyledger.streaming.replay import MIN_BATCHES, Files, replay_in_place
from tests.building import to_multiset, records


def test_lake_partition_discovery_uses_fewer_tasks_than_cities(spark):
    session = spark.newSession()
    context = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1")
    lake = Warehouse.scratch(session).lake(HOURLY_WEATHER.topic)
    num_cities = 5 * context.defaultParallelism
    lake.append(records(session, [{"city": f"c{n}"} for n in range(num_cities)]))
    context.setLocalProperty("spark.jobGroup.id", lake.name)
    try:
        assert lake.read().count() == num_cities
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(lake.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < num_cities
    )


def test_partition_filter_uses_set_lookup_and_matches_exactly(spark, warehouse, capsys):
    partitions = [
        ("a/b", "c"),
        ("a", "d"),
        ("e", "b/c"),
        ("", "湖"),
        *((f"c{n}", "c") for n in range(10)),
    ]
    lake = warehouse.lake(HOURLY_WEATHER.topic)
    lake.append(
        records(
            spark,
            [
                {"city": city, "domain": domain}
                for city, domain in [*partitions, ("a", "b/c")]
            ],
        )
    )
    result_df = lake.read_with_files(partitions)
    assert to_multiset(result_df, "city", "domain") == dict.fromkeys(partitions, 1)
    result_df.explain(extended=True)
    assert "array_contains" not in capsys.readouterr().out


def test_scan_parallelism_scales_with_table_size_unless_overridden(spark, tmp_path):
    df = spark.range(2_000_000).select(rand(1).alias("value"))
    df.write.parquet(str(tmp_path / "air_quality_lake.parquet"))

    def count_scan_partitions(conf):
        session = spark.newSession()
        for key, value in {"spark.sql.files.minPartitionNum": "1", **conf}.items():
            session.conf.set(key, value)
        return Dataset(session, str(tmp_path)).air_quality_lake().rdd.getNumPartitions()

    assert count_scan_partitions({}) >= 4
    assert count_scan_partitions({"spark.sql.files.maxPartitionBytes": "128m"}) == 1


def test_sort_parallelism_scales_with_write_size(spark, tmp_path):
    session = Dataset(spark.newSession(), str(tmp_path)).spark
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    city = sha2(col("id").cast("string"), 512)
    event_time = lit("2026-01-01").cast("timestamp_ntz")
    df = session.range(300_000).withColumns(
        {"city": city, "event_time": event_time, "event_month": lit(202601)}
    )
    assert layouts.ANALYTIC.shared_out(df).rdd.getNumPartitions() >= 3


def test_shuffle_partitions_scale_with_micro_batch_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    topic_dir = str(tmp_path / "topic")
    partition_counts = []
    session.conf.unset("spark.sql.shuffle.partitions")
    session.range(0, 6000, 1, 6).write.parquet(topic_dir)
    file_stats = Files.under(session, topic_dir)
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "skyledger.streaming.replay.SPLIT_BYTES",
        file_stats.size // MIN_BATCHES // min_partitions,
    )

    def record_shuffle_partitions(batch_df, load):
        partition_counts.append(
            int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

    replay_in_place(
        session,
        file_stats,
        "id bigint",
        lambda stream: StreamJob(stream, record_shuffle_partitions),
    )
    assert (
        len(partition_counts) >= MIN_BATCHES and min(partition_counts) >= min_partitions
    )


def test_lake_write_sorts_at_most_one_million_rows_per_task(spark, capsys):
    layouts.LAKE.shared_out(records(spark, [{}, {}]), row_count=500_000_000).explain(
        extended=True
    )
    assert re.search(
        r"RepartitionByExpression .*, 500$", capsys.readouterr().out, re.MULTILINE
    )


def test_lake_read_coalesces_small_files_and_preserves_session_config(spark):
    session = spark.newSession()
    conf_prefix = "spark.sql.files."
    session.conf.unset(conf_prefix + "openCostInBytes")
    session.conf.set(conf_prefix + "maxPartitionBytes", "16m")
    session.conf.set(conf_prefix + "minPartitionNum", "1")
    lake = Warehouse.scratch(session).lake(HOURLY_WEATHER.topic)
    rows = [{"city": f"c{n}"} for n in range(40)]
    lake.append(records(session, rows))
    for result_df in (lake.read(), lake.read_with_files()):
        assert (
            result_df.sparkSession is session and result_df.rdd.getNumPartitions() == 1
        )
        assert to_multiset(result_df, *schemas.RECORD) == to_multiset(
            records(session, rows)
        )
    assert session.conf.get(conf_prefix + "openCostInBytes", None) is None
