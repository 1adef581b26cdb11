"""Ingestion jobs that publish landed payloads to topics and load the topics into the stores."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, length, when

from skyledger import schemas
from skyledger.functions.times import to_utc_date
from skyledger.ingest.feed_run import run_feeds
from skyledger.ingest.loader import Loader
from skyledger.ingest.publisher import Publisher
from skyledger.ingest.run_loader import load_runs
from skyledger.ingest.tasks import load_task, publish_task
from skyledger.jobs.copies import copy_analytic_tables, count_rows_per_month
from skyledger.maintenance.status import warehouse_status
from skyledger.operators.readings import READING_KEY, union_with_label
from skyledger.plans.dashboards import daily_trends
from skyledger.plans.run_checks import with_key_position
from skyledger.scratch import materialize
from skyledger.session import run_concurrently
from skyledger.sources.api import build_request_plan
from skyledger.sources.dataset import Dataset, Location
from skyledger.sources.feeds import (
    AIR_QUALITY,
    BUILT_IN_FEEDS,
    CURRENT_WEATHER,
    HOURLY_WEATHER,
    TOPIC_SUFFIX,
    Feed,
    get_feed,
    build_feed_registry,
    topic_for_feed,
)
from skyledger.sources.messages import list_topics, with_trusted_fields
from skyledger.sources.runs import LOAD_DEADLINE, RUN, waiting_runs
from skyledger.stores.run_log import RunLog
from skyledger.stores.topics import TableTopics
from skyledger.stores.warehouse import Warehouse

RUN_DATE = date(2026, 3, 9)


def api_request_plan(
    spark: SparkSession, data_dir: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Plan the API requests for one run: the fields and time range to request for each city and feed."""
    data = Dataset(spark, data_dir)
    return build_request_plan(data.cities(), data.feeds(), run_date)


def _ingest(data: Dataset, feeds: Sequence[Feed]) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    run_feeds(
        warehouse,
        [feed.name for feed in feeds],
        data.payloads(),
        data.cities(),
        build_feed_registry(feeds),
    )
    return warehouse


def current_weather_ingest(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Ingest landed weather snapshots through their topic into empty stores and return the lake rows."""
    return (
        _ingest(Dataset(spark, data_dir), [CURRENT_WEATHER])
        .lake(CURRENT_WEATHER.topic)
        .read()
    )


def hourly_weather_ingest(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Ingest landed hourly weather through its topic into empty stores and return the analytic table."""
    return (
        _ingest(Dataset(spark, data_dir), [HOURLY_WEATHER])
        .analytic(HOURLY_WEATHER.topic)
        .read()
    )


def air_quality_ingest(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Ingest landed hourly air-quality data through its topic into empty stores and return the lake rows."""
    return (
        _ingest(Dataset(spark, data_dir), [AIR_QUALITY]).lake(AIR_QUALITY.topic).read()
    )


def new_feed_ingest(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Ingest the feeds that are not built in, using only their registry entries, and return their lake rows."""
    data = Dataset(spark, data_dir)
    custom_feeds = [
        feed for feed in data.feeds().values() if feed.name not in BUILT_IN_FEEDS
    ]
    if not custom_feeds:
        return schemas.empty(spark, {"feed": "string", **schemas.RECORD})
    warehouse = _ingest(data, custom_feeds)
    return union_with_label(
        {feed.name: warehouse.lake(feed.topic).read() for feed in custom_feeds}, "feed"
    )


def custom_parser_ingest(
    spark: SparkSession, data_dir: Location, parser: str = "daily_temperature_range"
) -> DataFrame:
    """Ingest hourly weather payloads with a registered parser instead of the built-in one and return the lake rows."""
    feed = replace(HOURLY_WEATHER, parser=parser)
    return _ingest(Dataset(spark, data_dir), [feed]).lake(feed.topic).read()


def run_all_feeds(
    spark: SparkSession,
    data_dir: Location,
    names: Sequence[str] = tuple(BUILT_IN_FEEDS),
) -> DataFrame:
    """Run the named feeds against copies of their analytic tables and return monthly row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = data.feeds()
    tables = copy_analytic_tables(
        data, warehouse, [get_feed(feeds, name) for name in names]
    )
    before_df = materialize(count_rows_per_month(tables, "rows_before"), "rows-before")
    run_feeds(warehouse, names, data.payloads(), data.cities(), feeds)
    join_keys = ["table_name", "event_month"]
    counts_df = (
        count_rows_per_month(tables, "rows_after")
        .join(before_df, join_keys, "left")
        .fillna(0, ["rows_before"])
    )
    rows_added = col("rows_after") - col("rows_before")
    return counts_df.select(
        *join_keys, "rows_before", rows_added.alias("rows_added"), "rows_after"
    )


def ingest_then_daily_dashboard(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Ingest hourly weather into a copy of its table and return daily temperature and precipitation trends."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    (table,) = copy_analytic_tables(data, warehouse, [HOURLY_WEATHER]).values()
    run_feeds(
        warehouse, HOURLY_WEATHER.name, data.payloads(), data.cities(), data.feeds()
    )
    return daily_trends(table.read())


def publish_feed_messages(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Publish the payloads of every registered feed, then read the messages back and summarize them per run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topics = TableTopics(warehouse)
    published = Publisher(warehouse, topics, data.feeds(), data.cities()).publish(
        data.payloads()
    )
    messages_df = with_trusted_fields(
        topics.read(list(published)), "run_id", "event_time"
    )
    run_stats_df = messages_df.groupBy(*RUN).agg(
        count("*").alias("produced_count"),
        count_distinct("msg_key").alias("key_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    runs_df = (
        warehouse.produced_runs()
        .read()
        .select("feed", "run_id", topic_for_feed("feed").alias("topic"))
        .distinct()
    )
    report_df = runs_df.join(run_stats_df, list(RUN), "left").fillna(
        0, ["produced_count", "key_count"]
    )
    return report_df.select(*runs_df.columns, *run_stats_df.drop(*RUN).columns)


def load_published_runs(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load every pending run, up to its produced count, into empty stores and return the analytic tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topics = _get_run_topics(data)
    load_runs(warehouse, topics, data.messages(), data.runs())
    return union_with_label(
        {
            topic.removesuffix(TOPIC_SUFFIX): warehouse.analytic(topic).read()
            for topic in topics
        },
        "feed",
    )


def load_deadline_catch_up(
    spark: SparkSession,
    data_dir: Location,
    deadline_seconds: float = LOAD_DEADLINE.total_seconds(),
) -> DataFrame:
    """Load messages that arrived by each run's deadline, then late arrivals. Return the counts and status per run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topics = _get_run_topics(data)
    report_df = waiting_runs(data.runs())
    for count_col, deadline in {
        "in_time_count": timedelta(seconds=deadline_seconds),
        "loaded_count": None,
    }.items():
        load_runs(warehouse, topics, data.messages(), data.runs(), deadline)
        report_df = materialize(
            _with_lake_row_counts(report_df, warehouse, topics, count_col), "loaded"
        )
    produced = col("produced_count")
    in_time = col("in_time_count")
    loaded = col("loaded_count")
    status = (
        when(in_time == produced, "on_time")
        .when(loaded == produced, "caught_up")
        .otherwise("open")
    )
    return report_df.select(
        "feed", "run_id", produced, in_time, loaded, status.alias("status")
    )


def publish_and_load_tasks(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Publish and load every feed as tasks coordinated by the run log. Return each run's outcome and lake row count."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = data.feeds()
    for feed in feeds.values():
        publish_task(warehouse, feed, data.payloads(), data.cities())
    feed_names = list(feeds) or [AIR_QUALITY.name]
    load_task(warehouse, feed_names)
    runs_df = RunLog(warehouse).read().withColumn("topic", topic_for_feed("feed"))
    report_df = _with_lake_row_counts(
        runs_df, warehouse, [name + TOPIC_SUFFIX for name in feed_names], "loaded_count"
    )
    return report_df.select(
        "feed",
        "run_id",
        "city_count",
        "failed_cities",
        "state",
        "produced_count",
        "loaded_count",
    )


def _get_run_topics(data: Dataset) -> list[str]:
    return [
        topic for topic in list_topics(data.messages()) if topic.endswith(TOPIC_SUFFIX)
    ] or [AIR_QUALITY.topic]


def _with_lake_row_counts(
    runs_df: DataFrame, warehouse: Warehouse, topics: Sequence[str], count_col: str
) -> DataFrame:
    lake_df = union_with_label(
        {topic: warehouse.lake(topic).read() for topic in topics}, "topic"
    )
    return runs_df.join(
        lake_df.groupBy(*RUN).agg(count("*").alias(count_col)), list(RUN), "left"
    ).fillna(0, [count_col])


def topic_repartition_by_key(
    spark: SparkSession, data_dir: Location, factor: int = 2
) -> DataFrame:
    """Copy each topic into more partitions by key, preserving per-key order. Return one row per message."""
    messages_df = Dataset(spark, data_dir).messages()
    warehouse = Warehouse.scratch(spark)
    counts_df = messages_df.groupBy("topic").agg(count_distinct("partition_no"))
    num_partitions = dict(counts_df.collect()) or {AIR_QUALITY.topic: 1}

    def copy_topic(topic: str) -> DataFrame:
        target_topics = TableTopics(warehouse, factor * num_partitions[topic])
        target_topics.publish(topic, messages_df.where(col("topic") == topic))
        return (
            target_topics.table(topic)
            .read()
            .withColumn("value_bytes", length("msg_value").cast("bigint"))
        )

    copied_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(copy_topic, topic) for topic in num_partitions]
        ),
    )
    return with_key_position(copied_df.drop("msg_value")).select(
        "topic",
        col("origin_partition").alias("partition_no"),
        col("origin_offset").alias("msg_offset"),
        F.hex("msg_key").alias("key_hex"),
        "value_bytes",
        col("partition_no").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
        "key_position",
    )


def resume_load_from_offsets(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Resume loading each topic from its committed offsets. Return a read summary and the new offset per partition."""
    data = Dataset(spark, data_dir)
    return _resume_loads(
        data,
        Warehouse.scratch(spark),
        list_topics(data.messages()) or [AIR_QUALITY.topic],
    ).drop("caught_up")


def warehouse_status_report(
    spark: SparkSession, data_dir: Location, as_of: datetime = datetime(2026, 3, 3)
) -> DataFrame:
    """Load pending messages into copies of the analytic tables and return the warehouse status report."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    copy_analytic_tables(data, warehouse)
    _resume_loads(data, warehouse, [feed.topic for feed in BUILT_IN_FEEDS.values()])
    return warehouse_status(
        Warehouse.open(spark, warehouse.database, warehouse.location),
        data.cities(),
        as_of,
    )


def _resume_loads(
    data: Dataset, warehouse: Warehouse, topics: Sequence[str]
) -> DataFrame:
    def resume(topic: str) -> DataFrame:
        loader = Loader(warehouse, topic)
        loader.positions.commit(data.offsets().where(col("topic") == topic))
        return loader.load_pending(data.messages())

    return reduce(
        DataFrame.unionByName,
        run_concurrently(data.spark, [partial(resume, topic) for topic in topics]),
    )


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a load."""


def load_restart_between_sinks(
    spark: SparkSession, data_dir: Location, topic: str = AIR_QUALITY.topic
) -> DataFrame:
    """Test failure recovery: load a topic in two batches, fail the second between its two sink writes, and restart.

    Return both stores' row counts per city, metric and day. The counts match if no rows were lost or duplicated.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    messages_df = data.messages(topic)

    def inject_failure() -> None:
        raise _InjectedFailure

    Loader(warehouse, topic).load_pending(messages_df, backlog_share=0.5)
    with suppress(_InjectedFailure):
        Loader(warehouse, topic, between_stores=inject_failure).load_pending(
            messages_df
        )
    Loader(warehouse, topic).load_pending(messages_df)

    stores = {"analytic": warehouse.analytic(topic), "lake": warehouse.lake(topic)}
    df = union_with_label(
        {
            name: table.read().select(*READING_KEY, "value")
            for name, table in stores.items()
        },
        "store",
    )
    return df.groupBy("city", "metric", to_utc_date("event_time").alias("day")).agg(
        *[count_if(col("store") == name).alias(f"{name}_rows") for name in stores],
        F.max(when(col("store") == "lake", col("value"))).alias("lake_max_value"),
    )
