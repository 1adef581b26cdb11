"""Streaming jobs that replay a stored topic or landing table in several micro-batches, including a restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from skyledger import schemas
from skyledger.ingest.publisher import Publisher
from skyledger.operators.readings import union_with_label
from skyledger.sources.dataset import Dataset, Location
from skyledger.sources.feeds import AIR_QUALITY, CURRENT_WEATHER, HOURLY_WEATHER
from skyledger.sources.messages import offset_segment, list_topics, with_trusted_fields
from skyledger.stores.topics import TableTopics
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.ingest import load_continuously, publish_continuously
from skyledger.streaming.records import Pm25WithWind, UniqueRecords
from skyledger.streaming.replay import Files, JobFactory, replay, replay_in_place
from skyledger.streaming.views import (
    BUCKETS,
    KpiWindows,
    LatestSnapshots,
    LiveHeatMap,
    Pm25Alerts,
    RunStatus,
    MaterializedView,
)

# A view gets one additional bucket for every this many bytes of topic data.
BYTES_PER_BUCKET = 64 * 1024**3


def _get_table_files(data: Dataset, table: str) -> Files | None:
    return Files.under(data.spark, path) if (path := data.path(table)) else None


def _replay_messages(
    data: Dataset, job_factory: JobFactory, *topics: str, bounded: bool = True
) -> None:
    files = _get_table_files(data, "topic_messages")
    topic_filter = col("topic").isin(*topics) if topics else lit(True)
    if files and files.make_several_batches:
        schema = schemas.to_ddl(schemas.MESSAGE)
        replay_in_place(
            data.spark,
            files,
            schema,
            lambda messages: job_factory(messages.where(topic_filter)),
            bounded,
        )
    else:
        replay(
            data.messages(*topics),
            "appended_at",
            offset_segment(),
            job_factory,
            bounded=bounded,
        )


def _get_bucket_count(data: Dataset) -> int:
    files = _get_table_files(data, "topic_messages")
    return 1 + files.size // BYTES_PER_BUCKET if files else BUCKETS


def _replay_and_read_view(
    data: Dataset, view: MaterializedView, *topics: str
) -> DataFrame:
    _replay_messages(data, view.follow, *topics)
    return view.read()


def stream_payloads_to_topics(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Publish payloads as they land. Returns a summary of the final topic contents per key and metric."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = data.feeds()
    topics = TableTopics(warehouse)
    job_factory = partial(
        publish_continuously,
        publisher=Publisher(warehouse, topics, feeds, data.cities()),
    )
    if (files := _get_table_files(data, "api_payloads")) and files.make_several_batches:
        replay_in_place(spark, files, schemas.to_ddl(schemas.PAYLOAD), job_factory)
    else:
        replay(data.payloads(), "fetched_at", "fetch_id", job_factory)
    messages = topics.read([feed.topic for feed in feeds.values()])
    return (
        with_trusted_fields(messages, "metric", "run_id", "event_time", "value")
        .groupBy("topic", col("msg_key").cast("string").alias("msg_key"), "metric")
        .agg(
            count("*").alias("message_count"),
            count_distinct("run_id").alias("run_count"),
            F.max("event_time").alias("last_event_time"),
            F.max("value").alias("max_value"),
        )
    )


def stream_topics_to_stores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Load all topics into their analytic tables and lakes as messages arrive. Returns the union of the lakes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    # Each micro-batch writes one file per city, so the number of batches must not grow with the backlog.
    _replay_messages(
        data, partial(load_continuously, warehouse=warehouse), bounded=False
    )
    lakes = {
        topic: warehouse.lake(topic).read() for topic in list_topics(data.messages())
    }
    return (
        union_with_label(lakes, "topic")
        if lakes
        else schemas.empty(spark, {"topic": "string", **schemas.RECORD})
    )


def stream_drop_redelivered(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Deduplicate messages redelivered by publisher retries. Records that overlap between runs are kept."""
    return _replay_and_read_view(
        Dataset(spark, data_dir), UniqueRecords(Warehouse.scratch(spark))
    )


def stream_weather_air_join(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join each PM2.5 message to the wind speed for the same scheduled run, city and hour."""
    view = Pm25WithWind(Warehouse.scratch(spark))
    return _replay_and_read_view(
        Dataset(spark, data_dir), view, AIR_QUALITY.topic, HOURLY_WEATHER.topic
    )


def stream_latest_snapshots(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Maintain a table of the latest current-weather values for each city."""
    data = Dataset(spark, data_dir)
    return _replay_and_read_view(
        data,
        LatestSnapshots(Warehouse.scratch(spark), buckets=_get_bucket_count(data)),
        CURRENT_WEATHER.topic,
    )


def stream_kpi_windows(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the KPI card maxima over one-day sliding windows with a six-hour slide."""
    data = Dataset(spark, data_dir)
    return _replay_and_read_view(
        data,
        KpiWindows(Warehouse.scratch(spark), buckets=_get_bucket_count(data)),
        CURRENT_WEATHER.topic,
    )


def stream_air_quality_heat_map(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Incrementally update the city-by-day heat map from its topic. Later runs overwrite earlier values."""
    data = Dataset(spark, data_dir)
    return _replay_and_read_view(
        data,
        LiveHeatMap(Warehouse.scratch(spark), buckets=_get_bucket_count(data)),
        AIR_QUALITY.topic,
    )


def stream_pm25_alerts(
    spark: SparkSession, data_dir: Location, limit: float = 55
) -> DataFrame:
    """Emit one alert per city and day on which PM2.5 exceeds ``limit``, deduplicated across runs."""
    data = Dataset(spark, data_dir)
    return _replay_and_read_view(
        data,
        Pm25Alerts(Warehouse.scratch(spark), limit, buckets=_get_bucket_count(data)),
        AIR_QUALITY.topic,
    )


def stream_run_completion(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report when each waiting run had fully arrived on its topic, and whether that took at most three minutes."""
    data = Dataset(spark, data_dir)
    return _replay_and_read_view(
        data, RunStatus(Warehouse.scratch(spark), data.runs(), _get_bucket_count(data))
    )
