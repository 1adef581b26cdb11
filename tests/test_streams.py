"""Streaming tests for late data and failures between a write and its commit. The messages are synthetic."""

import math
import time
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.ingest.publisher import Publisher
from skyledger.jobs.streams import stream_drop_redelivered, stream_topics_to_stores
from skyledger.sources.dataset import Dataset
from skyledger.sources.feeds import BUILT_IN_FEEDS
from skyledger.sources.messages import decode_valid_records
from skyledger.stores import topics as topic_tables
from skyledger.stores.table import Table
from skyledger.stores.topics import TableTopics
from skyledger.streaming.ingest import load_continuously, publish_continuously
from skyledger.streaming.job import StreamJob
from skyledger.streaming.records import Pm25WithWind, UniqueRecords
from skyledger.streaming.replay import Files, replay, replay_in_place
from skyledger.streaming.views import (
    KpiWindows,
    LatestSnapshots,
    LiveHeatMap,
    Pm25Alerts,
    RunStatus,
)
from tests.building import (
    CITIES,
    make_arrow_table,
    to_multiset,
    column,
    make_df,
    hour,
    message,
    make_payload,
    stopping,
    list_stored_files,
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, base_dir, columns):
        self.folder = base_dir / "inbox"
        self.columns = columns
        self.checkpoint = str(base_dir / "checkpoint")
        self.folder.mkdir()
        self.stream = spark.readStream.schema(schemas.to_ddl(columns)).parquet(
            str(self.folder)
        )

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self.columns, rows), self.folder / f"{uuid4().hex}.parquet"
        )

    def feed(
        self, make_job, first_batch, second_batch, stop_after="replace_partitions"
    ):
        """Run a job over two micro-batches, failing the second after a write and then retrying it."""
        self.land(*first_batch)
        make_job(self.stream).catch_up(self.checkpoint)
        self.land(*second_batch)
        with stopping(Table, stop_after, done=True):
            make_job(self.stream).catch_up(self.checkpoint)
        make_job(self.stream).catch_up(self.checkpoint)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schemas.MESSAGE)


def snapshot(offset, **changes):
    return message(
        offset, topic="current_weather_raw", metric="temperature_c", **changes
    )


def wind(offset, **changes):
    return message(
        offset, topic="hourly_weather_raw", metric="wind_speed_kmh", **changes
    )


def test_payloads_are_published_and_loaded_into_both_stores_exactly_once(
    spark, warehouse, tmp_path
):
    topics = TableTopics(warehouse)
    body = {"hourly": {"time": ["2026-01-01T00:00"], "precipitation": [1]}}
    publisher = Publisher(
        warehouse, topics, BUILT_IN_FEEDS, make_df(spark, schemas.CITY, CITIES)
    )
    FileStreamSource(spark, tmp_path, schemas.PAYLOAD).feed(
        lambda payload_stream: publish_continuously(payload_stream, publisher),
        [make_payload(1, body)],
        [make_payload(2, body), make_payload(3, None)],
        stop_after="insert",
    )
    load_job = load_continuously(topics.stream(["hourly_weather_raw"]), warehouse)
    with stopping(Table, "insert", done=True):
        load_job.catch_up(str(tmp_path / "loader"))
    load_job.catch_up(str(tmp_path / "loader"))
    for get_table in (warehouse.analytic, warehouse.lake):
        assert column(get_table("hourly_weather_raw").read(), "value") == [1, 1]
    assert column(warehouse.payload_quarantine().read(), "fetch_id") == [3]
    assert column(warehouse.produced_runs().read(), "produced_count") == [1, 1]


def test_records_are_deduplicated_per_run(inbox, warehouse):
    view = UniqueRecords(warehouse)
    second_batch = [
        message(2, appended_at=hour(9000)),
        message(3, run_id="r2", value=3),
        message(4, run_id="r2", value=2),
    ]
    inbox.feed(
        view.follow,
        [message(0, value=1), message(1, value=1)],
        second_batch,
        stop_after="insert",
    )
    assert to_multiset(view.read(), "run_id", "value") == {("r1", 1): 1, ("r2", 2): 1}


def test_deduplication_job_keeps_one_source_message_per_key(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    deduplicated_df = stream_drop_redelivered(spark, data_dir)
    output_rows = to_multiset(deduplicated_df)
    input_rows = to_multiset(
        decode_valid_records(Dataset(spark, data_dir).messages()),
        *deduplicated_df.columns,
    )
    assert output_rows < input_rows
    assert sorted(row[:5] for row in output_rows.elements()) == sorted(
        {row[:5] for row in input_rows}
    )


def test_stream_join_emits_each_pair_once_regardless_of_arrival_order(inbox, warehouse):
    view = Pm25WithWind(warehouse)
    first_batch = [
        message(0, value=1, appended_at=hour(48)),
        wind(1, value=10, appended_at=hour(48)),
    ]
    second_batch = [
        message(2, value=2, appended_at=hour(96)),
        wind(3, value=20, appended_at=hour(0)),
        wind(4, value=30, appended_at=hour(96) + timedelta(microseconds=1)),
        wind(5, value=40, appended_at=hour(48), run_id="r2"),
    ]
    inbox.feed(view.follow, first_batch, second_batch, stop_after="insert")
    assert to_multiset(view.read(), "pm2_5", "wind_speed_kmh") == dict.fromkeys(
        [(1, 10), (2, 10), (1, 20), (2, 30)], 1
    )


def test_late_message_does_not_overwrite_newer_snapshot(inbox, any_warehouse):
    view = LatestSnapshots(any_warehouse)
    late_batch = [
        snapshot(1, event_time=hour(0), ingested_at=hour(99), value=9),
        snapshot(2, city="b", value=2),
    ]
    inbox.feed(view.follow, [snapshot(0, event_time=hour(1), value=1)], late_batch)
    assert to_multiset(view.read(), "city", "value") == {("Aldby", 1): 1, ("b", 2): 1}


def test_late_and_negative_readings_count_in_four_sliding_windows(inbox, warehouse):
    view = KpiWindows(warehouse)
    inbox.feed(
        view.follow,
        [snapshot(0, event_time=hour(6), value=-5)],
        [snapshot(1, event_time=hour(5), value=-1)],
    )
    max_by_window = {-18: -1, -12: -1, -6: -1, 0: -1, 6: -5}
    assert to_multiset(view.read()) == {
        ("Aldby", hour(start), value, 0, 0): 1 for start, value in max_by_window.items()
    }


def test_heat_map_applies_corrections_from_later_run(inbox, warehouse):
    view = LiveHeatMap(warehouse)
    first_batch = [
        message(0, value=90),
        message(1, event_time=hour(1), value=10),
        message(2, city="b", metric="pm10"),
    ]
    inbox.feed(
        view.follow,
        first_batch,
        [message(3, ingested_at=hour(25), value=20), message(4, ingested_at=hour(0))],
    )
    corrected_row, no_pm25_row = view.read().orderBy("city").collect()
    assert (
        corrected_row.avg_pm2_5 == 15
        and math.isnan(corrected_row.avg_ozone)
        and math.isnan(no_pm25_row.avg_pm2_5)
    )


def test_alert_is_emitted_once_and_never_retracted(inbox, warehouse):
    view = Pm25Alerts(warehouse)
    first_batch = [
        message(0, event_time=hour(2), value=60, appended_at=hour(30)),
        message(1, city="b", value=55),
    ]
    second_batch = [
        message(2, event_time=hour(2), value=70, appended_at=hour(31), run_id="r2"),
        message(3, event_time=hour(2), value=10, appended_at=hour(32), run_id="r3"),
        message(4, event_time=hour(1), value=56, appended_at=hour(29)),
    ]
    inbox.feed(view.follow, first_batch, second_batch, stop_after="insert")
    assert to_multiset(view.read()) == {
        ("Aldby", hour(0).date(), hour(29), hour(1), 2, 70): 1
    }


def test_run_completes_when_last_expected_message_arrives(spark, inbox, warehouse):
    published_run = {"feed": "air_quality", "state": "published", "produced_count": 2}
    runs = [
        {**published_run, "run_no": run_no, "run_id": f"r{run_no}"}
        for run_no in (1, 2, 3)
    ]
    view = RunStatus(warehouse, make_df(spark, schemas.FEED_RUN, runs))
    first_batch = [message(0), message(500), message(1, run_id="r2")]
    inbox.feed(view.follow, first_batch, [message(180), message(182, run_id="r2")])
    expected = [("r1", 3, "on_time"), ("r2", 2, "overdue"), ("r3", 0, "incomplete")]
    assert to_multiset(
        view.read(), "run_id", "arrived_count", "status"
    ) == dict.fromkeys(expected, 1)


def test_replay_delivers_each_row_exactly_once_across_batches(spark, sample_data):
    messages_df = Dataset(spark, str(sample_data / "sf0.001")).messages()
    batches = []

    def collect_batch(batch_df, load):
        batches.append(to_multiset(batch_df, "topic", "partition_no", "msg_offset"))

    replay(
        messages_df,
        "appended_at",
        "msg_offset",
        lambda stream: StreamJob(stream, collect_batch),
    )
    assert len(batches) == 3 and all(batches)
    assert sum(batches[1:], batches[0]) == to_multiset(
        messages_df, "topic", "partition_no", "msg_offset"
    )


@pytest.mark.parametrize("files", [4, 7])
def test_replay_in_place_batch_count_scales_with_file_count(
    spark, inbox, monkeypatch, files
):
    monkeypatch.setattr(topic_tables, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(files):
        inbox.land(message(offset))
    batches = []

    def make_job(stream):
        return StreamJob(
            stream,
            lambda batch_df, load: batches.append(column(batch_df, "msg_offset")),
        )

    replay_in_place(
        spark,
        Files.under(spark, str(inbox.folder)),
        schemas.to_ddl(schemas.MESSAGE),
        make_job,
    )
    assert sorted(batches) == [[offset] for offset in range(files)]


def test_multi_file_topic_is_loaded_into_stores_exactly_once(spark, tmp_path):
    messages_df = make_df(
        spark, schemas.MESSAGE, [message(offset, value=offset) for offset in range(40)]
    )
    messages_df.repartition(4).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert column(stream_topics_to_stores(spark, str(tmp_path)), "value") == list(
        range(40)
    )


@pytest.mark.parametrize("files", [1, 9])
def test_file_count_per_city_stays_bounded_as_backlog_grows(
    spark, warehouse, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(topic_tables, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        "skyledger.jobs.streams.Warehouse.scratch", lambda session: warehouse
    )
    messages_df = make_df(
        spark, schemas.MESSAGE, [message(1000 * n, value=n) for n in range(45)]
    )
    messages_df.repartition(files).write.parquet(
        str(tmp_path / "topic_messages.parquet")
    )
    assert column(stream_topics_to_stores(spark, str(tmp_path)), "value") == list(
        range(45)
    )
    assert 3 <= len(list_stored_files(warehouse.lake("air_quality_raw"))) <= 5


def test_topic_table_backlog_is_streamed_in_bounded_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic_tables, "BATCH_BYTES_PER_CORE", 1)
    topics, batch_sizes = TableTopics(warehouse), []
    for _ in range(3):
        topics.publish(
            "air_quality_raw",
            make_df(spark, schemas.MESSAGE, [message(0)] * 2).coalesce(1),
        )
    job = StreamJob(
        topics.stream(["air_quality_raw"]),
        lambda batch_df, load: batch_sizes.append(batch_df.count()),
    )
    job.catch_up(str(tmp_path))
    assert batch_sizes == [2, 2, 2]


@pytest.mark.parametrize(
    "kind", [LatestSnapshots, KpiWindows, LiveHeatMap, Pm25Alerts, RunStatus]
)
def test_batch_does_not_read_or_rewrite_unaffected_state_buckets(
    spark, inbox, warehouse, kind
):
    published_runs = [
        {
            "feed": "air_quality",
            "run_id": key,
            "state": "published",
            "produced_count": 1,
        }
        for key in "ab"
    ]
    view = kind(
        warehouse,
        *(
            [make_df(spark, schemas.FEED_RUN, published_runs)]
            if kind is RunStatus
            else []
        ),
        buckets=1000,
    )
    job = view.follow(inbox.stream)
    make_message = snapshot if kind in (LatestSnapshots, KpiWindows) else message
    inbox.land(make_message(0, city="a", run_id="a", value=60))
    job.catch_up(inbox.checkpoint)
    (bucket,) = set(
        column(
            view.table.read().where(
                "run_id = 'a'" if kind is RunStatus else "city = 'a'"
            ),
            "bucket",
        )
    )
    tables = [table for table in vars(view).values() if isinstance(table, Table)]
    state_files = {
        f: f.read_bytes()
        for table in tables
        for f in list_stored_files(table)
        if f.parent.name == f"bucket={bucket}"
    }
    for file in state_files:
        file.write_bytes(b"made unreadable for the test")
    inbox.land(make_message(1, city="b", run_id="b", value=70))
    job.catch_up(inbox.checkpoint)
    assert state_files and all(
        file.read_bytes() == b"made unreadable for the test" for file in state_files
    )
    for file, content in state_files.items():
        file.write_bytes(content)
    assert set(column(view.read(), "run_id" if kind is RunStatus else "city")) == {
        "a",
        "b",
    }


def test_stream_join_emits_cross_product_for_duplicate_join_keys(
    inbox, warehouse, monkeypatch
):
    monkeypatch.setattr(Pm25WithWind, "COPIES_PER_TASK", 700)
    view = Pm25WithWind(warehouse)
    inbox.land(
        *[message(n % 3, value=1) for n in range(300)],
        *[wind(n % 2, value=n % 2) for n in range(200)],
    )
    view.follow(inbox.stream).catch_up(inbox.checkpoint)
    assert to_multiset(view.read(), "pm2_5", "wind_speed_kmh") == {
        (1, 0): 30_000,
        (1, 1): 30_000,
    }


def test_catch_up_returns_false_on_timeout(inbox):
    inbox.land(message(0))
    assert not StreamJob(inbox.stream, lambda batch_df, load: time.sleep(3)).catch_up(
        inbox.checkpoint, timeout_seconds=1
    )
    assert StreamJob(inbox.stream, lambda batch_df, load: None).catch_up(
        inbox.checkpoint, timeout_seconds=120
    )
