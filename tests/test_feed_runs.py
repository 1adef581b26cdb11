"""End-to-end tests for feed runs, using synthetic API responses."""

from dataclasses import replace
from datetime import datetime

import pytest

from skyledger import schemas
from skyledger.ingest.feed_run import IncompleteRunsError, ScheduledRun, run_feeds
from skyledger.sources.feeds import AIR_QUALITY
from skyledger.stores.topics import TableTopics
from tests import fake_api
from tests.building import (
    CITIES,
    to_multiset,
    column,
    make_df,
    hour,
    make_payload,
    stopping,
)

BODY = {
    "hourly": {
        "time": ["2026-01-01T00:00", "2026-01-01T01:00"],
        "precipitation": [1, 2],
    }
}


@pytest.fixture
def cities(spark):
    return make_df(spark, schemas.CITY, CITIES)


def make_payload_df(spark, **overrides):
    return make_df(spark, schemas.PAYLOAD, [make_payload(1, BODY, **overrides)])


def test_unknown_feed_is_rejected_before_any_write(spark, warehouse, cities):
    with pytest.raises(ValueError, match="unknown feed 'Air_quality'"):
        run_feeds(
            warehouse, ["hourly_weather", "Air_quality"], make_payload_df(spark), cities
        )
    assert not spark.catalog.listTables(warehouse.database)


def test_overlapping_runs_are_both_stored_and_reported_separately(
    spark, warehouse, cities
):
    for run_id in ("r1", "r2"):
        report_df = run_feeds(
            warehouse, "hourly_weather", make_payload_df(spark, run_id=run_id), cities
        )
        assert to_multiset(report_df) == {
            ("hourly_weather_raw", run_id, 2, 2, 0, True): 1
        }
    assert column(warehouse.analytic("hourly_weather_raw").read(), "value") == [
        1,
        1,
        2,
        2,
    ]


class LossyTopics(TableTopics):
    def publish(self, topic, messages, load=None):
        super().publish(topic, messages.limit(1), load)


def test_partial_load_is_kept_and_raises_only_in_strict_mode(spark, warehouse, cities):
    topics = LossyTopics(warehouse)
    report_df = run_feeds(
        warehouse, "hourly_weather", make_payload_df(spark), cities, topics=topics
    )
    assert to_multiset(report_df, "produced_count", "loaded_count", "complete") == {
        (2, 1, False): 1
    }
    with pytest.raises(IncompleteRunsError, match="2 produced, 1 loaded"):
        run_feeds(
            warehouse,
            "hourly_weather",
            make_payload_df(spark, run_id="r2"),
            cities,
            topics=topics,
            strict=True,
        )


@pytest.fixture
def run(lasting):
    return ScheduledRun(
        lasting,
        AIR_QUALITY,
        "https://api.invalid",
        datetime(2026, 2, 1, 6),
        transport=fake_api.answer,
    )


def test_retry_refetches_only_failed_requests_and_is_idempotent(lasting, run, cities):
    with stopping(TableTopics, "publish", done=True):
        run.run(cities)
    assert to_multiset(
        run.run(cities), "loaded_count", "failed_requests", "complete"
    ) == {(10, 1, False): 1}
    for transport in (fake_api.answer_the_south, fake_api.refuse):
        report_df = replace(run, transport=transport).run(cities, strict=True)
        assert to_multiset(report_df) == {
            (
                "air_quality_raw",
                "scheduled__2026-02-01T06:00:00+00:00",
                20,
                20,
                0,
                True,
            ): 1
        }
    assert to_multiset(lasting.lake(AIR_QUALITY.topic).read(), "city") == {
        ("Aldby",): 10,
        ("ALDBY",): 10,
    }
    assert to_multiset(lasting.analytic(AIR_QUALITY.topic).read(), "event_month") == {
        (202601,): 10,
        (202602,): 10,
    }
    assert to_multiset(
        lasting.payload_quarantine().read(), "city", "body", "reason"
    ) == {("ALDBY", "busy", "http_error"): 2}


def test_strict_run_fails_on_api_outage(run, cities):
    with pytest.raises(
        IncompleteRunsError, match="0 produced, 0 loaded, 2 requests failed"
    ):
        replace(run, transport=fake_api.outage).run(cities, strict=True)
