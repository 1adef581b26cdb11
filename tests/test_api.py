"""Tests for planning and sending API requests."""

import io
from datetime import date
from urllib.error import HTTPError

import pytest

from skyledger import schemas
from skyledger.plans.store_checks import backfill_requests, missing_hours
from skyledger.sources import api
from skyledger.sources.feeds import AIR_QUALITY, BUILT_IN_FEEDS, build_feed_registry
from tests import fake_api
from tests.building import CITIES, make_df, hour, readings


def test_only_hourly_requests_include_date_range(spark):
    plan_df = api.build_request_plan(
        make_df(spark, schemas.CITY, CITIES[:1]),
        BUILT_IN_FEEDS,
        date(2026, 3, 9),
        past_days=45,
    )
    urls = {
        row.feed: api.request_url("https://api.invalid/v1", row)
        for row in plan_df.collect()
    }
    url_prefix = "https://api.invalid/v1?latitude=10.5&longitude=20.25"
    assert urls["current_weather"] == (
        f"{url_prefix}&current=precipitation,relative_humidity_2m,temperature_2m,wind_speed_10m&timezone=UTC"
    )
    assert urls["air_quality"] == (
        f"{url_prefix}&hourly=nitrogen_dioxide,ozone,pm10,pm2_5,sulphur_dioxide&past_days=45&forecast_days=1&timezone=UTC"
    )


def test_fetch_returns_one_row_per_request_including_failures(spark):
    cities_df = make_df(
        spark,
        schemas.CITY,
        [*CITIES, {"city": "Pole", "latitude": 89.0, "longitude": 0.0}],
    )
    plan_df = api.build_request_plan(
        cities_df, build_feed_registry([AIR_QUALITY]), date(2026, 2, 1)
    )
    payloads_df = api.fetch(
        plan_df, {"air_quality": "https://api.invalid"}, "r1", fake_api.answer
    )
    assert dict(payloads_df.dtypes) == schemas.PAYLOAD
    rows_by_city = {row.city: row for row in payloads_df.collect()}
    assert {city: row.http_status for city, row in rows_by_city.items()} == {
        "Aldby": 200,
        "ALDBY": 503,
        "Pole": None,
    }
    assert "[1.5, 45.0]" in rows_by_city["Aldby"].body
    assert len({row.fetch_id for row in rows_by_city.values()}) == 3


def test_backfill_requests_only_fields_and_days_with_gaps(spark):
    hours_by_metric = {"ozone": (0, 3), "pm10": (30, 32), "pm2_5": (0, 1)}
    readings_df = readings(
        spark,
        [
            {"metric": metric, "event_time": hour(n)}
            for metric in hours_by_metric
            for n in hours_by_metric[metric]
        ],
    )
    gaps_df = missing_hours({"air_quality_metrics": readings_df}, date(2026, 2, 4))
    (request,) = backfill_requests(
        gaps_df, make_df(spark, schemas.CITY, CITIES), BUILT_IN_FEEDS
    ).collect()
    assert request.missing_readings == 3
    assert api.request_url("", request).endswith(
        "&hourly=ozone,pm10&past_days=5&forecast_days=1&timezone=UTC"
    )


@pytest.fixture
def busy_api(monkeypatch):
    def fake_urlopen(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(api, "urlopen", fake_urlopen)


def test_http_get_returns_status_and_body_on_http_error(busy_api):
    assert api.http_get("https://api.invalid", 45) == (429, "später")


def test_timeout_applies_to_reading_response_body(busy_api):
    with pytest.raises(TimeoutError):
        api.http_get("https://api.invalid", -1)
