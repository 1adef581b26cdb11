"""Test jobs on small synthetic edge-case datasets against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from skyledger import schemas
from skyledger.jobs.catalog import discover_jobs
from tests.awkward_tables import write_tables
from tests.building import CITIES, hour, message, make_payload, make_record

DAY_1 = date(2026, 1, 30)
DAY_2 = date(2026, 1, 31)
DAY_3 = date(2026, 2, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
AIR = "air_quality_metrics"
HOURLY = "hourly_weather_metrics"
CURRENT = "current_weather_metrics"
STORES = {"air": AIR, "hourly": HOURLY, "current": CURRENT, "lake": "air_quality_lake"}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks the rows matching ``where``, ignoring order."""

    def assert_job_output(job_name, expected, where="true", **tables):
        metric_tables = {
            STORES[name]: [make_record(**row) for row in tables.pop(name)]
            for name in STORES
            if name in tables
        }
        input_dir = write_tables(
            tmp_path, {"cities": CITIES, **tables, **metric_tables}
        )
        actual_rows = [
            tuple(row)
            for row in discover_jobs()[job_name](spark, str(input_dir))
            .where(where)
            .collect()
        ]
        expected_rows = [
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
        assert len(actual_rows) == len(expected_rows) and all(
            actual_rows.count(row) == expected_rows.count(row) for row in expected_rows
        ), actual_rows

    return assert_job_output


def at(event_hour, value, metric="pm2_5", loaded=24, **overrides):
    return {
        "event_time": hour(event_hour),
        "value": value,
        "metric": metric,
        "ingested_at": hour(loaded),
        **overrides,
    }


def make_feed_run_records(*runs):
    return [
        dict(zip(schemas.FEED_RUN, (index, "air_quality", *run)))
        for index, run in enumerate(runs)
    ]


def test_rollup_weights_readings_equally_and_drops_negatives_after_deduplication(check):
    air = [
        at(0, 10),
        at(1, 20),
        at(2, 99),
        at(2, -1, loaded=25),
        at(47, 60, city="b"),
        at(48, 0),
    ]
    expected = [
        ("city", "pm2_5", 202601, "Aldby", 2, 1, 15, 20),
        ("city", "pm2_5", 202601, "b", 1, 1, 60, 60),
        ("city", "pm2_5", 202602, "Aldby", 1, 1, 0, 0),
        ("month", "pm2_5", 202601, None, 3, 2, 30, 60),
        ("month", "pm2_5", 202602, None, 1, 1, 0, 0),
        ("all", "pm2_5", None, None, 4, 2, 22.5, 60),
    ]
    check("monthly_metric_rollup", expected, air=air)


def test_ranking_requires_18_readings_breaks_ties_by_name_and_keeps_previous_rank_outside_top_ten(
    check,
):
    air = [at(n, 5, city=city) for city in "Zabcdefghij" for n in range(18)] + [
        at(n, 99) for n in range(17)
    ]
    air += [
        at(24 + n, value, city=city)
        for city, value in (("j", 9), ("Aldby", 1))
        for n in range(18)
    ]
    expected_day_1 = [
        (DAY_1, rank, city, 5, None) for rank, city in enumerate("Zabcdefghi", 1)
    ]
    check(
        "most_polluted_cities",
        [*expected_day_1, (DAY_2, 1, "j", 9, 11), (DAY_2, 2, "Aldby", 1, None)],
        air=air,
    )


def test_correlation_requires_24_pairs_and_nonzero_variance(check):
    hourly = [at(n, n, "temperature_c") for n in range(24)]
    air = [
        row
        for n in range(24)
        for row in (at(n, 50 - 2 * n), at(n, 7, "ozone"), at(n, n or -999, "pm10"))
    ]
    expected = [("pm2_5", 24, -1.0), ("ozone", 24, None), ("pm10", 23, None)]
    check(
        "weather_pollution_correlation",
        [("Aldby", "temperature_c", *row) for row in expected],
        hourly=hourly,
        air=air,
    )


def test_deduplication_orders_by_ingestion_time_then_value_then_unit(check):
    hourly = [
        at(0, 9, loaded=23),
        at(0, 1, unit="z"),
        at(0, 2, unit="a"),
        at(0, 2, unit="a"),
        at(0, 2, unit="B"),
    ]
    check(
        "latest_readings_table",
        [("Aldby", "pm2_5", hour(0), 2, "a", hour(24), 5, 202601)],
        hourly=hourly,
    )


def test_overcount_ratio_is_null_on_dry_day(check):
    precipitation = [
        (0, 3, 23),
        (0, 2, 24),
        (0, 2, 24),
        (23, -1, 24),
        (24, 0.0078125, 24),
    ]
    hourly = [
        at(event_hour, value, "precipitation_mm", loaded)
        for event_hour, value, loaded in precipitation
    ] + [at(0, 50)]
    expected = [
        (DAY_1, "Aldby", 4, 6, 2, 1, 6),
        (DAY_2, "Aldby", 1, 0.0078125, 1, 0.0078125, None),
    ]
    check("precipitation_overcount", expected, hourly=hourly)


def test_as_of_query_includes_records_ingested_exactly_at_cutoff(check):
    cutoff = datetime(2026, 2, 25, 12)
    versions = [
        (cutoff, cutoff, 1, "a"),
        (cutoff, cutoff, 1, "b"),
        (cutoff, cutoff + ONE_MICROSECOND, 1, "c"),
        (hour(0), cutoff + ONE_MICROSECOND, 7, "c"),
    ]
    versions += [
        (cutoff + ONE_MICROSECOND, cutoff, 2, "a"),
        (cutoff + ONE_MICROSECOND, cutoff + ONE_MICROSECOND, 1, "c"),
    ]
    lake = [
        dict(zip(("event_time", "ingested_at", "value", "run_id"), version))
        for version in versions
    ]
    expected = [
        (cutoff, 1, cutoff, "b", False, False),
        (cutoff + ONE_MICROSECOND, 2, cutoff, "a", True, True),
    ]
    check("readings_as_of", [("Aldby", "pm2_5", *row) for row in expected], lake=lake)


def test_forecast_error_rounds_lead_time_up_and_deduplicates_forecasts(check):
    forecasts = [
        at(5, 13, loaded=4),
        at(5, 13, loaded=4),
        at(5, 6, loaded=4.5),
        at(5, 11, loaded=3.75),
    ]
    hourly = [
        *forecasts,
        at(5, 10, loaded=5),
        at(5, -999, loaded=6),
        at(9, 1, loaded=8),
    ]
    expected = [("pm2_5", 1, 2, -0.5, 3.5, math.sqrt(12.5)), ("pm2_5", 2, 1, 1, 1, 1)]
    check("forecast_error_by_lead", expected, hourly=hourly)


def test_bias_fit_requires_24_celsius_pairs_and_two_distinct_forecast_values(check):
    def make_forecast_actual_pair(city, event_hour, forecast, unit="°C"):
        actual = 2 * forecast + 1 + (1 if event_hour % 4 < 2 else -1)
        values_by_load_hour = {event_hour - 1: forecast, event_hour: actual}
        return [
            at(event_hour, value, "temperature_c", loaded, city=city, unit=unit)
            for loaded, value in values_by_load_hour.items()
        ]

    hourly = [
        row
        for n in range(24)
        for row in make_forecast_actual_pair("a", n, n % 2)
        + make_forecast_actual_pair("flat", n, 3)
    ]
    hourly += [
        row
        for n in range(24)
        for row in make_forecast_actual_pair("few", n, n % 2, "°C" if n else "°F")
    ]
    check(
        "forecast_bias_fit", [("a", 24, 2.0, 1.0, math.sqrt(3.5), 1.0)], hourly=hourly
    )


def test_request_window_includes_start_and_excludes_end(check):
    in_window = ["2026-01-28T00:00", "2026-01-28T01:00+01:00", "2026-01-31T23:59"]
    timestamps = [
        "2026-01-27T23:59",
        *in_window,
        "2026-02-01T00:00",
        None,
        "2026-02-30T00:00",
    ]
    bodies = [
        {"hourly": {"time": time_axis}}
        for time_axis in (timestamps, [], '["2026-01-28T00:00"]')
    ]
    payloads = [
        make_payload(payload_id, body) for payload_id, body in enumerate(bodies)
    ]
    check(
        "payload_window_check",
        [(0, "hourly_weather", 3, 1, 1, 2, 95)],
        api_payloads=payloads,
    )


def test_non_array_series_counts_as_missing(check):
    series_cases = [[1], [None, "junk", 3], [], "[1, 2]", None]
    payloads = [
        make_payload(n, {"hourly": {"time": ["a", "b"], "precipitation": series}})
        for n, series in enumerate(series_cases)
    ]
    expected = [
        ("hourly_weather", "precipitation", 5, 2, 2, 1, 2, 8),
        ("hourly_weather", "surface_pressure", 5, 5, 0, 0, 0, 10),
        ("air_quality", "ozone", 0, 0, 0, 0, 0, 0),
    ]
    where = "api_field IN ('precipitation', 'surface_pressure', 'ozone')"
    check("payload_series_audit", expected, where, api_payloads=payloads)


def test_schema_drift_includes_null_fields_and_distinguishes_case_and_units(check):
    payloads = [
        make_payload(
            1,
            {"hourly": {"time": [], "interval": 9, "precipitation": None}},
            fetched_at=hour(1),
        ),
        make_payload(
            2,
            {
                "hourly": {"precipitation": 1, "Precipitation": []},
                "hourly_units": {"Precipitation": "µ"},
            },
        ),
        make_payload(3, {"hourly": {"rain": []}}, http_status=500),
        make_payload(4, {"current": {"rain": 1}}),
    ]
    expected = [
        ("precipitation", "", True, 2, hour(1), hour(24)),
        ("Precipitation", "µ", False, 1, hour(24), hour(24)),
    ]
    check(
        "payload_schema_drift",
        [("hourly_weather", *row) for row in expected],
        api_payloads=payloads,
    )


def test_city_has_no_data_only_if_all_daily_requests_failed(check):
    valid_body = {"hourly": {"time": ["2026-01-01T00:00"], "precipitation": [1]}}
    payloads = [
        make_payload(1, valid_body, http_status=503),
        make_payload(2, valid_body),
        make_payload(3, valid_body, city="unlisted"),
    ]
    payloads += [
        make_payload(4, "<html>", city="ALDBY"),
        make_payload(5, None, city="ALDBY", http_status=None),
    ]
    check(
        "api_health_by_day",
        [("hourly_weather", DAY_2, 4, 2, 1, 2, 1)],
        api_payloads=payloads,
    )


def test_plausible_range_bounds_are_inclusive(check):
    hourly = [
        at(0, value, "temperature_c") for value in (-999, -90.5, -90, 60, 60.5, 60.5)
    ] + [at(0, -999, "other")]
    violations = [
        (-999, "sentinel"),
        (-90.5, "too_low"),
        (60.5, "too_high"),
        (60.5, "too_high"),
    ]
    expected = [
        (HOURLY, "Aldby", "temperature_c", hour(0), hour(24), *row)
        for row in violations
    ]
    check("implausible_readings", expected, hourly=hourly, air=[at(0, 0), at(1, 2000)])


def test_unit_conversion_applies_only_to_matching_metric(check):
    cases = [
        ("temperature_c", "°F", 212, 100.0, "converted"),
        ("wind_speed_kmh", "mph", 10, 16.09344, "converted"),
        ("wind_speed_kmh", "m/s", 10, 36.0, "converted"),
        ("wind_speed_kmh", "", 10, 10.0, "assumed"),
        ("temperature_c", "mph", 10, None, "unknown"),
        ("temperature_c", "°c", 10, None, "unknown"),
    ]
    hourly = [at(0, value, metric, unit=unit) for metric, unit, value, *_ in cases]
    hourly += [at(0, 1, "temperature_c", unit="°C"), at(0, 1, "humidity_pct", unit="")]
    check(
        "unit_harmonization",
        [("Aldby", metric, hour(0), hour(24), *rest) for metric, *rest in cases],
        hourly=hourly,
    )


def test_snapshot_joins_to_hourly_reading_at_most_two_hours_older(check):
    expected_matches = {
        0.75: (None, None, None),
        1: (hour(1), 3, 7),
        3: (hour(1), 3, 7),
        3.25: (None, None, None),
    }
    expected = [
        ("Aldby", "pm2_5", hour(event_hour), 10, *hourly_match)
        for event_hour, hourly_match in expected_matches.items()
    ]
    hourly = [at(1, 3), at(1, 8, loaded=2), at(4, 1), at(3, 1, "ozone")]
    check(
        "snapshot_vs_hourly",
        expected,
        current=[at(event_hour, 10) for event_hour in expected_matches],
        hourly=hourly,
    )


def test_run_completeness_uses_first_matching_status(check):
    logged_counts = {"short": 3, "surplus": 1, "complete": 2, "unfinished": None}
    runs = [
        (run_id, hour(0), "failed", count) for run_id, count in logged_counts.items()
    ]
    runs += [
        ("none came", hour(0), "published", 1),
        ("long done", hour(0), "success", 1),
    ]
    messages = [
        message(n, run_id=run_id)
        for n, run_id in enumerate([*logged_counts, "unlogged"] * 2)
    ] + [message(99, value="x")]
    expected_runs = [
        (run_id, logged_counts.get(run_id), 2, 1, run_id)
        for run_id in (*logged_counts, "unlogged")
    ] + [("none came", 1, 0, 0, "short")]
    expected = [("air_quality_raw", *row) for row in expected_runs]
    check(
        "run_completeness_report",
        expected,
        topic_messages=messages,
        feed_runs=make_feed_run_records(*runs),
    )


def test_duplicate_rows_do_not_mask_incomplete_run(check):
    logged_counts = {"short": 2, "surplus": 1, "unfinished": None}
    runs = [
        (run_id, hour(0), "success", count) for run_id, count in logged_counts.items()
    ] + [("waits", hour(0), "published", 3)]
    runs += [("missing", hour(0), "failed", 1), ("complete", hour(0), "success", 0)]
    expected = [
        (run_id, "success", count, 3, 1, run_id)
        for run_id, count in logged_counts.items()
    ]
    expected += [
        ("waits", None, None, 3, 1, "unlogged"),
        ("missing", "failed", 1, 0, 0, "missing"),
    ]
    expected += [("complete", "success", 0, 0, 0, "complete")]
    check(
        "loaded_run_audit",
        expected,
        lake=[{"run_id": run_id} for run_id in (*logged_counts, "waits")] * 3,
        feed_runs=make_feed_run_records(*runs),
    )


def test_days_without_runs_are_zero_filled(check):
    runs = (
        ("a", hour(0), "success", 5),
        ("b", hour(24) - ONE_MICROSECOND, "failed", None),
        ("c", hour(48), "queued", None),
    )
    daily_counts = [
        (DAY_1, 2, 0, 0, 1, 1, 5),
        (DAY_2, 0, 0, 0, 0, 0, 0),
        (DAY_3, 1, 1, 0, 0, 0, 0),
    ]
    check(
        "run_states_by_day",
        [("air_quality", *row) for row in daily_counts],
        feed_runs=make_feed_run_records(*runs),
    )


def test_consumer_offset_is_expired_only_below_earliest_retained_offset(check):
    keys_by_partition = {
        0: [b"a", b"a", None, None],
        1: [None] * 4,
        2: [b"a", b"A", b"b", b"c"],
        3: [b"a"] * 4,
    }
    messages = [
        message(5 + n, partition_no=p, msg_key=key)
        for p in keys_by_partition
        for n, key in enumerate(keys_by_partition[p])
    ]
    offsets = [
        dict(zip(schemas.CONSUMER_OFFSET, ("air_quality_raw", *row)))
        for row in ((0, 5), (1, 4), (2, 9))
    ]
    oldest_timestamp = hour(24) + timedelta(seconds=5)
    lags = [
        (5, 4, oldest_timestamp, False, 0.5),
        (4, 4, oldest_timestamp, True, 0),
        (9, 0, None, False, 0.25),
        (None, 4, oldest_timestamp, False, 1),
    ]
    expected = [
        ("air_quality_raw", partition, 4, 9, *lag) for partition, lag in enumerate(lags)
    ]
    check(
        "topic_partition_lag",
        expected,
        topic_messages=messages,
        consumer_offsets=offsets,
    )


def test_reconciliation_compares_sinks_as_multisets_at_analytic_precision(check):
    air = [at(0, 0.1, unit=""), *[at(0, 1, city="b")] * 3]
    lake = [
        at(0, 0.1 + 1e-12, unit=None, ingested_at=hour(24) + ONE_MICROSECOND),
        at(0, 1, city="b"),
        at(0, 2, city="b"),
    ]
    expected = [("Aldby", DAY_2, 1, 1, 0, 0, True), ("b", DAY_2, 3, 2, 2, 1, False)]
    check("sink_reconciliation", expected, air=air, lake=lake)


def test_city_is_stale_after_more_than_24_hours(check):
    cutoff = datetime(2026, 2, 28)
    before_cutoff = datetime(2026, 2, 27, 23, 59, 59)
    air = [
        at(0, 1, ingested_at=cutoff),
        at(1, 1, "ozone"),
        at(2, 1, city="gone", ingested_at=before_cutoff),
    ]
    expected = [
        (AIR, "Aldby", True, cutoff, hour(1), 2, "fresh"),
        (AIR, "ALDBY", True, None, None, 0, "never"),
        (AIR, "gone", False, before_cutoff, hour(2), 1, "stale"),
    ]
    check("city_freshness", expected, f"table_name = '{AIR}'", air=air)


def test_arrival_lag_uses_calendar_days_and_excludes_duplicates_from_first_arrivals(
    check,
):
    air = [
        at(47, 1, loaded=23),
        at(47, 1, loaded=48),
        at(47, 1, loaded=48),
        at(0, 1, loaded=47),
    ]
    check(
        "late_arrival_profile",
        [(AIR, 202601, -1, 1, 0, 1), (AIR, 202601, 1, 3, 2, 1)],
        air=air,
    )


def test_sentinel_in_latest_record_supersedes_earlier_value(check):
    hourly = [
        at(event_hour, value, "temperature_c")
        for event_hour, value in ((0, -4), (0, -4), (23, 1), (2, -999), (48, -999))
    ]
    hourly += [
        at(2, 30, "temperature_c", loaded=3),
        at(24, 2, "precipitation_mm"),
        at(25, 0.5, "precipitation_mm"),
    ]
    expected = [
        (DAY_1, "Aldby", 2, -4, -1.5, 1, None, None, None),
        (DAY_2, "Aldby", 0, *[None] * 5, 2.5),
    ]
    check("daily_weather_summary", expected, hourly=hourly)


def test_wide_table_reads_each_metric_only_from_its_source_table(check):
    hourly = [at(0, 0, "temperature_c"), at(0, 77), at(1, 1, "other")]
    expected = [
        ("Aldby", hour(0), 0, *[None] * 6, -999, None, None),
        ("Aldby", hour(1), *[None] * 10),
    ]
    check(
        "city_hour_wide_table",
        expected,
        hourly=hourly,
        air=[at(0, -999, "ozone"), at(0, 5, "humidity_pct")],
    )


def test_interpolates_gaps_of_up_to_six_hours(check):
    values_by_hour = {21: 0, 22: -999, 23.5: 99, 28: 14, 36: 1}
    hourly = [
        at(event_hour, value, metric)
        for event_hour, value in values_by_hour.items()
        for metric in ("humidity_pct", "precipitation_mm")
    ]
    expected = [
        ("Aldby", "humidity_pct", hour(21 + step), 2.0 * step, 6)
        for step in range(1, 7)
    ]
    check("short_gap_interpolation", expected, hourly=hourly)
