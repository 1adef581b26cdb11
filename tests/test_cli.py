"""Tests for the CLI, run on the shared test Spark session."""

import json
from functools import partial
from pathlib import Path

import pytest

from skyledger import schemas
from skyledger.cli import commands, main
from skyledger.ingest.feed_run import ScheduledRun, run_feeds
from skyledger.jobs.catalog import discover_jobs
from skyledger.stores.topics import TableTopics
from tests import fake_api
from tests.awkward_tables import write_tables
from tests.building import CITIES, to_multiset, column, make_df, message, make_payload


@pytest.fixture
def command(lasting, capsys):
    """Provide a function that runs a CLI command against the persistent warehouse and returns its stdout."""

    def run_command(*args):
        main([*args, "--database", lasting.database, "--location", lasting.location])
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(f"| `{name}` |" in jobs_doc for name in discover_jobs())


def test_job_accepts_parameters_and_writes_output(spark, sample_data, tmp_path):
    data_args = ["--data", str(sample_data / "sf0.001")]
    main(
        [
            "job",
            "pm25_latest_readings",
            "rows=7",
            *data_args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
    with pytest.raises(SystemExit, match="it has: rows"):
        main(["job", "pm25_latest_readings", "row=7", *data_args])


def test_run_quarantines_failed_requests_when_api_is_unreachable(
    lasting, command, tmp_path
):
    data_dir = str(write_tables(tmp_path, {"cities": CITIES}))
    output = command(
        "run",
        "Sea.level",
        "--data",
        data_dir,
        "--endpoint",
        "nowhere://",
        "--at",
        "2026-02-01T07:00+01:00",
    )
    assert "scheduled__2026-02-01T06:00:00+00:00" in output
    assert to_multiset(
        lasting.payload_quarantine().read(), "http_status", "reason"
    ) == {(None, "http_error"): 2}


def test_run_accepts_custom_parser_and_rejects_unknown_parser_before_fetching(
    lasting, command, tmp_path
):
    data_dir = str(write_tables(tmp_path, {"cities": CITIES}))
    run_args = [
        "run",
        "hourly_weather",
        "--data",
        data_dir,
        "--endpoint",
        "nowhere://",
        "--at",
        "2026-02-01T06:00",
    ]
    with pytest.raises(ValueError, match="unknown parser"):
        command(*run_args, "--parser", "skyledger.sources.parsers:missing")
    assert not lasting.landing().exists()
    command(*run_args, "--parser", "skyledger.sources.parsers:daily_temperature_range")
    assert to_multiset(lasting.payload_quarantine().read(), "reason") == {
        ("http_error",): 2
    }


def test_monitoring_jobs_reflect_published_and_loaded_data(
    spark, command, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        commands, "ScheduledRun", partial(ScheduledRun, transport=fake_api.answer)
    )
    data_args = ["--data", str(write_tables(tmp_path, {"cities": CITIES[:1]}))]
    run_args = [
        "--endpoint",
        "https://api.invalid",
        "--at",
        "2026-02-01T06:00",
        "--partitions",
        "4",
    ]

    def run_job(name, *columns):
        command("job", name, *data_args, "--output", str(tmp_path / name))
        return set(to_multiset(spark.read.parquet(str(tmp_path / name)), *columns))

    command("publish", "air_quality", *data_args, *run_args)
    assert run_job("topic_partition_lag", "pending_count", "top_key_share") == {(10, 1)}
    assert "true" in command("load", "air_quality", "--deadline", "180")
    empty_tables = ("current_weather_metrics", "hourly_weather_metrics")
    assert run_job("table_row_counts") == {
        ("air_quality_metrics", 10),
        *((name, 0) for name in empty_tables),
    }
    expected_statuses = {
        ("air_quality_metrics", "fresh"),
        *((name, "never") for name in empty_tables),
    }
    assert run_job("city_freshness", "table_name", "status") == expected_statuses
    assert run_job("sink_reconciliation", "lake_rows", "in_sync") == {(10, True)}
    assert run_job("loaded_run_audit", "state", "status") == {("success", "complete")}
    assert "true" in command("catch-up", "air_quality", "--time-limit", "60")
    assert "|10 " in command("status", *data_args) and "scheduled__" not in command(
        "rollback", "air_quality"
    )
    output = command(
        "rollback", "air_quality", "scheduled__2026-02-01T06:00:00+00:00", "--apply"
    )
    assert "{'analytic': 10, 'lake': 10}" in output


def test_topic_streams_into_view_and_backfills_both_stores(
    spark, lasting, command, tmp_path
):
    TableTopics(lasting).publish(
        "air_quality_raw", make_df(spark, schemas.MESSAGE, [message(0, value=60)] * 2)
    )
    command(
        "stream", "pm25_alerts", "air_quality", "--checkpoint", str(tmp_path / "alerts")
    )
    assert column(spark.table(f"{lasting.database}.pm25_alerts"), "peak_value") == [60]
    assert command("replay", "air_quality") == "appended 1 rows\n"
    assert command("restore", "air_quality") == "appended 1 rows\n"
    assert column(lasting.analytic("air_quality_raw").read(), "value") == [60]


def test_maintenance_commands_on_persistent_warehouse(
    spark, lasting, command, tmp_path
):
    body = json.dumps(
        {
            "hourly": {
                "time": ["2026-01-31T23:00", "2026-02-01T00:00"],
                "precipitation": [1, 2],
            }
        }
    )
    for run_id in ("r1", "r2"):
        payloads_df = make_df(
            spark, schemas.PAYLOAD, [make_payload(1, body, run_id=run_id)]
        )
        run_feeds(
            lasting, "hourly_weather", payloads_df, make_df(spark, schemas.CITY, CITIES)
        )

    def refresh_precipitation_totals():
        command("charts")
        return column(
            spark.table(f"{lasting.database}.chart_daily_precipitation"),
            "total_precipitation_mm",
        )

    assert "would drop" in command(
        "retention", "hourly_weather", "--cutoff", "2026-02-10"
    )
    assert refresh_precipitation_totals() == [2, 4]
    assert "[202601]" in command(
        "retention", "hourly_weather", "--cutoff", "2026-02-10", "--apply"
    )
    assert refresh_precipitation_totals() == [4]
    command("compact", "hourly_weather")
    assert (
        command("archive", "hourly_weather", "--cutoff", "2026-02-01")
        == "archived 2 rows\n"
    )
    command("superseded", "--output", str(tmp_path / "superseded"))
    superseded_paths = column(
        spark.read.csv(str(tmp_path / "superseded"), header=True), "file_path"
    )
    assert sum("hourly_weather_lake" in path for path in superseded_paths) == 3
    with pytest.raises(SystemExit, match="no table"):
        command("compact", "hourly_wether")
