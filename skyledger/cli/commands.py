"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import argparse
import importlib
import inspect
import typing
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from skyledger.functions.times import utc_now
from skyledger.ingest.feed_run import ScheduledRun
from skyledger.ingest.loader import Loader
from skyledger.ingest.tasks import load_task
from skyledger.jobs.catalog import Job, discover_jobs
from skyledger.maintenance.charts import refresh_charts
from skyledger.maintenance.lake import archive_before, compact
from skyledger.maintenance.months import apply_retention, expired_months
from skyledger.maintenance.repair import replay_into_lake, restore_from_lake
from skyledger.maintenance.rollback import find_bad_runs, roll_back
from skyledger.maintenance.status import warehouse_status
from skyledger.session import build_session
from skyledger.sources.dataset import Dataset
from skyledger.sources.feeds import BUILT_IN_FEEDS, TOPIC_SUFFIX, get_feed
from skyledger.sources.kafka import KafkaTopics
from skyledger.sources.messages import decode_valid_records
from skyledger.stores.as_dataset import WarehouseTables
from skyledger.stores.run_log import RunLog
from skyledger.stores.table import Table
from skyledger.stores.topics import TableTopics, Topics
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming import records, views
from skyledger.streaming.ingest import load_continuously

Options = argparse.Namespace

VIEWS = {
    "unique_records": records.UniqueRecords,
    "pm25_with_wind": records.Pm25WithWind,
    "latest_snapshots": views.LatestSnapshots,
    "kpi_windows": views.KpiWindows,
    "heat_map": views.LiveHeatMap,
    "pm25_alerts": views.Pm25Alerts,
}

_TYPE_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
}


def list_jobs(options: Options) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: Options) -> None:
    """Run a built-in job against a directory of tables or a warehouse."""
    job = discover_jobs()[options.name]
    parameters = _parse_job_parameters(job, options.parameters)
    if bool(options.database) != bool(options.location):
        raise SystemExit("a warehouse needs both --database and --location")
    tables = options.data
    if options.database:
        warehouse = _open_warehouse(options)
        tables = WarehouseTables(
            warehouse, options.data, _create_topics(warehouse, options)
        )
    result = job(_get_spark_session(options), tables, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def run_feed(options: Options) -> None:
    """Fetch one feed for all cities, publish it and load it into the analytic table and lake."""
    run, cities = _build_scheduled_run(options)
    run.run(cities, _create_topics(run.warehouse, options), options.strict).show(
        truncate=False
    )


def publish_feed(options: Options) -> None:
    """Fetch one feed for all cities and publish it for a later load. Abort without publishing if any city fails."""
    run, cities = _build_scheduled_run(options)
    run.publish(cities, _create_topics(run.warehouse, options))
    print(f"published {run.run_id}")


def load_feeds(options: Options) -> None:
    """Load the given feeds' published runs into their analytic tables and lakes. Incomplete runs stay open."""
    warehouse = _open_warehouse(options)
    load_task(
        warehouse,
        options.feeds,
        _create_topics(warehouse, options),
        _to_timedelta(options.deadline),
    ).show(truncate=False)


def catch_up(options: Options) -> None:
    """Load a feed's pending messages across all runs, in batches if a time limit is set."""
    warehouse = _open_warehouse(options)
    topic = options.feed + TOPIC_SUFFIX
    messages = _create_topics(warehouse, options).read([topic])
    Loader(warehouse, topic).load_pending(
        messages, time_limit=_to_timedelta(options.time_limit)
    ).show(truncate=False)


def show_status(options: Options) -> None:
    """Summarize each analytic table's contents, rejected records and number of stale cities."""
    warehouse = _open_warehouse(options)
    cities = Dataset(warehouse.spark, options.data).cities()
    warehouse_status(warehouse, cities, options.as_of or utc_now()).show(truncate=False)


def run_stream(options: Options) -> None:
    """Stream the given feeds' topics into their stores or into a live view."""
    warehouse = _open_warehouse(options)
    messages = _create_topics(warehouse, options).stream(
        [feed + TOPIC_SUFFIX for feed in options.feeds]
    )
    if options.target in VIEWS:
        job = VIEWS[options.target](warehouse).follow(messages)
    else:
        job = load_continuously(messages, warehouse)
    job.start(options.checkpoint, options.every).awaitTermination()


def rebuild_charts(options: Options) -> None:
    """Rebuild the dashboard tables."""
    for table in refresh_charts(
        _open_warehouse(options), options.as_of or utc_now(), options.since
    ).values():
        print(f"refreshed {table.name}")


def drop_old_months(options: Options) -> None:
    """List or drop the monthly partitions of a feed's analytic table that end before a cutoff."""
    table = _require_table(
        _open_warehouse(options).analytic(options.feed + TOPIC_SUFFIX)
    )
    months = (apply_retention if options.apply else expired_months)(
        table, options.cutoff
    )
    print(f"{'dropped' if options.apply else 'would drop'} from {table.name}: {months}")


def compact_lake(options: Options) -> None:
    """Compact the small files in a feed's lake."""
    lake = _require_table(_open_warehouse(options).lake(options.feed + TOPIC_SUFFIX))
    compact(lake)
    print(f"compacted {lake.name}")


def archive_lake(options: Options) -> None:
    """Move rows older than a cutoff from a feed's lake to its archive."""
    warehouse = _open_warehouse(options)
    topic = options.feed + TOPIC_SUFFIX
    archived_count = archive_before(
        _require_table(warehouse.lake(topic)), warehouse.archive(topic), options.cutoff
    )
    print(f"archived {archived_count} rows")


def repair_lake(options: Options) -> None:
    """Replay a feed's topic to backfill records missing from its lake."""
    warehouse = _open_warehouse(options)
    topic = options.feed + TOPIC_SUFFIX
    appended = replay_into_lake(
        warehouse.lake(topic),
        decode_valid_records(_create_topics(warehouse, options).read([topic])),
    )
    print(f"appended {appended.count()} rows")


def repair_analytic_table(options: Options) -> None:
    """Backfill missing rows in a feed's analytic table from its lake."""
    warehouse = _open_warehouse(options)
    topic = options.feed + TOPIC_SUFFIX
    appended = restore_from_lake(
        warehouse.analytic(topic),
        _require_table(warehouse.lake(topic)).read(),
        options.since,
    )
    print(f"appended {appended.count()} rows")


def roll_back_runs(options: Options) -> None:
    """List a feed's runs selected for rollback, or delete their rows from the analytic table and lake."""
    warehouse = _open_warehouse(options)
    lake = _require_table(warehouse.lake(options.feed + TOPIC_SUFFIX))
    if options.run_ids:
        run_ids = warehouse.spark.range(1).select(
            explode(lit(options.run_ids)).alias("run_id")
        )
    else:
        run_ids = find_bad_runs(
            lake.read(),
            RunLog(warehouse).read().where(col("state") == "success"),
            options.feed,
        )
    run_ids.show(truncate=False)
    if options.apply:
        print(f"removed rows: {roll_back(warehouse, options.feed, run_ids)}")


def list_superseded(options: Options) -> None:
    """List files no longer referenced by any table, for manual deletion."""
    _open_warehouse(options).superseded_files().write.csv(options.output, header=True)


def _get_spark_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.local_cores)


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse.open(
        _get_spark_session(options),
        options.database,
        options.location,
        options.lake_format,
    )


def _create_topics(warehouse: Warehouse, options: Options) -> Topics:
    return (
        KafkaTopics(warehouse.spark, options.kafka)
        if options.kafka
        else TableTopics(warehouse, options.partitions)
    )


def _build_scheduled_run(options: Options) -> tuple[ScheduledRun, DataFrame]:
    warehouse = _open_warehouse(options)
    dataset = Dataset(warehouse.spark, options.data)
    feed = get_feed(
        BUILT_IN_FEEDS if options.feed in BUILT_IN_FEEDS else dataset.feeds(),
        options.feed,
    )
    if options.parser:
        module_name, _, parser_name = options.parser.partition(":")
        importlib.import_module(module_name)
        feed = replace(feed, parser=parser_name)
    return (
        ScheduledRun(warehouse, feed, options.endpoint, options.at, options.past_days),
        dataset.cities(),
    )


def _to_timedelta(seconds: float | None) -> timedelta | None:
    return None if seconds is None else timedelta(seconds=seconds)


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise SystemExit(f"there is no table {table.name}")
    return table


def _parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings, converting each value according to the job's type hints."""
    type_hints = typing.get_type_hints(job)
    valid_names = list(inspect.signature(job).parameters)[2:]
    parameters = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in valid_names:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(valid_names) or 'none'}"
            )
        parameters[name] = (
            value.split(",")
            if type_hints[name] == Sequence[str]
            else _TYPE_PARSERS.get(type_hints[name], str)(value)
        )
    return parameters
