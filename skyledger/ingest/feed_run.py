"""End-to-end feed runs: fetch, publish, load and reconcile message counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, zeroifnull

from skyledger.functions.times import EPOCH, SECOND, to_naive_utc
from skyledger.ingest.loader import Loader
from skyledger.ingest.publisher import Publisher
from skyledger.ingest.tasks import publish_task
from skyledger.session import run_concurrently
from skyledger.sources import api
from skyledger.sources.feeds import (
    BUILT_IN_FEEDS,
    Feed,
    FeedRegistry,
    get_feed,
    build_feed_registry,
    topic_for_feed,
)
from skyledger.sources.parsers import parser_named
from skyledger.sources.payloads import HTTP_OK
from skyledger.sources.runs import RUN
from skyledger.stores.layouts import LOAD_ID
from skyledger.stores.table import Load
from skyledger.stores.topics import TableTopics, Topics
from skyledger.stores.warehouse import Warehouse

log = logging.getLogger(__name__)


class IncompleteRunsError(RuntimeError):
    """Raised when a run has no successful response for a city, or its produced and loaded counts differ."""


def build_run_report(
    warehouse: Warehouse, topics: Sequence[str], payloads: DataFrame
) -> DataFrame:
    """Report ``produced_count``, ``loaded_count``, ``failed_requests`` and ``complete`` per run in ``payloads``.

    A request counts as failed if no attempt for its city returned HTTP 200.
    """
    succeeded = bool_or(col("http_status").eqNullSafe(HTTP_OK)).alias("answered")
    requests = payloads.groupBy("feed", "run_id", "city").agg(succeeded)
    feed_stats = requests.unionByName(
        warehouse.produced_runs().read(), True
    ).withColumn("topic", topic_for_feed("feed"))
    totals = (
        feed_stats.unionByName(warehouse.loaded_counts(topics), True)
        .groupBy(*RUN)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("produced_count", "loaded_count")
            ],
            count_if(~col("answered")).alias("failed_requests"),
            count("answered").alias("requests"),
        )
    )
    is_complete = (col("produced_count") == col("loaded_count")) & (
        col("failed_requests") == 0
    )
    return (
        totals.where(col("requests") > 0)
        .drop("requests")
        .withColumn("complete", is_complete)
    )


def run_feeds(
    warehouse: Warehouse,
    feed_names: str | Sequence[str],
    payloads: DataFrame,
    cities: DataFrame,
    feeds: FeedRegistry = BUILT_IN_FEEDS,
    topics: Topics | None = None,
    load: Load | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the named feeds' payloads to their topics and load them into their analytic tables and lakes.

    Unknown feed names are rejected before any write. Pass the scheduler's run as ``load`` to make retries
    idempotent. Returns the report from ``build_run_report``; with ``strict``, raises if any run is incomplete.
    """
    selected_feeds = build_feed_registry(
        get_feed(feeds, name)
        for name in ([feed_names] if isinstance(feed_names, str) else feed_names)
    )
    if not selected_feeds:
        raise ValueError("no feed was named")
    topics = topics or TableTopics(warehouse)
    payloads = payloads.where(col("feed").isin(list(selected_feeds)))
    scoped_load = load.part(",".join(sorted(selected_feeds))) if load else None
    published_counts = Publisher(warehouse, topics, selected_feeds, cities).publish(
        payloads, scoped_load
    )
    load_tasks = [
        partial(Loader(warehouse, topic).load_pending, topics.read([topic]))
        for topic in published_counts
    ]
    run_concurrently(warehouse.spark, load_tasks)

    report = build_run_report(
        warehouse, [feed.topic for feed in selected_feeds.values()], payloads
    )
    if strict:
        _check_run_completeness(report, ", ".join(selected_feeds), strict)
    return report


def _check_run_completeness(report: DataFrame, feed_names: str, strict: bool) -> None:
    sum_exprs = [
        zeroifnull(F.sum(name))
        for name in ("produced_count", "loaded_count", "failed_requests")
    ]
    total_runs, incomplete_runs, produced, loaded, failed = report.agg(
        count("*"), count_if(~col("complete")), *sum_exprs
    ).first()
    counts = f"{produced} produced, {loaded} loaded, {failed} requests failed"
    summary = (
        f"{feed_names}: {incomplete_runs} of {total_runs} runs incomplete; {counts}"
    )
    if incomplete_runs and strict:
        raise IncompleteRunsError(summary)
    log.log(logging.WARNING if incomplete_runs else logging.INFO, summary)


@dataclass(frozen=True)
class ScheduledRun:
    """A single feed run from the API to the analytic table and lake. Retries resume it without creating duplicates."""

    warehouse: Warehouse
    feed: Feed
    endpoint: str
    scheduled_at: datetime
    past_days: int = api.PAST_DAYS
    transport: api.Transport = api.http_get

    def __post_init__(self) -> None:
        if self.feed.parser is not None:
            parser_named(self.feed.parser)

    @property
    def run_id(self) -> str:
        """The identifier attached to this run's payloads, messages and lake rows."""
        return f"scheduled__{to_naive_utc(self.scheduled_at):%Y-%m-%dT%H:%M:%S}+00:00"

    def run(
        self, cities: DataFrame, topics: Topics | None = None, strict: bool = False
    ) -> DataFrame:
        """Fetch, publish and load the feed, then return the run report."""
        feeds = build_feed_registry([self.feed])
        payloads = self.land(cities)
        report = run_feeds(
            self.warehouse, self.feed.name, payloads, cities, feeds, topics, self._load
        )
        _check_run_completeness(report, self.feed.name, strict)
        return report

    def publish(self, cities: DataFrame, topics: Topics | None = None) -> None:
        """Fetch and publish the feed for ``load_task`` to load later. Nothing is published if any city fails."""
        if publish_task(
            self.warehouse, self.feed, self.land(cities), cities, topics, self._load
        ):
            raise IncompleteRunsError(
                f"{self.feed.name}: {self.run_id} has failed; its payloads are in the quarantine"
            )

    def land(self, cities: DataFrame) -> DataFrame:
        """Fetch and land payloads for cities with no HTTP 200 response in this run, then return all its payloads."""
        landing_table = self.warehouse.landing()
        load = self._load.part(self.feed.name)
        plan = api.build_request_plan(
            cities,
            build_feed_registry([self.feed]),
            to_naive_utc(self.scheduled_at).date(),
            self.past_days,
        )
        pending_cities = landing_table.begin(
            load, plan.select("city", lit(HTTP_OK).alias("http_status"))
        )
        requests = plan.join(pending_cities, "city", "left_semi")
        responses = api.fetch(
            requests, {self.feed.name: self.endpoint}, self.run_id, self.transport
        )
        landing_table.insert(responses.withColumn(LOAD_ID, lit(load.id)))
        return landing_table.read_load(load.id)

    @property
    def _load(self) -> Load:
        return Load("schedule", (to_naive_utc(self.scheduled_at) - EPOCH) // SECOND)
