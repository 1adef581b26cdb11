"""Convert payloads to keyed messages and publish them to one topic per feed."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from skyledger.session import cached, run_concurrently
from skyledger.sources.feeds import FeedRegistry, build_feed_registry
from skyledger.sources.parsers import CustomParser
from skyledger.sources.payloads import PayloadParser, PositionalParser
from skyledger.stores.table import Load
from skyledger.stores.topics import Topics
from skyledger.stores.warehouse import Warehouse


@dataclass(frozen=True)
class Publisher:
    """Publishes the records of ``feeds`` for the registered ``cities``."""

    warehouse: Warehouse
    topics: Topics
    feeds: FeedRegistry
    cities: DataFrame

    def publish(self, payloads: DataFrame, load: Load | None = None) -> dict[str, int]:
        """Publish records from valid payloads, quarantine rejected payloads and save each run's produced count.

        Returns the message count per topic. If ``load`` is provided, an interrupted call is safe to retry.
        """
        feeds_by_parser = defaultdict(list)
        for feed in self.feeds.values():
            feeds_by_parser[feed.parser].append(feed)
        positional_feeds = build_feed_registry(feeds_by_parser.pop(None, []))
        custom_parser_groups = [
            (CustomParser(name), build_feed_registry(feeds))
            for name, feeds in feeds_by_parser.items()
        ]
        has_custom_parser = col("feed").isin(
            [name for _, feeds in custom_parser_groups for name in feeds]
        )

        published_counts = self._publish(
            PositionalParser(positional_feeds),
            positional_feeds,
            payloads.where(~has_custom_parser),
            load,
        )
        for parser, feeds in custom_parser_groups:
            scoped_load = load.part(parser.name) if load else None
            published_counts.update(
                self._publish(
                    parser, feeds, payloads.where(col("feed").isin(*feeds)), scoped_load
                )
            )
        return published_counts

    def _publish(
        self,
        parser: PayloadParser,
        feeds: FeedRegistry,
        payloads: DataFrame,
        load: Load | None,
    ) -> dict[str, int]:
        is_registered = col("feed").isin(list(feeds))
        is_rejected = col("reason").isNotNull()
        with cached(parser.vet(payloads, self.cities)) as validated:
            # Unregistered feeds share one null group, so this collects at most len(feeds) + 1 rows.
            feed_totals = (
                validated.groupBy(when(is_registered, col("feed")).alias("feed"))
                .agg(
                    F.sum("record_count").alias("records"),
                    count_if(is_rejected).alias("rejected"),
                )
                .collect()
            )

            write_tasks, published_counts = [], {}
            for row in feed_totals:
                if row.records:
                    topic = feeds[row.feed].topic
                    messages = parser.messages(validated.where(col("feed") == row.feed))
                    write_tasks.append(
                        partial(self.topics.publish, topic, messages, load)
                    )
                    published_counts[topic] = row.records
            if any(row.rejected for row in feed_totals):
                write_tasks.append(
                    partial(
                        self.warehouse.payload_quarantine().append,
                        validated.where(is_rejected),
                        load,
                    )
                )
            run_concurrently(validated.sparkSession, write_tasks)

            # Save the produced count last: it signals to the loader that all of the run's messages are on the topic.
            if any(row.feed is not None for row in feed_totals):
                produced_counts = validated.where(is_registered).withColumnRenamed(
                    "record_count", "produced_count"
                )
                self.warehouse.produced_runs().add_counts(
                    produced_counts, "produced_count", load
                )
        return published_counts
