"""Streaming jobs that run the publisher and the loader."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.ingest.loader import Loader
from skyledger.ingest.publisher import Publisher
from skyledger.session import cached, run_concurrently
from skyledger.sources.messages import decode, list_topics
from skyledger.stores.table import Load
from skyledger.stores.warehouse import Warehouse
from skyledger.streaming.job import StreamJob


def publish_continuously(payloads: DataFrame, publisher: Publisher) -> StreamJob:
    """Return a streaming job that publishes records from payloads as they arrive."""
    return StreamJob(payloads, publisher.publish)


def load_continuously(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Return a streaming job that loads every message into its topic's tables, regardless of run or lateness."""

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(decode(batch_df)) as decoded_df:
            load_tasks = [
                partial(
                    Loader(warehouse, topic).store,
                    decoded_df.where(col("topic") == topic),
                    load,
                )
                for topic in list_topics(decoded_df)
            ]
            run_concurrently(batch_df.sparkSession, load_tasks)

    return StreamJob(messages, load_batch)
