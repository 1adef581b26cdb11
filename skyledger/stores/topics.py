"""Topics backed by warehouse tables, for deployments without a broker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.times import at, utc_now
from skyledger.operators.joins import SizedDataFrame
from skyledger.operators.ordering import GroupOrder
from skyledger.stores.layouts import LOAD_ID, TOPIC
from skyledger.stores.table import Load, Table
from skyledger.stores.warehouse import Warehouse, table_prefix

# ``monotonically_increasing_id`` stores the row index within a task in its lowest 33 bits.
_ROW_BITS = 33
_PUBLISHER = "publisher"
_ORIGIN_COLUMNS = {"partition_no": "origin_partition", "msg_offset": "origin_offset"}

# Cap the input bytes per core in each micro-batch, so a backlog produces more batches rather than larger ones.
BATCH_BYTES_PER_CORE = 16 * 1024 * 1024


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class Topics(Protocol):
    """The message transport between the publisher and the loader."""

    def publish(
        self, topic: str, messages: DataFrame, load: Load | None = None
    ) -> None:
        """Publish encoded messages to a topic."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a stream."""


@dataclass(frozen=True)
class TableTopics:
    """A ``Topics`` implementation backed by one table per topic.

    By default each write task is a topic partition, so publishing needs no shuffle. If ``partitions`` is set,
    messages are hash-partitioned by key instead, which preserves per-key ordering.
    """

    warehouse: Warehouse
    partitions: int | None = None

    def table(self, topic: str) -> Table:
        """Return the topic's backing table."""
        return self.warehouse.table(f"{table_prefix(topic)}_raw", TOPIC)

    def publish(
        self, topic: str, messages: DataFrame, load: Load | None = None
    ) -> None:
        """Append encoded messages after all existing offsets. Retrying a ``load`` adds only the missing messages.

        Messages copied from another topic keep their timestamp and record their origin partition and offset.
        """
        table = self.table(topic)
        is_copied = "msg_offset" in messages.columns
        columns = [
            "topic",
            "msg_key",
            "msg_value",
            *(["appended_at", *_ORIGIN_COLUMNS.values()] if is_copied else []),
        ]
        pending_df = table.begin(
            load, messages.withColumnsRenamed(_ORIGIN_COLUMNS).select(*columns)
        )
        if not is_copied:
            null_origin = dict.fromkeys(
                _ORIGIN_COLUMNS.values(), lit(None).cast("bigint")
            )
            pending_df = pending_df.withColumns(
                {"appended_at": at(utc_now()), **null_origin}
            )
        attempt = Load(_PUBLISHER, table.last_load(_PUBLISHER) + 1)
        table.note(attempt)
        output_df = (
            self._by_key(pending_df, table)
            if self.partitions
            else _assign_offsets_by_task(pending_df, attempt)
        )
        table.insert(output_df.withColumn(LOAD_ID, lit((load or attempt).id)))

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics."""
        topic_dfs = [
            self.table(topic).read().select(*schemas.MESSAGE) for topic in topics
        ]
        return reduce(
            DataFrame.unionByName,
            topic_dfs,
            schemas.empty(self.warehouse.spark, schemas.MESSAGE),
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream the topics from their earliest message. A large backlog is split into several micro-batches."""
        spark = self.warehouse.spark
        tables = [self.table(topic) for topic in topics]
        for table in tables:
            table.create_if_absent()
        reader = spark.readStream.schema(schemas.to_ddl(schemas.MESSAGE)).option(
            "maxBytesPerTrigger", max_batch_bytes(spark)
        )
        return reduce(
            DataFrame.unionByName, [reader.parquet(table.location) for table in tables]
        )

    def _by_key(self, messages: DataFrame, table: Table) -> DataFrame:
        """Partition messages by key and continue each partition's offsets. Hot keys are sorted across several tasks."""
        content_hash = xxhash64("msg_value", *_ORIGIN_COLUMNS.values())
        routing_hash = when(col("msg_key").isNull(), content_hash).otherwise(
            xxhash64("msg_key")
        )
        # An encoded record starts with its event time, so the value prefix orders messages that have no origin offset.
        sort_key = struct(
            "appended_at",
            *_ORIGIN_COLUMNS.values(),
            substring("msg_value", 1, 48),
            content_hash,
        )
        df = messages.withColumns(
            {
                "partition_no": pmod(routing_hash, lit(self.partitions)),
                "place": sort_key,
            }
        )
        numbered_df = GroupOrder.fitted_to(
            df, ["partition_no"], ["place"]
        ).running_total(df, lit(1), "number")
        last_offsets = SizedDataFrame.written(
            table.read().groupBy("partition_no").agg(F.max("msg_offset").alias("last")),
            "ends",
        )
        offset = coalesce("last", lit(-1)) + col("number")
        return last_offsets.joined_to(numbered_df, ["partition_no"], "left").withColumn(
            "msg_offset", offset
        )


def _assign_offsets_by_task(messages: DataFrame, attempt: Load) -> DataFrame:
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    offset = row_index + (attempt.number << _ROW_BITS)
    return messages.withColumns(
        {"partition_no": spark_partition_id().cast("bigint"), "msg_offset": offset}
    )
