"""Kafka-backed alternative to the warehouse's topic tables. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from skyledger.functions.times import from_epoch_micros
from skyledger.stores.table import Load


def from_kafka_rows(kafka_rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema that the loader and streams expect."""
    return kafka_rows.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to the schema that Spark's Kafka sink expects."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics with the same interface as ``TableTopics``."""

    spark: SparkSession
    bootstrap_servers: str
    messages_per_batch: int = 100_000_000

    def publish(
        self, topic: str, messages: DataFrame, load: Load | None = None
    ) -> None:
        """Publish with at-least-once delivery. ``UniqueRecords`` removes duplicates from retried loads."""
        writer = to_kafka_rows(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).option(
            "topic", topic
        ).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all retained messages from the topics as a batch."""
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**self._subscription(topics)).load()
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream the topics from the earliest offset. A large backlog is split across micro-batches."""
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(topics)
        )
        return from_kafka_rows(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
