"""A streaming DataFrame paired with its micro-batch writer."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import is_local, temporary_defaults
from skyledger.stores.table import Load

# Use RocksDB with changelog checkpointing so that state is stored on disk and can exceed the heap size.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, Hadoop spawns a process for every sidecar file it creates. Artifact isolation would give each
# stream its own class loader, forcing it to recompile all generated code after every restart.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``write`` with each micro-batch and a ``Load`` that is stable across retries.

    Spark commits a batch to the checkpoint only after ``write`` has returned. The number of shuffle partitions
    defaults to the number of cores or ``min_tasks``, whichever is greater.
    """

    stream: DataFrame
    write: Callable[[DataFrame, Load], object]
    output_mode: str = "append"
    min_tasks: int = 1

    def start(
        self, checkpoint_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        spark = self.stream.sparkSession
        query_id: Future[str] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 under a new query ID.
            self.write(batch_df, Load(query_id.result(), batch_id))

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            # AQE cannot coalesce state partitions, so scale the partition count with the cluster size.
            "spark.sql.shuffle.partitions": str(
                max(spark.sparkContext.defaultParallelism, self.min_tasks)
            ),
            # No output depends on a watermark advancing, so no-data micro-batches would have nothing to write.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **({} if spark.conf.get(STATE_STORE_KEY, None) else ROCKSDB_SETTINGS),
            **(LOCAL_SETTINGS if is_local(spark) else {}),
        }
        with temporary_defaults(spark, settings):
            query = writer.option("checkpointLocation", checkpoint_path).start()
        query_id.set_result(query.id)
        return query

    def catch_up(
        self, checkpoint_path: str, timeout_seconds: int | None = None
    ) -> bool:
        """Process all input available since the checkpoint, then stop.

        Returns False on timeout, in which case the next call reprocesses the unfinished batch.
        """
        query = self.start(checkpoint_path)
        try:
            query.awaitTermination(timeout_seconds)
            return not query.isActive
        finally:
            query.stop()
