"""Spark session configuration and utilities."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Reduce page faults and the cost of spawning the process Hadoop uses to set each local file's permissions.
_LINUX_JVM_OPTIONS = (
    " -Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages"
)

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        + (_LINUX_JVM_OPTIONS if sys.platform == "linux" else "")
    ),
    "spark.buffer.pageSize": "4m",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Spark's defaults assume remote storage. Opening and listing local files is cheap, so even a scan of a few
# megabytes (millions of readings) is worth parallelizing across cores.
LOCAL_DISK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

# Readings take about two bytes each in Parquet, so with Spark's default 128 MB split a task would sort or group tens
# of millions of them. The partition count is capped, so tables above a few hundred gigabytes get larger splits.
SPLIT_BYTES = 4 * 1024 * 1024
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
SCAN_SETTINGS = {
    SPLIT_SIZE_KEY: str(SPLIT_BYTES),
    OPEN_COST_KEY: "128k",
    "spark.sql.files.maxPartitionNum": "100000",
}

# Shuffled readings expand to about 20x their compressed size in the task that sorts or groups them.
SHUFFLE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

# By default Spark starts one listing task per directory, up to 10,000, and a lake has a directory per city.
LISTING_TASKS_PER_CORE = 2


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the cluster configured by ``spark-submit``, or locally with ``local_cores`` cores.

    The settings only affect performance. Every job gives the same result on a session built elsewhere.
    """
    builder = SparkSession.builder.appName("skyledger").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={**LOCAL_SETTINGS, **LOCAL_DISK_SETTINGS}
        )
        builder = builder.config("spark.sql.shuffle.partitions", str(local_cores))
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to a few tasks per core, unless its parallelism is already configured."""
    num_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    set_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def get_small_file_session(spark: SparkSession) -> SparkSession:
    """Return a session that scans dozens of small files per task, or ``spark`` if its file open cost is already set.

    By default Spark counts each file as at least 4 MB. Lowering that on the given session would enlarge the tasks
    of all its other scans, so it is lowered on a copy.
    """
    if spark.conf.get(OPEN_COST_KEY, None) is not None:
        return spark
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        OPEN_COST_KEY: SCAN_SETTINGS[OPEN_COST_KEY],
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: list[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish before raising the first error, if any."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def spread(
    rows: DataFrame, partition_key: Column | str, partitions_per_core: int = 1
) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    JSON compresses so well that a single row group, which only one task can read, may take minutes to
    parse. ``partition_key`` should have high cardinality. Any other input is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Check the partition count first to avoid listing many files. One large row group spans dozens of splits.
    has_few_tasks = (
        not rows.isStreaming and rows.rdd.getNumPartitions() <= 64 * num_cores
    )
    has_few_files = has_few_tasks and 0 < 2 * len(rows.inputFiles()) <= num_cores
    return (
        rows.repartition(num_cores * partitions_per_core, partition_key)
        if has_few_files
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a small DataFrame, such as a registry. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {what}")
    return collected


def ship_modules_with_tasks(*functions: Callable) -> None:
    """Register these functions' modules for pickling by value, so executors do not need them installed."""
    for function in functions:
        module = sys.modules.get(getattr(function, "__module__", None))
        if (
            module is not None
            and module.__name__.partition(".")[0] not in sys.stdlib_module_names
        ):
            cloudpickle.register_pickle_by_value(module)
