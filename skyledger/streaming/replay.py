"""Feeding stored rows to a streaming job, as if they were arriving now, with a stop and a restart on the way."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from skyledger.functions.times import at
from skyledger.scratch import new_scratch_path
from skyledger.session import SPLIT_BYTES, spread
from skyledger.stores.table import Load
from skyledger.stores.topics import max_batch_bytes
from skyledger.streaming.job import StreamJob

MIN_BATCHES = 3

JobFactory = Callable[[DataFrame], StreamJob]


@dataclass(frozen=True)
class Files:
    """The files under a path: their number, their bytes, and the bytes of the largest."""

    path: str
    count: int
    size: int
    largest: int

    @classmethod
    def under(cls, spark: SparkSession, path: str) -> Files:
        """Take stock without reading the files, and without collecting their names."""
        listing = spark.read.format("binaryFile").load(path)
        return cls(
            path,
            *(
                found or 0
                for found in listing.agg(
                    F.count("*"), F.sum("length"), F.max("length")
                ).first()
            ),
        )

    @property
    def make_several_batches(self) -> bool:
        """A stream cannot divide a file."""
        return 0 < self.largest * MIN_BATCHES <= self.size


class _Pause(Exception):
    """Ends a stream on purpose."""


def replay_in_place(
    spark: SparkSession,
    files: Files,
    schema: str,
    job_for: JobFactory,
    bounded: bool = True,
) -> None:
    """Stream Parquet files through a job from where they lie, in as many batches of bounded size as they need.

    Unless ``bounded``, more input gives larger batches, not more: for a job in which each batch has a cost per city.
    """
    limit = min(
        max_batch_bytes(spark) if bounded else math.inf, files.size // MIN_BATCHES
    )
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", limit)
        .parquet(files.path)
    )
    checkpoint = new_scratch_path(spark, "checkpoint")
    job = job_for(stream)
    tasks = math.ceil(limit / SPLIT_BYTES)

    def first_batch_only(batch: DataFrame, load: Load) -> None:
        if load.number:
            raise _Pause
        job.write(batch, load)

    try:
        replace(job, write=first_batch_only, min_tasks=tasks).catch_up(checkpoint)
    except StreamingQueryException as error:
        if _Pause.__name__ not in str(error):
            raise
    replace(job_for(stream), min_tasks=tasks).catch_up(checkpoint)


def replay(
    rows: DataFrame,
    arrival: str,
    position: Column | str,
    job_for: JobFactory,
    batches: int = MIN_BATCHES,
    bounded: bool = True,
) -> None:
    """Stream rows that cannot be streamed in place through a job, in so many batches, or more of ``bounded`` size.

    The earlier rows by ``arrival`` land in a folder, and the job works through them and stops. Then the rest
    lands, and the job resumes from its checkpoint, as it would under a scheduler. ``position`` has many
    different values, and by it a small input is shared among files.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "replay")
    inbox = f"{folder}/inbox"
    for part, part_batches in zip(
        split_by_time(rows, arrival, [1 - 1 / batches]), (batches - 1, 1)
    ):
        spread(part, position, part_batches).write.mode("append").parquet(inbox)
        files = Files.under(spark, inbox)
        most = (
            math.ceil(max_batch_bytes(spark) / files.largest)
            if bounded
            else files.count
        )
        at_once = min(math.ceil(files.count / part_batches), most)
        reader = spark.readStream.schema(rows.schema).option(
            "maxFilesPerTrigger", at_once
        )
        job_for(reader.parquet(inbox)).catch_up(f"{folder}/checkpoint")


def split_by_time(
    rows: DataFrame, time: str, shares: Sequence[float]
) -> list[DataFrame]:
    """All rows in consecutive parts, cut where about each of the rising ``shares`` of them has gone by."""
    cuts = (
        rows.agg(percentile_approx(time, list(shares), 1000)).first()[0]
        if shares
        else None
    )
    if not cuts:
        return [rows]
    moment = col(time)
    bounds = [at(cut) for cut in cuts]
    between = [
        rows.where((moment >= start) & (moment < end))
        for start, end in zip(bounds, bounds[1:])
    ]
    return [rows.where(moment < bounds[0]), *between, rows.where(moment >= bounds[-1])]
