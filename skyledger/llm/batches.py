"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import sys
import typing
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.session import ship_modules_with_tasks, set_defaults

# A worker needs about 20 times the size of a text batch in memory. A text above this limit gets its own batch.
BATCH_BYTES = 2 * 1024 * 1024
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

BatchFunction = Callable[[pa.Array], pa.Array]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and pickle this package by value to ship it with tasks."""
    set_defaults(spark, BATCH_SETTINGS)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_text_batches(
    spark: SparkSession,
    text_col: Column | str,
    return_type: str,
    batch_fn: BatchFunction,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF of ``return_type``. Nulls are passed as empty strings."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return batch_fn(texts)

    return text_udf(coalesce(text_col, lit("")))


def map_text_batches_with_state(
    spark: SparkSession,
    text_col: Column | str,
    return_type: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> Column:
    """Like ``map_text_batches``, but build the batch function once per task. Each such column uses its own worker."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def text_udf(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield batch_fn(texts)
        # Release the state explicitly: the Python worker outlives the task and would otherwise retain the memory.
        del batch_fn
        pa.default_memory_pool().release_unused()

    return text_udf(coalesce(text_col, lit("")))


def map_partition_rows(
    df: DataFrame, schema: str, transform: Callable[[Iterator[dict]], Iterator[tuple]]
) -> DataFrame:
    """Stream each partition's rows, in order, through ``transform``, which yields rows matching ``schema``."""
    prepare_workers(df.sparkSession)
    ship_modules_with_tasks(transform)
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def struct_array(**fields: Iterable) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
