"""Sampling to detect groups too large for one task. The sample affects only partitioning, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.session import get_shuffle_partitions

MIN_SLICE_ROWS = 50_000
# Target slice count for large inputs. The session's shuffle partition count is used if it is higher.
TARGET_SLICES = 4096
# Bounds the sample and anything derived from it, such as the list of hot keys, so they can be broadcast.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32


def sample_for_slicing(
    df: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per task-sized slice, or return None if all rows fit in one slice."""
    row_count = df.count()
    num_slices = min(
        max(TARGET_SLICES, get_shuffle_partitions(df.sparkSession)), MAX_SLICES
    )
    rows_per_slice = max(min_slice_rows, row_count // num_slices, SAMPLES_PER_SLICE)
    return (
        df.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=1)
        if row_count > rows_per_slice
        else None
    )
