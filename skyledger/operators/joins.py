"""Skew-aware joins from a fact table to a dimension table with one row per join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.operators.sampling import (
    MIN_SLICE_ROWS,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
)
from skyledger.scratch import materialize_measured

BROADCAST_BYTES = 32 * 1024 * 1024


def total_size_bytes() -> Column:
    """Return an aggregate for the total JSON-encoded size of all rows, the estimate ``join_dimension`` uses."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    size: int | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join to a dimension that grows with the data.

    The dimension is broadcast only if it fits within ``broadcast_bytes``. If ``size`` is omitted, measuring it
    takes an extra scan, so the dimension should be materialized.
    """
    if size is None:
        size = dim_df.agg(total_size_bytes()).first()[0]
    if size <= broadcast_bytes:
        return fact_df.join(broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, hot_keys(fact_df, keys), how)


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and size collected on write, saving joins an extra scan."""

    rows: DataFrame
    count: int
    size: int
    measures: Mapping[str, Any]

    @classmethod
    def written(
        cls, rows: DataFrame, label: str, /, **aggregates: Column
    ) -> SizedDataFrame:
        """Materialize ``rows`` and compute any additional ``aggregates`` in the same pass."""
        materialized_df, stats = materialize_measured(
            rows, label, size=total_size_bytes(), **aggregates
        )
        return cls(materialized_df, stats["count"], stats["size"], stats)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def joined_to(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        /,
        **renames: str,
    ) -> DataFrame:
        """Call ``join_dimension`` with this DataFrame as the dimension, after applying the column ``renames``."""
        return join_dimension(
            fact_df,
            self.rows.withColumnsRenamed(renames),
            keys,
            how,
            BROADCAST_BYTES,
            self.size,
        )

    def joined_in_one_pass(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like ``joined_to``, but evaluate ``fact_df`` only once. Use for expensive inputs such as parsed text.

        Hot key detection would evaluate it two more times, so skew is left to adaptive query execution.
        """
        strategy = "broadcast" if self.is_small else "shuffle_hash"
        return fact_df.join(self.rows.hint(strategy), list(keys), how)


def hot_keys(
    rows: DataFrame, keys: Sequence[str], min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt counts (``_salts``), or None if there are none."""
    sample_df = sample_for_slicing(rows.select(*keys), min_slice_rows)
    if sample_df is None:
        return None
    salt_counts_df = sample_df.groupBy(*keys).agg(
        ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_salts")
    )
    hot_keys_df, stats = materialize_measured(
        salt_counts_df.where(col("_salts") > 1), "hot-keys"
    )
    return hot_keys_df if stats["count"] else None


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts the ``hot_keys`` across tasks, replicating only their dimension rows.

    Exact duplicate rows are also spread across tasks, as are rows with a null join key, which never match.
    """
    keys = list(keys)
    if hot is None:
        return fact_df.join(dim_df, keys, how)
    num_salts = coalesce("_salts", lit(1))
    # Any replica gives the same result, but the salt must be deterministic across task retries, so use a hash.
    row_hash = xxhash64(spark_partition_id(), *fact_df.columns)
    fact_salt = (
        when(reduce(or_, map(isnull, keys)), row_hash)
        .otherwise(pmod(row_hash, num_salts))
        .alias("_salt")
    )
    dim_salt = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    salted_df = fact_df.join(broadcast(hot), keys, "left").select(
        *fact_df.columns, fact_salt
    )
    replicated_df = dim_df.join(broadcast(hot), keys, "left").select(
        *dim_df.columns, dim_salt
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
