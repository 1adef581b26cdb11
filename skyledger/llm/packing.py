"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from a corpus-wide histogram of lengths. Planning
time and memory scale with the capacity, not the number of pieces. Each piece then gets a row number within its
length, which determines its sequence and offset.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

_RUN_FIELDS = (
    "run_length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def find_best_fit_combination(
    available: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the counts per length that best fill ``capacity``, given (length, count) pairs sorted longest first.

    Solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if some of the lengths seen so far sum to ``s``.
    The search stops at the first exact fit, which saves the short, easily placed pieces for later bins.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available:
        remaining = min(count, capacity // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... copies can be combined to form any count.
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    combination = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each combination of lengths and the number of bins that use it.

    Each bin takes the longest remaining piece, which is the hardest to place, plus the best fit for the free space.
    That fit stays optimal until its pieces run out, so all bins that use it are allocated at once.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest, free_space = lengths[-1], capacity - lengths[-1]
        candidates = (
            lengths[index]
            for index in reversed(range(bisect_right(lengths, free_space)))
        )
        combination = find_best_fit_combination(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            free_space,
        )
        combination[longest] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= num_bins * copies
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
        yield combination, num_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace a zero-based ``sequence_id`` and the ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns, such as the token IDs, are carried through
    one shuffle. Duplicate rows and null IDs are packed like any others. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``; ``tokenize_documents`` never produces such lengths.
    """
    spark = pieces.sparkSession
    length = col("length").cast("long")
    # Once materialized, the serial number is a tiebreaker for duplicate rows that is stable across task retries.
    sort_keys = xxhash64("doc_id", "piece").alias(
        "lot"
    ), monotonically_increasing_id().alias("serial")
    staged_df = materialize(
        pieces.select(length.alias("length"), *sort_keys, struct("*").alias("row")),
        "pieces",
    )
    valid_length = when(length.between(1, capacity), length)
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    runs = pa.array(
        _plan_runs(counts, capacity), pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64()))
    )
    runs_df = broadcast(spark.createDataFrame(pa.Table.from_struct_array(runs)))
    join_condition = expr(
        "length = run_length AND first_number <= number AND number < end_number"
    )
    packed_row = col("row").withField(
        "sequence_id", expr("first_sequence + (number - first_number) DIV per_sequence")
    )
    packed_row = packed_row.withField(
        "offset", expr("first_offset + (number - first_number) % per_sequence * length")
    )
    return (
        _with_row_number_per_length(staged_df, counts)
        .join(runs_df, join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _plan_runs(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield ``_RUN_FIELDS`` tuples that map row number ranges of each length to the bins of each combination."""
    assigned, sequence_id = Counter(), 0
    for combination, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + num_bins * copies, copies, sequence_id, offset
            assigned[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _with_row_number_per_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``number`` within each length. Frequent lengths are salted into buckets to avoid skew."""
    rows_per_bucket = max(
        sum(counts.values()) / (2 * get_shuffle_partitions(df.sparkSession)), 1
    )
    salt_counts = [
        math.ceil(counts.get(length, 1) / rows_per_bucket)
        for length in range(max(counts, default=0) + 1)
    ]
    salted_df = df.withColumn(
        "salt",
        pmod("lot", from_json(lit(str(salt_counts)), "array<long>")[col("length")]),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("length", "salt").orderBy("lot", "serial")
    )
    return salted_df.join(buckets_df, ["length", "salt"]).withColumn(
        "number", col("before") + bucket_row_number - 1
    )
