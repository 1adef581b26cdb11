"""Time series window operations that avoid processing a whole series in one task.

Each series is partitioned into calendar blocks that are processed independently. Only a short overlap
of rows or a per-block summary crosses block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from skyledger.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    count_whole_intervals,
)

BLOCK_DURATION = timedelta(days=2)


def with_lookback(
    df: DataFrame, lookback: timedelta, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Assign rows to time blocks, replicating them so each block also includes the preceding ``lookback``.

    Adds ``tick`` (``event_time`` in microseconds), ``block`` and ``own``. Compute window functions over
    ``block_window``, then filter on ``own`` to drop the rows replicated from earlier blocks.
    """
    event_micros = col("tick")
    source_block = count_whole_intervals(event_micros, block)
    return (
        df.withColumn("tick", epoch_micros("event_time"))
        .withColumn(
            "block",
            explode(
                sequence(
                    source_block,
                    count_whole_intervals(event_micros + to_micros(lookback), block),
                )
            ),
        )
        .withColumn("own", col("block") == source_block)
    )


def block_window(keys: Sequence[str], *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by series ``keys`` and block, ordered by time and then ``tiebreakers``."""
    return Window.partitionBy(*keys, "block").orderBy("tick", *tiebreakers)


def trailing_means(df: DataFrame, keys: Sequence[str], period: Column) -> DataFrame:
    """Add ``window_count`` and ``window_mean`` over the ``period`` (in microseconds) ending at each reading.

    A sliding frame is re-aggregated for every row, which is quadratic for a dense series. With blocks
    as long as the period, each window is a prefix of one block plus a suffix of the previous block, and
    both can be computed as running totals.
    """
    event_micros = epoch_micros("event_time")
    offset = col("phase")
    is_original = col("own")
    exploded_df = df.select(
        "*",
        pmod(event_micros, period).alias("phase"),
        explode(lit([True, False])).alias("own"),
    )
    exploded_df = exploded_df.withColumn(
        "block_start", event_micros - offset + when(is_original, 0).otherwise(period)
    )
    window = Window.partitionBy(*keys, "block_start")
    value_frames = [
        (
            when(is_original, col("value")),
            window.orderBy(offset).rangeBetween(Window.unboundedPreceding, 0),
        ),
        (
            when(~is_original, col("value")),
            window.orderBy(offset.desc()).rangeBetween(Window.unboundedPreceding, -1),
        ),
    ]
    count = sum(F.count(value).over(frame) for value, frame in value_frames)
    total = sum(
        coalesce(F.sum(value).over(frame), lit(0.0)) for value, frame in value_frames
    )
    totals_df = exploded_df.withColumns({"window_count": count, "total": total}).where(
        is_original
    )
    return totals_df.select(
        *df.columns, "window_count", expr("total / window_count").alias("window_mean")
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    min_gap: timedelta,
    max_gap: timedelta,
    min_readings: int,
    same_value: bool = False,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Find maximal streaks in which consecutive readings are ``min_gap`` to ``max_gap`` apart (gaps and islands).

    ``df`` has one row per series and ``event_time``. With ``same_value``, a change in value also
    ends a streak. The result has the series ``keys``, ``start_time``, ``end_time``, ``reading_count``,
    ``peak_value``, ``peak_time`` (the peak's earliest occurrence) and ``avg_value``.

    Streak segments are first found within each block. Only a block's first and last segments can extend into
    another block, so the cross-block window processes at most two rows per block of a series.
    """
    gap_bounds = (to_micros(min_gap), to_micros(max_gap))

    def is_consecutive(
        start: Column, prev_end: Column, value: Column, prev_value: Column
    ) -> Column:
        gap_in_range = (start - prev_end).between(*gap_bounds)
        return gap_in_range & (value == prev_value) if same_value else gap_in_range

    segments_df = _find_block_segments(df, keys, is_consecutive, min_readings, block)
    window = Window.partitionBy(*keys, "inside_block").orderBy("start")
    continues_streak = (col("block") != lag("block").over(window)) & is_consecutive(
        col("start"),
        lag("end").over(window),
        col("peak.value"),
        lag("peak.value").over(window),
    )
    return (
        _merge_segments(
            segments_df.withColumn("continues", continues_streak),
            [*keys, "inside_block"],
        )
        .where(col("reading_count") >= min_readings)
        .select(
            *keys,
            from_epoch_micros(col("start")).alias("start_time"),
            from_epoch_micros(col("end")).alias("end_time"),
            "reading_count",
            col("peak.value").alias("peak_value"),
            from_epoch_micros(-col("peak.earliness")).alias("peak_time"),
            (col("total") / col("reading_count")).alias("avg_value"),
        )
    )


def _find_block_segments(
    df: DataFrame,
    keys: Sequence[str],
    is_consecutive: Callable[..., Column],
    min_readings: int,
    block: timedelta,
) -> DataFrame:
    """Find each block's streak segments that have at least ``min_readings`` or touch a block boundary.

    ``inside_block`` is null for boundary segments.
    """
    start, value = col("start"), col("value")
    window = Window.partitionBy(*keys, "block").orderBy(start)
    continuity_flags = {
        "continues": is_consecutive(
            start, lag(start).over(window), value, lag(value).over(window)
        ),
        "is_continued": is_consecutive(
            lead(start).over(window), start, lead(value).over(window), value
        ),
    }
    is_boundary = isnull("continues") | isnull("is_continued")
    segment_exprs = {
        "end": start,
        "reading_count": lit(1),
        "total": value,
        "peak": struct(value, (-start).alias("earliness")),
        "on_edge": is_boundary,
    }
    initial_segments_df = (
        df.select(*keys, epoch_micros("event_time").alias("start"), value)
        .withColumn("block", count_whole_intervals(start, block))
        .withColumns(continuity_flags)
        .where(
            is_boundary
            | col("continues")
            | col("is_continued")
            | lit(min_readings <= 1)
        )
        .withColumns(segment_exprs)
    )
    return (
        _merge_segments(initial_segments_df, [*keys, "block"])
        .where(col("on_edge") | (col("reading_count") >= min_readings))
        .withColumn("inside_block", when(~col("on_edge"), col("block")))
    )


def _merge_segments(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each segment flagged ``continues`` into the previous segment in its group."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments_df.withColumn(
            "stretch_no",
            count_if(~col("continues").eqNullSafe(True)).over(running_window),
        )
        .groupBy(*keys, "stretch_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
            F.max("on_edge").alias("on_edge"),
        )
    )
