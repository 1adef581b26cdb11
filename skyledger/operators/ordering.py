"""Running totals, lag and lead over groups of any size.

A window function processes each group in a single task. This module samples the data to find oversized
groups and range-partition them into slices. Each slice is its own window partition, and one summary row per
slice propagates totals and lag/lead values across boundaries. Results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.operators.sampling import (
    MIN_SLICE_ROWS,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
)
from skyledger.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by ``keys`` and sorted by ``order``.

    Keys must be non-null, and the sort key must be unique within each group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fitted_to(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> GroupOrder:
        """Choose slice boundaries by sampling ``df``, which can be any cheap input with the same key distribution."""
        sample_df = sample_for_slicing(
            df.select(*keys, struct(*order_by).alias("cut")), min_slice_rows
        )
        if sample_df is None:
            return cls(keys, order_by)
        sorted_samples = sort_array(collect_list("cut"))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        boundaries_df = (
            sample_df.groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .where(size("_cuts") > 0)
        )
        boundaries_df, stats = materialize_measured(
            boundaries_df, "cuts", most=F.max(size("_cuts"))
        )
        return (
            cls(keys, order_by, boundaries_df, stats["most"])
            if stats["count"]
            else cls(keys, order_by)
        )

    def applied_to(
        self, df: DataFrame, transform: Callable[[DataFrame, GroupOrder], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to sliced and unsliced groups separately, so only sliced groups incur extra passes."""
        if self.cuts is None:
            return transform(df, self)
        keys = list(self.keys)
        sliced_keys_df = broadcast(self.cuts.select(*self.keys))
        unsliced_df = transform(
            df.join(sliced_keys_df, keys, "left_anti"),
            GroupOrder(self.keys, self.order),
        )
        return unsliced_df.unionByName(
            transform(df.join(sliced_keys_df, keys, "left_semi"), self)
        )

    def running_total(
        self,
        df: DataFrame,
        weight: Column,
        output_col: str,
        group_total: str | None = None,
    ) -> DataFrame:
        """Add the cumulative sum of ``weight``, including the current row, and optionally the group total."""
        sliced_df = self._sliced(df).withColumn("_weight", weight)
        totals = {
            output_col: F.sum("_weight").over(
                self._window().rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if group_total:
            totals[group_total] = F.sum("_weight").over(
                Window.partitionBy(*self.keys, "_slice")
            )
        result_df = sliced_df.withColumns(totals)
        if self.cuts is not None:
            group_window = Window.partitionBy(*self.keys)
            result_df = self._carried(
                result_df,
                sliced_df,
                F.sum("_weight"),
                _before=F.sum("_summary").over(group_window.orderBy("_slice"))
                - col("_summary"),
                _elsewhere=F.sum("_summary").over(group_window) - col("_summary"),
            )
            for total_col, offset_col in zip(totals, ("_before", "_elsewhere")):
                result_df = result_df.withColumn(
                    total_col, col(total_col) + coalesce(offset_col, lit(0))
                )
        return result_df.select(*df.columns, *totals)

    def previous(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the lag of the non-null ``input_col``. The result is null for the first row of a group."""
        return self._neighbour(df, input_col, output_col, lag, max_by)

    def following(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the lead of the non-null ``input_col``. The result is null for the last row of a group."""
        return self._neighbour(df, input_col, output_col, lead, min_by)

    def _neighbour(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str,
        shift: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        sliced_df = self._sliced(df)
        result_df = sliced_df.withColumn(
            output_col, shift(input_col).over(self._window())
        )
        if self.cuts is not None:
            adjacent_value = shift("_summary").over(
                Window.partitionBy(*self.keys).orderBy("_slice")
            )
            result_df = self._carried(
                result_df,
                sliced_df,
                boundary_agg(input_col, struct(*self.order)),
                _over_cut=adjacent_value,
            )
            result_df = result_df.withColumn(
                output_col, coalesce(output_col, "_over_cut")
            )
        return result_df.select(*df.columns, output_col)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, by binary search; null for unsliced groups."""
        if self.cuts is None:
            return df.withColumn("_slice", lit(None).cast("int"))
        boundaries = col("_cuts")
        slice_id = col("_slice")
        sliced_df = df.join(broadcast(self.cuts), list(self.keys), "left").withColumns(
            {
                "_position": struct(*self.order),
                "_slice": when(boundaries.isNotNull(), 0),
            }
        )
        # Unroll the search: a fold would end whole-stage codegen at the join and copy all boundaries into every row.
        for bit in reversed(range(self.most_cuts.bit_length())):
            should_advance = get(boundaries, slice_id + (2**bit - 1)) <= col(
                "_position"
            )
            sliced_df = sliced_df.withColumn(
                "_slice", when(should_advance, slice_id + 2**bit).otherwise(slice_id)
            )
        # Materialize because the rows are read twice: for the slice summaries and for the window functions.
        return materialize(sliced_df.select(*df.columns, "_slice"), "sliced")

    def _carried(
        self,
        result_df: DataFrame,
        sliced_df: DataFrame,
        summary: Column,
        **window_exprs: Column,
    ) -> DataFrame:
        """Evaluate ``window_exprs`` over one ``_summary`` per slice and join the results to that slice's rows."""
        slice_key = [*self.keys, "_slice"]
        summaries_df = (
            sliced_df.where(col("_slice").isNotNull())
            .groupBy(*slice_key)
            .agg(summary.alias("_summary"))
        )
        carryover_df = materialize(
            summaries_df.withColumns(window_exprs).drop("_summary"), "slices"
        )
        return result_df.join(broadcast(carryover_df), slice_key, "left")


def exact_quantiles(
    df: DataFrame,
    group_order: GroupOrder,
    quantiles: dict[str, tuple[int, int]],
    count_col: str = "reading_count",
) -> DataFrame:
    """Return each group's row count and, for each quantile (a, b), the value at rank ``ceil(n * a / b)``.

    Duplicate values are counted before the shuffle, so only a group's distinct values are sorted.
    """
    (value_col,) = group_order.order
    histogram_df = df.groupBy(*group_order.keys, value_col).agg(
        count("*").alias("_rows")
    )
    ranked_df = group_order.running_total(
        histogram_df, col("_rows"), "_up_to", group_total="_all"
    )
    quantile_exprs = [
        F.min(
            when(col("_up_to") * denominator >= col("_all") * numerator, col(value_col))
        ).alias(name)
        for name, (numerator, denominator) in quantiles.items()
    ]
    return ranked_df.groupBy(*group_order.keys).agg(
        F.sum("_rows").alias(count_col), *quantile_exprs
    )
