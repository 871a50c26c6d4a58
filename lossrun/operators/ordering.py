"""Ranks and running totals over groups of any size.

A window function sorts each group in a single task, which fails on very large groups. This module
range-partitions the rows into slices at sampled boundaries. Each slice is sorted independently and
starts with a carry row that aggregates the preceding slices, so the results match a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lossrun.functions.numbers import ColumnLike, column
from lossrun.runtime import (
    deal_out,
    materialise,
    get_shuffle_partitions,
    get_size_limit,
)

SLICE_COL = "_slice"
# Cap on slices per shuffle partition, exceeded only to keep slices within MAX_SLICE_ROWS.
SLICES_PER_PARTITION = 8
MAX_SLICE_ROWS = 2_000_000
SAMPLED_KEYS_PER_SLICE = 16

# Output column name -> (F.sum, F.min or F.max, the value to aggregate).
WindowAggs = Mapping[str, tuple[Callable[[str], Column], ColumnLike]]

_IS_CARRY_COL = "_is_carry"
_SEARCH_VALUE_COL = "_sought"
_TIE_BREAK_COL = "_tie_break"


@dataclass(frozen=True)
class RangeSlicedFrame:
    """Rows with a ``SLICE_COL`` index that is non-decreasing in ``groups`` and ``keys`` order."""

    rows: DataFrame
    groups: Sequence[str]
    keys: Sequence[Column]
    n_rows: int
    n_slices: int

    def cumulate(
        self,
        running: WindowAggs | None = None,
        remaining: WindowAggs | None = None,
        totals: WindowAggs | None = None,
    ) -> DataFrame:
        """Add cumulative (``running``), reverse cumulative (``remaining``) and total aggregates.

        All are computed per group and include the current row.
        """
        running = running or {}
        remaining = remaining or {}
        totals = totals or {}
        aggs = {**running, **remaining, **totals}
        input_exprs = {name: column(value) for name, (_, value) in aggs.items()}
        df = self.rows.withColumns(input_exprs)
        slice_window = Window.partitionBy(*self.groups, SLICE_COL)
        ascending = list(self.keys)
        descending = [key.desc() for key in self.keys]
        if self.n_slices == 1:
            return df.withColumns(
                _build_window_exprs(
                    running, _cumulative_window(slice_window, ascending)
                )
                | _build_window_exprs(
                    remaining, _cumulative_window(slice_window, descending)
                )
                | _build_window_exprs(totals, slice_window)
            )

        # A group has at most one carry row per slice, so this window is small.
        group_window = Window.partitionBy(*self.groups)
        carry_df = (
            df.groupBy(*self.groups, SLICE_COL)
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
            .withColumn(_IS_CARRY_COL, F.lit(True))
            .withColumns(
                _build_window_exprs(
                    running,
                    _cumulative_window(group_window, [F.asc(SLICE_COL)], last=-1),
                )
                | _build_window_exprs(
                    remaining,
                    _cumulative_window(group_window, [F.desc(SLICE_COL)], last=-1),
                )
                | _build_window_exprs(totals, group_window)
            )
        )
        # Only the carry row holds the totals, so a running aggregate forward-fills them in the slice.
        carry_first = F.asc_nulls_last(_IS_CARRY_COL)
        return (
            df.drop(*totals)
            .unionByName(carry_df, allowMissingColumns=True)
            .transform(deal_out, SLICE_COL, self.n_slices)
            .withColumns(
                _build_window_exprs(
                    {**running, **totals},
                    _cumulative_window(slice_window, [carry_first, *ascending]),
                )
                | _build_window_exprs(
                    remaining,
                    _cumulative_window(slice_window, [carry_first, *descending]),
                )
            )
            .filter(F.isnull(_IS_CARRY_COL))
            .drop(_IS_CARRY_COL)
        )

    def numbered(
        self, row_number_col: str, group_size_col: str | None = None
    ) -> DataFrame:
        """Add a 1-based row number within each group, and optionally the group size."""
        count_agg = (F.sum, F.lit(1))
        totals = {group_size_col: count_agg} if group_size_col else None
        return self.cumulate(running={row_number_col: count_agg}, totals=totals).drop(
            SLICE_COL
        )

    def binned(
        self, bin_col: str, bin_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Add ``bin_fn(position, group_size)``, which must be non-decreasing in the 0-based position.

        Most slices fall within a single bin, so their rows are assigned from slice counts without
        a shuffle. Only slices that span a bin boundary are shuffled and sorted.
        """
        offset = F.col("_before")
        group_size = F.col("_size")
        output_cols = [*self.rows.drop(SLICE_COL).columns, bin_col]
        if self.n_slices <= get_shuffle_partitions(self.rows.sparkSession):
            numbered_df = self.numbered("_number", "_size")
            return numbered_df.withColumn(
                bin_col, bin_fn(F.col("_number") - 1, group_size)
            ).select(output_cols)

        # Join on a struct so that null group keys match.
        join_key = F.struct(*self.groups, SLICE_COL).alias("_cell")
        group_window = Window.partitionBy(*self.groups)
        count = F.col("count")
        counts_df = self.rows.groupBy(*self.groups, SLICE_COL).count()
        offsets_df = materialise(
            counts_df.select(
                join_key,
                count,
                (F.sum(count).over(group_window.orderBy(SLICE_COL)) - count).alias(
                    "_before"
                ),
                F.sum(count).over(group_window).alias("_size"),
            )
        )
        min_bin = F.min(bin_fn(offset, group_size))
        max_bin = F.max(bin_fn(offset + count - 1, group_size))
        single_bin = F.when(min_bin == max_bin, min_bin)
        slice_bins_df = offsets_df.groupBy(f"_cell.{SLICE_COL}").agg(
            single_bin.alias(bin_col)
        )
        joined_df = self.rows.join(F.broadcast(slice_bins_df), SLICE_COL)
        row_number = F.row_number().over(
            Window.partitionBy("_cell").orderBy(*self.keys)
        )
        boundary_df = (
            joined_df.filter(F.isnull(bin_col))
            .select("*", join_key)
            .join(offsets_df.drop("count"), "_cell")
            .withColumn(bin_col, bin_fn(offset + row_number - 1, group_size))
        )
        return (
            joined_df.filter(F.isnotnull(bin_col))
            .select(output_cols)
            .unionByName(boundary_df.select(output_cols))
        )


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[ColumnLike]
) -> RangeSlicedFrame:
    """Assign rows to range slices by ``group_cols``, then ``sort_keys`` (ascending, nulls first).

    The sort keys must be unique within a group. Negate a numeric key to sort it descending.
    """
    spark = df.sparkSession
    sort_keys = [column(key) for key in sort_keys]
    df = materialise(df.withColumn(SLICE_COL, F.lit(0)))
    n_rows = df.count()
    target_slices = math.ceil(n_rows / get_size_limit(spark, "rowsPerSlice"))
    min_slices = n_rows // MAX_SLICE_ROWS + 1
    n_slices = max(
        min_slices,
        min(target_slices, SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    if n_slices > 1:
        key_parts = [*map(F.col, group_cols), *sort_keys]
        composite_key = F.struct(
            *(part.alias(f"part{i}") for i, part in enumerate(key_parts))
        )
        boundaries = _sample_slice_boundaries(
            df.select(composite_key.alias("key")), n_rows, n_slices
        )
        df = with_searchsorted_index(
            df, SLICE_COL, boundaries, composite_key, n_slices - 1
        )
    return RangeSlicedFrame(df, group_cols, sort_keys, n_rows, n_slices)


def with_searchsorted_index(
    df: DataFrame,
    index_col: str,
    sorted_values: ColumnLike,
    value: ColumnLike,
    max_length: int,
) -> DataFrame:
    """Add the number of elements in a sorted array that are <= ``value``, using binary search.

    Each search step is a separate projection, so it benefits from code generation. A single
    higher-order function would be interpreted, at ten times the cost.
    """
    df = df.withColumns({index_col: F.lit(0), _SEARCH_VALUE_COL: column(value)})
    for bit in reversed(range(max_length.bit_length())):
        stride = 2**bit
        should_advance = F.get(sorted_values, F.col(index_col) + (stride - 1)) <= F.col(
            _SEARCH_VALUE_COL
        )
        df = df.withColumn(
            index_col, F.col(index_col) + F.when(should_advance, stride).otherwise(0)
        )
    return df.drop(_SEARCH_VALUE_COL)


def aggregate_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tie_break_cols: Sequence[str],
    at_or_below: WindowAggs,
    totals: WindowAggs | None = None,
) -> DataFrame:
    """Add aggregates of the ``right_df`` rows in the same group to each row of ``left_df``.

    ``at_or_below`` covers right rows up to and including the left row's ``order_col`` value, and
    ``totals`` covers the whole group. Both tables must contain ``group_cols`` and ``order_col`` and
    share no other column. They are unioned and sorted together, with ``tie_break_cols`` spreading
    left rows of equal value across slices to avoid skew.
    """
    right_only_cols = [name for name in right_df.columns if name not in left_df.columns]
    # Right rows have a null tie-breaker and nulls sort first, so they precede equal left rows.
    combined_df = left_df.withColumn(
        _TIE_BREAK_COL, F.hash(*tie_break_cols)
    ).unionByName(right_df, allowMissingColumns=True)
    return (
        slice_by_range(combined_df, group_cols, [order_col, _TIE_BREAK_COL])
        .cumulate(running=at_or_below, totals=totals)
        .filter(F.isnotnull(_TIE_BREAK_COL))
        .drop(_TIE_BREAK_COL, SLICE_COL, *right_only_cols)
    )


def _sample_slice_boundaries(keys_df: DataFrame, n_rows: int, n_slices: int) -> Column:
    """Return fewer than ``n_slices`` boundary keys as a constant array, stable across task retries."""
    sample_size = min(n_rows, SAMPLED_KEYS_PER_SLICE * n_slices)
    sample_df = keys_df.sample(sample_size / n_rows, seed=0).agg(
        F.sort_array(F.collect_list("key"))
    )
    sample_df = sample_df.toDF("keys").withColumn(
        "step", F.ceil((F.size("keys") + 1) / n_slices)
    )
    boundaries = F.filter(
        "keys", lambda _, position: (position + 1) % F.col("step") == 0
    )
    boundaries_json = sample_df.select(F.to_json(boundaries)).first()[0]
    return F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType))
    )


def _cumulative_window(
    window: WindowSpec, order_by: Sequence[Column], last: int = 0
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, last)


def _build_window_exprs(aggs: WindowAggs, window: WindowSpec) -> dict[str, Column]:
    return {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
