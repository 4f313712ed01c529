"""Window operators over ordered rows: running totals, trailing-window sums and interval merging."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from farelake.operators.joins import join_null_safe


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_window(window: WindowSpec) -> WindowSpec:
    """Return the whole-partition frame, which shares its sort with the other frames on ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add per-group running sums ordered by ``order_col``, without shuffling a whole group to one task.

    ``sums`` maps output columns to input columns. ``block`` must be non-decreasing in ``order_col``.
    Rows are summed within their block, then offset by the totals of the preceding blocks.
    """
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    preceding_blocks = preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_block")
    )
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_blocks), lit(0))
                for name in sums
            }
        )
    )
    block_window = cumulative_window(Window.partitionBy(*block_keys).orderBy(order_col))
    return (
        join_null_safe(df, block_offsets, block_keys)
        .withColumns(
            {
                name: col(name) + F.sum(column).over(block_window)
                for name, column in sums.items()
            }
        )
        .drop("_block")
    )


def trailing_totals(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    count_cols: Sequence[str],
    days: int,
) -> DataFrame:
    """Sum ``count_cols`` per group over the ``days`` days before each ``window_end`` date.

    Each day emits one delta when it enters the window and one when it leaves. A running sum of the
    deltas gives every window without replicating each row ``days`` times. Empty windows are omitted.
    """

    def build_delta(offset_days: int, sign: int) -> Column:
        signed_counts = [(sign * col(column)).alias(column) for column in count_cols]
        return struct(date_add(date_col, offset_days).alias("_from"), *signed_counts)

    window = Window.partitionBy(*keys).orderBy("_from")
    return (
        daily_df.select(
            *keys, inline(array(build_delta(1, 1), build_delta(days + 1, -1)))
        )
        .groupBy(*keys, "_from")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .withColumns(
            {
                column: F.sum(column).over(cumulative_window(window))
                for column in count_cols
            }
        )
        .withColumn("_through", date_sub(lead("_from").over(window), 1))
        .filter(array_max(array(*count_cols)) > 0)
        .select(
            explode(sequence("_from", "_through")).alias("window_end"),
            *keys,
            *count_cols
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: Column,
    totals: Sequence[Column],
) -> DataFrame:
    """Merge each group's intervals (gaps and islands), returning ``keys``, ``start``, ``end`` and ``totals``.

    An interval extends a run if it starts at most ``gap`` after the run's end; intervals may overlap. Each
    group is sorted in a single task, so pre-aggregate raw rows to one interval per hour, slot or block.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    is_run_start = col(start) > F.max(end).over(preceding_rows_window(window)) + gap
    return (
        intervals.withColumn("_opens_run", is_run_start)
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *totals)
        .drop("_run")
    )
