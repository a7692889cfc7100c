"""Skew-tolerant window functions: row number, running sum, lag, lead and forward fill.

A standard window function sorts an entire group in one task, which fails for the account that
holds a third of all purchases. Here, non-skewed groups still use a standard window, while hot
groups are range-partitioned. Each partition is processed independently and then adjusted with a
single carry value computed from the group's other partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.relational.frames import materialize
from tillhouse.relational.skew import HotKeys, find_hot_keys, null_safe_join

_PARTITION_ID_COL = "_slice"
_ROW_INDEX_COL = "_place"


class WindowOp(Protocol):
    """A window operation that also supports groups split across partitions."""

    def over(self, window: WindowSpec) -> Column:
        """Compute the result over a window that covers the entire group."""

    def summary(self) -> Column:
        """Return the per-partition aggregate that the group's other partitions need."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a partition's carry value from its group's partition summaries."""

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        """Compute the result from a window over one partition and that partition's carry value."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class RowNumber:
    """The 1-based row number within a group."""

    def over(self, window: WindowSpec) -> Column:
        return row_number().over(window).cast("long")

    def summary(self) -> Column:
        return struct(count("*").alias("rows"), F.min(_ROW_INDEX_COL).alias("start"))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        preceding_count = coalesce(
            F.sum(summary["rows"]).over(_preceding_frame(summary_window)), lit(0)
        )
        return preceding_count + 1 - summary["start"]

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return F.col(_ROW_INDEX_COL) + carry


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a column, including the current row. Nulls count as 0."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return coalesce(F.sum(self.column).over(_cumulative_frame(window)), lit(0))

    def summary(self) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return coalesce(F.sum(summary).over(_preceding_frame(summary_window)), lit(0))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return carry + self.over(window)


@dataclass(frozen=True)
class Lag:
    """The value from the previous row, or null for the first row."""

    value: Column | str

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self) -> Column:
        return max_by(self.value, _ROW_INDEX_COL)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return when(lag(_ROW_INDEX_COL).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


@dataclass(frozen=True)
class Lead:
    """The value from the next row, or null for the last row."""

    value: Column | str

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summary(self) -> Column:
        return min_by(self.value, _ROW_INDEX_COL)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return when(lead(_ROW_INDEX_COL).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


@dataclass(frozen=True)
class ForwardFill:
    """The last non-null value of a column up to and including the current row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(_cumulative_frame(window))

    def summary(self) -> Column:
        return max_by(
            self.column, when(F.col(self.column).isNotNull(), F.col(_ROW_INDEX_COL))
        )

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_frame(summary_window))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return coalesce(self.over(window), carry)


def apply_window_ops(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    ops: dict[str, WindowOp],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per entry in `ops`, partitioned by `group_by` and ordered by `order_by`.

    An empty `group_by` treats the whole table as one group. `order_by` should have no ties within
    a group. Pass `hot` if the hot keys are already known or are cheaper to detect upstream of `df`.
    """
    if not group_by:
        return _apply_across_partitions(
            _range_partition_and_sort(df, order_by), group_by, ops
        )
    if hot is None:
        hot = find_hot_keys(df, group_by)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    window_exprs = {name: op.over(window) for name, op in ops.items()}
    if not hot:
        return df.withColumns(window_exprs)
    hot_rows = _apply_across_partitions(
        _range_partition_and_sort(df.where(hot.test), [*group_by, *order_by]),
        group_by,
        ops,
    )
    return df.where(~hot.test).withColumns(window_exprs).unionByName(hot_rows)


def add_row_numbers_without_shuffle(
    df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group in partition order, without shuffling `df`.

    Intended for a low-cardinality `group_col`. `df` must have stable partitions, because an
    initial pass counts the rows per partition and group, reading only `group_col`.
    """
    with_partition_id = df.withColumn(_PARTITION_ID_COL, spark_partition_id())

    def count_preceding_rows(partition_col: str, order_col: str) -> Column:
        window = _preceding_frame(Window.partitionBy(partition_col).orderBy(order_col))
        return coalesce(F.sum("count").over(window), lit(0))

    offset = (
        count_preceding_rows(group_col, _PARTITION_ID_COL)
        - count_preceding_rows(_PARTITION_ID_COL, group_col)
    ).alias("_shift")
    offsets = (
        with_partition_id.groupBy(_PARTITION_ID_COL, group_col)
        .count()
        .select(_PARTITION_ID_COL, group_col, offset)
    )
    # The lower 33 bits of this ID hold the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    # Safe to broadcast: there is one offset per partition and group, regardless of row count.
    return (
        with_partition_id.sortWithinPartitions(group_col)
        .withColumn(_ROW_INDEX_COL, row_index)
        .join(broadcast(offsets), [_PARTITION_ID_COL, group_col], "left")
        .select(
            *df.columns, (F.col(_ROW_INDEX_COL) + F.col("_shift") + 1).alias(output_col)
        )
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _apply_across_partitions(
    df: DataFrame, group_by: Sequence[str], ops: dict[str, WindowOp]
) -> DataFrame:
    """Apply `ops` to an already sorted DataFrame, carrying values across partition boundaries."""
    # Checkpoint so both passes see the same partitions, even if an executor is lost between them.
    indexed = materialize(
        df.withColumns(
            {
                _PARTITION_ID_COL: spark_partition_id(),
                _ROW_INDEX_COL: monotonically_increasing_id(),
            }
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in ops}
    summary_window = Window.partitionBy(*group_by).orderBy(_PARTITION_ID_COL)
    carry_values = (
        indexed.groupBy(_PARTITION_ID_COL, *group_by)
        .agg(*(op.summary().alias(carry_cols[name]) for name, op in ops.items()))
        .withColumns(
            {
                col: ops[name].carry(F.col(col), summary_window)
                for name, col in carry_cols.items()
            }
        )
    )
    partition_window = Window.partitionBy(_PARTITION_ID_COL, *group_by).orderBy(
        _ROW_INDEX_COL
    )
    # Safe to broadcast: one carry row per shuffle partition and hot group, regardless of row count.
    return (
        null_safe_join(indexed, broadcast(carry_values), [_PARTITION_ID_COL, *group_by])
        .withColumns(
            {
                name: op.over_slice(partition_window, F.col(carry_cols[name]))
                for name, op in ops.items()
            }
        )
        .drop(_PARTITION_ID_COL, _ROW_INDEX_COL, *carry_cols.values())
    )
