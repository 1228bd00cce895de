"""Skew-resistant running aggregates and row numbers within groups of any size.

A window function sends each group to one task, and a single province or listing can hold a third of
all rows. ``with_running_aggregates`` instead range-partitions the rows evenly, regardless of group,
applies the window within each partition (``_slice``), and merges in the group's other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayweave.sources.scratch import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that precede, or follow, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_back: bool

    def over(self, value: Column, by: Sequence[str], order: SortOrder) -> Column:
        """Aggregate ``value`` over the preceding or following rows, excluding the current row."""
        return self.aggregate(value).over(self._window(by, order))

    def _window(self, by: Sequence[str], order: SortOrder) -> WindowSpec:
        # An unbounded following frame takes quadratic time, so reverse the sort order instead.
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 for the first row."""
    return RunningAggregate(value, F.sum, _add, looks_back=True)


def sum_following(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 for the last row."""
    return RunningAggregate(value, F.sum, _add, looks_back=False)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest, looks_back=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over the following rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least, looks_back=False)


def with_running_aggregates(
    df: DataFrame, by: Sequence[str], order: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each ``by`` group, sorted ascending by ``order``.

    Rows that tie on ``order`` land in the same partition, so the sort key should be mostly unique.
    Negate a numeric column to sort by it in descending order.
    """
    range_partitioned = df.repartitionByRange(*by, *order)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partitioned = partitioned.withColumn("_group", F.struct(*by))
    local_aggregates = {
        name: agg.over(agg.value, ["_slice", *by], order)
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: only a partition's first and last groups can span others, so it has at most two rows.
    offsets = F.broadcast(_compute_slice_offsets(partitioned, aggregates))
    joined = partitioned.withColumns(local_aggregates).join(
        offsets, ["_slice", "_group"], "left"
    )
    totals = (
        agg.merge(F.col(name), F.col(f"_other_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return joined.select(*df.columns, *totals)


def with_position(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = with_running_aggregates(df, by, order, position=sum_preceding(F.lit(1)))
    return numbered.withColumn("position", F.col("position") + 1)


def _compute_slice_offsets(
    partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For groups that span partitions, aggregate the partitions preceding or following each one."""
    subtotals = partitioned.groupBy("_slice", "_group").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offsets = (
        agg.over(F.col(name), ["_group"], ["_slice"]).alias(f"_other_{name}")
        for name, agg in aggregates.items()
    )
    n_slices = F.count("*").over(Window.partitionBy("_group")).alias("_n_slices")
    return subtotals.select("_slice", "_group", *offsets, n_slices).where(
        "_n_slices > 1"
    )


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
