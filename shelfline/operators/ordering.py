"""Skew-tolerant row numbers, running sums and previous-value lookups.

A regular window processes each group in one task, which becomes a bottleneck when a group exceeds
the average partition size. These hot groups are range-partitioned by their sort order into evenly
sized slices. Slices are processed independently, with one value per group carried into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.operators.joins import join_null_safe
from shelfline.scratch import checkpoint
from shelfline.session import get_shuffle_partitions

SLICE = "_slice"
POSITION = "_position"
SAMPLED_ROWS_PER_PARTITION = 200
# Splitting a smaller group would cost more than processing it in a single task.
MIN_HOT_ROWS = 10_000


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows, adding a slice (partition) id and a consecutive position within each slice.

    Range boundaries are sampled, so the checkpoint is required for later reads, and retries after
    an executor failure, to see the same slices.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        SLICE: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(ordered.withColumns(position_cols))


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. `order` must have no ties."""
    partitioned = range_partition_and_sort(rows, order)
    slice_stats = sorted(
        partitioned.groupBy(SLICE).agg(F.min(POSITION), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE] + 1 if slice_stats else 1)
    for slice_id, first_position, row_count in slice_stats:
        offsets[slice_id] = after + 1 - first_position
        after += row_count
    row_number = F.col(POSITION) + F.lit(offsets)[F.col(SLICE)]
    return partitioned.withColumn(name, row_number).drop(SLICE, POSITION)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the keys estimated by sampling to exceed the average partition size, or None.

    The threshold is never below `min_rows`. There cannot be more hot keys than partitions, which
    bounds every broadcast in this module. Sampling affects only performance: results are the same
    regardless of which keys are classified as hot.
    """
    row_count = rows.count()
    if row_count <= min_rows:
        return None
    threshold = max(row_count / get_shuffle_partitions(rows.sparkSession), min_rows)
    fraction = min(SAMPLED_ROWS_PER_PARTITION / threshold, 1.0)
    counts = rows.sample(fraction, seed=0).groupBy(*keys).count()
    hot = counts.filter(F.col("count") > threshold * fraction).drop("count").toArrow()
    return (
        rows.sparkSession.createDataFrame(hot, rows.select(*keys).schema)
        if len(hot)
        else None
    )


@dataclass(frozen=True)
class SortedGroups:
    """Grouped rows with a tie-free sort order. `small` groups stay whole; `hot` ones are sliced."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    small: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        rows = checkpoint(rows)
        if (hot_keys := find_hot_keys(rows, keys, MIN_HOT_ROWS)) is None:
            return cls(keys, order, rows, None)
        small = join_null_safe(rows, F.broadcast(hot_keys), keys, "left_anti")
        hot = join_null_safe(rows, F.broadcast(hot_keys), keys, "left_semi")
        return cls(keys, order, small, range_partition_and_sort(hot, [*keys, *order]))

    @property
    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.small
        return self.small.unionByName(self.hot.drop(SLICE, POSITION))

    def with_running_sum(self, name: str, value: Column) -> SortedGroups:
        """Add a running sum of `value` within each group, including the current row."""
        return self._scan(
            {name: F.zeroifnull(value)}, Window.currentRow, F.sum, F.sum, _add_offset
        )

    def with_last_before(self, **values: Column) -> SortedGroups:
        """Add each named expression's last non-null value from the group's preceding rows."""
        return self._scan(
            values,
            through=-1,
            accumulate=lambda value: F.last(value, ignorenulls=True),
            summarize=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.col(POSITION))
            ),
            combine=F.coalesce,
        )

    def _scan(
        self,
        values: dict[str, Column],
        through: int,
        accumulate: Callable[[Column], Column],
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SortedGroups:
        """Accumulate each value from the group's first row to the relative row offset `through`.

        For hot groups, `summarize` reduces each slice to one value, and `combine` merges the
        running result within a slice with the value carried over from preceding slices.
        """

        def build_window_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {name: accumulate(F.col(name)).over(frame) for name in values}

        group_window = Window.partitionBy(*self.keys)
        group_exprs = build_window_exprs(group_window.orderBy(*self.order), through)
        small = self.small.withColumns(values).withColumns(group_exprs)
        if self.hot is None:
            return replace(self, small=small)

        slice_keys = [SLICE, *self.keys]
        carries = (
            self.hot.groupBy(slice_keys)
            .agg(*[summarize(value).alias(name) for name, value in values.items()])
            .withColumns(build_window_exprs(group_window.orderBy(SLICE), -1))
            .select(*slice_keys, F.struct(*values).alias("_carry"))
        )
        slice_exprs = build_window_exprs(
            Window.partitionBy(slice_keys).orderBy(POSITION), through
        )
        hot = self.hot.withColumns(values).withColumns(slice_exprs)
        hot = (
            join_null_safe(hot, F.broadcast(carries), slice_keys, "left")
            .withColumns(
                {name: combine(F.col(name), F.col("_carry")[name]) for name in values}
            )
            .drop("_carry")
        )
        return replace(self, small=small, hot=hot)


def _add_offset(inside: Column, carried: Column) -> Column:
    return inside + F.zeroifnull(carried)
