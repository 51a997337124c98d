"""Row numbers, running sums and lag/lead values, without shuffling an entire group to one task.

A standard window sorts each group in a single task, and an unpartitioned window does so for the entire table.
This module range-partitions rows into evenly sized slices, so a large group spans many slices. Each slice is
processed independently, using a small carry value aggregated from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from starloom.operators.joins import MAX_SALTED_KEYS, hot_keys, join_null_safe
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions
from starloom.schemas import INT, KEY_TYPE

_SLICE, _ROW = "_slice", "_row"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding a slice ID and a row index within the slice.

    The result is materialized because range boundaries are resampled each time a plan runs.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _ROW: row_in_partition()})
    )


def with_surrogate_key(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    after: int = 0,
    key_type: DataType = KEY_TYPE,
) -> DataFrame:
    """Add a gapless surrogate key column ``name``, ordered by ``order_by`` and starting at ``after + 1``.

    This requires one range shuffle and collects one count per slice.
    """
    sliced_df = _range_partition(rows, order_by)
    sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
            initial=after + 1,
        )
    )
    if key_type == INT and offsets[-1] > 2**31:
        raise OverflowError(
            f"{name} would reach {offsets[-1] - 1}, which needs BIGINT keys"
        )
    offset = expr(f"array({', '.join(map(str, offsets))})[{_SLICE}]")
    return sliced_df.withColumn(name, (offset + F.col(_ROW)).cast(key_type)).drop(
        _SLICE, _ROW
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into three steps, so that a group's slices can be computed independently."""

    summary: Column
    """The partial aggregate of a group's rows within one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the partial aggregates and a window over the group's slices."""
    result: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry value (null if there is none) and a window over its slice."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(col: Column | str) -> WindowMeasure:
    """Return the cumulative sum of a non-null column within the group, including the current row."""
    return WindowMeasure(
        F.sum(col),
        lambda partial_sums, slices: F.sum(partial_sums).over(_preceding_frame(slices)),
        lambda carry, rows: coalesce(carry, lit(0))
        + F.sum(col).over(_cumulative_frame(rows)),
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(col: Column | str) -> WindowMeasure:
    """Return the sum of a column over the entire group."""
    return WindowMeasure(
        F.sum(col),
        lambda partial_sums, slices: F.sum(partial_sums).over(_full_frame(slices)),
        lambda carry, rows: coalesce(carry, F.sum(col).over(_full_frame(rows))),
    )


def group_size() -> WindowMeasure:
    """Return the row count of the entire group."""
    return group_sum(lit(1))


def previous_value(col: Column | str) -> WindowMeasure:
    """Return the last non-null value before the current row in the group."""
    return WindowMeasure(
        max_by(col, when(isnotnull(col), F.col(_ROW))),
        lambda last_values, slices: last(last_values, ignorenulls=True).over(
            _preceding_frame(slices)
        ),
        lambda carry, rows: coalesce(
            last(col, ignorenulls=True).over(_preceding_frame(rows)), carry
        ),
    )


def next_value(col: Column | str) -> WindowMeasure:
    """Return the value of a non-null column from the group's next row, or null for the last row."""
    return WindowMeasure(
        min_by(col, _ROW),
        lambda first_values, slices: lead(first_values).over(slices),
        lambda carry, rows: coalesce(lead(col).over(rows), carry),
    )


def first(col: Column | str) -> WindowMeasure:
    """Return the value of a non-null column from the group's first row."""
    return WindowMeasure(
        min_by(col, _ROW),
        lambda first_values, slices: F.first(first_values).over(slices),
        lambda carry, rows: coalesce(carry, F.first(col).over(rows)),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups of any size. Create with :meth:`sort` or :meth:`sort_many`; read with :meth:`rows`.

    The sort runs once and is reused by any number of :meth:`where` and :meth:`with_measures` calls.
    """

    groups: tuple[str, ...]
    sliced: DataFrame
    spanning: DataFrame | None
    """The rows of the few groups that may span multiple slices, or None if no group can."""
    order: tuple[Column | str, ...] = ()
    """The sort order for groups that were assigned to a single slice without being sorted."""

    @classmethod
    def sort(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Sort each group (or the whole table, if ungrouped) by ``order_by``, which should be unique within it."""
        sliced_df = _range_partition(rows, [*group_by, *order_by])
        spanning_df = sliced_df if len(sliced_df.inputFiles()) > 1 else None
        if spanning_df is not None and group_by:
            boundary_keys_df = broadcast(
                sliced_df.where(F.col(_ROW) == 0).select(*group_by)
            )
            spanning_df = join_null_safe(sliced_df, boundary_keys_df, group_by, "semi")
        # Assign one slice per task; hash partitioning would give some tasks several and others none.
        return cls(
            tuple(group_by),
            sliced_df.repartitionById(
                get_shuffle_partitions(rows.sparkSession), _SLICE
            ),
            spanning_df,
        )

    @classmethod
    def sort_many(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Like :meth:`sort`, for many mostly small groups. Only large groups are sliced, and thus shuffled twice."""
        df = materialize(rows)
        group_hash = xxhash64(*group_by)
        num_tasks = get_shuffle_partitions(rows.sparkSession)
        hot_hashes = list(
            hot_keys(df.select(group_hash.alias("_group")), ["_group"]).get(
                "_group", {}
            )
        )
        if len(hot_hashes) >= MAX_SALTED_KEYS:
            return cls.sort(df, group_by, order_by)
        large_df = (
            _range_partition(
                df.where(group_hash.isin(hot_hashes)), [*group_by, *order_by]
            )
            if hot_hashes
            else None
        )
        small_df = df.where(~group_hash.isin(hot_hashes)).withColumns(
            {_SLICE: pmod(group_hash, num_tasks).cast("int"), _ROW: lit(0)}
        )
        sliced_df = small_df if large_df is None else small_df.unionByName(large_df)
        return cls(
            tuple(group_by),
            sliced_df.repartitionById(num_tasks, _SLICE),
            large_df,
            tuple(order_by),
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving their order."""
        return self._map(lambda rows: rows.where(condition))

    def with_measures(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one new column per measure."""
        slice_window = Window.partitionBy(*self.groups, _SLICE).orderBy(
            _ROW, *self.order
        )
        result_cols = {
            name: measure.result(F.col(name), slice_window)
            for name, measure in measures.items()
        }
        return self._with_carries(measures)._map(
            lambda rows: rows.withColumns(result_cols)
        )

    def rows(self) -> DataFrame:
        """Return the rows with their measures, dropping the internal columns."""
        return self.sliced.drop(_SLICE, _ROW)

    def _with_carries(self, measures: dict[str, WindowMeasure]) -> "OrderedGroups":
        """Add a carry column named after each measure. Only a slice's first and last groups need one broadcast."""
        if self.spanning is None:
            return self._map(
                lambda rows: rows.withColumns(dict.fromkeys(measures, lit(None)))
            )
        slice_keys = [*self.groups, _SLICE]
        group_window = Window.partitionBy(*self.groups).orderBy(_SLICE)
        carry_df = (
            self.spanning.groupBy(*slice_keys)
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
            .withColumns(
                {
                    name: measure.carry(F.col(name), group_window)
                    for name, measure in measures.items()
                }
            )
        )
        return self._map(
            lambda rows: join_null_safe(rows, broadcast(carry_df), slice_keys, "left")
        )

    def _map(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        return replace(
            self,
            sliced=func(self.sliced),
            spanning=None if self.spanning is None else func(self.spanning),
        )
