"""Ordered scans and row numbering that never put a heavy key or a whole table in one task.

A window partitioned by key sorts all rows of that key in a single task. A `Timeline` instead splits
long histories into consecutive slices, evaluates the window within each slice, and merges the
result with a one-row summary of each of the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterline.functions.arrays import constant_array
from musterline.functions.times import floor_div
from musterline.operators.skew import HeavyKeys, get_group_row_limit, split_limit
from musterline.sources.scratch import materialize

_SLICE = "_slice"
_SAMPLED_ROWS_PER_SLICE = 8
# Keeps the sample fraction small for keys just over the row limit, regardless of cluster size.
_MAX_SLICES_PER_GROUP = 100
_SEARCH_BLOCK_SIZE = 128
_LONGEST_LITERAL = 4096
# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class WindowScan:
    """A per-key window function over `column` that can be evaluated in slices and merged."""

    column: str
    # Computes the value over the other rows in a window.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a whole slice, given the value column and the sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the value from the row's own slice with the value from the other slices.
    merge: Callable[[Column, Column], Column]


def previous_non_null(column: str) -> WindowScan:
    """Build a scan for the nearest preceding non-null value."""
    return WindowScan(
        column,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_non_null(column: str) -> WindowScan:
    """Build a scan for the nearest following non-null value."""
    return WindowScan(
        column,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda value, sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(column: str) -> WindowScan:
    """Build a scan for the maximum over all preceding rows."""
    return WindowScan(
        column,
        lambda name, window: F.max(name).over(_preceding_rows_window(window)),
        lambda value, sort_key: F.max(value),
        F.greatest,
    )


def running_sum(column: str) -> WindowScan:
    """Build a scan for the running sum, including the current row."""
    return WindowScan(
        column,
        lambda name, window: F.sum(name).over(_preceding_rows_window(window)),
        lambda value, sort_key: F.sum(value),
        lambda in_slice, cross_slice: F.col(column)
        + F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


@dataclass(frozen=True)
class Timeline:
    """A per-key ordering of rows by `order`, which must be unique except for exact duplicates."""

    keys: Sequence[str]
    order: Sequence[str]
    # Adds the slice number, which is non-decreasing in each key's order. None disables slicing.
    slicer: Callable[[DataFrame], DataFrame] | None = None
    heavy: HeavyKeys | None = None

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        input_fraction: float = 1.0,
    ) -> Timeline:
        """Build a timeline that slices heavy keys evenly, using cut points from a bounded sample.

        The key and order columns must be integers or timestamps. Cut points never affect the
        result, so the timeline can be reused for similarly distributed data. If `rows` is already
        a sample, `input_fraction` is its fraction of the full table.
        """
        heavy_keys = HeavyKeys.find(rows, key, input_fraction)
        if not heavy_keys:
            return cls([key], order)
        dtypes = dict(rows.dtypes)
        sort_key = F.array(
            *[
                (
                    F.unix_micros(name)
                    if dtypes[name] == "timestamp"
                    else F.col(name).cast("bigint")
                )
                for name in (key, *order)
            ]
        )
        spark = rows.sparkSession
        num_slices = min(
            split_limit(spark),
            _MAX_SLICES_PER_GROUP * heavy_keys.rows / get_group_row_limit(spark),
        )
        fraction = min(
            1.0,
            _SAMPLED_ROWS_PER_SLICE * num_slices / (heavy_keys.rows * input_fraction),
        )
        sample = heavy_keys.only(rows).sample(fraction, seed=0).select(sort_key)
        cuts = sorted(row[0] for row in sample.collect())[::_SAMPLED_ROWS_PER_SLICE]
        return cls(
            [key],
            order,
            partial(_assign_slices, cuts, F.when(heavy_keys.match, sort_key)),
            heavy_keys,
        )

    @classmethod
    def measure_in_one_pass(
        cls, rows: DataFrame, key: str, order: Sequence[str]
    ) -> Timeline:
        """Run `measure` on one materialized sample, so a large input is read only once."""
        max_sampled_rows = _SAMPLED_ROWS_PER_SLICE * _MAX_SLICES_PER_GROUP
        fraction = min(1.0, max_sampled_rows / get_group_row_limit(rows.sparkSession))
        sample = materialize(rows.select(key, *order).sample(fraction, seed=1))
        return cls.measure(sample, key, order, fraction)

    @classmethod
    def banded(cls, rows: DataFrame, keys: Sequence[str], order_col: str) -> Timeline:
        """Slice every key into fixed-width ranges of an integer column that is unique per key."""
        slice_id = F.zeroifnull(
            floor_div(F.col(order_col), get_group_row_limit(rows.sparkSession))
        )
        return cls(keys, [order_col], lambda df: df.withColumn(_SLICE, slice_id))

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan. The slice column is kept so later scans avoid a shuffle."""
        if self.slicer is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: scan.merge(scan.over(scan.column, window), F.lit(None))
                    for name, scan in scans.items()
                }
            )
        if _SLICE not in rows.columns:
            rows = self.slicer(rows)
        partition_keys = [*self.keys, _SLICE]
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        in_slice = {
            name: scan.over(scan.column, window) for name, scan in scans.items()
        }
        cross_slice = F.col("_far")
        return (
            rows.withColumns(in_slice)
            .join(self._from_other_slices(rows, scans), partition_keys, "left")
            .withColumns(
                {
                    name: scan.merge(F.col(name), cross_slice[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_far")
        )

    def _from_other_slices(
        self, rows: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        sliced = self.heavy.only(rows) if self.heavy else rows
        summaries = sliced.groupBy(*self.keys, _SLICE).agg(
            *[
                scan.summary(F.col(scan.column), sort_key).alias(name)
                for name, scan in scans.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice = F.struct(
            *[scan.over(name, window).alias(name) for name, scan in scans.items()]
        )
        slice_lookup = summaries.select(*self.keys, _SLICE, cross_slice.alias("_far"))
        # Safe to broadcast at any data size: `measure` yields at most (heavy keys + cuts) slices.
        return F.broadcast(slice_lookup) if self.heavy else slice_lookup


def assign_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in `order` from `start`. Return the rows and their count.

    The rows are sorted across the cluster and materialized once. Only the partition sizes are
    collected, to convert positions within partitions to global row numbers.
    """
    ordered = materialize(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    position = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    with_offsets = _with_element(
        ordered, "_offset", list(offsets), "bigint", partition_id
    )
    return with_offsets.withColumn(output_col, F.col("_offset") + position).drop(
        "_offset"
    ), sum(sizes.values())


def with_previous_value(
    rows: DataFrame, row_number_col: str, column: str, output_col: str
) -> DataFrame:
    """Add the value of `column` at the previous row number as `output_col`, or null if absent."""
    lagged = rows.select(
        (F.col(row_number_col) + 1).alias(row_number_col),
        F.col(column).alias(output_col),
    )
    return rows.join(lagged, row_number_col, "left")


def count_leading(
    rows: DataFrame,
    output_col: str,
    sorted_array: Column,
    max_length: int,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add the number of leading elements of `sorted_array` satisfying `predicate` as `output_col`.

    This is a binary search over up to `max_length` elements, with one projection per step so that
    Spark compiles it. A null array is treated as empty.
    """
    count = F.col(output_col)
    rows = rows.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        candidate_count = count + (1 << bit)
        is_match = predicate(F.get(sorted_array, candidate_count - 1))
        rows = rows.withColumn(
            output_col, F.when(is_match, candidate_count).otherwise(count)
        )
    return rows


def _assign_slices(cuts: list[list[int]], point: Column, rows: DataFrame) -> DataFrame:
    """Set each row's slice to the count of sorted `cuts` at or below `point`; 0 if it is null."""
    # A cut point cannot separate duplicate rows, so deduplicate when they would fill a slice.
    if any(low == high for low, high in pairwise(cuts)):
        rows = rows.distinct()
    return _binary_search_slice(rows.withColumn("_point", point), cuts).drop("_point")


def _binary_search_slice(rows: DataFrame, cuts: list[list[int]]) -> DataFrame:
    """Find each row's slice by binary search.

    Each row searches one block of cut points. If there are more, a coarser search selects it first.
    """
    if len(cuts) < _SEARCH_BLOCK_SIZE:
        block = constant_array(cuts, "array<bigint>")
        rows = rows.withColumn(_SLICE, F.lit(0))
    else:
        block = F.col("_block")
        blocks = list(batched(cuts, _SEARCH_BLOCK_SIZE))
        rows = _binary_search_slice(
            rows, cuts[_SEARCH_BLOCK_SIZE - 1 :: _SEARCH_BLOCK_SIZE]
        )
        rows = _with_element(
            rows, "_block", blocks, "array<array<bigint>>", F.col(_SLICE)
        )
    rows = count_leading(
        rows,
        "_found",
        block,
        _SEARCH_BLOCK_SIZE - 1,
        lambda cut: F.col("_point") >= cut,
    )
    slice_id = F.col(_SLICE) * _SEARCH_BLOCK_SIZE + F.col("_found")
    return rows.withColumn(_SLICE, slice_id).drop("_block", "_found")


def _with_element(
    rows: DataFrame, output_col: str, values: list, element_type: str, index: Column
) -> DataFrame:
    """Add `values[index]` as `output_col`, for a list bounded by the cluster's partition count.

    A short list is inlined in the query plan. A long one would be copied with every task and every
    plan rewrite, so it is broadcast as a lookup table.
    """
    array_literal = constant_array(values, element_type)
    if len(str(values)) <= _LONGEST_LITERAL:
        return rows.withColumn(output_col, F.get(array_literal, index))
    lookup = rows.sparkSession.range(1).select(
        F.posexplode(array_literal).alias("_index", output_col)
    )
    joined = rows.join(
        F.broadcast(materialize(lookup)), index == F.col("_index"), "left"
    )
    return joined.drop("_index")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
