"""Skew-tolerant running aggregates and previous/next value lookups within groups.

A standard window processes each group in a single task. This module detects oversized groups by sampling and
range-partitions them into consecutive slices. Each slice is windowed independently, and one summary row per
slice carries the running values into the next. Sampling only affects how work is distributed; results are exact.
If no group is oversized, a standard window is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.scratch import store
from shelfline.session import shuffle_partitions

# The target slice size is half the average shuffle partition size, with this row count as a lower bound.
MIN_SLICE_SETTING = "spark.shelfline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row in its group."""

    value: Column
    over_frame: Callable[[Column], Column]  # aggregates an ordered window frame
    over_slice: Callable[
        [Column], Column
    ]  # aggregates a whole slice, regardless of row order
    merge: Callable[
        [Column, Column], Column
    ]  # combines the slice-local result with the carry-over from other slices
    backward: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Lookahead reverses the sort, as only an expanding frame runs in linear time."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.over_frame(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, F.sum, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Find the maximum value in the preceding rows."""
    return RunningAggregate(value, F.max, F.max, greatest)


def previous_non_null(value: Column) -> RunningAggregate:
    """Find the last non-null value in the preceding rows."""
    return _nearest_non_null(value, max_by, backward=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Find the first non-null value in the following rows."""
    return _nearest_non_null(value, min_by, backward=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns`` partitioned by ``keys``. With no keys, all rows form one group.

    ``order_by`` is ascending (negate a number to reverse it) and should be unique within a group, since
    tied rows stay in the same slice. ``rows`` is read more than once, first for its keys only, so it must
    be deterministic. Only rows in large groups are materialized.
    """
    sort_columns = {
        f"_place_{i}": col(expr) if isinstance(expr, str) else expr
        for i, expr in enumerate(order_by)
    }
    sortable = rows.withColumns(sort_columns)
    group_hash = xxhash64(lit(0), *keys)
    output_columns = [*rows.columns, *columns]
    large_groups = _find_large_groups(rows.select(group_hash.alias("group")))
    if not large_groups:
        return _aggregate_unsliced(sortable, keys, [*sort_columns], columns).select(
            output_columns
        )

    is_large = group_hash.isin(list(large_groups))
    sliced = _assign_slices(
        sortable.filter(is_large), sum(large_groups.values()), [*keys, *sort_columns]
    )
    unsliced = _aggregate_unsliced(
        sortable.filter(~is_large), keys, [*sort_columns], columns
    )
    return (
        _aggregate_sliced(sliced, keys, [*sort_columns], columns)
        .select(output_columns)
        .union(unsliced.select(output_columns))
    )


def with_range_partitioned_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but slice every group. Use for a bounded number of known large groups."""
    sliced = _assign_slices(
        rows, shuffle_partitions(rows.sparkSession), [*keys, *order_by]
    )
    return _aggregate_sliced(sliced, keys, order_by, columns).select(
        *rows.columns, *columns
    )


def _assign_slices(
    rows: DataFrame, num_slices: int, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and materialize them so that windows and summaries see the same slices."""
    return store(
        rows.repartitionByRange(num_slices, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        over_frame=lambda column: last(column, ignorenulls=True),
        over_slice=lambda column: agg_func(
            column, when(column.isNotNull(), col("_place"))
        ),
        merge=coalesce,
        backward=backward,
    )


def _find_large_groups(group_hashes: DataFrame) -> dict[int, int]:
    """Map the hash of each group that exceeds the slice size to the number of slices it needs.

    The slice size scales with the data, so there are at most about two such groups per shuffle partition.
    """
    spark = group_hashes.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    min_samples = min(SAMPLES_PER_SLICE, min_slice_rows)
    sampled = (
        group_hashes.sample(min_samples / min_slice_rows, seed=0)
        .rollup("group")
        .count()
        .filter(col("count") > min_samples)
    )
    counts = dict(sampled.orderBy(desc("count")).take(2 * num_partitions + 1))
    slice_samples = max(counts.pop(None, 0) / (2 * num_partitions), min_samples)
    return {
        group: math.ceil(count / slice_samples)
        for group, count in counts.items()
        if count > slice_samples
    }


def _aggregate_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    null_carry = lit(None)
    agg_exprs = {
        name: agg.merge(agg.over(agg.value, keys, order_by), null_carry)
        for name, agg in columns.items()
    }
    return rows.withColumns(agg_exprs)


def _aggregate_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct("_slice", *keys).alias("_piece")
    summaries = (
        rows.withColumn("_place", struct(*order_by))
        .groupBy("_slice", *keys)
        .agg(*(agg.over_slice(agg.value).alias(name) for name, agg in columns.items()))
    )
    carry_over = summaries.select(
        join_key,
        *(
            agg.over(col(name), keys, ["_slice"]).alias(f"_far_{name}")
            for name, agg in columns.items()
        ),
    )
    windowed = rows.withColumns(
        {
            name: agg.over(agg.value, ["_slice", *keys], order_by)
            for name, agg in columns.items()
        }
    )
    # Safe to broadcast: one summary per slice and large group is a few rows per shuffle partition at any data size.
    joined = windowed.select("*", join_key).join(
        broadcast(carry_over), "_piece", "left"
    )
    return joined.withColumns(
        {
            name: agg.merge(col(name), col(f"_far_{name}"))
            for name, agg in columns.items()
        }
    )
