"""Compare a table before and after a refresh to report changes to downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfline.operators.columns import union_with_label


def compare_row_counts(
    before: DataFrame, after: DataFrame, keys: Sequence[str], **max_columns: str
) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` for each key in either table, treating null keys as equal.

    Each ``name=column`` argument adds the column's maximum as ``name_before`` and ``name_after``. Uses a
    single aggregation over the union of both tables instead of an outer join.
    """
    sides = {"before": before, "after": after}
    is_side = {side: col("_side") == side for side in sides}
    count_exprs = [count_if(is_side[side]).alias(f"rows_{side}") for side in sides]
    max_exprs = [
        F.max(when(is_side[side], col(column))).alias(f"{name}_{side}")
        for name, column in max_columns.items()
        for side in sides
    ]
    return union_with_label("_side", sides).groupBy(*keys).agg(*count_exprs, *max_exprs)


def diff_row_counts(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of ``columns`` that were added, were removed or changed row count."""
    return compare_row_counts(before, after, columns).filter(
        "rows_before != rows_after"
    )
