"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Ties go to the highest values in the remaining columns, compared left to right with nulls lowest, so the
    result is independent of row order. Using an aggregate lets each task reduce a key to one row before the
    shuffle. Specifying the ``columns`` to return reduces shuffle size, because columns to the right of the
    last requested one cannot affect the result. ``also`` adds extra aggregates per key.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    columns = (
        non_key_columns
        if columns is None
        else [name for name in columns if name not in keys]
    )
    tiebreakers = [name for name in non_key_columns if name not in order_by]
    while tiebreakers and tiebreakers[-1] not in columns:
        tiebreakers.pop()
    # Spark uses a sort-based aggregate here, which is only fast when the first column distinguishes the groups.
    group_keys = [xxhash64(*keys), *keys] if len(keys) > 1 else keys
    latest = df.groupBy(*group_keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_winner"), *also
    )
    extra_columns = latest.columns[len(group_keys) + 1 :]
    return latest.select(
        *keys, *(f"_winner.{name}" for name in columns), *extra_columns
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    For limits up to 1,000, Spark also applies the limit in each map task, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
