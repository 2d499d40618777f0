"""Clustering and pruning helpers that enable data skipping on filtered reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, spark_partition_id, xxhash64

from shelfline.functions.text import quoted, sql_string_literal
from shelfline.session import MAX_PUSHDOWN_IN_VALUES

# Parquet options for point lookups in sorted files: a page is the smallest unit that can be read.
SMALL_PAGES = {"parquet.page.row.count.limit": 512}
MAX_IN_LIST_KEYS = 2048


def repartition_by_key_range(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``keys``. Sort within partitions afterwards to complete the clustering.

    The range key is salted with a hash of the first column and the input partition ID, so a hot key, or even a heavily
    duplicated row, spreads over several adjacent partitions instead of one huge partition. Spark evaluates ``df``
    twice, first to sample the range bounds, so apply expensive transformations and metrics after this step.
    """
    return df.repartitionByRange(
        *keys, xxhash64(spark_partition_id(), quoted(df.columns[0]))
    )


def build_key_pruning_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` in ``lookup_df`` and prunes most pages of files sorted on it.

    Uses IN lists for a small number of keys and a min/max range otherwise. Apply it before joining on the key.
    """
    # Collect as strings, since Python would convert timestamps to the local time zone.
    key_values = [
        value
        for (value,) in lookup_df.select(col(key).cast("string"))
        .distinct()
        .take(MAX_IN_LIST_KEYS + 1)
    ]
    data_type = lookup_df.schema[key].dataType.simpleString()

    def to_literal(value: str) -> str:
        return f"CAST({sql_string_literal(value)} AS {data_type})"

    def build_in_filter(values: Sequence[str]) -> str:
        if len(values) > MAX_PUSHDOWN_IN_VALUES:
            return (
                f"({build_in_filter(values[::2])} OR {build_in_filter(values[1::2])})"
            )
        return f"{key} IN ({', '.join(map(to_literal, values))})" if values else "false"

    if len(key_values) > MAX_IN_LIST_KEYS:
        min_key, max_key = map(
            to_literal,
            lookup_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first(),
        )
        return expr(f"{key} IS NULL OR ({key} >= {min_key} AND {key} <= {max_key})")
    return expr(
        build_in_filter([value for value in key_values if value is not None])
    ) | (isnull(key) & lit(None in key_values))
