"""Column-level churn in version histories. Every new open version adds a row to an append-only silver table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from shelfline.operators.columns import Cleaner, union_with_label, with_normalized_ids
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.ordered import previous_non_null, with_running_aggregates
from shelfline.operators.versions import END, START, has_positive_duration
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.products import SILVER_PRODUCTS
from shelfline.sources.bronze import Bronze


def column_change_stats(
    versions: DataFrame, key: str, cleaners: Mapping[str, Cleaner]
) -> DataFrame:
    """Count changes and affected records for each column that differs between consecutive versions.

    A change is cosmetic if the cleaned values are equal. Ties on start time use the row that sorts highest. Values
    are compared by their 64-bit hashes, which keeps long strings out of the sort.
    """
    valid_versions = (
        with_normalized_ids(versions, key)
        .filter(isnotnull(key) & has_positive_duration())
        .drop(END)
    )
    value_columns = valid_versions.drop(key, START).columns
    hashes = struct(
        array(*map(xxhash64, value_columns)).alias("raw"),
        array(
            *(xxhash64(cleaners.get(name, col)(name)) for name in value_columns)
        ).alias("cleaned"),
    )
    hashed_versions = get_latest_rows(valid_versions, [key, START], []).select(
        key, START, hashes.alias("own")
    )
    return (
        with_running_aggregates(
            hashed_versions, [key], [START], before=previous_non_null(col("own"))
        )
        .filter("before IS NOT NULL")
        .select("*", posexplode(lit(value_columns)).alias("at", "column_name"))
        .filter("own.raw[at] != before.raw[at]")
        .groupBy("column_name")
        .agg(
            count("*").alias("changes"),
            count_if(expr("own.cleaned[at] = before.cleaned[at]")).alias(
                "cosmetic_changes"
            ),
            count_distinct(key).alias("records"),
            F.max(START).alias("last_changed_at"),
        )
    )


def version_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which account and product columns cause new versions, and how often only case or padding changes."""
    bronze = Bronze(spark, data_dir)
    changes = {
        dataset.name: column_change_stats(
            bronze.read(dataset.source), key, dataset.text_cleaners
        )
        for dataset, key in ((SILVER_ACCOUNTS, "Id"), (SILVER_PRODUCTS, "product_id"))
    }
    return union_with_label("dataset", changes)
