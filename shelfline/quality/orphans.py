"""Referential integrity checks for fact table ids that are missing from the silver dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnull, when

from shelfline.functions.text import clean_id
from shelfline.operators.columns import union_with_label
from shelfline.operators.versions import is_open
from shelfline.plans.entities import is_listed_product, is_live_account
from shelfline.sources.bronze import ACCOUNTS, INVENTORY, PRODUCTS, TRANSACTIONS, Bronze


def find_orphan_ids(
    references: DataFrame, versions: DataFrame, id_column: str, is_retained: Column
) -> DataFrame:
    """Return the ids in ``references`` (table_name, id) with no version matching ``is_retained``, and the reason.

    Both sides are aggregated by id before the join to avoid skew from hot keys.
    """
    fact_ids = references.groupBy("table_name", clean_id("id").alias("missing_id")).agg(
        count("*").alias("row_count")
    )
    dimension_ids = versions.groupBy(clean_id(id_column).alias("missing_id")).agg(
        bool_or(is_open()).alias("any_open"), bool_or(is_retained).alias("any_held")
    )
    reason = (
        when(isnull("any_open"), "unknown")
        .when(col("any_open"), "dropped")
        .otherwise("closed")
    )
    return (
        fact_ids.join(dimension_ids, "missing_id", "left")
        .filter("missing_id IS NOT NULL AND any_held IS NOT TRUE")
        .select("table_name", "missing_id", reason.alias("reason"), "row_count")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product and account ids that would be unmatched in silver: unknown, closed, or dropped by a rule."""
    bronze = Bronze(spark, data_dir)
    facts = {table: bronze.read(table) for table in (TRANSACTIONS, INVENTORY)}

    def get_refs(column: str, *tables: str) -> DataFrame:
        return union_with_label(
            "table_name",
            {name: facts[name].selectExpr(f"{column} AS id") for name in tables},
        )

    product_refs = get_refs("product_id", TRANSACTIONS, INVENTORY)
    account_refs = get_refs("account_id", TRANSACTIONS)
    orphans = {
        "product_id": find_orphan_ids(
            product_refs, bronze.read(PRODUCTS), "product_id", is_listed_product()
        ),
        "account_id": find_orphan_ids(
            account_refs, bronze.read(ACCOUNTS), "Id", is_live_account()
        ),
    }
    columns = ("table_name", "column_name", "missing_id", "reason", "row_count")
    return union_with_label("column_name", orphans).select(*columns)
