"""Silver product catalog: current product versions, cleaned, tiered by price and validated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfline.functions.dates import age_in_days
from shelfline.functions.retail import price_tier
from shelfline.functions.text import strip, strip_title, strip_upper
from shelfline.operators.rules import Action, Rule, RuleSet
from shelfline.plans.dataset import PROCESSED_AT, Dataset, build_silver
from shelfline.sources.bronze import EXTRACTED_AT, PRODUCTS, Bronze

# Declared schema of the silver table.
SCHEMA = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "brand": "string",
    "unit_price": "float",
    "price_tier": "string",
    "supplier_name": "string",
    "launch_date": "date",
    "days_since_launch": "int",
    "is_active": "boolean",
    "updated_at": "timestamp",
    PROCESSED_AT: "timestamp",
}

TEXT_CLEANERS = {
    "product_id": strip,
    "product_name": strip_title,
    "category": strip_upper,
    "subcategory": strip_title,
    "brand": strip_title,
    "supplier_name": strip_title,
}

# Data quality rules for products. Unlike the account rules, these allow a blank ID or name.
RULES = RuleSet(
    Rule("valid_product_id", "product_id IS NOT NULL", Action.FAIL),
    Rule("valid_product_name", "product_name IS NOT NULL", Action.DROP),
    Rule("valid_unit_price", "unit_price > 0", Action.DROP),
    Rule("active_products", "is_active = true", Action.WARN),
    Rule("recent_launch", "launch_date >= '2020-01-01'", Action.WARN),
)


def add_product_measures(products: DataFrame) -> DataFrame:
    """Add the price tier and days since launch. The tier uses the exact price, before it is cast to float."""
    return products.withColumns(
        {
            "price_tier": price_tier(col("unit_price")),
            "days_since_launch": age_in_days(col("launch_date"), col(PROCESSED_AT)),
        }
    )


SILVER_PRODUCTS = Dataset(
    name="products",
    comment="Current product catalog with clean text, a price tier and the days since launch",
    source=PRODUCTS,
    versioned=True,
    text_cleaners=TEXT_CLEANERS,
    derive=add_product_measures,
    schema=SCHEMA,
    rules=RULES,
    cluster_by=("category", "subcategory"),
    streamed=False,
)


def compute_catalog_totals(silver_df: DataFrame) -> DataFrame:
    """Compute control totals for the silver catalog: row counts per category and price tier."""
    return silver_df.groupBy("category", "price_tier").agg(
        count("*").alias("catalog_rows")
    )


def silver_product_catalog(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXTRACTED_AT,
    strict: bool = False,
) -> DataFrame:
    """Write the open product versions to a new silver table, and return that table.

    An open version with a null ID fails the refresh. The result is then empty, or the error is raised if ``strict``.
    """
    return build_silver(SILVER_PRODUCTS, Bronze(spark, data_dir), clock, strict).read()
