"""Product catalog snapshots and price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, sequence

from shelfline.functions.retail import price_tier
from shelfline.functions.text import strip_upper
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.ordered import previous_non_null, with_running_aggregates
from shelfline.operators.point_in_time import build_value_periods
from shelfline.operators.versions import (
    START,
    select_columns_through,
    has_positive_duration,
    is_valid_at,
)
from shelfline.plans.entities import get_product_versions
from shelfline.sources.bronze import PRODUCTS, Bronze

FIRST_SNAPSHOT = date(2022, 10, 1)
LAST_SNAPSHOT = date(2024, 2, 1)


def monthly_snapshots(catalog: DataFrame, first: date, last: date) -> DataFrame:
    """Compute product count, active count and mean price per category and tier, as of the start of each month."""
    months = sequence(lit(first), lit(last), expr("INTERVAL 1 MONTH"))
    valid_versions = (
        get_product_versions(catalog)
        .filter("product_name IS NOT NULL")
        .withColumn("snapshot_date", explode(months))
        .filter(is_valid_at(col("snapshot_date")))
    )
    columns = ["category", "unit_price", "is_active"]
    products = get_latest_rows(
        valid_versions, ["product_id", "snapshot_date"], [START], columns
    )
    return products.groupBy(
        "snapshot_date",
        strip_upper("category").alias("category"),
        price_tier(col("unit_price")).alias("price_tier"),
    ).agg(
        count("*").alias("products"),
        count_if("is_active").alias("active_products"),
        # Avoid avg(), which would round the decimal result to six places.
        (F.sum("unit_price").cast("double") / count("*")).alias("mean_price"),
    )


def price_changes(catalog: DataFrame) -> DataFrame:
    """Return versions whose price differs from the previous version. Ties on start time use the highest price."""
    prices = (
        get_product_versions(catalog)
        .filter(has_positive_duration())
        .groupBy("product_id", col(START).alias("changed_at"))
        .agg(F.max("unit_price").alias("new_price"))
    )
    old_price = col("old_price")
    new_price = col("new_price")
    changes = with_running_aggregates(
        prices, ["product_id"], ["changed_at"], old_price=previous_non_null(new_price)
    ).filter(old_price != new_price)
    return changes.select(
        "product_id",
        "changed_at",
        old_price,
        new_price,
        ((100 * (new_price - old_price)).cast("double") / old_price).alias(
            "change_pct"
        ),
        price_tier(old_price).alias("old_tier"),
        price_tier(new_price).alias("new_tier"),
    )


def catalog_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Summarize the catalog as of the start of each month from ``first`` to ``last``."""
    return monthly_snapshots(Bronze(spark, data_dir).read(PRODUCTS), first, last)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalog price change with its percentage change and the old and new tiers."""
    return price_changes(Bronze(spark, data_dir).read(PRODUCTS))


def product_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-overlapping list price periods per product, so that a range join cannot double-count sales."""
    versions = select_columns_through(
        get_product_versions(Bronze(spark, data_dir).read(PRODUCTS)), "unit_price"
    )
    return build_value_periods(versions, "product_id", "list_price", col("unit_price"))
