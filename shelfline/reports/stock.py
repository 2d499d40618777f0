"""Inventory reports: current stock levels, valuation, reorders and inter-store transfers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.functions.dates import reference_timestamp
from shelfline.functions.numbers import MONEY
from shelfline.functions.retail import needs_reorder, stock_status, overstock_units
from shelfline.functions.text import strip_title, strip_upper
from shelfline.operators.latest import get_top_n_rows
from shelfline.operators.ordered import (
    previous_non_null,
    sum_before,
    with_running_aggregates,
)
from shelfline.plans.entities import (
    POSITION_KEY,
    get_current_products,
    positions,
    get_latest_sales,
    get_valid_readings,
)
from shelfline.plans.inventory import STALE_AFTER_DAYS
from shelfline.sources.bronze import (
    EXTRACTED_AT,
    INVENTORY,
    PRODUCTS,
    TRANSACTIONS,
    Bronze,
)

QUARTER_START = date(2023, 10, 1)
QUARTER_END = date(2023, 12, 31)
SAMPLES_PER_STRATUM = 5
QUANTILE_ACCURACY = 1_000


def summarize_restock_needs(
    stock_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Summarize each store's positions: counts by status, share needing reorder and number of stale positions."""
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    status = stock_status(quantity, reorder_level)
    reorder_count = count_if(needs_reorder(quantity, reorder_level))
    is_fresh = col("last_stock_update") >= date_sub(
        reference_timestamp(as_of), STALE_AFTER_DAYS
    )
    return stock_df.groupBy("store_id").agg(
        count("*").alias("positions"),
        count_if(status == "OUT_OF_STOCK").alias("out_of_stock"),
        count_if(status == "LOW_STOCK").alias("low_stock"),
        count_if(status == "OVERSTOCKED").alias("overstocked"),
        reorder_count.alias("needs_reorder"),
        (reorder_count / count("*")).alias("reorder_share"),
        (count("*") - count_if(is_fresh)).alias("stale_positions"),
    )


def build_reorder_list(stock_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the supplier and shortfall at list price for each active product that any store needs to reorder."""
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    shortfalls_df = (
        stock_df.filter(needs_reorder(quantity, reorder_level))
        .groupBy("product_id")
        .agg(
            count("*").alias("stores"),
            count_if(quantity == 0).alias("stores_out"),
            F.sum(reorder_level - quantity).alias("shortfall_units"),
        )
    )
    return shortfalls_df.join(products_df.filter("is_active"), "product_id").select(
        "product_id",
        strip_title("supplier_name").alias("supplier_name"),
        "stores",
        "stores_out",
        "shortfall_units",
        (col("shortfall_units") * col("unit_price"))
        .cast(MONEY)
        .alias("shortfall_value"),
    )


def roll_up_stock_value(stock_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Roll up the list-price value of stock and excess stock by subcategory, category and grand total."""
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    price = col("unit_price")
    product_totals_df = stock_df.groupBy("product_id").agg(
        count("*").alias("positions"),
        F.sum(quantity).alias("units"),
        F.sum(greatest(overstock_units(quantity, reorder_level), lit(0))).alias(
            "excess_units"
        ),
    )
    rollup_level = when(grouping_id() == 0, "subcategory").when(
        grouping_id() == 1, "category"
    )
    rollup_df = (
        product_totals_df.join(products_df, "product_id")
        .withColumns(
            {
                "category": strip_upper("category"),
                "subcategory": strip_title("subcategory"),
            }
        )
        .rollup("category", "subcategory")
        .agg(
            rollup_level.otherwise("total").alias("rollup_level"),
            F.sum("positions").alias("positions"),
            F.sum("units").alias("units"),
            F.sum(col("units") * price).cast(MONEY).alias("stock_value"),
            F.sum(col("excess_units") * price).cast(MONEY).alias("excess_value"),
        )
    )
    return rollup_df.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def days_of_cover(
    stock_df: DataFrame, sales_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each position's days of cover from its sales rate over the inclusive date range."""
    in_period = to_date("transaction_ts").between(start_date, end_date)
    demand_df = (
        sales_df.filter("quantity > 0")
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(when(in_period, col("quantity"))).alias("units_sold"),
            F.max("transaction_ts").alias("last_sold_at"),
        )
    )
    period_days = float((end_date - start_date).days + 1)
    quantity = col("stock_quantity")
    return stock_df.join(demand_df, list(POSITION_KEY), "left").select(
        *POSITION_KEY,
        quantity,
        zeroifnull("units_sold").alias("units_sold"),
        (period_days * quantity / col("units_sold")).alias("days_of_cover"),
        "last_sold_at",
        ((quantity > 0) & isnull("units_sold")).alias("is_dead_stock"),
    )


def plan_transfers(stock_df: DataFrame) -> DataFrame:
    """Allocate each product's surpluses to its shortfalls, largest first, until either side is exhausted.

    Running totals map donor surpluses and receiver shortfalls to two sequences of consecutive intervals.
    A transfer is the overlap of a donor interval and a receiver interval, and starts where one of them starts.
    Each interval therefore only needs the preceding interval from the other side, which avoids a self-join.
    """
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    imbalances_df = stock_df.select(
        *POSITION_KEY,
        (quantity > reorder_level).alias("gives"),
        greatest(
            overstock_units(quantity, reorder_level), reorder_level - quantity
        ).alias("amount"),
    ).filter("amount > 0")
    amount = col("amount")
    is_donor = col("gives")
    begin = col("begin")
    intervals_df = with_running_aggregates(
        imbalances_df,
        ["product_id", "gives"],
        [-amount, "store_id"],
        begin=sum_before(amount),
    )
    current_interval = struct("store_id", (begin + amount).alias("end"))
    intervals_df = with_running_aggregates(
        intervals_df,
        ["product_id"],
        [begin, is_donor],
        last_donor=previous_non_null(when(is_donor, current_interval)),
        last_receiver=previous_non_null(when(~is_donor, current_interval)),
    )
    donor = when(is_donor, current_interval).otherwise(col("last_donor"))
    receiver = when(is_donor, col("last_receiver")).otherwise(current_interval)
    transfers_df = intervals_df.select(
        "product_id",
        donor["store_id"].alias("from_store"),
        receiver["store_id"].alias("to_store"),
        (least(donor["end"], receiver["end"]) - begin).alias("units"),
    )
    return transfers_df.dropna().filter("units > 0")


def sample_for_review(
    stock_df: DataFrame, sample_size: int = SAMPLES_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Sample uniformly within each store and status. Hashing the position key makes it deterministic per seed."""
    stratum_cols = ["store_id", "stock_status"]
    stock_df = stock_df.withColumn(
        "stock_status", stock_status(col("stock_quantity"), col("reorder_level"))
    )
    sample_df = get_top_n_rows(
        stock_df,
        stratum_cols,
        [xxhash64(lit(seed), *POSITION_KEY), "product_id"],
        sample_size,
        "draw_number",
    )
    stratum_sizes_df = stock_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    columns = (
        *stratum_cols,
        "draw_number",
        "product_id",
        "stock_quantity",
        "stratum_size",
    )
    return sample_df.join(stratum_sizes_df, stratum_cols).select(*columns)


def compute_health_quantiles(readings_df: DataFrame) -> DataFrame:
    """Compute each store's p10, p50 and p90 of stock as a percentage of the reorder level, where that is positive.

    Mergeable sketches avoid sorting each store's readings and have a rank error of at most 0.1%.
    """
    health_pct = 100.0 * col("stock_quantity") / col("reorder_level")
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        health_pct, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    columns = [
        quantiles[i].alias(f"health_p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        readings_df.filter("reorder_level > 0")
        .groupBy("store_id")
        .agg(count("*").alias("readings"), *columns)
    )


def stores_needing_restock(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Report which stores need restocking, based on the latest reading of each product they carry."""
    return summarize_restock_needs(
        positions(Bronze(spark, data_dir).read(INVENTORY)), as_of
    )


def supplier_reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what to order from each supplier to bring every store back to its reorder level."""
    bronze = Bronze(spark, data_dir)
    products_df = get_current_products(
        bronze.read(PRODUCTS), "unit_price", "supplier_name", "is_active"
    )
    return build_reorder_list(positions(bronze.read(INVENTORY)), products_df)


def inventory_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory value, excluding positions whose product is not in the catalog."""
    bronze = Bronze(spark, data_dir)
    products_df = get_current_products(
        bronze.read(PRODUCTS), "category", "subcategory", "unit_price"
    )
    return roll_up_stock_value(positions(bronze.read(INVENTORY)), products_df)


def stock_days_of_cover(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = QUARTER_END,
) -> DataFrame:
    """Report days of cover at the period's sales rate (last quarter by default) and flag dead stock with no sales."""
    bronze = Bronze(spark, data_dir)
    sales_df = get_latest_sales(
        bronze.read(TRANSACTIONS), *POSITION_KEY, "quantity", "transaction_ts"
    )
    return days_of_cover(
        positions(bronze.read(INVENTORY)), sales_df, start_date, end_date
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan inter-store transfers that cover shortages from overstock before new stock is ordered."""
    return plan_transfers(positions(Bronze(spark, data_dir).read(INVENTORY)))


def inventory_review_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = SAMPLES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` positions per store and status for a manual stock count."""
    return sample_for_review(
        positions(Bronze(spark, data_dir).read(INVENTORY)), sample_size, seed
    )


def approx_stock_health_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock health quantiles over each store's reading history to reveal chronic over- or undersupply."""
    return compute_health_quantiles(
        get_valid_readings(Bronze(spark, data_dir).read(INVENTORY))
    )
