"""Revenue by store, category and product. Totals are net of returns and treat nulls as zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    to_date,
    unix_date,
    when,
)

from shelfline.functions.dates import month_of
from shelfline.functions.numbers import MONEY, total
from shelfline.functions.retail import price_tier, stock_status
from shelfline.functions.text import strip_upper
from shelfline.operators.latest import get_top_n_rows
from shelfline.operators.ordered import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from shelfline.operators.point_in_time import with_value_as_of
from shelfline.operators.versions import select_columns_through
from shelfline.plans.entities import (
    POSITION_KEY,
    get_current_products,
    positions,
    get_product_versions,
    get_latest_sales,
)
from shelfline.scratch import store_with_metrics
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, PRODUCTS, TRANSACTIONS, Bronze

TOP_PRODUCTS = 10

# A product qualifies for a class if higher-ranked products make up less than this percentage of revenue.
ABC_LIMITS = {"A": 80, "B": 95}


def sales_totals() -> list[Column]:
    """Return the aggregate expressions shared by the revenue reports: sale count, units and revenue."""
    return [
        count("*").alias("sale_count"),
        total("quantity").alias("units"),
        total("amount_cents").alias("revenue_cents"),
    ]


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales, buyers, units, revenue, refunds and rolling 7-day revenue by store and sale date."""
    sale_count, units, revenue = sales_totals()
    daily_totals = (
        sales.filter("transaction_ts IS NOT NULL")
        .groupBy("store_id", to_date("transaction_ts").alias("sale_date"))
        .agg(
            sale_count,
            count_distinct("account_id").alias("buyers"),
            units,
            revenue,
            (-F.sum(least("amount_cents", lit(0)))).alias("refund_cents"),
        )
    )
    # Aggregation leaves one row per store and day, so window partitions are small even for the busiest store.
    window_7d = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn(
        "revenue_7d_cents", F.sum("revenue_cents").over(window_7d)
    )


def compute_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly sales by category and price tier. Both are null for products not in the catalog."""
    product_attributes = products.select(
        "product_id",
        strip_upper("category").alias("category"),
        price_tier(col("unit_price")).alias("price_tier"),
    )
    # Pre-aggregate to one row per product and month so that best sellers don't skew the join.
    monthly_totals = sales.groupBy(
        "product_id", month_of("transaction_ts").alias("sale_month")
    ).agg(*sales_totals())
    return (
        monthly_totals.join(product_attributes, "product_id", "left")
        .groupBy("sale_month", "category", "price_tier")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sale_count", "units", "revenue_cents")
            )
        )
    )


def get_best_sellers(
    sales: DataFrame, stock: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each store's top products by revenue, with their stock status where an inventory reading exists."""
    revenue = (
        sales.dropna(subset=POSITION_KEY).groupBy(*POSITION_KEY).agg(*sales_totals())
    )
    top_products = get_top_n_rows(
        revenue,
        ["store_id"],
        [desc("revenue_cents"), "product_id"],
        limit,
        "revenue_rank",
    )
    status = stock_status(col("stock_quantity"), col("reorder_level")).alias(
        "stock_status"
    )
    columns = (
        "store_id",
        "revenue_rank",
        "product_id",
        "revenue_cents",
        "units",
        "stock_status",
    )
    return top_products.join(
        stock.select(*POSITION_KEY, status), list(POSITION_KEY), "left"
    ).select(*columns)


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Return the rank, cumulative revenue share and ABC class of each product with positive revenue."""
    revenue = col("revenue_cents")
    preceding_revenue = col("before")
    products = sales.groupBy("product_id").agg(
        total("amount_cents").alias("revenue_cents")
    )
    products, metrics = store_with_metrics(
        products.dropna().filter(revenue > 0), overall=total(revenue)
    )
    ranked = with_running_aggregates(
        products,
        [],
        [-revenue, "product_id"],
        ahead=count_before(),
        before=sum_before(revenue),
    )
    # Compare as decimals so that rounding errors can't misclassify a product at a threshold.
    preceding_total, grand_total = (
        value.cast("decimal(30, 0)")
        for value in (preceding_revenue, lit(metrics["overall"]))
    )
    classes = [
        when(preceding_total * 100 < grand_total * threshold, name)
        for name, threshold in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        revenue,
        (col("ahead") + 1).alias("revenue_rank"),
        ((preceding_revenue + revenue) / metrics["overall"]).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def with_list_price(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``list_price``: the product's price at the time of the sale, or null if no price was in effect."""
    versions = select_columns_through(get_product_versions(catalog), "unit_price")
    return with_value_as_of(
        sales, versions, "product_id", "transaction_ts", "list_price", col("unit_price")
    )


def compute_markdowns(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each sale with its point-in-time list price and the markdown from that price."""
    price = col("list_price")
    return with_list_price(sales, catalog).select(
        "transaction_id",
        "product_id",
        "transaction_ts",
        price,
        when(price.isNotNull(), price_tier(price)).alias("price_tier"),
        expr("quantity * list_price - amount_cents * 0.01")
        .cast(MONEY)
        .alias("markdown"),
    )


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily revenue table. Late-arriving rows are attributed to their sale date."""
    columns = ("account_id", "store_id", "quantity", "amount_cents", "transaction_ts")
    daily_totals = compute_daily_revenue(
        get_latest_sales(Bronze(spark, data_dir).read(TRANSACTIONS), *columns)
    )
    return Warehouse.scratch(spark).publish(
        "daily_store_revenue", daily_totals, "Sales totals per store and UTC day"
    )


def revenue_by_category_and_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by each product's current category and price tier."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS),
        "product_id",
        "quantity",
        "amount_cents",
        "transaction_ts",
    )
    return compute_category_revenue(
        sales, get_current_products(bronze.read(PRODUCTS), "category", "unit_price")
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Report each store's best sellers with their stock status, to show where a stockout costs most."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS), *POSITION_KEY, "quantity", "amount_cents"
    )
    return get_best_sellers(sales, positions(bronze.read(INVENTORY)), limit)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis so that inventory control can prioritize the highest-revenue products."""
    return assign_abc_classes(
        get_latest_sales(
            Bronze(spark, data_dir).read(TRANSACTIONS), "product_id", "amount_cents"
        )
    )


def sales_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sale's markdown against the list price at the time of sale, not the current price."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS),
        "product_id",
        "quantity",
        "amount_cents",
        "transaction_ts",
    )
    return compute_markdowns(sales, bronze.read(PRODUCTS))
