"""Market basket analysis: products that are frequently bought together.

A basket of n products generates n * (n - 1) / 2 pairs, so a single bulk order could dominate the workload.
Two pruning steps avoid this while keeping the result exact. First, products below the minimum support are
dropped, since they cannot be in a frequent pair. Second, prefix filtering: a pair that occurs in ``min_baskets``
baskets must occur in one outside the ``min_baskets - 1`` largest of either product. Those largest baskets can
be skipped during candidate generation and only looked up for candidates generated from other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, struct

from shelfline.operators.latest import get_top_n_rows
from shelfline.operators.pairs import (
    BLOCK_SIZE,
    generate_group_pairs,
    generate_small_group_pairs,
)
from shelfline.plans.entities import get_latest_sales
from shelfline.scratch import store, store_with_metrics
from shelfline.sources.bronze import TRANSACTIONS, Bronze

BASKET_KEY = ("account_id", "store_id", "transaction_ts")
MIN_BASKETS = 3
BULK_ORDER_SIZE = BLOCK_SIZE


def find_product_pairs(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, bulk_size: int = BULK_ORDER_SIZE
) -> DataFrame:
    """Return the product pairs that occur in at least ``min_baskets`` baskets, with their lift."""
    purchases = sales.filter("quantity > 0").dropna(subset=[*BASKET_KEY, "product_id"])
    return find_basket_pairs(
        purchases.select(struct(*BASKET_KEY).alias("basket"), "product_id"),
        min_baskets,
        bulk_size,
    )


def find_basket_pairs(
    items: DataFrame, min_baskets: int, bulk_size: int = BULK_ORDER_SIZE
) -> DataFrame:
    """Find frequent pairs in ``items`` (basket, product_id), like ``find_product_pairs`` but for any basket key."""
    items = store(items.distinct())
    baskets, metrics = store_with_metrics(
        items.groupBy("basket").agg(count("*").alias("size")),
        baskets=count("*"),
        bulk_orders=count_if(col("size") > bulk_size),
    )
    frequent_products = store(
        items.groupBy("product_id").count().filter(col("count") >= min_baskets)
    )
    items = items.join(frequent_products, "product_id", "left_semi")
    if metrics["bulk_orders"]:
        pairs = _count_pairs_with_bulk_orders(
            items, baskets.filter(col("size") > bulk_size), min_baskets
        )
    else:
        pairs = _count_pairs(generate_small_group_pairs(items, "basket", "product_id"))
    return (
        pairs.filter(col("pair_baskets") >= min_baskets)
        .join(frequent_products.toDF("a", "baskets_a"), "a")
        .join(frequent_products.toDF("b", "baskets_b"), "b")
        .selectExpr(
            "a AS product_a",
            "b AS product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            f"double(pair_baskets) * {metrics['baskets']} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Report product pairs frequently bought together. A lift above 1 means more often than expected by chance."""
    sales = get_latest_sales(
        Bronze(spark, data_dir).read(TRANSACTIONS),
        *BASKET_KEY,
        "product_id",
        "quantity",
    )
    return find_product_pairs(sales, min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("pair_baskets"))


def _count_pairs_with_bulk_orders(
    items: DataFrame, bulk_orders: DataFrame, min_baskets: int
) -> DataFrame:
    """Return exact counts for every pair that can reach ``min_baskets``, using prefix filtering."""
    bulk_items = store(items.join(store(bulk_orders), "basket"))
    largest_first = [desc("size"), "basket"]
    deferred_items = store(
        get_top_n_rows(
            bulk_items, ["product_id"], largest_first, min_baskets - 1, "rank"
        )
    )
    prefix_items = items.join(deferred_items, ["basket", "product_id"], "left_anti")
    candidate_counts = store(
        _count_pairs(generate_group_pairs(prefix_items, "basket", "product_id"))
    )
    both_directions = "inline(array(struct(a AS product_id, b AS other), struct(b AS product_id, a AS other)))"
    deferred_counts = (
        candidate_counts.selectExpr("a", "b", both_directions)
        .join(deferred_items, "product_id")
        .join(
            bulk_items.selectExpr("basket", "product_id AS other"),
            ["basket", "other"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(count_distinct("basket").alias("pair_baskets"))
    )
    return (
        candidate_counts.union(deferred_counts)
        .groupBy("a", "b")
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )
