"""Product recommendations based on co-purchases by other accounts.

The model is a table of association rules between products bought in the same visit (basket). Co-occurrences are
counted exactly over full baskets using ``reports.baskets``, which avoids a pair explosion on bulk orders.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
)

from shelfline.functions.dates import utc
from shelfline.operators.latest import get_top_n_rows
from shelfline.operators.ordered import count_before, with_running_aggregates
from shelfline.plans.entities import get_latest_sales
from shelfline.reports.baskets import find_basket_pairs
from shelfline.scratch import store
from shelfline.sources.bronze import TRANSACTIONS, Bronze

TRAIN_CUTOFF = utc("2023-11-01")
NUM_RECOMMENDATIONS = 10

# The model's two hyperparameters: minimum support (in visits) and minimum confidence. Rules below either threshold
# are dropped as noise. Lower values produce more rules and more work per purchase.
MIN_VISITS = 2
MIN_CONFIDENCE = 0.02

# Added to the confidence denominator to discount chance co-occurrences of rare products.
SHRINKAGE = 10


def rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by number of distinct buyers, returning the zero-based rank as ``place``."""
    buyers = (
        purchases.select("account_id", "product_id")
        .distinct()
        .groupBy("product_id")
        .count()
    )
    return with_running_aggregates(
        buyers, [], [-col("count"), "product_id"], place=count_before()
    ).drop("count")


def association_rules(
    purchases: DataFrame,
    min_visits: int = MIN_VISITS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return (bought, product_id, confidence): the smoothed share of ``bought`` visits that include the product."""
    items = purchases.select(
        struct("account_id", "transaction_ts").alias("basket"), "product_id"
    )
    stack_expr = (
        "stack(2, product_a, product_b, baskets_a, product_b, product_a, baskets_b)"
    )
    pairs = find_basket_pairs(items, min_visits).selectExpr(
        f"{stack_expr} AS (bought, product_id, visits)", "pair_baskets"
    )
    confidence = col("pair_baskets") / (col("visits") + SHRINKAGE)
    rules = pairs.filter(confidence >= min_confidence)
    # Cast to decimal so that sums, and therefore ties, do not depend on summation order.
    return rules.select(
        "bought", "product_id", confidence.cast("decimal(8, 7)").alias("confidence")
    )


def recommend(
    purchases: DataFrame, rules: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the top ``count`` products each account has not bought. ``purchases`` must be deduplicated.

    Scores sum rule confidence over the account's purchases, so repeat purchases carry more weight.
    Unscored products follow in order of popularity. An account with n purchases needs only the top
    n + ``count`` of these, as it can have bought at most n of them.
    """
    history = with_running_aggregates(
        purchases, ["account_id"], ["transaction_ts", "product_id"], step=count_before()
    )
    history = store(history.drop("transaction_ts"))
    by_rule = history.withColumnRenamed("product_id", "bought").join(
        store(rules), "bought"
    )
    ranks_expr = (
        f"explode(sequence(IF(step = 0, 0, step + {count}), step + {count})) AS place"
    )
    by_popularity = history.selectExpr("account_id", ranks_expr).join(
        store(rank_by_popularity(history)), "place"
    )
    candidate_dfs = [by_rule, by_popularity, history.withColumn("is_owned", lit(True))]
    candidates = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs)
        .groupBy("account_id", "product_id")
        .agg(
            F.sum("confidence").alias("score"),
            F.min("place").alias("place"),
            F.count("is_owned").alias("owned"),
        )
        .filter("owned = 0")
    )
    order_by = [desc_nulls_last("score"), asc_nulls_last("place"), "product_id"]
    ranked = get_top_n_rows(
        candidates, ["account_id"], order_by, count, "recommendation_rank"
    )
    return ranked.select("account_id", "recommendation_rank", "product_id")


def backtest(
    sales: DataFrame,
    cutoff: datetime,
    count: int = NUM_RECOMMENDATIONS,
    **rule_params: float,
) -> DataFrame:
    """Generate recommendations from purchases before ``cutoff`` and flag those that were bought later."""
    purchases = (
        sales.filter("quantity > 0")
        .select("account_id", "product_id", "transaction_ts")
        .dropna()
    )
    purchases = store(purchases.distinct())
    is_train = col("transaction_ts") < cutoff
    test_df = purchases.filter(~is_train).groupBy("account_id", "product_id").count()
    train_df = purchases.filter(is_train)
    recommendations = recommend(
        train_df, association_rules(train_df, **rule_params), count
    )
    return recommendations.join(test_df, ["account_id", "product_id"], "left").select(
        *recommendations.columns, isnotnull("count").alias("bought_later")
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAIN_CUTOFF,
    count: int = NUM_RECOMMENDATIONS,
    min_visits: int = MIN_VISITS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each account's recommendations as of ``cutoff``, and whether it later bought each product."""
    columns = ("account_id", "product_id", "quantity", "transaction_ts")
    sales = get_latest_sales(Bronze(spark, data_dir).read(TRANSACTIONS), *columns)
    return backtest(
        sales, cutoff, count, min_visits=min_visits, min_confidence=min_confidence
    )
