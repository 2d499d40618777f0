"""Matching of returns to their most likely original purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from shelfline.functions.dates import age_in_days
from shelfline.operators.ordered import previous_non_null, with_running_aggregates
from shelfline.plans.entities import get_latest_sales
from shelfline.scratch import store
from shelfline.sources.bronze import TRANSACTIONS, Bronze

LINE_COLUMNS = (
    "account_id",
    "product_id",
    "store_id",
    "quantity",
    "amount_cents",
    "transaction_ts",
)
MISSING_VALUE_REASONS = {
    "account_id": "no_account",
    "product_id": "no_product",
    "transaction_ts": "no_time",
}


def match_returns_to_purchases(sales: DataFrame) -> DataFrame:
    """Match each return to the account's latest purchase of the product as of that time, or set ``unmatched_reason``.

    Purchases and returns are sorted together, which avoids a many-to-many join for accounts that buy a product
    often. Returns with a null account, product or timestamp cannot be matched and bypass the sort.
    """
    is_return = col("quantity") < 0
    missing_reason = coalesce(
        *(when(isnull(name), reason) for name, reason in MISSING_VALUE_REASONS.items())
    )
    sales = store(
        sales.filter(is_return | ((col("quantity") > 0) & missing_reason.isNull()))
    )
    valid_df = sales.filter(missing_reason.isNull())
    purchase = when(
        ~is_return,
        struct(
            "transaction_id", "store_id", "quantity", "amount_cents", "transaction_ts"
        ),
    )
    order_by = ["transaction_ts", is_return, "transaction_id"]
    enriched_df = with_running_aggregates(
        valid_df,
        ["account_id", "product_id"],
        order_by,
        bought=previous_non_null(purchase),
    )
    # Compare unit refund to unit price by cross-multiplying, to avoid rounding errors.
    is_over_refunded = expr(
        "-bigint(amount_cents) * bought.quantity > -bigint(quantity) * bought.amount_cents"
    )
    returns = enriched_df.filter(is_return).unionByName(
        sales.filter(missing_reason.isNotNull()), allowMissingColumns=True
    )
    return returns.select(
        col("transaction_id").alias("return_id"),
        "account_id",
        "product_id",
        col("transaction_ts").alias("returned_at"),
        col("bought.transaction_id").alias("purchase_id"),
        age_in_days(col("bought.transaction_ts"), col("transaction_ts")).alias(
            "days_kept"
        ),
        (col("store_id") != col("bought.store_id")).alias("other_store"),
        is_over_refunded.alias("refunded_above_price"),
        coalesce(missing_reason, when(isnull("bought"), "no_purchase")).alias(
            "unmatched_reason"
        ),
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to purchases to detect refunds that have no purchase or exceed the price paid."""
    return match_returns_to_purchases(
        get_latest_sales(Bronze(spark, data_dir).read(TRANSACTIONS), *LINE_COLUMNS)
    )
