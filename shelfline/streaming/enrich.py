"""Enrich transactions with current product and account attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64

from shelfline.functions.retail import price_tier
from shelfline.functions.text import strip, strip_title, strip_upper
from shelfline.operators.columns import with_normalized_ids
from shelfline.plans.entities import current_accounts, get_current_products
from shelfline.scratch import store
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import ACCOUNTS, PRODUCTS, TRANSACTIONS, Bronze
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches

IDS = ("transaction_id", "account_id", "product_id")


def join_dimensions(
    transactions: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Left join two materialized dimension tables whose first column is a unique, trimmed ID.

    Spark handles join skew from hot keys. Rows with a null ID, such as walk-in sales, are salted beforehand
    with keys that start with a space and therefore never match.
    """
    salted_key = concat(lit(" "), xxhash64(*transactions.columns).cast("string"))
    for dimension in (products, accounts):
        join_key = dimension.columns[0]
        join_condition = coalesce(join_key, salted_key) == col("_id")
        transactions = transactions.join(
            dimension.withColumnRenamed(join_key, "_id"), join_condition, "left"
        ).drop("_id")
    return transactions


class EnrichedTransactions(StreamJob):
    """Enriches each streamed row with dimension attributes as of the start of the run, or nulls if unmatched."""

    name = "enriched_transactions"
    streamed = (TRANSACTIONS,)
    looked_up = (PRODUCTS, ACCOUNTS)

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            self.name, "Transactions with product and account details"
        )

    def run(
        self, transactions: DataFrame, catalog: DataFrame, bronze_accounts: DataFrame
    ) -> None:
        # Materialize the dimensions so batches neither recompute them from history nor stall on a hot key.
        products = store(
            get_current_products(catalog, "category", "unit_price").select(
                "product_id",
                strip_upper("category").alias("category"),
                price_tier(col("unit_price")).alias("price_tier"),
            )
        )
        accounts = store(
            current_accounts(bronze_accounts, "Name", "Industry").select(
                "account_id",
                strip_title("Name").alias("account_name"),
                strip("Industry").alias("industry"),
            )
        )

        def append_batch(batch_df: DataFrame, batch_label: str) -> None:
            self.table.append(
                join_dimensions(batch_df, products, accounts), batch_label
            )

        process_available_batches(
            with_normalized_ids(transactions, *IDS).select(*IDS, "amount_cents"),
            self.table.progress(),
            append_batch,
        )


def stream_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions, join them to the current catalog and accounts, and return the enriched rows."""
    job = EnrichedTransactions(Warehouse.scratch(spark))
    job.update(Bronze(spark, data_dir))
    return job.table.read()
