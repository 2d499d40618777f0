"""A sales star schema, kept up to date from the bronze tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from shelfline.functions.dates import utc
from shelfline.functions.numbers import total
from shelfline.functions.text import strip, strip_title, strip_upper
from shelfline.operators.columns import conform_to_schema
from shelfline.plans.entities import current_accounts, get_current_products
from shelfline.plans.transactions import (
    DECLARED_COLUMNS,
    TRANSACTION_IDS,
    transaction_ingest,
)
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import (
    ACCOUNTS,
    EXTRACTED_AT,
    PRODUCTS,
    TRANSACTIONS,
    UPLOADS,
    Bronze,
)
from shelfline.sources.uploads import create_landing_folder
from shelfline.streaming.ingest import LINEAGE_COLUMNS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches
from shelfline.streaming.upserts import LatestTransactions


class SalesMart(StreamJob):
    """A fact table with one row per sale, plus dimension tables for current products and accounts.

    New bronze rows are merged into ``silver_sales``, and only the affected facts are upserted. Facts keep their
    source IDs, so a sale with an unknown product or account is retained and joins once the dimension row arrives.
    """

    name = "fact_sales"
    streamed = (TRANSACTIONS,)
    looked_up = (PRODUCTS, ACCOUNTS)

    def __init__(self, warehouse: Warehouse):
        self.silver = LatestTransactions(warehouse, "silver_sales")
        self.table = warehouse.keyed_table(
            self.name, ["transaction_id"], "One row per sale"
        )
        self.products = warehouse.table("dim_product", "One row per current product")
        self.accounts = warehouse.table("dim_account", "One row per current account")

    def run(
        self, transactions: DataFrame, catalog: DataFrame, bronze_accounts: DataFrame
    ) -> None:
        changes = self.silver.changes(
            conform_to_schema(transactions, DECLARED_COLUMNS | LINEAGE_COLUMNS)
        )
        process_available_batches(changes, self.table.progress(), self._apply)
        product_cols = strip_title("product_name").alias("product_name"), strip_upper(
            "category"
        ).alias("category")
        self.products.replace(
            get_current_products(catalog, "product_name", "category").select(
                "product_id", *product_cols
            )
        )
        account_cols = strip_title("Name").alias("account_name"), strip(
            "Industry"
        ).alias("industry")
        self.accounts.replace(
            current_accounts(bronze_accounts, "Name", "Industry").select(
                "account_id", *account_cols
            )
        )

    def monthly_sales(self) -> DataFrame:
        """Aggregate the stored sales by month, store, category and industry."""
        return (
            self.table.read()
            .join(self.products.read(), "product_id", "left")
            .join(self.accounts.read(), "account_id", "left")
            .groupBy(
                trunc("sale_date", "month").alias("sale_month"),
                "store_id",
                "category",
                "industry",
            )
            .agg(
                count("*").alias("sale_count"),
                *(total(name).alias(name) for name in ("units", "revenue_cents")),
            )
        )

    def _apply(self, changes: DataFrame, batch_id: str) -> None:
        sales = self.silver.table
        sales.merge(changes, self.silver.combine, batch_id)
        if sales.was_just_rewritten():
            self.table.replace(_build_facts(sales.read()), batch_id)
        else:
            self.table.upsert(
                _build_facts(
                    sales.read_near(changes).join(
                        changes, "transaction_id", "left_semi"
                    )
                ),
                batch_id,
            )


def landing_to_sales_mart(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACTED_AT
) -> DataFrame:
    """Append the uploads to the transaction history, build the sales mart from both, and return monthly sales.

    The new ingestion timestamp is ``clock``, or one second after the latest one in the history if that is later.
    """
    bronze = Bronze(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = bronze.read(TRANSACTIONS)
    ingest = transaction_ingest(create_landing_folder(bronze.read(UPLOADS)), warehouse)
    ingest.table.append(history, "history")
    (last_ingested_at,) = history.agg(
        F.max("ingestion_timestamp").cast("string")
    ).first()
    ingest.run(
        max(clock, utc(last_ingested_at) + timedelta(seconds=1))
        if last_ingested_at
        else clock
    )
    mart = SalesMart(warehouse)
    mart.run(ingest.table.read_stream(), bronze.read(PRODUCTS), bronze.read(ACCOUNTS))
    return mart.monthly_sales()


def _build_facts(sales: DataFrame) -> DataFrame:
    measures = ("quantity AS units", "amount_cents AS revenue_cents")
    return sales.selectExpr(
        *TRANSACTION_IDS, "date(transaction_ts) AS sale_date", *measures
    )
