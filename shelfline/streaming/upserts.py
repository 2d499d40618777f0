"""Streaming upserts that maintain the latest row per key.

Row precedence depends only on row values, never on arrival order. Late or duplicate rows therefore cannot
overwrite newer ones, and merges are idempotent and can be applied in any order.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfline.functions.retail import needs_reorder, stock_status
from shelfline.functions.text import strip, strip_title
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.versions import START, select_columns_through, end_micros
from shelfline.plans.entities import (
    get_account_versions,
    get_transactions_with_id,
    is_live_account,
    get_valid_readings,
)
from shelfline.plans.inventory import INVENTORY_IDS
from shelfline.sinks.keyed import DELETED
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import ACCOUNTS, INVENTORY, TRANSACTIONS, Bronze
from shelfline.sources.instalments import DEFAULT_INCREMENTS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches


class LatestPerKey(StreamJob):
    """Base job that upserts bronze rows into a keyed table. Subclasses define filtering and deduplication."""

    key: ClassVar[str]
    comment: ClassVar[str]

    def __init__(self, warehouse: Warehouse, table_name: str | None = None):
        self.table = warehouse.keyed_table(
            table_name or self.name, [self.key], self.comment
        )

    @abstractmethod
    def changes(self, bronze_df: DataFrame) -> DataFrame:
        """Return the rows eligible for upsert, projected to the columns that ``combine`` expects."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key, keeping the input columns and adding any derived ones."""

    def merge(self, bronze_df: DataFrame) -> None:
        """Atomically upsert one increment that was read in batch mode."""
        self.table.merge(self.changes(bronze_df), self.combine)

    def run(self, stream_df: DataFrame) -> None:
        process_available_batches(
            self.changes(stream_df), self.table.progress(), self._apply
        )

    def _apply(self, changes: DataFrame, batch_id: str) -> None:
        self.table.merge(changes, self.combine, batch_id)


class LatestTransactions(LatestPerKey):
    """Maintain the most recently ingested row and the first ingestion time for each transaction."""

    name = "latest_transactions"
    comment = "One row per transaction, corrections applied"
    streamed = (TRANSACTIONS,)
    key = "transaction_id"

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        return get_transactions_with_id(bronze_df).withColumn(
            "first_ingestion", col("ingestion_timestamp")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        first_ingestion = F.min("first_ingestion").alias("first_ingestion")
        columns = df.drop("first_ingestion").columns
        return get_latest_rows(
            df, [self.key], ["ingestion_timestamp"], columns, also=[first_ingestion]
        )


class CurrentInventory(LatestPerKey):
    """Maintain the latest valid reading for each inventory record, with its reorder flag and stock status."""

    name = "current_inventory"
    comment = "The latest valid reading of each stock record"
    streamed = (INVENTORY,)
    key = "inventory_id"

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        # The raw location is a tiebreaker, so the table has to store it too.
        value_columns = (
            "stock_quantity",
            "reorder_level",
            "warehouse_location AS _raw_location",
            "last_stock_update",
        )
        return get_valid_readings(bronze_df).selectExpr(*INVENTORY_IDS, *value_columns)

    def combine(self, df: DataFrame) -> DataFrame:
        quantity = col("stock_quantity")
        reorder_level = col("reorder_level")
        return get_latest_rows(df, [self.key], ["last_stock_update"]).select(
            *INVENTORY_IDS,
            quantity,
            reorder_level,
            "_raw_location",
            strip("_raw_location").alias("warehouse_location"),
            "last_stock_update",
            needs_reorder(quantity, reorder_level).alias("needs_reorder"),
            stock_status(quantity, reorder_level).alias("stock_status"),
        )


class CurrentAccounts(LatestPerKey):
    """Maintain one row for each account whose latest version is open, has a name and is not deleted."""

    name = "current_accounts"
    comment = "One current row per account"
    streamed = (ACCOUNTS,)
    key = "Id"

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        versions = select_columns_through(get_account_versions(bronze_df), "Industry")
        tiebreakers = versions.drop("account_id", START).columns
        version = struct(START, end_micros().alias("end"), *tiebreakers)
        return versions.select(col("account_id").alias("Id"), version.alias("_version"))

    def combine(self, df: DataFrame) -> DataFrame:
        latest_versions = (
            df.groupBy("Id")
            .agg(F.max("_version").alias("_version"))
            .select("*", "_version.*")
        )
        return latest_versions.select(
            "Id",
            strip_title("Name").alias("Name"),
            strip("Industry").alias("Industry"),
            strip("Type").alias("Type"),
            col(START).alias("version_start"),
            "_version",
            (~is_live_account()).alias(DELETED),
        )


def upsert_current_inventory(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all readings in out-of-order batches and upsert one current row per inventory record."""
    return CurrentInventory(Warehouse.scratch(spark)).backfill(
        Bronze(spark, data_dir), instalments
    )


def upsert_current_accounts(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all account versions in out-of-order batches and apply them as inserts, updates and deletes."""
    return CurrentAccounts(Warehouse.scratch(spark)).backfill(
        Bronze(spark, data_dir), instalments
    )
