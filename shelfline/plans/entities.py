"""Business entity definitions shared by all reports: sales, stock positions, products and accounts.

Each function takes a bronze table. IDs are trimmed, and blank IDs become null. Deduplication breaks ties by
choosing the greatest row, so results never depend on row order. Passing only the columns that a report needs
prunes the rest from the scan and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfline.functions.text import has_text
from shelfline.operators.columns import with_normalized_ids
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.versions import START, is_open
from shelfline.plans.inventory import INVENTORY_IDS
from shelfline.plans.transactions import TRANSACTION_IDS

# Composite key of a stock position: one product at one store.
POSITION_KEY = ("store_id", "product_id")


def get_transactions_with_id(transactions: DataFrame) -> DataFrame:
    """Return all transaction rows that have an ID, including resent duplicates and corrections."""
    return with_normalized_ids(transactions, *TRANSACTION_IDS).filter(
        "transaction_id IS NOT NULL"
    )


def get_latest_sales(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest ingested row per transaction, which removes duplicates and applies corrections."""
    transactions_with_id = get_transactions_with_id(transactions)
    return get_latest_rows(
        transactions_with_id,
        ["transaction_id"],
        ["ingestion_timestamp"],
        columns or None,
    )


def get_valid_readings(inventory: DataFrame) -> DataFrame:
    """Return the readings valid for silver: all three IDs present, and no null or negative quantities."""
    non_negative_df = inventory.filter("stock_quantity >= 0 AND reorder_level >= 0")
    return with_normalized_ids(non_negative_df, *INVENTORY_IDS).dropna(
        subset=INVENTORY_IDS
    )


def positions(inventory: DataFrame) -> DataFrame:
    """Return the latest valid reading per store and product, treating null timestamps as oldest."""
    columns = ["stock_quantity", "reorder_level", "last_stock_update"]
    return get_latest_rows(
        get_valid_readings(inventory), POSITION_KEY, ["last_stock_update"], columns
    )


def get_timestamped_readings(inventory: DataFrame) -> DataFrame:
    """Return the valid readings that have a timestamp."""
    return (
        get_valid_readings(inventory)
        .filter("last_stock_update IS NOT NULL")
        .drop("warehouse_location")
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_timestamped_readings`` by store, product and timestamp."""
    return get_latest_rows(
        readings,
        [*POSITION_KEY, "last_stock_update"],
        [],
        ["stock_quantity", "reorder_level"],
    )


def get_product_versions(catalog: DataFrame) -> DataFrame:
    """Return the product versions that have an ID and a positive price."""
    return with_normalized_ids(catalog, "product_id").filter(
        "product_id IS NOT NULL AND unit_price > 0"
    )


def is_listed_product() -> Column:
    """Return a predicate matching the product versions that belong in the silver catalog."""
    return is_open() & expr("product_name IS NOT NULL AND unit_price > 0")


def get_current_products(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest open version that has a name and a positive price."""
    listed_versions = get_product_versions(catalog).filter(is_listed_product())
    return get_latest_rows(listed_versions, ["product_id"], [START], columns or None)


def get_account_versions(accounts: DataFrame) -> DataFrame:
    """Return the account versions that have an ID, renaming ``Id`` to ``account_id``."""
    return (
        with_normalized_ids(accounts, "Id")
        .filter("Id IS NOT NULL")
        .withColumnRenamed("Id", "account_id")
    )


def is_live_account() -> Column:
    """Return a predicate matching the account versions that belong in silver accounts."""
    return is_open() & col("IsDeleted").eqNullSafe(False) & has_text("Name")


def current_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return each account's latest open version that has a name and is not deleted."""
    live_versions = get_account_versions(accounts).filter(is_live_account())
    return get_latest_rows(live_versions, ["account_id"], [START], columns or None)
