"""Quarantine for rows rejected from silver. Raw values and rejection reasons are kept so data owners can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, split

from shelfline.operators.columns import union_with_label
from shelfline.operators.rules import Action
from shelfline.operators.versions import START
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.dataset import Dataset, SilverTable, build_silver
from shelfline.plans.inventory import SILVER_INVENTORY
from shelfline.plans.products import SILVER_PRODUCTS
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import EXTRACTED_AT, Bronze


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each inventory reading into either the silver or the quarantine table, and return the quarantined rows."""
    return build_silver(
        SILVER_INVENTORY, Bronze(spark, data_dir), EXTRACTED_AT, quarantine=True
    ).quarantine.read()


def dimension_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the current account and product versions that violate a drop or fail rule, and return their union.

    ``blocks_update`` flags the rows to fix first: the silver job aborts as long as any of them exist.
    """
    bronze = Bronze(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def quarantine_rejected_rows(
        dataset: Dataset, id_column: str, name_column: str
    ) -> DataFrame:
        table = SilverTable(dataset, warehouse, quarantine=True).quarantine
        table.replace(dataset.rejected(bronze.read(dataset.source), EXTRACTED_AT))
        fail_rules = [rule.name for rule in dataset.rules if rule.action == Action.FAIL]
        return table.read().select(
            col(id_column).alias("record_id"),
            col(name_column).alias("record_name"),
            col(START).alias("version_start"),
            "broken_rules",
            arrays_overlap(split("broken_rules", ","), lit(fail_rules)).alias(
                "blocks_update"
            ),
        )

    accounts = quarantine_rejected_rows(SILVER_ACCOUNTS, "Id", "Name")
    products = quarantine_rejected_rows(SILVER_PRODUCTS, "product_id", "product_name")
    return union_with_label("dataset", {"accounts": accounts, "products": products})
