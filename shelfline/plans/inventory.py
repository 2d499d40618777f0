"""Silver inventory: valid stock readings with a reorder flag, stock status and stock health percentage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfline.functions.numbers import percentage
from shelfline.functions.retail import needs_reorder, stock_status
from shelfline.functions.text import strip
from shelfline.operators.rules import Action, Rule, RuleSet
from shelfline.plans.dataset import PROCESSED_AT, Dataset, build_silver
from shelfline.sources.bronze import EXTRACTED_AT, INVENTORY, Bronze

INVENTORY_IDS = ("inventory_id", "product_id", "store_id")

# Declared schema of the silver table.
SCHEMA = {
    "inventory_id": "string",
    "product_id": "string",
    "store_id": "string",
    "stock_quantity": "int",
    "reorder_level": "int",
    "warehouse_location": "string",
    "last_stock_update": "timestamp",
    "needs_reorder": "boolean",
    "stock_status": "string",
    "stock_health_pct": "double",
    PROCESSED_AT: "timestamp",
}

# A reading is stale if it was taken before midnight this many days ago.
STALE_AFTER_DAYS = 365

# Data quality rules for inventory readings.
RULES = RuleSet(
    Rule(
        "valid_inventory_id",
        "inventory_id IS NOT NULL AND inventory_id != ''",
        Action.DROP,
    ),
    Rule(
        "valid_product_id", "product_id IS NOT NULL AND product_id != ''", Action.DROP
    ),
    Rule("valid_store_id", "store_id IS NOT NULL AND store_id != ''", Action.DROP),
    Rule("valid_stock_quantity", "stock_quantity >= 0", Action.DROP),
    Rule("valid_reorder_level", "reorder_level >= 0", Action.DROP),
    Rule(
        "recent_update",
        f"last_stock_update >= date_sub({PROCESSED_AT}, {STALE_AFTER_DAYS})",
        Action.WARN,
    ),
)


def add_stock_measures(readings: DataFrame) -> DataFrame:
    """Add the reorder flag, the stock status, and the stock as a percentage of the reorder level."""
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    return readings.withColumns(
        {
            "needs_reorder": needs_reorder(quantity, reorder_level),
            "stock_status": stock_status(quantity, reorder_level),
            "stock_health_pct": percentage(quantity, reorder_level),
        }
    )


SILVER_INVENTORY = Dataset(
    name="inventory",
    comment="Valid stock readings with reorder flag, stock status and stock health",
    source=INVENTORY,
    versioned=False,
    text_cleaners=dict.fromkeys((*INVENTORY_IDS, "warehouse_location"), strip),
    derive=add_stock_measures,
    schema=SCHEMA,
    rules=RULES,
)


def compute_status_totals(silver_df: DataFrame, first_run_at: datetime) -> DataFrame:
    """Compute control totals per store and status, including the row count of the run at ``first_run_at``."""
    return silver_df.groupBy("store_id", "stock_status").agg(
        count("*").alias("readings"),
        count_if(col(PROCESSED_AT) == first_run_at).alias("first_run_readings"),
        F.sum("stock_quantity").alias("units"),
    )


def silver_inventory(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACTED_AT
) -> DataFrame:
    """Stream all stock readings into a new silver table, and return that table."""
    return build_silver(SILVER_INVENTORY, Bronze(spark, data_dir), clock).read()
