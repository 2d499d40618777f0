"""An example user-defined pandas transform that runs unchanged in batch and streaming modes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.batch_step import Step, map_batches
from shelfline.operators.columns import Schema, union_with_label
from shelfline.plans.inventory import INVENTORY_IDS
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, Bronze
from shelfline.streaming.runner import append_stream

SHORTFALL_SCHEMA = {**dict.fromkeys(INVENTORY_IDS, "string"), "shortfall": "int"}


def shortfalls(batch: pd.DataFrame) -> pd.DataFrame:
    """Return inventory records with non-negative stock at or below the reorder level, and their shortfall in units."""
    low_stock = batch[batch["stock_quantity"].between(0, batch["reorder_level"])]
    stripped_ids = {name: low_stock[name].str.strip() for name in INVENTORY_IDS}
    return low_stock.assign(
        **stripped_ids,
        shortfall=low_stock["reorder_level"] - low_stock["stock_quantity"],
    )


def inventory_custom_batch_step(
    spark: SparkSession,
    data_dir: str,
    step: Step = shortfalls,
    schema: Schema = SHORTFALL_SCHEMA,
) -> DataFrame:
    """Apply ``step`` to the inventory in batch and streaming modes and union the results, labelled by ``read_mode``."""
    bronze = Bronze(spark, data_dir)
    stream_table = Warehouse.scratch(spark).table("stepped_inventory")
    append_stream(map_batches(bronze.stream(INVENTORY), step, schema), stream_table)
    batch_df = map_batches(bronze.read(INVENTORY), step, schema)
    return union_with_label(
        "read_mode", {"batch": batch_df, "stream": stream_table.read()}
    )
