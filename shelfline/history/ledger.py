"""Stock ledger that reconciles inventory readings with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelfline.functions.numbers import total
from shelfline.operators.ordered import previous_non_null, with_running_aggregates
from shelfline.plans.entities import (
    POSITION_KEY,
    get_latest_sales,
    deduplicate_readings,
    get_timestamped_readings,
)
from shelfline.scratch import store
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, TRANSACTIONS, Bronze


def stock_ledger(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive readings, with the sales in ``[opened_at, closed_at)``.

    ``readings`` is the output of ``deduplicate_readings``. ``unexplained_units`` is the stock change not explained
    by sales: a delivery if positive, a loss if negative. Readings and sales are sorted together and each event is
    assigned to the preceding reading, so no sale is counted in two periods.
    """
    event_time = col("last_stock_update").alias("time")
    reading_events = readings.select(
        *POSITION_KEY, event_time, struct(event_time, "stock_quantity").alias("reading")
    )
    sale_events = sales.selectExpr(
        *POSITION_KEY, "transaction_ts AS time", "transaction_id", "quantity"
    )
    events = store(
        reading_events.unionByName(
            sale_events.dropna(subset=[*POSITION_KEY, "time"]), allowMissingColumns=True
        )
    )
    # Readings have a null transaction id, so they sort before sales with the same timestamp.
    events = with_running_aggregates(
        events,
        POSITION_KEY,
        ["time", "transaction_id"],
        opening=previous_non_null(col("reading")),
    )
    periods = events.groupBy(*POSITION_KEY, "opening").agg(
        F.max("reading").alias("closing"),
        count("transaction_id").alias("sale_count"),
        total("quantity").alias("units_sold"),
    )
    return periods.dropna(subset=["opening", "closing"]).selectExpr(
        *POSITION_KEY,
        "opening.time AS opened_at",
        "closing.time AS closed_at",
        "opening.stock_quantity AS opening_quantity",
        "closing.stock_quantity AS closing_quantity",
        "sale_count",
        "units_sold",
        "units_sold + closing.stock_quantity - opening.stock_quantity AS unexplained_units",
    )


def reconcile_stock_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stock ledger, which shows implied deliveries and unexplained losses."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS), *POSITION_KEY, "quantity", "transaction_ts"
    )
    ledger = stock_ledger(
        deduplicate_readings(get_timestamped_readings(bronze.read(INVENTORY))), sales
    )
    return Warehouse.scratch(spark).publish(
        "stock_ledger", ledger, "Stock changes between readings against units sold"
    )
