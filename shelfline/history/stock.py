"""Collapse stock readings into periods of unchanged state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from shelfline.functions.retail import STOCK_STATUSES, stock_status
from shelfline.operators.ordered import next_non_null, with_running_aggregates
from shelfline.plans.entities import (
    POSITION_KEY,
    deduplicate_readings,
    get_timestamped_readings,
)
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, Bronze


def build_state_periods(
    readings: DataFrame,
    state: Column,
    states: Sequence[object],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate ``measures`` over each position's runs of consecutive readings with the same ``state``.

    ``readings`` is the output of ``deduplicate_readings``. A period lasts from its first reading (``valid_from``) to
    the first reading of the next period (``valid_to``). Each row looks ahead to the next reading in each of the other
    ``states``. The earliest of those timestamps is constant within a run, so one ordered pass identifies all runs.
    """
    reading_time = col("last_stock_update")
    current_state = col("state")
    next_state_times = {
        f"_next_{i}": next_non_null(when(current_state == value, reading_time))
        for i, value in enumerate(states)
    }
    readings = with_running_aggregates(
        readings.withColumn("state", state),
        POSITION_KEY,
        [reading_time],
        **next_state_times,
    )
    next_change_time = least(
        *(
            when(current_state != value, col(name))
            for name, value in zip(next_state_times, states, strict=True)
        )
    )
    periods = readings.groupBy(
        *POSITION_KEY, next_change_time.alias("valid_to"), current_state
    ).agg(*measures, F.min(reading_time).alias("valid_from"))
    return periods.select(
        *POSITION_KEY, "valid_from", *periods.columns[len(POSITION_KEY) : -1]
    )


def status_history(inventory: DataFrame) -> DataFrame:
    """Build a version history of each position's stock status. Each position's last period is open-ended."""
    status = stock_status(col("stock_quantity"), col("reorder_level"))
    measures = [
        count("*").alias("readings"),
        F.min("stock_quantity").alias("lowest_quantity"),
    ]
    history = build_state_periods(
        deduplicate_readings(get_timestamped_readings(inventory)),
        status,
        STOCK_STATUSES,
        measures,
    )
    return history.withColumnRenamed("state", "stock_status")


def inventory_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history, which shows when each stockout began and ended."""
    history = status_history(Bronze(spark, data_dir).read(INVENTORY))
    comment = "Periods of unchanged stock status per store and product"
    return Warehouse.scratch(spark).publish(
        "inventory_status_history", history, comment
    )
