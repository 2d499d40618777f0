"""Raise an alert each time a product falls to its reorder level in a store, and clear it when stock recovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, xxhash64

from shelfline.functions.retail import needs_reorder
from shelfline.history.stock import build_state_periods
from shelfline.operators.latest import get_latest_rows
from shelfline.plans.entities import (
    POSITION_KEY,
    deduplicate_readings,
    get_timestamped_readings,
)
from shelfline.plans.inventory import INVENTORY_IDS
from shelfline.scratch import store, store_with_metrics
from shelfline.sinks.keyed import DELETED
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, Bronze
from shelfline.sources.instalments import DEFAULT_INCREMENTS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches

ALERT_KEY = [*POSITION_KEY, "raised_at"]

# Hash of store and product, used to sort and look up the stored rows.
_LOOKUP_KEY = "_position"


def compute_alerts(readings: DataFrame) -> DataFrame:
    """Return one alert per run of consecutive ``get_timestamped_readings`` rows at or below the reorder level."""
    quantity = col("stock_quantity")
    reorder_level = col("reorder_level")
    measures = [
        min_by(quantity, "last_stock_update").alias("stock_quantity"),
        min_by(reorder_level, "last_stock_update").alias("reorder_level"),
        bool_or(quantity == 0).alias("ran_out"),
    ]
    low_stock_periods = build_state_periods(
        deduplicate_readings(readings),
        needs_reorder(quantity, reorder_level),
        [True, False],
        measures,
    ).filter("state")
    return low_stock_periods.selectExpr(
        *POSITION_KEY,
        "valid_from AS raised_at",
        "stock_quantity",
        "reorder_level",
        "valid_to AS cleared_at",
        "ran_out",
    )


class ReorderAlerts(StreamJob):
    """Tracks the periods in which an inventory position was at or below its reorder level.

    Late readings are applied in event-time order and may add, shift or retract alerts, so readings are kept as
    state. A batch recomputes each affected position, but only from its earliest new reading, or from the start of
    the alert open at that time. If a batch has to rewrite the readings anyway, as in a backfill, it recomputes
    all alerts.
    """

    name = "reorder_alerts"
    streamed = (INVENTORY,)

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table(
            self.name,
            [_LOOKUP_KEY, *ALERT_KEY],
            "Periods at or below the reorder level",
        )
        self._readings = warehouse.keyed_state(
            f"{self.name}_readings", [_LOOKUP_KEY, *POSITION_KEY, "last_stock_update"]
        )

    def run(self, inventory: DataFrame) -> None:
        columns = (
            *INVENTORY_IDS,
            "stock_quantity",
            "reorder_level",
            "last_stock_update",
        )
        process_available_batches(
            _with_lookup_key(get_timestamped_readings(inventory).select(*columns)),
            self.table.progress(),
            self._apply,
        )

    def _apply(self, new_readings: DataFrame, batch_label: str) -> None:
        self._readings.merge(
            new_readings,
            lambda readings: get_latest_rows(readings, self._readings.keys, []),
            batch_label,
        )
        if self._readings.was_just_rewritten():
            self.table.replace(
                _with_lookup_key(compute_alerts(self._readings.read())).withColumn(
                    DELETED, lit(False)
                ),
                batch_label,
            )
        else:
            self.table.upsert(
                _with_lookup_key(self._revisions(new_readings)), batch_label
            )

    def _revisions(self, new_readings: DataFrame) -> DataFrame:
        position_key = list(POSITION_KEY)
        earliest_updates = store(
            new_readings.groupBy(*position_key).agg(
                F.min("last_stock_update").alias("since")
            )
        )
        affected_alerts = self.table.read_near(new_readings).join(
            earliest_updates, position_key
        )
        affected_alerts = store(
            affected_alerts.filter("cleared_at IS NULL OR cleared_at >= since").select(
                *ALERT_KEY
            )
        )
        start_times, metrics = store_with_metrics(
            earliest_updates.union(affected_alerts)
            .groupBy(*position_key)
            .agg(F.min("since").alias("since")),
            first=F.min("since").cast("string"),
        )
        stored_readings = self._readings.read_near(new_readings).filter(
            col("last_stock_update") >= lit(metrics["first"])
        )
        recomputed_alerts = compute_alerts(
            store(
                stored_readings.join(start_times, position_key).filter(
                    "last_stock_update >= since"
                )
            )
        )
        # Mark affected alerts as deleted if they are missing from the recomputed result.
        return (
            recomputed_alerts.withColumn(DELETED, lit(False))
            .join(affected_alerts, ALERT_KEY, "full")
            .fillna({DELETED: True})
        )


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all readings in several out-of-order batches and return the final alerts."""
    return ReorderAlerts(Warehouse.scratch(spark)).backfill(
        Bronze(spark, data_dir), instalments
    )


def _with_lookup_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_LOOKUP_KEY, xxhash64(*POSITION_KEY))
