"""Detect sales shortly after a reported stockout, which indicate an inaccurate inventory count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.dates import MICROS_PER_MINUTE, periods_between
from shelfline.operators.columns import union_with_label
from shelfline.plans.entities import (
    POSITION_KEY,
    get_transactions_with_id,
    get_timestamped_readings,
)
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import INVENTORY, TRANSACTIONS, Bronze
from shelfline.streaming.event_log import EventLog
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches


class SalesAfterStockout(StreamJob):
    """Stream-stream join with unbounded lateness. A match is appended once both of its events have arrived."""

    name = "sales_after_stockout"
    streamed = (TRANSACTIONS, INVENTORY)

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            self.name, "Sales within 24 hours after a stockout"
        )
        self._log = EventLog(warehouse.state_table(f"{self.name}_events"), "time")

    def run(self, transactions: DataFrame, inventory: DataFrame) -> None:
        sales = get_transactions_with_id(transactions).filter("quantity > 0")
        sales = sales.selectExpr(
            *POSITION_KEY, "transaction_ts AS time", "transaction_id"
        ).dropna()
        # A null transaction_id marks an event as a stockout.
        stockouts = get_timestamped_readings(inventory).filter("stock_quantity = 0")
        events = sales.union(
            stockouts.selectExpr(*POSITION_KEY, "last_stock_update", "NULL")
        )
        process_available_batches(events, self.table.progress(), self._match)

    def _match(self, events: DataFrame, batch_id: str) -> None:
        """Append a micro-batch's matches. The event log is written last, so a replay sees the same events as new."""
        if self._log.table.has_batch(batch_id):
            return
        new_events, logged_events = self._log.compare(events, margin_days=1)
        self.table.append(
            find_new_matches(
                union_with_label(
                    "is_new", {True: new_events.read(), False: logged_events}
                )
            ),
            batch_id,
        )
        self._log.table.append(new_events, batch_id)


def find_new_matches(events: DataFrame) -> DataFrame:
    """Join stockouts to sales in the next 24 hours, keeping pairs where at least one event has ``is_new`` set.

    The join key includes the day, so a hot position key is matched per day rather than across its full history.
    """
    sales = events.filter("transaction_id IS NOT NULL").selectExpr(
        *POSITION_KEY,
        "date(time) AS day",
        "transaction_id",
        "time AS transaction_ts",
        "is_new AS new_sale",
    )
    stockouts = events.filter("transaction_id IS NULL").selectExpr(
        *POSITION_KEY,
        "explode(array(date(time), date(time) + 1)) AS day",
        "time AS stockout_at",
        "is_new",
    )
    minutes = periods_between(
        col("stockout_at"), col("transaction_ts"), MICROS_PER_MINUTE
    )
    return (
        stockouts.join(sales, [*POSITION_KEY, "day"])
        .filter(
            "transaction_ts >= stockout_at AND transaction_ts < stockout_at + INTERVAL 24 HOURS"
        )
        .filter("is_new OR new_sale")
        .select(
            *POSITION_KEY,
            "stockout_at",
            "transaction_id",
            "transaction_ts",
            minutes.alias("minutes_after"),
        )
    )


def stream_sales_after_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and inventory streams and return the stored matches."""
    job = SalesAfterStockout(Warehouse.scratch(spark))
    job.update(Bronze(spark, data_dir))
    return job.table.read()
