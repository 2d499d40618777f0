"""Maintain hourly revenue per store, handling late rows, duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from shelfline.functions.numbers import total
from shelfline.plans.entities import get_transactions_with_id
from shelfline.plans.transactions import EXPECTED_COLUMNS
from shelfline.scratch import store
from shelfline.sinks.keyed import DELETED
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.sources.instalments import DEFAULT_INCREMENTS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches

# Sort columns for selecting the latest row of a transaction, in order of precedence.
LINE_COLUMNS = ("ingestion_timestamp", *EXPECTED_COLUMNS)
MEASURES = ("sale_count", "units", "revenue_cents")


class HourlyRevenue(StreamJob):
    """Maintains sales totals per store and UTC hour.

    Each batch adds the latest row of each of its transactions. If a transaction was seen before, the superseded
    one of its two rows is retracted, so a correction replaces the earlier row's contribution and a duplicate
    has no effect. Only the hours affected by a batch are updated; totals are never fully recomputed.
    """

    name = "hourly_store_revenue"
    streamed = (TRANSACTIONS,)

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table(
            self.name, ["hour_start", "store_id"], "Sales totals per store and UTC hour"
        )
        self._seen = warehouse.keyed_state(f"{self.name}_lines", ["transaction_id"])

    def run(self, transactions: DataFrame) -> None:
        line = struct(
            *(name for name in LINE_COLUMNS if name != "transaction_id")
        ).alias("line")
        process_available_batches(
            get_transactions_with_id(transactions).select("transaction_id", line),
            self.table.progress(),
            self._apply,
        )

    def _apply(self, lines: DataFrame, batch_label: str) -> None:
        """Merge a batch into the totals. State is committed last, so a replayed batch computes the same deltas."""
        if self._seen.has_batch(batch_label):
            return
        latest_lines = store(_get_latest_lines(lines))
        deltas = _compute_deltas(latest_lines, sign=1)
        if self._seen.exists():
            matched_lines = (
                self._seen.read_near(latest_lines)
                .withColumnRenamed("line", "earlier")
                .join(latest_lines, "transaction_id")
            )
            superseded_lines = store(
                matched_lines.select(least("earlier", "line").alias("line"))
            )
            deltas = deltas.union(_compute_deltas(superseded_lines, sign=-1))
        self.table.merge(deltas, _sum_by_hour, batch_label)
        self._seen.merge(latest_lines, _get_latest_lines, batch_label)


def stream_hourly_store_revenue(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all transactions in several out-of-order batches and return the final hourly totals."""
    return HourlyRevenue(Warehouse.scratch(spark)).backfill(
        Bronze(spark, data_dir), instalments, *LINE_COLUMNS
    )


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("transaction_id").agg(F.max("line").alias("line"))


def _compute_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Return the contribution of each ``line`` to its hourly totals. A negative ``sign`` retracts it."""
    timestamped_lines = lines.select("line.*").filter("transaction_ts IS NOT NULL")
    return timestamped_lines.selectExpr(
        "store_id",
        "date_trunc('hour', transaction_ts) AS hour_start",
        f"{sign}L AS sale_count",
        f"{sign}L * quantity AS units",
        f"{sign}L * amount_cents AS revenue_cents",
    )


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    hourly_totals = rows.groupBy("store_id", "hour_start").agg(
        *(total(name).alias(name) for name in MEASURES)
    )
    return hourly_totals.withColumn(DELETED, col("sale_count") == 0)
