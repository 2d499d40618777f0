"""Deduplicate the transaction stream, no matter how often or how late a record is resent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.entities import get_transactions_with_id
from shelfline.plans.transactions import EXPECTED_COLUMNS
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.sources.instalments import DEFAULT_INCREMENTS
from shelfline.streaming.event_log import EventLog
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches


class DistinctTransactions(StreamJob):
    """Maintains an append-only table of distinct records. A correction changes a value, so it counts as new."""

    name = "distinct_transactions"
    streamed = (TRANSACTIONS,)

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(self.name, "Each transaction record once")
        self._log = EventLog(self.table, "transaction_ts")

    def run(self, transactions: DataFrame) -> None:
        process_available_batches(
            get_transactions_with_id(transactions).select(*EXPECTED_COLUMNS),
            self.table.progress(),
            self._append,
        )

    def _append(self, records: DataFrame, batch_label: str) -> None:
        if not self.table.has_batch(batch_label):
            new_records, _ = self._log.compare(records)
            self.table.append(new_records, batch_label)


def stream_dedupe_transactions(
    spark: SparkSession, data_dir: str, instalments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all transactions in several batches and return the deduplicated records."""
    job = DistinctTransactions(Warehouse.scratch(spark))
    return job.backfill(Bronze(spark, data_dir), instalments, *EXPECTED_COLUMNS)
