"""Bronze transactions: sales line items ingested from the CSV files that stores upload."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shelfline.folders import Folder
from shelfline.sinks.table import Table
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import EXTRACTED_AT, TRANSACTIONS, UPLOADS, Bronze
from shelfline.sources.uploads import create_landing_folder, uploaded_name
from shelfline.streaming.ingest import LINEAGE_COLUMNS, CsvIngest

logger = logging.getLogger(__name__)

TRANSACTION_IDS = ("transaction_id", "account_id", "product_id", "store_id")

# The columns that every file is expected to have.
EXPECTED_COLUMNS = {
    **dict.fromkeys(TRANSACTION_IDS, "string"),
    "quantity": "int",
    "amount_cents": "int",
    "discount_pct": "double",
    "payment_method": "string",
    "transaction_ts": "timestamp",
}

# Includes the columns added in newer files. Schema inference would turn a coupon code like 007 into the number 7.
DECLARED_COLUMNS = {
    **EXPECTED_COLUMNS,
    "coupon_code": "string",
    "loyalty_points": "int",
    "note": "string",
}


def transactions_table(warehouse: Warehouse, table_name: str = "transactions") -> Table:
    """Return the bronze target table for transaction ingestion."""
    return warehouse.table(
        table_name,
        "Sold lines as uploaded, with rescued values, load time and source file",
    )


def transaction_ingest(
    landing: Folder,
    warehouse: Warehouse,
    table_name: str = "transactions",
    max_files_per_batch: int | None = None,
) -> CsvIngest:
    """Create the job that ingests a landing folder into the bronze table ``table_name``."""
    return CsvIngest(
        landing,
        transactions_table(warehouse, table_name),
        DECLARED_COLUMNS,
        max_files_per_batch,
    )


def audit_transactions(transactions: DataFrame) -> DataFrame:
    """Return one row with the record count, distinct raw ID count, and first and last ingestion timestamps."""
    return transactions.agg(
        count("*").alias("total_records"),
        count_distinct("transaction_id").alias("unique_transactions"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def ingest_transactions(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACTED_AT
) -> DataFrame:
    """Ingest the uploads into a new bronze table via a landing folder, log audit metrics and return the rows.

    The table stores each row's full source path; the result shortens it to the uploaded file name.
    """
    landing = create_landing_folder(Bronze(spark, data_dir).read(UPLOADS))
    ingest = transaction_ingest(landing, Warehouse.scratch(spark))
    ingest.run(clock)
    bronze_df = ingest.table.read()
    logger.info(
        "Audit of %s: %s",
        ingest.table.name,
        audit_transactions(bronze_df).first().asDict(),
    )
    return bronze_df.select(*DECLARED_COLUMNS, *LINEAGE_COLUMNS).withColumn(
        "source_file", uploaded_name("source_file")
    )


def audit_bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bronze table. More records than distinct IDs indicates resent records or null IDs."""
    return audit_transactions(Bronze(spark, data_dir).read(TRANSACTIONS))
