"""Batch and streaming readers for the raw bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.folders import Folder
from shelfline.functions.dates import utc
from shelfline.functions.text import quoted
from shelfline.session import configure

ACCOUNTS = "bronze_account"
INVENTORY = "bronze_inventory"
PRODUCTS = "bronze_product_catalog"
TRANSACTIONS = "bronze_transactions"
UPLOADS = "transaction_files"
TABLES = (ACCOUNTS, INVENTORY, PRODUCTS, TRANSACTIONS, UPLOADS)

# The leading string columns of each table. If one is a partition column, Spark would infer its type and move it
# to the end of the schema, which changes tie-breaking between rows.
_LEADING_STRING_COLUMNS = {
    INVENTORY: ("inventory_id", "product_id", "store_id"),
    PRODUCTS: ("product_id", "product_name", "category", "subcategory", "brand"),
    TRANSACTIONS: ("transaction_id", "account_id", "product_id", "store_id"),
}

# Session config prefix: append a bronze table name to specify the catalog table to read in its place.
TABLE_SETTING = "spark.shelfline.table."

# When the tables were extracted. Jobs on an extract use it as the default as-of time, so results are reproducible.
EXTRACTED_AT = utc("2024-02-01 12:00")

# By default a file stream ignores files that are a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class Bronze:
    """Reader for tables stored in one folder as ``<name>.parquet``, each a file or a flat or partitioned folder.

    Any table can be read from the catalog instead, e.g. ``spark.shelfline.table.bronze_account=crm.account``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = str(location).rstrip("/")

    def catalog_name(self, table: str) -> str | None:
        """Return the table's name in the catalog, or None if it is read from the folder."""
        return self.spark.conf.get(TABLE_SETTING + table, None)

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents."""
        name = self.catalog_name(table)
        return _reorder_columns(
            self.spark.read.table(name) if name else self._files(table), table
        )

    def stream(
        self,
        table: str,
        max_bytes_per_batch: int | None = None,
        max_files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the rows appended since the last run, in a single micro-batch unless either limit is set."""
        limits = {
            "maxBytesPerTrigger": max_bytes_per_batch,
            "maxFilesPerTrigger": max_files_per_batch,
        }
        options = ANY_FILE_AGE | {
            option: limit for option, limit in limits.items() if limit
        }
        name = self.catalog_name(table)
        reader = self.spark.readStream.options(**options)
        if name:
            return _reorder_columns(reader.table(name), table)
        path = f"{self.location}/{table}.parquet"
        if Folder(self.spark, path).is_file():
            # A file stream rejects a single-file path but accepts a glob that matches it.
            path = f"{self.location}/{{{table}.parquet}}"
        return _reorder_columns(
            reader.schema(self._files(table).schema).parquet(path), table
        )

    def _files(self, table: str) -> DataFrame:
        path = f"{self.location}/{table}.parquet"
        df = self.spark.read.parquet(path)
        non_string_cols = [
            name
            for name, dtype in df.dtypes
            if name in _LEADING_STRING_COLUMNS.get(table, ()) and dtype != "string"
        ]
        if inferred_cols := [
            name for name in non_string_cols if f"/{name}=" in df.inputFiles()[0]
        ]:
            fields = [
                (
                    StructField(field.name, StringType())
                    if field.name in inferred_cols
                    else field
                )
                for field in df.schema
            ]
            return self.spark.read.schema(StructType(fields)).parquet(path)
        return df


class CatalogBronze(Bronze):
    """Reader for bronze tables in the catalog, where ``location`` is the database name."""

    def catalog_name(self, table: str) -> str:
        return super().catalog_name(table) or f"{self.location}.{table}"


def _reorder_columns(df: DataFrame, table: str) -> DataFrame:
    leading_cols = [
        name for name in _LEADING_STRING_COLUMNS.get(table, ()) if name in df.columns
    ]
    ordered_cols = list(dict.fromkeys([*leading_cols, *df.columns]))
    return df if ordered_cols == df.columns else df.select(*map(quoted, ordered_cols))
