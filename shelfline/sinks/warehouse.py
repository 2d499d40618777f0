"""A database and the folder that holds its tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.folders import Folder
from shelfline.functions.text import sql_string_literal
from shelfline.scratch import create_scratch_folder
from shelfline.session import configure
from shelfline.sinks.keyed import KeyedTable
from shelfline.sinks.table import Table


class Warehouse:
    """A database that stores each table's data, schema and checkpoint in a subfolder named after the table."""

    def __init__(self, spark: SparkSession, database: str, location: str | Folder):
        self.spark = configure(spark)
        self.database = database
        self.location = Folder(spark, str(location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(self.location.uri)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse whose files are removed on application exit."""
        folder = create_scratch_folder(spark, "shelfline_scratch")
        return cls(spark, folder.name, folder)

    def table(self, name: str, comment: str = "") -> Table:
        """Return a table that supports append and overwrite. It is created on first write."""
        return Table(f"{self.database}.{name}", self.location / name, comment)

    def state_table(self, name: str) -> Table:
        """Return a table for a job's internal state. It is not registered in the catalog."""
        return Table(None, self.location / name)

    def keyed_table(
        self, name: str, keys: Sequence[str], comment: str = ""
    ) -> KeyedTable:
        """Return a keyed table that supports merge and upsert."""
        return KeyedTable(
            f"{self.database}.{name}", self.location / name, keys, comment
        )

    def keyed_state(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table for a job's internal state. It is not registered in the catalog."""
        return KeyedTable(None, self.location / name, keys)

    def publish(self, name: str, df: DataFrame, comment: str = "") -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, comment)
        table.replace(df)
        return table.read()

    def superseded(self) -> list[Folder]:
        """List earlier versions of all tables, which a retention policy may remove once their readers have finished."""
        return [
            version
            for name in self.location.names()
            for version in self.state_table(name).superseded()
        ]
