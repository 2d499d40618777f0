"""Incremental loading of a CSV landing folder into a bronze table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from shelfline.folders import Folder
from shelfline.functions.dates import reference_timestamp
from shelfline.operators.columns import Schema
from shelfline.sinks.table import SavedSchema, StagedWrite, Table
from shelfline.sources.column_types import RESCUED, infer_types, parse_records
from shelfline.sources.csv_files import CsvFiles, stream_files
from shelfline.streaming.runner import process_available_batches

logger = logging.getLogger(__name__)

# Metadata columns added to each record during ingestion.
LINEAGE_COLUMNS = {
    RESCUED: "string",
    "ingestion_timestamp": "timestamp",
    "source_file": "string",
}


@dataclass
class CsvIngest:
    """Loads each file in ``landing`` into ``table`` exactly once, even across reruns and crashes.

    Columns in ``declared`` have the given types. Any other column is added when it first appears, with
    the type inferred from all its values in that batch, and keeps that type. A run is a single batch unless
    ``max_files_per_batch`` splits it.
    """

    landing: Folder
    table: Table
    declared: Schema = field(default_factory=dict)
    max_files_per_batch: int | None = None

    def run(self, ingestion_time: datetime | None = None) -> dict[str, str]:
        """Load all unprocessed files, then stop and return the newly tracked columns."""
        self.table.create({**self.declared, **LINEAGE_COLUMNS})
        known_schema = self.tracked_schema()
        files = stream_files(self.landing.create(), self.max_files_per_batch)
        process_available_batches(
            files,
            self.table.progress(),
            lambda batch_df, batch_label: self._load(
                batch_df, batch_label, ingestion_time
            ),
        )
        new_columns = {
            name: data_type
            for name, data_type in self.tracked_schema().items()
            if name not in known_schema
        }
        if new_columns:
            logger.info("%s: now tracking the columns %s", self.table.name, new_columns)
        return new_columns

    def reprocess(
        self, keep_rows: bool = False, ingestion_time: datetime | None = None
    ) -> None:
        """Reset the checkpoint and the tracked schema, and reload the whole folder.

        The table is dropped first unless ``keep_rows`` is set, in which case the reloaded rows are appended.
        """
        if keep_rows:
            self.table.reset_progress()
        else:
            self.table.drop()
        self.run(ingestion_time)

    def tracked_schema(self) -> dict[str, str]:
        """Return the data type of each header name seen so far."""
        return self._tracked().load()

    def _tracked(self) -> SavedSchema:
        return SavedSchema(self.table.progress() / "schema")

    def _load(
        self, batch_df: DataFrame, batch_label: str, ingestion_time: datetime | None
    ) -> None:
        """Load a batch of files. Schema changes are rare, so reread only if the first pass finds a new column."""
        if self.table.has_batch(batch_label):
            return
        staged, header_observation = None, Observation()
        if known_schema := self._tracked().widen(
            {**self.declared, **self.tracked_schema()}
        ):
            staged = self._stage(
                CsvFiles(batch_df, header_observation), known_schema, ingestion_time
            )
        if not staged or any(
            name not in known_schema
            for names in header_observation.get["names"]
            for name in names
        ):
            files = CsvFiles(batch_df)
            staged = self._stage(files, self._evolve_schema(files), ingestion_time)
        self.table.append(staged, batch_label)

    def _stage(
        self, files: CsvFiles, schema: Schema, ingestion_time: datetime | None
    ) -> StagedWrite:
        records = parse_records(
            files, schema, {name: stored_name(name) for name in schema}
        )
        return self.table.stage(
            records.withColumn(
                "ingestion_timestamp", reference_timestamp(ingestion_time)
            )
        )

    def _evolve_schema(self, files: CsvFiles) -> Schema:
        saved_schema = self._tracked()
        known_schema = saved_schema.load()
        new_columns = [
            name for name in files.column_names() if name not in known_schema
        ]
        # If rows were kept during reprocessing, their columns retain their existing types.
        table_schema = self.table.schema()
        inferred_types = infer_types(
            files,
            [name for name in new_columns if stored_name(name) not in table_schema],
        )
        return saved_schema.widen(
            known_schema
            | {
                name: inferred_types.get(name) or table_schema[stored_name(name)]
                for name in new_columns
            }
        )


def stored_name(header_name: str) -> str:
    """Return the table column name for a header, prefixing names that are empty or collide with lineage columns."""
    return (
        f"csv:{header_name}"
        if header_name in LINEAGE_COLUMNS or not header_name
        else header_name
    )
