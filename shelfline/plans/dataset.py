"""Silver dataset definitions (``Dataset``) and the tables that materialize them (``SilverTable``)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, current_timestamp, lit, struct

from shelfline.functions.dates import reference_timestamp
from shelfline.operators.columns import (
    Cleaner,
    Schema,
    conform_to_schema,
    has_columns,
    standardize,
)
from shelfline.operators.rules import (
    REPORT_SCHEMA,
    RuleSet,
    RuleViolation,
    merge_reports,
)
from shelfline.operators.versions import is_open
from shelfline.sinks.clustering import repartition_by_key_range
from shelfline.sinks.table import StagedWrite, Table
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import Bronze
from shelfline.streaming.runner import process_available_batches

logger = logging.getLogger(__name__)

PROCESSED_AT = "silver_processed_at"
BROKEN_RULES = "broken_rules"
QUALITY_SCHEMA = {
    **REPORT_SCHEMA,
    "batch": "string",
    "published": "boolean",
    "checked_at": "timestamp",
}


@dataclass(frozen=True)
class Dataset:
    """A bronze-to-silver transformation, shared by batch and streaming runs."""

    name: str
    comment: str
    source: str  # bronze table name
    versioned: bool  # whether the source stores version history; if so, only open versions are processed
    text_cleaners: Mapping[str, Cleaner]
    derive: Callable[
        [DataFrame], DataFrame
    ]  # adds derived business columns; may read PROCESSED_AT
    schema: Schema
    rules: RuleSet  # evaluated on the transformed rows
    cluster_by: tuple[
        str, ...
    ] = ()  # source columns whose cleaned values are the clustering keys
    streamed: bool = (
        True  # append incrementally if True; otherwise recompute the table like a materialized view
    )

    def inputs(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows to process, filtering a versioned source to its open versions."""
        return bronze_df.filter(is_open()) if self.versioned else bronze_df

    def transform(
        self, bronze_df: DataFrame, clock: datetime | None = None
    ) -> DataFrame:
        """Transform each input row to the declared schema without applying quality rules."""
        return self._finish(self.inputs(bronze_df), clock)

    def rejected(
        self, bronze_df: DataFrame, clock: datetime | None = None
    ) -> DataFrame:
        """Return the raw input rows that violate a drop or fail rule, listing those rules in ``broken_rules``."""
        input_df = self.inputs(bronze_df).withColumn("_raw", struct("*"))
        rejected_df = self._finish(input_df, clock, keep=["_raw"]).filter(
            ~self.rules.accepts()
        )
        return rejected_df.select(
            "_raw.*", self.rules.rejection_reasons().alias(BROKEN_RULES)
        )

    def arrange(self, bronze_df: DataFrame) -> DataFrame:
        """Return the input rows, range-partitioned by the clustering keys if any are present."""
        input_df = self.inputs(bronze_df)
        keys = [
            self.text_cleaners.get(name, col)(name)
            for name in self.cluster_by
            if has_columns(input_df, name)
        ]
        return repartition_by_key_range(input_df, keys) if keys else input_df

    def _finish(
        self, input_df: DataFrame, clock: datetime | None, keep: Sequence[str] = ()
    ) -> DataFrame:
        cleaned_df = standardize(input_df, self.text_cleaners).withColumn(
            PROCESSED_AT, reference_timestamp(clock)
        )
        return conform_to_schema(self.derive(cleaned_df), self.schema, keep)


class _BatchTargets(NamedTuple):
    """The target tables for a batch write."""

    silver: Table
    quality: Table
    quarantine: Table | None


class SilverTable:
    """Manages a dataset's table ``name``, its metrics table ``name_quality`` and an optional ``name_quarantine``.

    If a fail rule is violated, the run raises ``RuleViolation`` and publishes no rows from any of its batches.
    """

    def __init__(
        self,
        dataset: Dataset,
        warehouse: Warehouse,
        name: str | None = None,
        quarantine: bool = False,
    ):
        name = name or dataset.name
        self.dataset = dataset
        self.table = warehouse.table(name, dataset.comment)
        self.quality = warehouse.table(
            f"{name}_quality", f"Rule counts of each write to {name}"
        )
        self.quarantine = (
            warehouse.table(f"{name}_quarantine", f"Rows kept out of {name}")
            if quarantine
            else None
        )

    def read(self) -> DataFrame:
        """Read the published silver rows."""
        return self.table.read()

    def run(
        self,
        bronze: Bronze,
        clock: datetime | None = None,
        full_refresh: bool = False,
        max_bytes_per_batch: int | None = None,
    ) -> None:
        """Update the table from its bronze source, in the streaming or batch mode that the dataset declares."""
        if self.dataset.streamed:
            process_stream = self.full_refresh if full_refresh else self.update
            process_stream(
                bronze.stream(self.dataset.source, max_bytes_per_batch), clock
            )
        else:
            self.refresh(bronze.read(self.dataset.source), clock)

    def update(self, bronze_df: DataFrame, clock: datetime | None = None) -> None:
        """Append new rows from a bronze stream, in a single write unless the stream limits its batch size."""
        self._append_stream(
            bronze_df, _BatchTargets(self.table, self.quality, self.quarantine), clock
        )

    def full_refresh(self, bronze_df: DataFrame, clock: datetime | None = None) -> None:
        """Rebuild the table from the start of a bronze stream. Later updates resume from the new checkpoint.

        Updates are append-only, so a full refresh is needed to remove versions closed after they were read.
        """
        with self._drafts() as staging:
            self._append_stream(bronze_df, staging, clock)

    def refresh(self, bronze_df: DataFrame, clock: datetime | None = None) -> None:
        """Overwrite the table from a full batch read of its bronze source, like a materialized view."""
        self.table.create(self.dataset.schema)
        with self._drafts() as staging:
            self._write(bronze_df, staging, staging.silver.progress().name, clock)

    def rule_counts(self) -> DataFrame:
        """Return pass and violation counts per rule, summed over the writes that make up the current table."""
        self.quality.create(QUALITY_SCHEMA)
        is_current = col("published") & col("batch").startswith(
            self.table.progress().name
        )
        return merge_reports(self.quality.read().filter(is_current))

    @contextmanager
    def _drafts(self) -> Iterator[_BatchTargets]:
        """Yield the rebuild targets. The quarantine is rebuilt too, to remove repaired rows and avoid duplicates."""
        with self.table.rebuild() as silver, (
            self.quarantine.rebuild() if self.quarantine else nullcontext()
        ) as quarantine:
            yield _BatchTargets(silver, self.quality, quarantine)

    def _append_stream(
        self, bronze_df: DataFrame, targets: _BatchTargets, clock: datetime | None
    ) -> None:
        targets.silver.create(self.dataset.schema)
        if targets.quarantine:
            targets.quarantine.create(
                {**dict(bronze_df.dtypes), BROKEN_RULES: "string"}
            )
        checkpoint = targets.silver.progress()
        with ExitStack() as stack:
            if self.dataset.rules.can_fail():
                # Stage batches alongside the checkpoint that tracks them until the run has validated all its input.
                staging_tables = (
                    table
                    and stack.enter_context(
                        table.appending_at_once(checkpoint / f"held_{kind}")
                    )
                    for kind, table in targets._asdict().items()
                )
                targets = _BatchTargets(*staging_tables)
            # Filter the stream rather than each micro-batch to allow predicate pushdown.
            process_available_batches(
                self.dataset.inputs(bronze_df),
                checkpoint,
                lambda df, batch_id: self._write(df, targets, batch_id, clock),
            )

    def _write(
        self,
        bronze_df: DataFrame,
        targets: _BatchTargets,
        batch_id: str,
        clock: datetime | None,
    ) -> None:
        """Write a batch idempotently. Silver rows are appended last, so their presence marks the batch complete."""
        if targets.silver.has_batch(batch_id):
            return
        # Use one timestamp for silver and quarantine so time-based rules route each row to exactly one of them.
        clock = clock or datetime.now(UTC)
        staged, counts = self._stage(bronze_df, targets.silver, clock)
        logger.info("%s: %s", self.table.name, self.dataset.rules.summary(counts))
        if violation := self.dataset.rules.violation(counts):
            self.quality.append(
                self._report(counts, batch_id, published=False), f"{batch_id}-failed"
            )
            raise violation
        targets.quality.append(self._report(counts, batch_id, published=True), batch_id)
        if targets.quarantine:
            targets.quarantine.append(self.dataset.rejected(bronze_df, clock), batch_id)
        targets.silver.append(staged, batch_id)

    def _stage(
        self, bronze_df: DataFrame, target: Table, clock: datetime | None
    ) -> tuple[StagedWrite, Mapping[str, int]]:
        """Stage valid rows and collect rule counts in the same tasks, so retries do not double-count."""
        dataset, observation = self.dataset, Observation()
        df = dataset.transform(dataset.arrange(bronze_df), clock).observe(
            observation, *dataset.rules.counters()
        )
        valid_df = df.filter(dataset.rules.accepts())
        if dataset.cluster_by:
            valid_df = valid_df.sortWithinPartitions(*dataset.cluster_by)
        return target.stage(valid_df), observation.get

    def _report(
        self, counts: Mapping[str, int], batch_id: str, published: bool
    ) -> DataFrame:
        count_exprs = [f"{value}L AS {name}" for name, value in counts.items()]
        report_df = self.dataset.rules.tabulate(
            self.table.spark.sql(f"SELECT {', '.join(count_exprs)}")
        )
        audit_columns = {
            "batch": lit(batch_id),
            "published": lit(published),
            "checked_at": current_timestamp(),
        }
        return report_df.withColumns(audit_columns)


def build_silver(
    dataset: Dataset,
    bronze: Bronze,
    clock: datetime,
    strict: bool = False,
    quarantine: bool = False,
) -> SilverTable:
    """Run a dataset's job once on an extract, writing to a scratch warehouse.

    If a fail rule aborts the run, the table is left empty. The error is logged, or raised if ``strict`` is set.
    """
    silver = SilverTable(
        dataset, Warehouse.scratch(bronze.spark), quarantine=quarantine
    )
    try:
        silver.run(bronze, clock)
    except RuleViolation as violation:
        if strict:
            raise
        logger.error(
            "The update of %s failed and published nothing: %s", dataset.name, violation
        )
    return silver
