"""A merge-on-read table with one row per key that supports inserts, updates and deletes.

Parquet files are immutable, and a full table rewrite for every small batch would be expensive. Each batch
therefore appends only its changed rows, which supersede older rows with the same key. Once the accumulated
changes exceed a set fraction of the table, it is compacted with a full rewrite. Files are sorted by key, so a
small batch reads only the pages that contain its keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

from shelfline.folders import Folder
from shelfline.operators.columns import to_ddl
from shelfline.operators.latest import get_latest_rows
from shelfline.scratch import store, store_with_count
from shelfline.sinks.clustering import (
    MAX_IN_LIST_KEYS,
    SMALL_PAGES,
    build_key_pruning_filter,
)
from shelfline.sinks.table import StagedWrite, Table

# Tombstone flag. The row is retained so that an older, late-arriving change cannot restore the deleted key.
DELETED = "_deleted"

MAX_CHANGE_SHARE = 0.25
# Every Nth batch consolidates all changes since the last rewrite, so readers can skip earlier change batches.
MAX_CHANGE_BATCHES = 64
# Number of hash buckets used to detect hot keys when counting incoming rows.
_BUCKETS = 1024

# _change is the batch sequence number since the last rewrite; base rows have 0.
_LATEST_ROWS_SQL = """
    SELECT stored.* EXCEPT (_change)
    FROM {{stored}} AS stored
    LEFT ANTI JOIN (
        SELECT {keys}, max(_change) AS newest FROM {{changes}} WHERE _change > 0 GROUP BY {keys}
    ) AS changed ON {same_key} AND stored._change < changed.newest
"""

# Per-batch sidecar file that records how many more rows may change before the table is rewritten.
_ALLOWANCE = "_allowance.json"


class KeyedTable:
    """A keyed table, exposed as the SQL view ``name`` if given. Columns prefixed with ``_`` are internal to merges.

    Lookups prune on the first column in ``keys``, so it should be the most selective.
    """

    def __init__(
        self, name: str | None, location: Folder, keys: Sequence[str], comment: str = ""
    ):
        self.name = name
        self.keys = list(keys)
        self.spark = location.spark
        self._log = Table(name and f"{name}_log", location, comment)
        self._needs_view = name is not None
        self._newest_rows = _LATEST_ROWS_SQL.format(
            keys=", ".join(keys),
            same_key=" AND ".join(f"stored.{key} <=> changed.{key}" for key in keys),
        )

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return not self._log.is_empty()

    def has_batch(self, batch_id: str | None) -> bool:
        """Return whether ``batch_id`` was applied in or after the last rewrite."""
        return self._log.has_batch(batch_id)

    def was_just_rewritten(self) -> bool:
        """Return whether the last batch rewrote the table."""
        return len(self._log.batches()) == 1

    def progress(self) -> Folder:
        """Return the checkpoint folder of the stream that writes to this table."""
        return self._log.lasting_progress()

    def read(self) -> DataFrame:
        """Return a snapshot of the live rows. Later batches do not affect the returned DataFrame."""
        return _get_live_rows(self._stored(lit(True)))

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read live rows whose first key occurs in ``lookup_df``. Pruning is best-effort, so other rows may remain."""
        return _get_live_rows(
            self._stored(build_key_pruning_filter(lookup_df, self.keys[0]))
        )

    def merge(
        self,
        source_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Atomically merge ``source_df`` into the table. Replaying the last ``batch_id`` is a no-op.

        ``combine`` must reduce rows to one per key, with the same result however they are split across calls.
        ``source_df`` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        if not self.has_batch(batch_id):
            row_count, needs_precombine = _count_rows(source_df, self.keys)
            if self.exists() and row_count <= self._allowance():
                self._append(
                    combine(
                        source_df.union(
                            self._with_keys_of(source_df).select(*source_df.columns)
                        )
                    ),
                    batch_id,
                )
            elif needs_precombine and not self.exists():
                self._rewrite(combine(source_df), batch_id)
            else:
                incoming_df = (
                    combine(source_df).select(*source_df.columns)
                    if needs_precombine
                    else source_df
                )
                self._write_base(
                    combine(self._in_key_ranges_with(incoming_df)), batch_id
                )
        self._create_view()

    def upsert(self, changes_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert ``changes_df``, which must have one row per key, with the same guarantees as ``merge``."""
        if not self.exists():
            self._rewrite(changes_df, batch_id)
        elif not self.has_batch(batch_id):
            changes_df, row_count = store_with_count(changes_df)
            if row_count > self._allowance():
                self._rewrite(
                    self._overlay(changes_df, self._stored(lit(True))), batch_id
                )
            else:
                self._append(changes_df, batch_id)
        self._create_view()

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``rows``, which must be unique by key, with the same guarantees as ``merge``."""
        if not self.has_batch(batch_id):
            self._rewrite(rows, batch_id)
        self._create_view()

    def _in_key_ranges_with(self, source_df: DataFrame) -> DataFrame:
        """Union ``source_df`` with the stored rows. One range shuffle serves deduplication, combining and sorting."""
        if not self.exists():
            return source_df.repartitionByRange(*self.keys)
        base, *deltas = self._current_batches()
        stored_df = self._files(base, *deltas).select(*source_df.columns, "_change")
        df = (
            source_df.withColumn("_change", lit(None))
            .union(stored_df)
            .repartitionByRange(*self.keys)
        )
        if deltas:
            latest_change = F.max("_change").over(Window.partitionBy(*self.keys))
            df = df.withColumn("_newest_change", latest_change).filter(
                "_change IS NULL OR _change = _newest_change"
            )
        return df.select(*source_df.columns)

    def _with_keys_of(self, source_df: DataFrame) -> DataFrame:
        keys_df, key_count = store_with_count(source_df.select(*self.keys).distinct())
        if key_count > MAX_IN_LIST_KEYS:
            # Drop new keys with a key-only join first, to avoid shuffling full stored rows for them.
            keys_df = store(self._with_keys(keys_df).select(*self.keys))
        return self._with_keys(keys_df)

    def _with_keys(self, keys: DataFrame) -> DataFrame:
        stored_df = self._stored(build_key_pruning_filter(keys, self.keys[0]))
        return stored_df.join(
            keys,
            [stored_df[key].eqNullSafe(keys[key]) for key in self.keys],
            "left_semi",
        )

    def _stored(self, predicate: Column) -> DataFrame:
        base, *deltas = self._current_batches()
        if not deltas:
            return self._files(base).filter(predicate).drop("_change")
        stored_df = self._files(base, *deltas).filter(predicate)
        changes_df = self._files(*deltas).filter(predicate)
        return self.spark.sql(self._newest_rows, stored=stored_df, changes=changes_df)

    def _current_batches(self) -> list[Folder]:
        base, *deltas = self._log.batches()
        return [
            base,
            *deltas[
                max(len(deltas) // MAX_CHANGE_BATCHES * MAX_CHANGE_BATCHES - 1, 0) :
            ],
        ]

    def _files(self, *batches: Folder) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._log.schema())).parquet(
            *map(str, batches)
        )

    def _overlay(self, changes_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        incoming_df = changes_df.withColumn("_change", lit(len(self._log.batches())))
        union_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        return get_latest_rows(union_df, self.keys, ["_change"]).select(
            *changes_df.columns
        )

    def _allowance(self) -> float:
        # Legacy batches have no allowance file, which forces the next batch to rewrite the table.
        last_batch = self._log.batches()[-1]
        return (
            json.loads(last_batch.read_text(_ALLOWANCE))
            if (last_batch / _ALLOWANCE).exists()
            else 0
        )

    def _append(self, changes_df: DataFrame, batch_id: str | None) -> None:
        seq_num = len(self._log.batches())
        if seq_num % MAX_CHANGE_BATCHES == 0:
            changes_df = self._overlay(
                changes_df, self._files(*self._current_batches()[1:])
            ).repartitionByRange(*self.keys)
        self._log.append(
            self._stage(changes_df, seq_num, lambda rows: self._allowance() - rows),
            batch_id,
        )

    def _rewrite(self, rows: DataFrame, batch_id: str | None) -> None:
        self._write_base(rows.repartitionByRange(*self.keys), batch_id)

    def _write_base(self, partitioned_df: DataFrame, batch_id: str | None) -> None:
        self._log.replace(
            self._stage(partitioned_df, 0, lambda rows: MAX_CHANGE_SHARE * rows),
            batch_id,
        )

    def _stage(
        self, rows: DataFrame, seq_num: int, compute_allowance: Callable[[int], float]
    ) -> StagedWrite:
        observation = Observation()
        sorted_df = rows.sortWithinPartitions(*self.keys).withColumn(
            "_change", lit(seq_num)
        )
        staged = self._log.stage(
            sorted_df.observe(observation, count("*").alias("rows")), **SMALL_PAGES
        )
        staged.folder.write_text(
            _ALLOWANCE, json.dumps(compute_allowance(observation.get["rows"]))
        )
        return staged

    def _create_view(self) -> None:
        if not self._needs_view:
            return
        columns, is_live = _get_view_columns_and_filter(self._log.read().columns)
        latest_rows_sql = self._newest_rows.format(
            stored=self._log.name, changes=self._log.name
        )
        query = f"SELECT {', '.join(columns)} FROM ({latest_rows_sql}) WHERE {is_live}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")
        self._needs_view = False


def _count_rows(rows: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and whether key skew or duplication is high enough to warrant pre-aggregation."""
    key_hash = xxhash64(*keys)
    buckets_df = rows.groupBy(pmod(key_hash, lit(_BUCKETS))).agg(
        count("*").alias("rows"), approx_count_distinct(key_hash, 0.2).alias("keys")
    )
    totals = buckets_df.agg(F.sum("rows"), F.max("rows"), F.sum("keys")).first()
    row_count, max_bucket_size, key_count = (value or 0 for value in totals)
    return (
        row_count,
        max_bucket_size > 2 * row_count / _BUCKETS or row_count > 2 * key_count,
    )


def _get_live_rows(rows: DataFrame) -> DataFrame:
    columns, is_live = _get_view_columns_and_filter(rows.columns)
    return rows.filter(is_live).select(*columns)


def _get_view_columns_and_filter(columns: Sequence[str]) -> tuple[list[str], str]:
    """Return the public columns and the SQL predicate that filters out tombstones."""
    is_live = f"NOT {DELETED}" if DELETED in columns else "true"
    return [name for name in columns if not name.startswith("_")], is_live
