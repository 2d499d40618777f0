"""Exact deduplication against a persistent index of every text seen so far.

The index is a Parquet table, bucketed and sorted by SHA-256 digest. New digests are shuffled into the same buckets,
sort-merge anti-joined and appended, so the index itself is never shuffled or rewritten. Duplicates are aggregated
before any shuffle, and the texts themselves are never shuffled.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from shelfline.folders import Folder, escape_glob
from shelfline.llm.documents import document_key, lookup_rows_by_key, text_or_empty
from shelfline.scratch import store
from shelfline.session import shuffle_partitions

_INDEX_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"


def text_digest() -> Column:
    """Return the SHA-256 digest of the text after ASCII lowercasing."""
    return unhex(
        sha2(
            translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
            256,
        )
    )


class DigestIndex:
    """A persistent digest index in ``folder``, created if it does not exist. Concurrent writers are not supported.

    ``buckets`` is fixed at creation and defaults to the number of shuffle partitions. Allow one bucket per
    ten million texts that the index will hold before its next compaction (see ``compacted``).
    """

    def __init__(self, folder: Folder, buckets: int | None = None):
        self.spark, self.folder = folder.spark, folder
        if not (folder / "buckets").exists():
            (folder / "digests").create()
            folder.write_text("buckets", str(buckets or shuffle_partitions(self.spark)))
        self.buckets = int(folder.read_text("buckets"))

    def add(self, docs: DataFrame, batch: str, commits: int = 1) -> DataFrame:
        """Index the new texts in ``docs`` and return (key, digest, keep_id, group_size, kept) for each row.

        A text indexed by an earlier batch retains that batch's row. For a new text, exactly one row with the largest
        ``doc_id`` is kept, even with tied ids or duplicate rows. Null ids sort lowest and null text is treated as empty.
        ``group_size`` counts the rows in ``docs`` with the same digest. Empty input produces empty output.

        The call is idempotent for the same rows and ``batch`` name, so a failed run can be retried. To preserve
        progress across retries, split a large batch into several ``commits``, which are written largest ids first.
        """
        rows_df = store(
            docs.select(
                document_key(docs),
                text_digest().alias("digest"),
                monotonically_increasing_id().alias("row"),
            )
        )
        agg_exprs = count("*").alias("copies"), F.max(struct("key", "row")).alias(
            "newest"
        )
        # Materialize, or Spark would join every duplicate with the index before aggregating.
        digests_df = store(
            rows_df.groupBy(
                "digest", _commit_number(rows_df, commits).alias("commit")
            ).agg(*agg_exprs)
        )
        with self.table() as table:
            for commit in range(commits):
                entries_df = digests_df.filter(col("commit") == commit).select(
                    "digest", "newest.key.doc_id", lit(batch)
                )
                self.merge(entries_df, table, "left_anti").write.insertInto(table)
            groups_df = digests_df.groupBy("digest").agg(
                F.sum("copies").alias("group_size"), F.max("newest").alias("newest")
            )
            # Materialize so that Spark can split skewed partitions in the join below when one text dominates the batch.
            groups_df = store(self.merge(groups_df, table, "inner"))
        matches_index = (col("batch") == batch) & col("keep_id").eqNullSafe(
            col("key.doc_id")
        )
        is_kept = matches_index & (col("row") == col("newest.row"))
        return rows_df.join(groups_df, "digest").select(
            "key", "digest", "keep_id", "group_size", is_kept.alias("kept")
        )

    def new_documents(self, docs: DataFrame, batch: str, commits: int = 1) -> DataFrame:
        """Index ``docs`` with ``add`` and return the kept rows with all their columns."""
        return lookup_rows_by_key(docs, self.add(docs, batch, commits).filter("kept"))

    def compacted(self, folder: Folder, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new ``folder``, compacting the per-commit files into one sorted file per bucket.

        Pass ``buckets`` to increase the bucket count of an index that has grown. The original is left unchanged.
        """
        if folder.exists():
            raise FileExistsError(folder.uri)
        # Write to a sibling staging folder and rename it, so a failed run leaves no incomplete index at the target.
        staging_index = DigestIndex(
            Folder(self.spark, f"{folder}.{uuid.uuid4().hex}"), buckets or self.buckets
        )
        digests_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            escape_glob(f"{self.folder}/digests")
        )
        with staging_index.table() as table:
            digests_df.repartition(staging_index.buckets, "digest").write.insertInto(
                table
            )
        staging_index.folder.move_to(folder)
        return DigestIndex(folder)

    def merge(self, df: DataFrame, table: str, how: str) -> DataFrame:
        """Sort-merge join ``df``, which has one row per ``digest``, with the index, bucket by bucket."""
        return df.repartition(self.buckets, "digest").join(
            self.spark.table(table).hint("merge"), "digest", how
        )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table leaves the files in place.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        location = (
            str(self.folder / "digests").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def _commit_number(df: DataFrame, commits: int) -> Column:
    """Assign rows to commits of roughly equal size by descending ``doc_id``, with nulls last."""
    quantiles = [commit / commits for commit in range(1, commits)]
    bounds = quantiles and df.agg(percentile_approx("key.doc_id", quantiles)).first()[0]
    return sum(
        (when(col("key.doc_id") > bound, 0).otherwise(1) for bound in bounds or ()),
        lit(0),
    )
