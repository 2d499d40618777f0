"""Mixes the sources of a corpus to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into numbered blocks. Each output shard samples per-source counts
from a multinomial distribution, and maps its slots to block numbers through a pseudorandom permutation per source and
epoch. The blocks are then joined on those numbers. There is no random sort or grouping by source, so a source of any
size is distributed evenly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfline.llm.documents import (
    WORD_PATTERN,
    distinct_rows,
    document_key,
    let,
    text_or_empty,
    words_of,
)
from shelfline.llm.mix_schedule import MixSchedule, source_targets
from shelfline.operators.ordered import sum_before, with_range_partitioned_aggregates
from shelfline.scratch import store
from shelfline.session import shuffle_partitions

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
# Each source has its own weight, so the source list is collected and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000


class PackedSources:
    """``docs`` (doc_id, text, source) packed into blocks.

    ``sizes`` holds the word count per source, ordered by name with null last. A null source is treated like any other.
    Null or blank texts have no words and are never sampled. A long text spans several blocks. Every row is counted,
    including duplicate rows and ids. Empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, block_words: int = BLOCK_WORDS):
        self.docs, self.block_words = docs, block_words
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        source = col("source").cast("string")
        row_id = monotonically_increasing_id().alias("number")
        doc_sizes = store(docs.select(document_key(docs), source, word_count, row_id))
        source_sizes = (
            doc_sizes.groupBy("source")
            .sum("size")
            .orderBy(asc_nulls_last("source"))
            .take(MAX_SOURCES + 1)
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
        self.sizes: dict[str | None, int] = dict(source_sizes)
        sources = self.by_source(name=pa.array(self.sizes, pa.string()))
        indexed_docs = doc_sizes.join(
            sources, col("source").eqNullSafe(col("name"))
        ).drop("name")
        offset = sum_before(col("size"))
        self.places = store(
            with_range_partitioned_aggregates(
                indexed_docs, ["source_number"], ["key", "number"], offset=offset
            )
        )

    def mix(
        self,
        weights: Mapping[str | None, float],
        total_words: float,
        max_epochs: int,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
    ) -> Mix:
        """Allocate ``total_words`` across sources by ``weights``, sampling each word at most ``max_epochs`` times.

        Each source meets its target to the nearest word, because its last block is truncated to the remaining quota.
        Sources without a weight are not sampled. The result is deterministic for the same rows and ``seed``.
        """
        sizes = list(self.sizes.values())
        targets = source_targets(
            sizes,
            [weights.get(name, 0) for name in self.sizes],
            total_words,
            max_epochs,
        )
        rounded_targets = np.rint(targets).astype(np.int64)
        schedule = MixSchedule(
            np.array(sizes, np.int64),
            rounded_targets,
            self.block_words,
            shard_blocks,
            seed,
        )

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(schedule.slots(shard))
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        spark = self.docs.sparkSession
        shards = spark.range(
            schedule.shards,
            numPartitions=min(schedule.shards + 1, shuffle_partitions(spark)),
        )
        slot_schema = "shard long, slot long, source_number long, epoch long, block long, n_words long"
        # Materialize the slots, or Spark would estimate their size from the shard count and broadcast them.
        return Mix(self, targets, store(shards.mapInArrow(generate_slots, slot_schema)))

    def by_source(self, **columns: pa.Array) -> DataFrame:
        """Build a broadcast lookup table of ``columns``, keyed by ``source_number``."""
        table = pa.table({"source_number": np.arange(len(self.sizes)), **columns})
        return broadcast(self.docs.sparkSession.createDataFrame(table))


@dataclass(frozen=True)
class Mix:
    """A sampled mix, available as blocks, documents or usage statistics."""

    sources: PackedSources
    targets: list[float]
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return one row per document and slot, with the sampled word range from ``start`` to ``end`` (exclusive)."""
        doc_blocks = self.sources.places.filter("size > 0").withColumn(
            "block", explode(self._blocks_touched())
        )
        block_start = col("block") * self.sources.block_words - col("offset")
        bounds = {
            "start": greatest(block_start, lit(0)),
            "end": least(block_start + col("n_words"), "size"),
        }
        return (
            doc_blocks.join(self.slots, ["source_number", "block"])
            .withColumns(bounds)
            .filter("start < end")
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, taken) per row; ``taken`` counts every use of a word."""
        sizes = pa.array(self.sources.sizes.values(), pa.int64())
        targets = pa.array(self.targets, pa.float64())
        sampled_counts = (
            self.spans().groupBy("number").agg(expr("sum(end - start) AS taken"))
        )
        return (
            self.sources.places.join(sampled_counts, "number", "left")
            .join(
                self.sources.by_source(source_size=sizes, target=targets),
                "source_number",
            )
            .selectExpr(
                "key.doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "zeroifnull(taken) AS taken",
            )
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences as (shard, slot, source, words)."""
        block_words = self.sources.block_words

        def slice_block(words: Column, block: Column) -> Column:
            start = greatest(block * block_words - col("offset"), lit(0))
            segment = F.slice(
                words, start + 1, (block + 1) * block_words - col("offset") - start
            )
            return struct(
                block.alias("block"),
                struct("offset", segment.alias("words")).alias("piece"),
            )

        def split_into_blocks(words: Column) -> Column:
            return transform(
                self._blocks_touched(), lambda block: slice_block(words, block)
            )

        return (
            self.sources.places.filter("size > 0")
            .join(distinct_rows(self.sources.docs), "key")
            .select(
                "source_number",
                inline(let(words_of(col("row.text")), split_into_blocks)),
            )
            .groupBy("source_number", "block")
            .agg(flatten(sort_array(collect_list("piece"))["words"]).alias("words"))
            .join(self.slots, ["source_number", "block"])
            .join(
                self.sources.by_source(
                    source=pa.array(self.sources.sizes, pa.string())
                ),
                "source_number",
            )
            .selectExpr("shard", "slot", "source", "slice(words, 1, n_words) AS words")
        )

    def documents(self) -> DataFrame:
        """Return exactly the sampled words as document rows with all their original columns, once per epoch.

        A document that is fully sampled in an epoch is unchanged. A partially sampled document produces one row
        per contiguous passage, with its original whitespace preserved.
        """
        # Merge adjacent spans into one passage by dropping the boundaries they share.
        starts = collect_list("start")
        ends = collect_list("end")
        passages = (
            self.spans()
            .groupBy("key", "number", "size", "epoch")
            .agg(
                sort_array(array_except(starts, ends)).alias("starts"),
                sort_array(array_except(ends, starts)).alias("ends"),
            )
        )

        def extract_passages(words: Column) -> Column:
            return zip_with(
                "starts",
                "ends",
                lambda start, end: array_join(
                    F.slice(words, start + 1, end - start), ""
                ),
            )

        spaced_words = regexp_extract_all(
            "row.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        texts = when(expr("ends[0] - starts[0] = size"), array("row.text")).otherwise(
            let(spaced_words, extract_passages)
        )
        rows = passages.join(distinct_rows(self.sources.docs), "key").select(
            "row", explode(texts).alias("taken")
        )
        return rows.select(
            col("row").withField("text", col("taken")).alias("row")
        ).select("row.*")

    def _blocks_touched(self) -> Column:
        length = self.sources.block_words
        return expr(f"sequence(offset div {length}, (offset + size - 1) div {length})")
