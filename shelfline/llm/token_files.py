"""Compact, random-access storage for token ids, Huffman-coded by their corpus-wide frequencies.

A folder contains three Parquet tables, written in this order, so the last one marks the write as complete:

- ``segments``: files sorted by ``doc_id``. Each row holds consecutive whole documents: their ids and lengths, the
  encoded ``bits``, and ``checkpoints``, the bit offset of each token block. Blocks can be decoded independently.
- ``parts``: the global token offset of each partition (the id range written by one task).
- ``code``: the canonical code length of each token id, and the number of tokens per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from shelfline.folders import Folder
from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    flatten_binary_array,
    lengths_to_offsets,
    build_binary_array,
)
from shelfline.llm.huffman import CanonicalCode, code_lengths
from shelfline.llm.token_ids import TokenIds
from shelfline.scratch import short_lived_results, store

# The decoding table has an entry for every bit string of this length.
MAX_CODE_BITS = 20
BLOCK_TOKENS = 256
SEGMENT_TOKENS = 1 << 18

_SEGMENT_SCHEMA = "first_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
# Packed ids contain few repeated sequences, so only a codec with entropy coding compresses them.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
# Segment rows are large, so readers and writers should buffer only a few at a time.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


class TokenFiles:
    """Reader and writer for the token files in ``folder``."""

    def __init__(self, folder: Folder):
        self.spark, self.folder = folder.spark, folder

    def write(
        self,
        tokens: TokenIds,
        max_code_bits: int = MAX_CODE_BITS,
        block_tokens: int = BLOCK_TOKENS,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> TokenFiles:
        """Write ``tokens`` sorted by ``doc_id``. The folder must not already contain token files.

        Null ids sort last. Rows that share an id are ordered by a hash of their tokens, and duplicate rows are
        preserved. Empty input reads back as an empty DataFrame.
        """
        with short_lived_results():
            # The last column lets range partitioning split identical rows across partitions.
            tiebreakers = {
                "tie": xxhash64("id_bytes"),
                "repeat": monotonically_increasing_id(),
            }
            rows = tokens.rows.select("doc_id", "id_bytes").withColumns(tiebreakers)
            materialized = replace(tokens, rows=store(rows, **_COMPRESSION_OPTIONS))
            code = CanonicalCode(code_lengths(_count_ids(materialized), max_code_bits))
            sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
            id_type = tokens.id_type
            (
                materialized.rows.repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
                .mapInArrow(
                    lambda batches: _encode_segments(
                        batches, id_type, code, block_tokens, segment_tokens
                    ),
                    _SEGMENT_SCHEMA,
                )
                .withColumn("part", spark_partition_id())
                .write.options(**_ROW_GROUP_OPTIONS)
                .parquet(f"{self.folder}/segments", compression="none")
            )

        preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        part_sizes = (
            self._stored_segments()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_offsets = part_sizes.select(
            "part", zeroifnull(F.sum("n_tokens").over(preceding)).alias("before_part")
        )
        part_offsets.write.parquet(f"{self.folder}/parts")
        header = [
            lit(code.lengths.tobytes()).alias("lengths"),
            lit(block_tokens).alias("block_tokens"),
        ]
        self.spark.range(1, numPartitions=1).select(header).write.parquet(
            f"{self.folder}/code"
        )
        return self

    def read(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each document, with ``ids`` packed as little-endian uint32."""
        code, block_tokens = self._code()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                ids = (
                    code.decode(segment["bits"], segment["checkpoints"], block_tokens)
                    .ravel()
                    .astype("<u4")
                )
                offsets = lengths_to_offsets(segment["lengths"])
                columns = {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["first"] + offsets[:-1],
                }
                yield pa.record_batch(
                    columns
                    | {
                        "n_tokens": np.diff(offsets),
                        "ids": build_binary_array(ids, offsets),
                    }
                )

        return self._placed_segments().mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens in ``[start, end)`` as (start, ids) chunks, decoding only the overlapping blocks."""
        code, block_tokens = self._code()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                low = max(start - segment["first"], 0)
                high = min(end - segment["first"], segment["n_tokens"])
                checkpoints = segment["checkpoints"][
                    low // block_tokens : (high - 1) // block_tokens + 1
                ]
                ids = code.decode(segment["bits"], checkpoints, block_tokens).ravel()[
                    low % block_tokens :
                ]
                yield pa.record_batch(
                    {
                        "start": [segment["first"] + low],
                        "ids": [ids[: high - low].astype(np.int32)],
                    }
                )

        overlaps_range = greatest("first", lit(start)) < least(
            col("first") + col("n_tokens"), lit(end)
        )
        return (
            self._placed_segments()
            .filter(overlaps_range)
            .mapInArrow(decode, "start long, ids array<int>")
        )

    def _code(self) -> tuple[CanonicalCode, int]:
        lengths, block_tokens = self.spark.read.parquet(f"{self.folder}/code").first()
        return CanonicalCode(np.frombuffer(lengths, np.uint8)), block_tokens

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
            f"{self.folder}/segments"
        )

    def _placed_segments(self) -> DataFrame:
        # Safe to broadcast: one row per write task, regardless of the token count.
        offsets = broadcast(self.spark.read.parquet(f"{self.folder}/parts"))
        return (
            self._stored_segments()
            .join(offsets, "part")
            .withColumn("first", expr("before_part + first_in_part"))
        )


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    id_type: np.dtype,
    code: CanonicalCode,
    block_tokens: int,
    segment_tokens: int,
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in slice_batches_by_bytes(
        batches, "id_bytes", segment_tokens * id_type.itemsize
    ):
        data, offsets = flatten_binary_array(batch["id_bytes"])
        ids = data.view(id_type)
        bits, checkpoints = code.encode(ids, block_tokens)
        lists = {
            "doc_ids": batch["doc_id"],
            "lengths": np.diff(offsets) // ids.itemsize,
            "checkpoints": checkpoints,
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in lists.items()
        }
        yield pa.record_batch(
            {
                "first_in_part": [token_offset],
                "n_tokens": [len(ids)],
                **columns,
                "bits": [bits],
            }
        )
        token_offset += len(ids)


def _count_ids(tokens: TokenIds) -> np.ndarray:
    """Count the occurrences of each token id across all rows. Each task pre-aggregates to one count per id."""
    vocabulary_size = tokens.vocabulary_size
    id_type = tokens.id_type

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in slice_batches_by_bytes(batches, "id_bytes", 1 << 20):
            counts += np.bincount(
                flatten_binary_array(batch["id_bytes"])[0].view(id_type),
                minlength=vocabulary_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokens.rows.select("id_bytes")
        .mapInArrow(count, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
