"""Finds near-duplicate passages between documents that share a signature when neither is its first occurrence.

A common line gives many documents the same signature, so enumerating all pairs is avoided. A passage can only be a
duplicate if earlier documents collectively contain enough of its shingles, and sources that differ only in shingles
found in no other document count as one version. The remaining candidates are compared with the earlier versions that
share their signatures, earliest first, until all their words are matched or the versions are exhausted.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.alignment import (
    CandidateBatch,
    ShingleIndex,
    spans_to_mask,
    find_dense_spans,
    find_true_runs,
    find_similar_spans,
)
from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from shelfline.llm.compact_windows import hash_shingles
from shelfline.llm.documents import aggregate_by_document_keys, text_bytes
from shelfline.scratch import store, stores_only_its_result
from shelfline.session import shuffle_partitions

if TYPE_CHECKING:
    from shelfline.llm.passages import PassageSettings

SLICE_BYTES = 2 << 20
TILE_BYTES = 256 << 10

_INT64_LIST = pa.list_(pa.int64())
_REGION_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "shingles": pa.binary(),
        "signatures": _INT64_LIST,
        "positions": _INT64_LIST,
    }
)
_SPAN_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "shingles": pa.binary(),
        "version": pa.binary(),
        "signatures": _INT64_LIST,
        "open": _INT64_LIST,
    }
)


def find_later_version_duplicates(
    texts: DataFrame,
    candidates: DataFrame,
    passages: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return duplicates among ``candidates`` that contain words not yet covered by ``passages``, in the same schema.

    For each candidate (key, source), ``crowded`` lists the positions of its signatures that occur three or more
    times and first occur in that source.
    """
    removed = store(
        passages.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("removed")
        )
    )
    spans = _candidate_spans(
        _candidate_regions(
            texts, _unresolved_signatures(candidates, removed, settings), settings
        ),
        settings,
    )
    return _verify_tiles(_assign_tiles(spans), passages.drop("key").schema, settings)


def _unresolved_signatures(
    candidates: DataFrame, removed: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each document's ``removed`` spans and its unresolved ``crowded`` signatures.

    A signature is unresolved if its occurrence in some later document has not been fully removed.
    """

    def is_unresolved(occurrence: Column) -> Column:
        start = occurrence["position"]
        end = occurrence["position"] + occurrence["count"] + settings.min_words - 1
        is_removed = exists(
            "removed", lambda span: (span["start"] <= start) & (span["end"] >= end)
        )
        return ~coalesce(is_removed, lit(False))

    later_candidates = candidates.where("key != source AND size(crowded) > 0").join(
        removed, "key", "left"
    )
    signatures = store(
        later_candidates.select(
            explode(F.filter("crowded", is_unresolved)["signature"]).alias("signature")
        ).distinct()
    )
    occurrences = candidates.select("key", inline("crowded")).join(
        signatures, "signature"
    )
    list_aggs = (
        collect_list(name).alias(name) for name in ("signature", "position", "count")
    )
    return store(
        aggregate_by_document_keys(occurrences, ["key"], *list_aggs).join(
            removed, "key", "left"
        )
    )


def _candidate_regions(
    texts: DataFrame, doc_signatures: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Extract a region for each run of candidate subsequences, padded by one passage length on both sides.

    Each row has the ``_REGION_SCHEMA`` fields plus (key, removed).
    """
    min_shingles = settings.min_shingles

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            hashes, offsets = hash_shingles(
                batch["text"].to_pylist(), settings.shingle_words
            )
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("signature", "position", "count")
            )
            rows, doc_indices = [], []
            for doc_index, (doc_hashes, signatures, positions, counts) in enumerate(
                zip(np.split(hashes, offsets[1:-1]), *columns)
            ):
                padded_spans = zip(
                    np.maximum(positions - min_shingles, 0).tolist(),
                    (positions + counts + 2 * min_shingles).tolist(),
                )
                for start, end in find_true_runs(
                    spans_to_mask(padded_spans, len(doc_hashes))
                ).tolist():
                    in_region = (positions >= start) & (positions < end)
                    rows.append(
                        (
                            start,
                            doc_hashes[start:end].tobytes(),
                            signatures[in_region],
                            positions[in_region] - start,
                        )
                    )
                    doc_indices.append(doc_index)
            regions = pa.record_batch(list(zip(*rows)), _REGION_SCHEMA).append_column(
                "key", batch["key"].take(doc_indices)
            )
            yield regions.append_column("removed", batch["removed"].take(doc_indices))

    # Duplicate rows count as one document.
    candidate_docs = (
        texts.join(doc_signatures, "key")
        .withColumn("text", text_bytes())
        .dropDuplicates(["key"])
    )
    return candidate_docs.mapInArrow(
        extract_regions,
        from_arrow_schema(_REGION_SCHEMA)
        .add(texts.schema["key"])
        .add(candidate_docs.schema["removed"]),
    )


@stores_only_its_result
def _shared_shingle_positions(stretches: DataFrame) -> DataFrame:
    """Return each region's positions of shingles ``shared`` with another document, and with an ``earlier`` one."""

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_arrays = [
                np.frombuffer(shingles, np.int64)
                for shingles in batch["shingles"].to_pylist()
            ]
            yield batch.set_column(0, "shingles", pa.array(hash_arrays, _INT64_LIST))

    # Numeric columns aggregate much faster than struct keys. Rows that share an id count as earlier than each other.
    sort_id = coalesce("key.doc_id", lit(-(1 << 63))).alias("id")
    doc_hash = xxhash64("key").alias("document")
    regions = stretches.select("shingles", "stretch", sort_id, doc_hash)
    decoded = regions.mapInArrow(
        decode_shingles, "shingles array<long>, stretch long, id long, document long"
    )
    shingles = decoded.select(
        "stretch", "id", "document", posexplode("shingles").alias("place", "shingle")
    )
    in_multiple_docs = F.min("document") != F.max("document")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("id").alias("first"), in_multiple_docs.alias("is_shared")
    )
    shared = shingles.join(
        store(shingle_stats.where("is_shared").drop("is_shared")), "shingle"
    )
    id_stats = regions.groupBy("id").agg(in_multiple_docs.alias("is_tied"))
    shared = shared.join(store(id_stats.where("is_tied")), "id", "left")
    earlier_position = when((col("id") > col("first")) | col("is_tied"), col("place"))
    return shared.groupBy("stretch").agg(
        collect_list("place").alias("shared"),
        collect_list(earlier_position).alias("earlier"),
    )


@stores_only_its_result
def _candidate_spans(stretches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the spans of each region in ``stretches`` that could be a duplicate or the source of one.

    ``open`` lists the positions of unresolved words, which may still be removed.
    """
    min_shingles = settings.min_shingles
    shingle_overlap = settings.shingle_words - 1

    def split_region(
        start, shingles, signatures, positions, shared, earlier, removed
    ) -> Iterator[tuple]:
        if not (
            dense_spans := find_dense_spans(
                np.sort(shared), min_shingles, settings.similarity
            )
        ):
            return
        hashes = np.frombuffer(shingles, np.uint64)
        possible_duplicates = find_dense_spans(
            np.sort(earlier), min_shingles, settings.similarity
        )
        removed = [
            (max(span["start"] - start, 0), max(span["end"] - start, 0))
            for span in removed or ()
        ]
        keep_mask = ~spans_to_mask(removed, len(hashes) + shingle_overlap)
        is_shared = np.bincount(shared, minlength=len(hashes)) > 0
        for lo, hi in find_true_runs(spans_to_mask(dense_spans, len(hashes))).tolist():
            is_unresolved = keep_mask & spans_to_mask(
                [
                    (dup_lo, dup_hi + shingle_overlap)
                    for dup_lo, dup_hi in possible_duplicates
                    if lo <= dup_lo < hi
                ],
                len(keep_mask),
            )
            _, first_indices, inverse = np.unique(
                hashes[lo:hi], return_index=True, return_inverse=True
            )
            version = xxhash.xxh3_128_digest(
                np.where(
                    is_shared[lo:hi],
                    hashes[lo:hi],
                    first_indices[inverse].astype(np.uint64),
                )
            )
            nearby_signatures = np.unique(
                signatures[(positions > lo - 2 * min_shingles) & (positions < hi)]
            )
            yield start + lo, hashes[
                lo:hi
            ].tobytes(), version, nearby_signatures, start + np.flatnonzero(
                is_unresolved
            )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "shingles", SLICE_BYTES):
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_REGION_SCHEMA.names, "shared", "earlier")
            )
            rows = enumerate(zip(*columns, batch["removed"].to_pylist()))
            if span_rows := [
                (row_index, *span)
                for row_index, row in rows
                for span in split_region(*row)
            ]:
                row_indices, *fields = zip(*span_rows)
                yield pa.record_batch(fields, _SPAN_SCHEMA).append_column(
                    "key", batch["key"].take(list(row_indices))
                )

    stretches = store(stretches.withColumn("stretch", monotonically_increasing_id()))
    annotated_regions = stretches.join(_shared_shingle_positions(stretches), "stretch")
    spans = annotated_regions.mapInArrow(
        extract_spans, from_arrow_schema(_SPAN_SCHEMA).add(stretches.schema["key"])
    )
    return spans.withColumn("span", struct("key", "start")).drop("key", "start")


def _assign_tiles(spans: DataFrame) -> DataFrame:
    """Assign each unresolved span to one ``tile``, and add earlier versions of the tile's signatures as ``is_source``.

    Spans are grouped by their signature with the most versions, so a version is shuffled once per tile, not per pair.
    """
    signature = explode("signatures").alias("signature")
    span_signatures = spans.select("span", "version", signature)
    versions = store(
        span_signatures.groupBy("signature", "version")
        .agg(F.min("span").alias("span"))
        .drop("version")
    )
    unresolved = spans.where("size(open) > 0").select(
        "span", length("shingles").alias("bytes"), signature
    )
    version_counts = unresolved.join(
        versions.groupBy("signature").count(), "signature"
    ).groupBy("span", "bytes")
    groups = store(
        version_counts.agg(
            F.max(struct("count", "signature"))["signature"].alias("group")
        )
    )
    tile_counts = groups.groupBy("group").agg(
        ceil(F.sum("bytes") / TILE_BYTES).alias("tiles")
    )
    tile = xxhash64("group", pmod(xxhash64("span"), "tiles")).alias("tile")
    members = groups.join(tile_counts, "group").select(tile, "span")
    tile_signatures = (
        unresolved.join(members, "span")
        .groupBy("tile", "signature")
        .agg(F.max("span.key").alias("last"))
    )
    sources = (
        tile_signatures.join(versions, "signature")
        .where("span.key < last")
        .select("tile", "span")
        .distinct()
    )
    assignments = members.withColumn("is_source", lit(False)).union(
        sources.withColumn("is_source", lit(True))
    )
    return spans.drop("version").join(store(assignments), "span")


def _verify_tiles(
    tiles: DataFrame, passage_schema: StructType, settings: PassageSettings
) -> DataFrame:
    """Return the key and passage fields of each duplicate. A task loads one tile at a time and streams its sources."""
    schema = StructType(
        [tiles.schema["span"].dataType["key"], *passage_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        array_names = ["signatures", "open"]
        for batch in slice_batches_by_bytes(batches, "shingles", SLICE_BYTES):
            array_columns = (
                batch[name].to_numpy(zero_copy_only=False) for name in array_names
            )
            for row, *arrays in zip(
                batch.drop_columns(array_names).to_pylist(), *array_columns
            ):
                yield row | dict(zip(array_names, arrays))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(iter_rows(batches), key=lambda row: row["tile"]):
            if duplicates := list(_find_duplicates_in_tile(tile, settings)):
                yield pa.record_batch(list(zip(*duplicates)), arrow_schema)

    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "is_source", "span").mapInArrow(
        verify_partition, schema
    )


def _find_duplicates_in_tile(
    tile: Iterator[dict], settings: PassageSettings
) -> Iterator[tuple]:
    """For each source, prefilter all tile members at once, then align those where it may cover an unresolved word."""

    def sort_key(row: dict) -> tuple:
        key = row["span"]["key"]
        return key["doc_id"] is not None, key["doc_id"], key["content"]

    min_shingles = settings.min_shingles
    shingle_overlap = settings.shingle_words - 1
    groups = (rows for _, rows in groupby(tile, key=lambda row: row["is_source"]))
    members = list(next(groups))
    shingle_indexes = [
        ShingleIndex(np.frombuffer(member["shingles"], np.uint64)) for member in members
    ]
    sizes = [len(index.hashes) for index in shingle_indexes]
    # Concatenate the members with enough padding that no span can cross from one to the next.
    offsets = lengths_to_offsets(np.array(sizes) + settings.min_words)
    candidate_batch = CandidateBatch(
        shingle_indexes, offsets[:-1], min_shingles, settings.similarity
    )
    is_unresolved = np.zeros(offsets[-1], bool)
    for member, offset in zip(members, offsets):
        is_unresolved[np.array(member["open"]) - member["span"]["start"] + offset] = (
            True
        )
    unresolved_prefix_sum = lengths_to_offsets(is_unresolved)

    def has_unresolved_word(
        first_positions: np.ndarray, last_positions: np.ndarray
    ) -> np.ndarray:
        return (
            unresolved_prefix_sum[first_positions]
            < unresolved_prefix_sum[last_positions + shingle_overlap + 1]
        )

    for row in next(groups, ()):
        first_later_member = bisect_right(members, sort_key(row), key=sort_key)
        if (
            unresolved_prefix_sum[offsets[first_later_member]]
            == unresolved_prefix_sum[-1]
        ):
            return
        hashes = np.frombuffer(row["shingles"], np.uint64)
        if not (
            member_indices := candidate_batch.worth_aligning(
                hashes, first_later_member, has_unresolved_word
            )
        ):
            continue
        source = ShingleIndex(hashes)
        source_offset = row["span"]["start"]
        signatures = set(row["signatures"])
        for i in member_indices:
            if signatures.isdisjoint(members[i]["signatures"]):
                continue
            span = members[i]["span"]
            unresolved_words = is_unresolved[offsets[i] :][: sizes[i] + shingle_overlap]
            unresolved_shingles = np.convolve(
                unresolved_words, np.ones(shingle_overlap + 1, bool), "valid"
            )
            for (
                (start, end),
                (source_start, source_end),
                similarity,
            ) in find_similar_spans(
                shingle_indexes[i],
                source,
                min_shingles,
                settings.similarity,
                unresolved_shingles,
            ):
                if unresolved_words[start : end + shingle_overlap].any():
                    unresolved_words[start : end + shingle_overlap] = False
                    unresolved_prefix_sum = lengths_to_offsets(is_unresolved)
                    source_fields = (
                        row["span"]["key"]["doc_id"],
                        source_offset + source_start,
                        source_offset + source_end + shingle_overlap,
                    )
                    yield span["key"], span["start"] + start, span[
                        "start"
                    ] + end + shingle_overlap, *source_fields, similarity
