"""Finds and removes passages that are exact or near duplicates of text in an earlier document.

1. Compact windows assign min-hashes to each run of passage-length subsequences. An interval join of the windows of
   several hash functions produces a signature, which two passages share only if they agree on all those hashes.
2. Each occurrence of a signature is paired with the first document that contains it, so the number of candidates
   grows linearly, not quadratically, with the number of copies of a passage.
3. The chunks of that document around the signature are joined to each candidate, where the passages are aligned and
   their similarity is computed.
4. Occurrences that differ from the first may still duplicate each other. The subsequences in which they differ are
   grouped by a hash of all their words, so that no exact duplicate is missed.
5. The remaining words are verified against all other earlier versions that share a signature with them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.alignment import ShingleIndex, find_similar_spans
from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from shelfline.llm.compact_windows import hash_shingles, hash_subsequences, signatures
from shelfline.llm.documents import (
    document_key,
    aggregate_by_document_keys,
    let,
    text_bytes,
    words_of,
)
from shelfline.llm.passage_versions import SLICE_BYTES, find_later_version_duplicates
from shelfline.scratch import store, stores_only_its_result

# Earlier documents are fetched in chunks of this many words.
CHUNK_WORDS = 64


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and MinHash parameters for passage deduplication.

    A duplicate has at least ``min_words`` words and a shingle Jaccard similarity of at least ``similarity`` with the
    earlier passage. An exact duplicate shares all its signatures. A near duplicate at the minimum length and
    similarity shares one with probability ``1 - (1 - similarity ** hashes_per_signature) ** signatures``, 0.95 by
    default; the probability is higher for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 3
    hashes_per_signature: int = 2

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


class Passage(NamedTuple):
    """A duplicate passage and its source. Word positions are zero-based, and ends are exclusive."""

    start: int
    end: int
    source_doc_id: int | None
    source_start: int
    source_end: int
    similarity: float


_PASSAGE_TYPE = pa.struct(
    {
        name: pa.float64() if name == "similarity" else pa.int64()
        for name in Passage._fields
    }
)
# Per document: a list of its passages, and three parallel lists describing the subsequences not found in its sources.
_MATCH_FIELDS = {
    "passages": _PASSAGE_TYPE,
    "position": pa.int64(),
    "hash": pa.int64(),
    "in_passage": pa.bool_(),
}
_MATCH_SCHEMA = pa.schema(
    {name: pa.list_(dtype) for name, dtype in _MATCH_FIELDS.items()}
)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate ``Passage``s from each row, returning (doc_id, passages, removed_words, text).

    A passage is kept in the document with the smallest id. Null ids sort first, and ties are broken by a hash of the
    text. Duplicate rows count as one document and all get the same result. Repetition within a single document is
    not removed. Null, empty and short texts are returned unchanged. Empty input produces empty output.
    """

    @arrow_udf("removed_words long, text binary")
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = map(_remove_passages, texts.to_pylist(), passages.to_pylist())
        return pa.array(
            rows, pa.struct({"removed_words": pa.int64(), "text": pa.binary()})
        )

    docs = docs.select("doc_id", "text")
    texts = docs.select(document_key(docs), "text")
    has_duplicates = isnotnull("passages")
    cleaned = remove_passages_udf(
        when(has_duplicates, col("text").cast("binary")), "passages"
    )
    return texts.join(find_repeated_passages(texts, settings), "key", "left").select(
        "key.doc_id",
        coalesce("passages", array()).alias("passages"),
        cleaned["removed_words"].alias("removed_words"),
        when(has_duplicates, cleaned["text"].cast("string"))
        .otherwise(col("text"))
        .alias("text"),
    )


@stores_only_its_result
def find_repeated_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return (key, passages) for the ``texts`` (key, text) that duplicate earlier text. Passages may overlap."""
    candidates = _find_candidates(texts, settings)
    passages = _match_first_occurrences(
        texts, candidates.where("size(positions) > 0"), settings
    )
    passages = passages.union(
        find_later_version_duplicates(texts, candidates, passages, settings)
    )
    return passages.groupBy("key").agg(
        sort_array(collect_set(struct(*Passage._fields))).alias("passages")
    )


@stores_only_its_result
def _match_first_occurrences(
    texts: DataFrame, candidates: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the key and ``Passage`` fields of each candidate's matches with its source, and of exact duplicates."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            intervals = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("positions", "counts")
            )
            rows = zip(
                batch["text"].to_pylist(), batch["chunks"].to_pylist(), *intervals
            )
            matches = zip(*(_match_passages(*row, settings) for row in rows))
            yield pa.record_batch(list(matches), _MATCH_SCHEMA).append_column(
                "key", batch["key"]
            )

    intervals = (
        flatten(collect_list(name)).alias(name) for name in ("positions", "counts")
    )
    candidate_docs = texts.join(
        candidates.groupBy("key").agg(*intervals), "key"
    ).withColumn("text", text_bytes())
    candidate_docs = candidate_docs.join(
        _extract_source_chunks(texts, candidates, settings), "key", "left"
    )
    matches = store(
        candidate_docs.mapInArrow(
            verify_candidates, from_arrow_schema(_MATCH_SCHEMA).add(texts.schema["key"])
        )
    )

    unresolved = matches.select(
        "key", inline(arrays_zip("position", "hash", "in_passage"))
    )
    return matches.select("key", inline("passages")).union(
        _find_exact_duplicates(unresolved, settings)
    )


def _shared_signatures(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return (signature, key, position, count) for each run of ``count`` subsequences with a non-unique signature.

    Only the first occurrence in each batch slice is partitioned by signature. Later ones are already known to be
    shared and are spread across partitions, so even a signature found in a third of all documents causes no skew.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(settings.signatures * settings.hashes_per_signature).reshape(
            settings.signatures, -1
        )
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            shingles, offsets = hash_shingles(
                batch["text"].to_pylist(), settings.shingle_words
            )
            runs = [
                signatures(shingles, offsets, settings.min_shingles, band_seeds)
                for band_seeds in seeds
            ]
            signature, run_start, count = np.hstack(runs)
            doc_indices = np.searchsorted(offsets, run_start, side="right") - 1
            _, first_indices, occurrence_counts = np.unique(
                signature, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(signature), np.int64)
            partial_counts[first_indices] = occurrence_counts
            columns = {
                "signature": signature,
                "position": run_start - offsets[doc_indices],
                "count": count,
            }
            keys = {
                name: batch[name].take(doc_indices) for name in ("doc_id", "content")
            }
            yield pa.record_batch(columns | keys | {"stands_for": partial_counts})

    occurrences = texts.select("key.*", text_bytes()).mapInArrow(
        compute_signatures,
        "signature long, position long, count long, doc_id long, content long, stands_for long",
    )
    is_batch_duplicate = col("stands_for") == 0
    # A single numeric key sorts fastest. In-batch duplicates add 0 to the sum, so any window partition is safe.
    window = Window.partitionBy(
        when(is_batch_duplicate, xxhash64("content", "position")).otherwise(
            col("signature")
        )
    )
    shared = occurrences.withColumn(
        "shared", is_batch_duplicate | (F.sum("stands_for").over(window) > 1)
    ).where("shared")
    return shared.select(
        "signature", struct("doc_id", "content").alias("key"), "position", "count"
    )


def _with_first_occurrence(occurrences: DataFrame, value_col: str) -> DataFrame:
    """Keep the ``occurrences`` (key, position) whose ``value_col`` is in several documents, and add the ``first`` one.

    ``is_crowded`` flags values with three or more occurrences.
    """
    first_occurrences = occurrences.groupBy(value_col).agg(
        expr("min(struct(key, position)) AS first"),
        expr("max(key) AS last"),
        expr("count(*) > 2 AS is_crowded"),
    )
    # Materialize the aggregate so that Spark can split skewed join partitions.
    return occurrences.join(
        store(first_occurrences.where("first.key != last").drop("last")), value_col
    )


@stores_only_its_result
def _find_candidates(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the matching source chunks (``hits``) and candidate subsequences for each (document, source) pair.

    The source is the first document that contains a signature. ``crowded`` lists the subsequences whose signature
    occurs three or more times, including those of the first occurrence.
    """
    occurrences = _with_first_occurrence(
        store(_shared_signatures(texts, settings)), "signature"
    )
    occurrences = occurrences.selectExpr(
        "*", "first.key AS source", "struct(key, position) != first AS is_later"
    )
    return aggregate_by_document_keys(
        occurrences.where("is_later OR is_crowded"),
        ["key", "source"],
        expr(
            f"collect_set(first.position div {CHUNK_WORDS}) FILTER (WHERE is_later) AS hits"
        ),
        expr("collect_list(position) FILTER (WHERE is_later) AS positions"),
        expr("collect_list(count) FILTER (WHERE is_later) AS counts"),
        expr(
            "collect_list(struct(signature, position, count)) FILTER (WHERE is_crowded) AS crowded"
        ),
    )


def _extract_source_chunks(
    texts: DataFrame, candidates: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return (key, chunks) with the source chunks that each candidate needs. Each source text is split only once."""

    def surrounding_chunks(hit: Column) -> Column:
        # Subsequences with a signature end within two passage lengths. Look back one to find the duplicate's start.
        chunks_per_passage = math.ceil(settings.min_words / CHUNK_WORDS)
        return sequence(
            greatest(hit - chunks_per_passage, lit(0)), hit + 2 * chunks_per_passage
        )

    def extract_chunks(words: Column) -> Column:
        def build_chunk(chunk_index: Column) -> Column:
            chunk_text = array_join(
                F.slice(words, chunk_index * CHUNK_WORDS + 1, CHUNK_WORDS), " "
            )
            return struct(
                chunk_index.alias("chunk"), chunk_text.cast("binary").alias("words")
            )

        return transform("numbers", build_chunk)

    chunk = explode(
        array_distinct(flatten(transform("hits", surrounding_chunks)))
    ).alias("chunk")
    required_chunks = store(
        candidates.where("key != source").select("key", "source", chunk)
    )
    chunk_indices = required_chunks.groupBy(col("source").alias("key")).agg(
        collect_set("chunk").alias("numbers")
    )
    sources = texts.join(chunk_indices, "key").withColumnRenamed("key", "source")
    chunks = sources.select(
        "source", inline(let(words_of(col("text")), extract_chunks))
    )
    chunks_by_key = required_chunks.join(
        chunks.distinct(), ["source", "chunk"]
    ).groupBy("key")
    return chunks_by_key.agg(
        sort_array(collect_list(struct("source", "chunk", "words"))).alias("chunks")
    )


def _find_exact_duplicates(
    subsequences: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the key and ``Passage`` fields of each run of ``subsequences`` that occurs in an earlier document."""
    positions = collect_set("position")
    first_positions, last_positions = (
        sort_array(array_except(positions, collect_set(col("position") + step)))
        for step in (1, -1)
    )
    return (
        _with_first_occurrence(subsequences, "hash")
        .where("key != first.key AND NOT in_passage")
        .groupBy(
            "key",
            col("first.key").alias("source"),
            expr("first.position - position AS shift"),
        )
        .agg(first_positions.alias("start"), last_positions.alias("last"))
        .select("key", "source", "shift", inline(arrays_zip("start", "last")))
        .withColumn("end", col("last") + settings.min_words)
        .selectExpr(
            "key", "start", "end", "source.doc_id", "start + shift", "end + shift", "1D"
        )
    )


def _match_passages(
    text: bytes,
    chunks: list[dict] | None,
    positions: np.ndarray,
    counts: np.ndarray,
    settings: PassageSettings,
) -> tuple[list[Passage], np.ndarray, np.ndarray, np.ndarray]:
    """Align one text with its source chunks and return the ``_MATCH_SCHEMA`` fields.

    Only a subsequence that shares all its signatures can be an exact duplicate.
    """
    # Group consecutive chunks from the same source into excerpts.
    runs = groupby(
        enumerate(chunks or ()),
        key=lambda entry: (entry[1]["source"], entry[1]["chunk"] - entry[0]),
    )
    excerpts = [[chunk for _, chunk in run] for _, run in runs]
    texts = [
        text,
        *(b" ".join(chunk["words"] for chunk in excerpt) for excerpt in excerpts),
    ]
    hashes, offsets = hash_shingles(texts, settings.shingle_words)
    target, *sources = map(ShingleIndex, np.split(hashes, offsets[1:-1]))
    matches = []
    min_shingles = settings.min_shingles
    shingle_overlap = settings.shingle_words - 1
    is_unresolved = (
        np.bincount(concat_ranges(positions, counts), minlength=len(target.hashes))
        >= settings.signatures
    )
    for (first_chunk, *_), source in zip(excerpts, sources):
        source_id = first_chunk["source"]["doc_id"]
        source_offset = first_chunk["chunk"] * CHUNK_WORDS
        for (start, end), (source_start, source_end), similarity in find_similar_spans(
            target, source, min_shingles, settings.similarity
        ):
            matches.append(
                Passage(
                    start,
                    end + shingle_overlap,
                    source_id,
                    source_offset + source_start,
                    source_offset + source_end + shingle_overlap,
                    similarity,
                )
            )
            missing_prefix_sum = lengths_to_offsets(
                source.lacks(target.hashes[start:end])
            )
            is_unresolved[start : end - min_shingles + 1] &= (
                missing_prefix_sum[min_shingles:] > missing_prefix_sum[:-min_shingles]
            )

    passages = []
    in_passage = np.zeros(len(target.hashes), bool)
    for passage in sorted(matches, key=lambda passage: (passage.start, -passage.end)):
        if not passages or passage.end > passages[-1].end:
            passages.append(passage)
            in_passage[passage.start : passage.end - settings.min_words + 1] = True
    unresolved = np.flatnonzero(is_unresolved)
    return (
        passages,
        unresolved,
        hash_subsequences(target.hashes, unresolved, min_shingles),
        in_passage[unresolved],
    )


def _remove_passages(
    text: bytes | None, passages: Sequence[dict] | None
) -> tuple[int, bytes | None]:
    if not passages:
        return 0, text
    spaced_words = re.findall(rb"(?:\A\s+)?\S+\s*", text)
    keep_mask = np.ones(len(spaced_words), bool)
    for passage in passages:
        keep_mask[passage["start"] : passage["end"]] = False
    return np.count_nonzero(~keep_mask), b"".join(
        compress(spaced_words, keep_mask.tolist())
    )
