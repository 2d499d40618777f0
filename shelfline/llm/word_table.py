"""Word-level token cache: encode common words once per corpus and all other words once per task.

A word is a byte span between two boundaries shared by all common pre-tokenization patterns: before a space that
follows a visible character, and before a period or comma that follows an ASCII letter. The cache is purely an
optimization. It never changes a token id, and its size is bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    flatten_binary_array,
    lengths_to_offsets,
    build_binary_array,
)
from shelfline.llm.documents import sanitize_texts
from shelfline.scratch import short_lived_results, store

SLICE_BYTES = 2 << 20
# A word is common if it occurs at least twice in a sample of about this many documents, subject to the limits below.
SAMPLE_DOCUMENTS = 20_000
MAX_COMMON_WORDS = 400_000
MAX_COMMON_WORD_LENGTH = 64
# Task-local words are evicted once their total size exceeds this many bytes.
MAX_OWN_BYTES = 8 << 20

_ENCODED_WORDS_SCHEMA = pa.schema(
    {"word": pa.binary(), "ids": pa.list_(pa.int32()), "hash": pa.int64()}
)
_SPARK_HASH_SEED = 42


class CommonWords:
    """Words and their token ids, sorted by hash and broadcast separately so each step loads only what it needs."""

    def __init__(
        self,
        spark: SparkSession,
        encoded_words: pa.Table = _ENCODED_WORDS_SCHEMA.empty_table(),
    ):
        sorted_table = encoded_words.cast(_ENCODED_WORDS_SCHEMA).sort_by("hash")
        words, token_ids, hashes = (
            column.combine_chunks() for column in sorted_table.columns
        )
        self.words = spark.sparkContext.broadcast((words, hashes.to_numpy()))
        self.ids = spark.sparkContext.broadcast(token_ids)


class IndexedTexts(NamedTuple):
    """Texts encoded as word indices. Indices from ``known`` onward refer to ``new_words``, replacing older entries."""

    numbers: np.ndarray
    text_offsets: np.ndarray
    known: int
    new_words: pa.Array


class WordIndexer:
    """Assigns an index to each word seen by a task. Common words come first, and new words are appended."""

    def __init__(self, common_words: CommonWords):
        self._common = common_words
        self._forget()

    def number(self, texts: pa.Array) -> IndexedTexts:
        if self._own_bytes > MAX_OWN_BYTES:
            self._forget()
        words, text_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        num_known = len(self._words)
        unique_words = encoded.dictionary
        hashes = _hashes(unique_words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        indices = np.zeros(len(unique_words), np.int32)
        is_new = np.ones(len(unique_words), bool)
        if num_known:
            indices[order] = self._numbers[positions % num_known]
            # Verify each hash lookup against the word itself, so a collision only costs an extra encoding.
            is_new = pc.not_equal(self._words.take(indices), unique_words).to_numpy(
                zero_copy_only=False
            )[order]
        misses = order[is_new]
        positions = positions[is_new]
        indices[misses], new_words = np.arange(
            num_known, num_known + len(misses)
        ), unique_words.take(misses)
        self._words, self._own_bytes = (
            _extend_array(self._words, new_words),
            self._own_bytes + new_words.nbytes,
        )
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._numbers = np.insert(self._numbers, positions, indices[misses])
        return IndexedTexts(
            indices[encoded.indices], text_offsets, num_known, new_words
        )

    def _forget(self) -> None:
        self._words, self._hashes = self._common.words.value
        self._numbers, self._own_bytes = np.arange(len(self._words), dtype=np.int32), 0


class WordTokenCache:
    """Caches the token ids of the words indexed by a ``WordIndexer``."""

    def __init__(self, common_words: CommonWords):
        self._ids = common_words.ids.value

    def learn(self, num_known: int, new_ids: pa.ListArray) -> None:
        self._ids = _extend_array(self._ids[:num_known], new_ids)

    def spell(self, word_indices: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text."""
        return join_lists(self._ids.take(word_indices), text_offsets)


def join_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into a single list."""
    # An empty list array from the JVM lacks the single offset that flatten() reads.
    lists = lists if len(lists) else pa.array([], lists.type)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )


def find_common_words(
    docs: DataFrame, encode: Callable[[DataFrame], DataFrame], sample_size: int
) -> CommonWords:
    """Find up to ``MAX_COMMON_WORDS`` words that repeat in a sample of about ``sample_size`` documents.

    ``encode`` maps (word, text) rows to (word, ids) rows.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            yield pa.record_batch(
                _split_words(batch["text"])[0].value_counts().flatten(),
                names=["word", "n"],
            )

    spark = docs.sparkSession
    sample = sanitize_texts(
        docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    )
    words = sample.mapInArrow(count_words, "word binary, n long").filter(
        length("word") <= MAX_COMMON_WORD_LENGTH
    )
    # The rows are small but expensive to encode, so repartition to use every core.
    counts = (
        words.repartition(spark.sparkContext.defaultParallelism, "word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    encoded = encode(counts.filter("n > 1").selectExpr("word", "word AS text"))
    with short_lived_results():
        words_df = store(
            encoded.select("word", "ids", xxhash64("word").alias("hash")).limit(
                MAX_COMMON_WORDS
            )
        )
        return CommonWords(spark, words_df.toArrow())


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between words, for byte offsets 0 through ``len(data)`` inclusive."""
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (after == ord(" ")) | is_letter & (
        (after == ord(".")) | (after == ord(","))
    )
    return is_boundary


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word, matching the output of Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest,
        words.to_numpy(zero_copy_only=False),
        repeat(_SPARK_HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _extend_array(values: pa.Array, new_values: pa.Array) -> pa.Array:
    # Each copy is slightly too large to reuse previously freed buffers, which Arrow's pool would otherwise retain.
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays([values, new_values])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into that array."""
    data, text_offsets = flatten_binary_array(texts)
    is_boundary = word_boundary_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
