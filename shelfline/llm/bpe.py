"""Byte-level BPE tokenization from a rank file, with merges implemented as a fold in Spark higher-order functions.

Texts are encoded in a single stage, without a shuffle. Each task dictionary-encodes the words of its texts, Spark
applies the merges to the distinct words that the task has not seen yet, and a final step assembles each text's token
ids from its word indices. The most common words in the corpus are tokenized once up front, in the same way.
"""

from __future__ import annotations

import base64
import heapq
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    lengths_to_offsets,
    build_binary_array,
)
from shelfline.llm.documents import let, sanitize_texts
from shelfline.llm.word_table import (
    SAMPLE_DOCUMENTS,
    SLICE_BYTES,
    CommonWords,
    WordTokenCache,
    WordIndexer,
    find_common_words,
    join_lists,
)

# The pre-tokenization pattern of the GPT-2 family of vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The fold is quadratic in match length. Longer matches, such as embedded files, use an equivalent heap-based merge.
MAX_FOLD_MATCH_BYTES = 256
RANK_BUCKETS = 1 << 15

# A pair of adjacent tokens is packed into one integer: its merge rank and its start, middle and end offsets.
_OFFSET_BITS = 9
_NO_RANK = 1 << 32

# Intermediate row for a slice of texts: the fields of ``IndexedTexts``, with the pattern's matches in each new word.
_SLICE_SCHEMA = pa.schema(
    {
        "numbers": pa.binary(),
        "text_offsets": pa.binary(),
        "known": pa.int64(),
        "word_offsets": pa.binary(),
        "matches": pa.list_(
            pa.struct({"bytes": pa.binary(), "ids": pa.list_(pa.int32())})
        ),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, which are also merge ranks, and the pre-tokenization pattern. Tokens merge only within a match.

    Matches must not cross a word boundary as defined by ``word_table``. The published patterns satisfy this.
    """

    ranks: Mapping[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = GPT2_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file with a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Tokenize each row into (doc_id, ids, id_bytes), matching tiktoken on the full text without special tokens.

    ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers, the format that ``TokenIds`` expects.
    Null or empty text produces no ids. Invalid UTF-8 bytes are read as U+FFFD. Every row is encoded,
    regardless of its id, and duplicates are preserved. Empty input produces empty output.
    """
    no_common_words = CommonWords(docs.sparkSession)
    common_words = find_common_words(
        docs,
        lambda words: _encode(words, vocabulary, no_common_words),
        sample_documents,
    )
    return _encode(sanitize_texts(docs), vocabulary, common_words)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``. Nulls propagate, and an id that is too large raises."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = [tokens_by_id.get(rank, b"") for rank in range(vocabulary.size)]
    # Only strings can be concatenated in linear time. Both casts preserve the bytes, even if they are invalid UTF-8.
    with _large_array_literal(
        encoded_df.sparkSession, pa.array(tokens, pa.binary()), "array<string>"
    ) as token_lookup:
        joined = array_join(transform("ids", lambda rank: token_lookup[rank]), "")
        return encoded_df.withColumn("decoded", joined.cast("binary"))


@contextmanager
def _large_array_literal(
    spark: SparkSession, elements: pa.Array, data_type: str
) -> Iterator[Column]:
    """Yield a large array as a literal column for DataFrames built inside the ``with`` block.

    The array is passed through a session variable, which Spark constant-folds into a single packed buffer. ``lit``
    would create an object per element for every task, and include every element in each plan description.
    """
    name = f"system.session.literal_{uuid.uuid4().hex}"
    value = pa.ListArray.from_arrays([0, len(elements)], elements)
    spark.sql(f"DECLARE VARIABLE {name} {data_type}")
    try:
        value_df = spark.createDataFrame(pa.table({"value": value}))
        spark.sql(
            f"SET VARIABLE {name} = (SELECT CAST(value AS {data_type}) FROM {{row}})",
            row=value_df,
        )
        yield col(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def _rank_buckets(vocabulary: Vocabulary) -> pa.Array:
    """Bucket the token-to-rank map by CRC32, because Spark map lookups are linear scans."""
    buckets: list[list[tuple[bytes, int]]] = [[] for _ in range(RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        buckets[zlib.crc32(token) % RANK_BUCKETS].append((token, rank))
    return pa.array(buckets, pa.map_(pa.binary(), pa.int32()))


def _encode(
    texts_df: DataFrame, vocabulary: Vocabulary, common_words: CommonWords
) -> DataFrame:
    """Tokenize (label, text) rows into (label, ids, id_bytes) rows, where the label is the first column."""
    label = texts_df.schema[0]

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexer = WordIndexer(common_words)
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            word_indices, text_offsets, num_known, new_words = indexer.number(
                batch["text"]
            )
            matches, word_offsets = _matches(new_words, vocabulary)
            values = (
                word_indices.tobytes(),
                text_offsets.tobytes(),
                num_known,
                word_offsets.tobytes(),
                matches,
            )
            labels = pa.ListArray.from_arrays([0, len(batch)], batch[0])
            yield pa.record_batch(
                [[value] for value in values], _SLICE_SCHEMA
            ).append_column("labels", labels)

    def apply_merges(rank_map: Column) -> Column:
        def encode_match(match: Column) -> Column:
            return coalesce(
                match["ids"],
                let(match["bytes"], lambda data: _fold_merges(data, rank_map)),
            )

        return transform("matches", encode_match)

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_cache = WordTokenCache(common_words)
        for batch in batches:
            for (
                word_indices,
                text_offsets,
                num_known,
                word_offsets,
                match_ids,
                labels,
            ) in zip(*batch.columns):
                token_cache.learn(
                    num_known.as_py(),
                    join_lists(match_ids.values, np.frombuffer(word_offsets, np.int64)),
                )
                ids = token_cache.spell(
                    np.frombuffer(word_indices, np.int32),
                    np.frombuffer(text_offsets, np.int64),
                )
                id_bytes = build_binary_array(
                    ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
                )
                yield pa.record_batch(
                    {label.name: labels.values, "ids": ids, "id_bytes": id_bytes}
                )

    slices_df = texts_df.mapInArrow(
        index_words,
        from_arrow_schema(_SLICE_SCHEMA).add("labels", ArrayType(label.dataType)),
    )
    with _large_array_literal(
        texts_df.sparkSession, _rank_buckets(vocabulary), "array<map<binary, int>>"
    ) as rank_map:
        merged_df = slices_df.withColumn("matches", let(rank_map, apply_merges))
    return merged_df.mapInArrow(
        assemble_ids,
        texts_df.schema[:1]
        .add("ids", ArrayType(IntegerType()))
        .add("id_bytes", "binary"),
    )


def _matches(words: pa.Array, vocabulary: Vocabulary) -> tuple[list[tuple], np.ndarray]:
    """Pre-tokenize ``words``. Return the matches (as bytes, or token ids if too long) and each word's offset."""
    texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
    matches_per_word = list(map(regex.compile(vocabulary.pattern).findall, texts))
    matches = [
        (
            (match, None)
            if len(match) <= MAX_FOLD_MATCH_BYTES
            else (None, _merge_by_heap(match, vocabulary.ranks))
        )
        for match in map(str.encode, chain.from_iterable(matches_per_word))
    ]
    return matches, lengths_to_offsets([*map(len, matches_per_word)])


def _fold_merges(match: Column, rank_map: Column) -> Column:
    """Tokenize one match: starting from its bytes, merge the leftmost lowest-ranked pair until no pair has a rank.

    The accumulator holds a packed integer for each token and its successor, so its minimum is the next pair to merge.
    The last token is paired with a sentinel byte past the end, which never merges.
    """
    length = F.length(match)

    def lookup_rank(start: Column, end: Column) -> Column:
        token = substring(match, start + 1, end - start)
        return let(
            token,
            lambda token: rank_map[crc32(token).bitwiseAND(RANK_BUCKETS - 1)][token],
        )

    def pack_pair(start: Column, middle: Column, end: Column) -> Column:
        packed = coalesce(when(end <= length, lookup_rank(start, end)), lit(_NO_RANK))
        for offset in (start, middle, end):
            packed = shiftleft(packed, _OFFSET_BITS).bitwiseOR(offset)
        return packed

    def merge_pair(pairs: Column, best: Column) -> Column:
        start, middle, end = _offsets(best)

        def update_neighbor(pair: Column) -> Column:
            pair_start, _, pair_end = _offsets(pair)
            updated = when(
                pair_end == middle, pack_pair(pair_start, start, end)
            ).otherwise(pack_pair(start, end, pair_end))
            return when(middle.isin(pair_end, pair_start), updated).otherwise(pair)

        is_done = shiftright(best, 3 * _OFFSET_BITS) == _NO_RANK
        return when(is_done, pairs).otherwise(
            transform(array_remove(pairs, best), update_neighbor)
        )

    positions = sequence(lit(0), length - 1)
    initial = transform(positions, lambda i: pack_pair(i, i + 1, i + 2))
    merged = aggregate(
        positions,
        initial,
        lambda acc, _: let(array_min(acc), lambda best: merge_pair(acc, best)),
    )
    token_ids = transform(merged, lambda pair: lookup_rank(*_offsets(pair)[:2]))
    return let(
        lookup_rank(lit(0), length),
        lambda rank: when(rank.isNull(), token_ids).otherwise(array(rank)),
    )


def _offsets(pair: Column) -> list[Column]:
    shifted = [shiftright(pair, 2 * _OFFSET_BITS), shiftright(pair, _OFFSET_BITS), pair]
    return [bits.bitwiseAND((1 << _OFFSET_BITS) - 1) for bits in shifted]


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {i: i + 1 for i in range(len(word))}
    start_by_end = {i + 1: i for i in range(len(word))}
    heap = sorted(
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(len(word) - 1)
        if word[i : i + 2] in ranks
    )
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(middle := end_by_start.get(start)) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            for left, right in (
                (start_by_end.get(start), end),
                (start, end_by_start.get(end)),
            ):
                if None not in (left, right) and word[left:right] in ranks:
                    heapq.heappush(heap, (ranks[word[left:right]], left, right))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
