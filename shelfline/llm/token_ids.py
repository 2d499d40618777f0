"""Tokenize documents with a Hugging Face ``tokenizer.json`` and pack the token ids for storage."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from shelfline.llm.arrays import (
    slice_batches_by_bytes,
    flatten_binary_array,
    lengths_to_offsets,
    build_binary_array,
)
from shelfline.llm.documents import sanitize_texts
from shelfline.llm.word_table import (
    SAMPLE_DOCUMENTS,
    SLICE_BYTES,
    WordTokenCache,
    WordIndexer,
    find_common_words,
    word_boundary_mask,
)

WORDS_PER_RUN = 200

# Maps a batch of texts to their token ids. Each task creates one encoder and reuses it.
Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenIds:
    """Tokenized ``rows`` of (doc_id, id_bytes). ``id_bytes`` packs ``id_type`` values below ``vocabulary_size``."""

    rows: DataFrame
    vocabulary_size: int
    id_type: np.dtype = np.dtype("<u4")


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> TokenIds:
    """Return the ids the tokenizer produces for each full text without adding special tokens, followed by ``eos_id``.

    A null or empty text yields only the EOS id. Invalid UTF-8 is replaced with U+FFFD. Every row is encoded
    regardless of its id, including duplicates. Empty input gives empty output.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary_size = max(*tokenizer.get_vocab().values(), eos_id) + 1
    id_type = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    if _supports_per_word_encoding(json.loads(tokenizer.to_str())):
        create_encoder = _word_encoder_factory(
            broadcast_tokenizer, docs, sample_documents
        )
    else:
        create_encoder = _text_encoder_factory(broadcast_tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = create_encoder()
        for batch in slice_batches_by_bytes(batches, "text", SLICE_BYTES):
            ids = encode_texts(batch["text"])
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy().astype(id_type), offsets[1:], eos_id
            )
            packed = build_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "id_bytes": packed})

    return TokenIds(
        sanitize_texts(docs).mapInArrow(encode, "doc_id long, id_bytes binary"),
        vocabulary_size,
        id_type,
    )


def _text_encoder_factory(tokenizer: Broadcast) -> Callable[[], Encoder]:
    def encode(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.value.encode(text.decode(), add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return lambda: encode


def _word_encoder_factory(
    tokenizer: Broadcast, docs: DataFrame, sample_documents: int
) -> Callable[[], Encoder]:
    """Return a factory for encoders that tokenize only words absent from both the common words and the task's cache."""
    vocab = tokenizer.value.get_vocab()
    token_lengths = np.bincount([*vocab.values()], [*map(len, vocab)]).astype(np.int64)

    def encode_words(words: pa.Array) -> pa.Array:
        # Concatenate words that the tokenizer would split again, then recover word boundaries from token lengths.
        data, offsets = flatten_binary_array(words)
        runs = build_binary_array(
            data,
            offsets[
                ~word_boundary_mask(data)[offsets]
                | (np.arange(len(offsets)) % WORDS_PER_RUN == 0)
            ],
        )
        texts = runs.cast(pa.string()).to_pylist()
        encode = tokenizer.value.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets), ids
        )

    encode_udf = arrow_udf(encode_words, "array<int>")
    common_words = find_common_words(
        docs,
        lambda df: df.select("word", encode_udf("text").alias("ids")),
        sample_documents,
    )

    def create_encoder() -> Encoder:
        indexer = WordIndexer(common_words)
        token_cache = WordTokenCache(common_words)

        def encode(texts: pa.Array) -> pa.ListArray:
            word_indices, text_offsets, known, new_words = indexer.number(texts)
            token_cache.learn(known, encode_words(new_words))
            return token_cache.spell(word_indices, text_offsets)

        return encode

    return create_encoder


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, where no token spans two words and no byte is dropped."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_supported = all(
        token["content"].isascii()
        and not set(token["content"]) & set(" .,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        (config["normalizer"], pre_tokenizer.get("type"), model["type"])
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and added_tokens_supported
    )
