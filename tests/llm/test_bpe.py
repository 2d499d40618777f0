"""Tests for byte-level BPE, using tiktoken as the reference implementation. All texts are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
import tiktoken

from shelfline.llm.bpe import Vocabulary, decode, encode
from shelfline.llm.jobs import RANK_FILE, bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    table_rows,
    tokenizer_file,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, rows, vocabulary, **encode_kwargs):
    encoded = encode(documents(spark, rows), vocabulary, **encode_kwargs).drop(
        "id_bytes"
    )
    result = decode(encoded, vocabulary).collect()
    reference_encode = reference_encoder(vocabulary)
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in result
    ) == Counter(
        (doc_id, tuple(reference_encode(text)), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_case_and_random_texts(spark, file):
    rng = Random(1)
    fragments = [
        *"ab e'st1 \n\t\r.é日本🙂\x1c\x85\xa0٣",
        "'ll",
        "  ",
        "<|endoftext|>",
        "n\N{COMBINING TILDE}",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [(n, "".join(rng.choices("etaoin", k=n))) for n in (255, 256, 257, 5_000)]
    assert_round_trip(
        spark, EDGE_CASE_ROWS + rows, Vocabulary.from_rank_file(tokenizer_file(file))
    )


def test_round_trips_with_alternative_split_pattern(spark):
    pattern = r"'(?i:[sdmt]|ll|ve|re)|[^\r\n\pL\pN]?+\pL++|\pN{1,3}+| ?[^\s\pL\pN]++[\r\n]*+|\s*[\r\n]|\s+(?!\S)|\s"
    rng = Random(3)
    ranks = Vocabulary.from_rank_file(tokenizer_file(RANK_FILE)).ranks
    rows = [(n, "".join(rng.choices("ab e'S12  \n\r.,é\xa0", k=n))) for n in range(200)]
    assert_round_trip(spark, rows, Vocabulary(ranks, pattern), sample_documents=50)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    (row,) = encode(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"),
        Vocabulary(SINGLE_BYTES),
    ).collect()
    assert bytes(row.ids).decode() == "a\N{REPLACEMENT CHARACTER}"


def test_round_trips_with_shuffled_ranks_and_unreachable_tokens(spark):
    rng = Random(2)
    tokens = rng.sample(
        [
            bytes(token)
            for size in (2, 3, 4, 5)
            for token in product(b"ab", repeat=size)
        ],
        35,
    )
    vocabulary = Vocabulary(
        SINGLE_BYTES
        | {token: rank for rank, token in enumerate([*tokens, b"xyz"], 300)}
    )
    rows = [(n, "".join(rng.choices("ab", k=n))) for n in (*range(60), 400)] + [
        (-1, "xyz"),
        (-2, "xyzz"),
    ]
    assert_round_trip(spark, rows, vocabulary)


@pytest.mark.parametrize("sample_documents", [0, 9])
def test_word_cache_eviction_does_not_change_token_ids(
    spark, setting, monkeypatch, sample_documents
):
    monkeypatch.setattr("shelfline.llm.word_table.MAX_OWN_BYTES", 80)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rows = [(n, f"ab {n} ab {n % 5} {n % 11}" if n % 7 else "") for n in range(90)]
    assert_round_trip(
        spark,
        rows,
        Vocabulary(SINGLE_BYTES | {b"ab": 256}),
        sample_documents=sample_documents,
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert_round_trip(spark, [], Vocabulary(SINGLE_BYTES))
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_digests_match_reference_on_extract(spark, extract):
    reference_encode = reference_encoder(
        Vocabulary.from_rank_file(tokenizer_file(RANK_FILE))
    )
    rows = table_rows(extract, "documents", "doc_id", "text")
    encoded = [(i, np.array(reference_encode(text), "<u4"), text) for i, text in rows]
    expected = [
        (i, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for i, ids, text in encoded
    ]
    assert sorted(bpe_round_trip(spark, extract).collect()) == sorted(expected)


def test_plan_has_no_shuffle_or_inlined_vocabulary(spark, extract):
    plan = get_executed_plan(bpe_round_trip(spark, extract))
    assert "aggregate(" in plan and "Exchange" not in plan and len(plan) < 100_000
