"""Tests for Huffman codes against brute force and token files against `tokenizers`. All texts are synthetic."""

import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.folders import Folder
from shelfline.llm.huffman import CanonicalCode, code_lengths
from shelfline.llm.jobs import TOKENIZER_FILE, token_file_round_trip
from shelfline.llm.token_files import TokenFiles
from shelfline.llm.token_ids import tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table_rows,
    tokenizer_file,
)


def reference_encoder(filename: str = TOKENIZER_FILE, end_id: int = 0):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


@pytest.fixture
def write(spark, tmp_path):
    def write_token_files(
        rows, filename=TOKENIZER_FILE, end_id=0, **options
    ) -> TokenFiles:
        folder = Folder(spark, str(tmp_path / "tokens"))
        tokens = tokenize(
            documents(spark, rows),
            tokenizer_file(filename),
            end_id,
            sample_documents=len(rows) // 2,
        )
        TokenFiles(folder).write(tokens, **options)
        return TokenFiles(folder)

    return write_token_files


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=8), st.integers(3, 6))
def test_length_limited_codes_are_optimal(counts, max_length):
    counts = np.array(sorted(counts, reverse=True))
    candidates = combinations_with_replacement(range(1, max_length + 1), len(counts))
    min_bits = min(
        counts @ lengths
        for lengths in candidates
        if sum(0.5**length for length in lengths) <= 1
    )
    lengths = code_lengths(counts, max_length)
    assert (
        counts @ lengths == min_bits
        and lengths.max() <= max_length
        and (0.5**lengths).sum() == 1
    )


def test_canonical_codes_are_ordered_by_length_then_symbol():
    bits, checkpoints = CanonicalCode([2, 1, 0, 3, 3]).encode(
        np.array([1, 0, 3, 4, 1]), block_length=2
    )
    assert (f"{int.from_bytes(bits):016b}", list(checkpoints)) == (
        "0" "10" "110" "111" "0" "000000",
        [0, 3, 9],
    )
    with pytest.raises(ValueError, match="cannot have codes"):
        code_lengths(np.ones(5, np.int64), 2)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 39), max_size=300),
    st.integers(1, 40),
    st.sampled_from([6, 25]),
)
def test_blocks_decode_independently_from_checkpoints(
    symbols, block_length, max_length
):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), max_length))
    bits, checkpoints = code.encode(np.array(symbols, np.int64), block_length)
    blocks = [
        code.decode(bits, [checkpoint], block_length)[0] for checkpoint in checkpoints
    ]
    assert [symbol for block in blocks for symbol in block][: len(symbols)] == symbols


@pytest.mark.parametrize(
    ("file", "end_id"), [(TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_and_random_texts_round_trip_in_doc_id_order(write, file, end_id):
    rng = Random(1)
    fragments = [
        *"ab e'sT1 \n\t\r.,éß日🙂\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((-n, "".join(rng.choices(fragments, k=n))) for n in range(300)),
    ]
    result = sorted(
        write(rows, file, end_id, segment_tokens=999).read().collect(),
        key=lambda row: row.start,
    )
    encode = reference_encoder(file, end_id)
    assert Counter((row.doc_id, bytes(row.ids)) for row in result) == Counter(
        (i, encode(t).tobytes()) for i, t in rows
    )
    assert [row.doc_id for row in result] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]


def test_read_range_returns_requested_tokens(write):
    rows = [(n, generate_text(n, 30)) for n in range(30)]
    files = write(rows, block_tokens=16, segment_tokens=200)
    encode = reference_encoder()
    all_token_ids = np.concatenate([encode(text) for _, text in rows]).tolist()
    for start, end in [
        (0, 1),
        (15, 17),
        (190, 1_500),
        (7, 7),
        (len(all_token_ids) - 3, 10**9),
    ]:
        chunks = sorted(files.read_range(start, end).collect())
        assert [i for chunk in chunks for i in chunk.ids] == all_token_ids[start:end]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "one symbol"]
)
def test_handles_empty_corpus_and_empty_texts(write, rows):
    assert sorted(row[:3] for row in write(rows).read().collect()) == [
        (i, i - 1, 1) for i, _ in rows
    ]


def test_compressed_size_is_close_to_entropy(spark, write):
    rows = [(n, generate_text(n, 2_000)) for n in range(10)]
    encode = reference_encoder()
    counts = np.unique(
        np.concatenate([encode(text) for _, text in rows]), return_counts=True
    )[1]
    stored_bits = (
        spark.read.parquet(f"{write(rows).folder}/segments")
        .selectExpr("sum(bit_length(bits))")
        .first()[0]
    )
    assert stored_bits < 1.01 * -(counts @ np.log2(counts / counts.sum()))


def test_round_trip_checksums_match_reference_on_extract(spark, extract):
    encode = reference_encoder()
    offset = 0
    expected = []
    for doc_id, text in sorted(table_rows(extract, "documents", "doc_id", "text")):
        token_ids = encode(text)
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(token_file_round_trip(spark, extract).collect()) == expected
