"""Tests for compact windows and passage deduplication against brute-force enumeration. All texts are synthetic."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.alignment import ShingleIndex, find_similar_spans
from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.compact_windows import compact_windows, hash_shingles, signatures
from shelfline.llm.jobs import repeated_passages
from shelfline.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    fold_case,
    generate_text,
    table_rows,
    words,
)


def cleaned(spark, rows) -> dict:
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }


def jaccard(left, right) -> float:
    return len(set(left) & set(right)) / len(set(left) | set(right))


def windows(values, length) -> list[tuple]:
    return [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_long_subsequence_maps_to_one_window_with_same_minimum(texts, min_length):
    values = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets([*map(len, texts)])
    result = list(zip(*compact_windows(values << 32, offsets, min_length)))
    for doc_start, doc_end in pairwise(offsets):
        for i, j in (
            (i, j)
            for i in range(doc_start, doc_end)
            for j in range(i + min_length, doc_end + 1)
        ):
            ((start, pos, end),) = [
                (start, pos, end)
                for start, pos, end in result
                if start <= i <= pos < j <= end
            ]
            assert (
                values[pos] == values[i:j].min()
                and doc_start <= start
                and end <= doc_end
            )


@settings(deadline=None, database=None, max_examples=300)
@given(st.randoms(use_true_random=True))
def test_aligned_spans_are_similar_and_cover_all_exact_duplicates(rng):
    parts = [
        rng.choices(range(rng.choice([4, 500])), k=rng.randrange(25)) for _ in range(6)
    ]
    text, source = (sum(rng.choices(parts, k=5), []) for _ in range(2))
    matches = list(
        find_similar_spans(
            *(ShingleIndex(np.array(seq, np.uint64)) for seq in (text, source)), 10, 0.8
        )
    )
    for (a, b), (c, d), similarity in matches:
        assert (
            min(b - a, d - c) >= 10
            and similarity == jaccard(text[a:b], source[c:d]) >= 0.8
        )
    repeated = {
        i + j
        for i, window in enumerate(windows(text, 10))
        if window in windows(source, 10)
        for j in range(10)
    }
    assert repeated <= {i for span, _, _ in matches for i in range(*span)}


def test_removes_duplicates_of_at_least_fifty_words_from_later_document(spark):
    long = generate_text(1, 50)
    short = generate_text(2, 49)
    rows = [
        (7, f"\tBefore\n{long.replace('a', 'A')}  after. "),
        (3, f"{generate_text(3, 200)} {long} x {short} y"),
        (9, short),
    ]
    result = cleaned(spark, rows)
    assert result[7][1:] == ([(1, 51, 3, 200, 250, 1.0)], 50, "\tBefore\nafter. ")
    assert [result[doc_id][1:] for doc_id, _ in rows[1:]] == [
        ([], 0, text) for _, text in rows[1:]
    ]


def test_near_duplicate_recall_at_length_and_similarity_thresholds(spark):
    rng, rows = Random(1), []
    for n in range(200):
        passage = generate_text(n, 50).split()
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(1_000 + n, 40),
                        *passage,
                        generate_text(2_000 + n, 40),
                    ]
                ),
            )
        )
        passage[rng.randrange(5, 45)] = "changed"
        rows.append(
            (
                1_000 + n,
                " ".join(
                    [
                        generate_text(3_000 + n, 40),
                        *passage,
                        generate_text(4_000 + n, 40),
                    ]
                ),
            )
        )
    matches = [
        (doc_id, passage)
        for doc_id, row in cleaned(spark, rows).items()
        for passage in row.passages
    ]
    assert all(
        passage == (40, 90, doc_id - 1_000, 40, 90, 41 / 51)
        for doc_id, passage in matches
    )
    assert len(matches) >= 0.9 * 200


def test_frequent_passage_is_retained_only_in_first_document(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n % 90)} {generate_text(-7, 60)} {generate_text(1_000 + n, 5)}",
        )
        for n in range(10, 400)
    ]
    removed_counts = {
        doc_id: row.removed_words for doc_id, row in cleaned(spark, rows).items()
    }
    assert removed_counts == {10: 0} | dict.fromkeys(range(11, 400), 60)


def test_earlier_partial_match_does_not_mask_later_duplicates(spark):
    rows = []
    for n in range(40):
        passage = generate_text(n, 51)
        truncated = " ".join(passage.split()[1:50])
        rows += [
            (n, f"{truncated} {generate_text(100 + n, 9)}"),
            (100 + n, passage),
            (200 + n, f"x {passage}"),
        ]
    matches = {
        doc_id: row.passages
        for doc_id, row in cleaned(spark, rows).items()
        if row.passages
    }
    assert matches == {200 + n: [(1, 52, 100 + n, 0, 51, 1.0)] for n in range(40)}


def test_detects_near_duplicate_of_later_variant(spark):
    rows = []
    for n in range(200):
        passage = generate_text(n, 50)
        rows += [
            (n, replace_words(passage, 12)),
            (1_000 + n, passage),
            (2_000 + n, replace_words(passage, 35)),
        ]
    matches = {
        doc_id: row.passages
        for doc_id, row in cleaned(spark, rows).items()
        if doc_id >= 2_000 and row.passages
    }
    assert all(
        passages == [(0, 50, doc_id - 1_000, 0, 50, 41 / 51)]
        for doc_id, passages in matches.items()
    )
    assert len(matches) >= 0.9 * 200


def test_recall_on_many_variants_against_all_pairs_comparison(spark):
    rng, passage = Random(1), generate_text(1, 50)
    texts = sorted(
        {
            replace_words(passage, *rng.sample(range(5, 45, 5), rng.randint(2, 6)))
            for _ in range(400)
        }
    )
    rng.shuffle(texts)
    shingles = [windows(text.split(), 5) for text in texts]
    hashes, offsets = hash_shingles([text.encode() for text in texts], 5)
    sigs = np.column_stack(
        [
            signatures(hashes, offsets, 46, seeds)[0]
            for seeds in ((0, 1), (2, 3), (4, 5))
        ]
    )
    similar_pairs = [
        (i, j)
        for i in range(len(texts))
        for j in range(i)
        if jaccard(shingles[i], shingles[j]) >= 0.8
    ]
    duplicates = {i for i, _ in similar_pairs}
    detectable = {i for i, j in similar_pairs if (sigs[i] == sigs[j]).any()}
    detected = {
        doc_id
        for doc_id, row in cleaned(spark, enumerate(texts)).items()
        if row.passages
    }
    assert len(detected) >= 0.95 * len(duplicates) > 0
    assert detectable <= detected <= duplicates


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[9][1]
    other_text = EDGE_CASE_ROWS[8][1]
    result = remove_repeated_passages(
        documents(spark, [*EDGE_CASE_ROWS, (10_000, long_text), (10_001, other_text)])
    ).collect()
    # One text appears with both a null and a non-null ID. Nulls sort first, so the null-ID copy is retained.
    expected = [
        (doc_id, "" if (doc_id, text) == (9_100, generate_text(-3, 80)) else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*expected, (10_000, ""), (10_001, "")]
    )
    assert cleaned(spark, []) == {}


def test_removes_all_exact_duplicates_without_false_positives_on_extract(
    spark, extract
):
    texts = {
        doc_id: words(fold_case(text))
        for doc_id, text in table_rows(extract, "documents", "doc_id", "text")
    }
    result = sorted(repeated_passages(spark, extract).collect())
    first_doc_by_hash = {}
    assert [row.doc_id for row in result] == sorted(texts)
    for row in result:
        tokens, removed = texts[row.doc_id], {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        for start, window in enumerate(windows(tokens, 50)):
            if first_doc_by_hash.setdefault(hash(window), row.doc_id) != row.doc_id:
                assert removed.issuperset(range(start, start + 50))
        for start, end, source_id, source_start, source_end, similarity in row.passages:
            spans = tokens[start:end], texts[source_id][source_start:source_end]
            assert (
                source_id < row.doc_id
                and similarity == jaccard(*(windows(span, 5) for span in spans)) >= 0.8
            )
        assert words(fold_case(row.text)) == [
            word for i, word in enumerate(tokens) if i not in removed
        ]
