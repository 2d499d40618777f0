"""Tests for aligning near-duplicates with both substitutions and deletions. All texts are synthetic."""

from random import Random
from unittest.mock import patch

import numpy as np

from shelfline.llm.alignment import CandidateBatch, ShingleIndex, find_similar_spans
from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.compact_windows import hash_shingles
from tests.llm.corpus import replace_words, generate_text
from tests.llm.test_passages import cleaned


def test_finds_edited_passages_around_deleted_paragraph(spark):
    first = generate_text(1, 70)
    second = generate_text(2, 70)
    result = cleaned(
        spark,
        [
            (1, f"{first} {generate_text(3, 30)} {second}"),
            (2, f"{replace_words(first, 35)} {replace_words(second, 35)}"),
        ],
    )
    assert result[2][1:] == (
        [(0, 70, 1, 0, 70, 61 / 71), (70, 140, 1, 100, 170, 61 / 71)],
        140,
        "",
    )


def test_copy_with_deleted_sentence_matches_as_single_passage(spark):
    first = generate_text(1, 45)
    second = generate_text(2, 45)
    result = cleaned(
        spark,
        [(1, f"{first} {generate_text(3, 10)} {second}"), (2, f"{first} {second}")],
    )
    assert result[2].passages == [(0, 90, 1, 0, 100, 82 / 100)]


def test_spans_cover_all_brute_force_matches():
    for seed in range(100):
        rng = Random(seed)
        original = generate_text(seed, 180)
        edited_words = replace_words(
            original, *rng.sample(range(180), rng.randrange(2, 8))
        ).split()
        for start in rng.sample(range(150), 2):
            del edited_words[start : start + rng.randrange(20)]
        hashes, offsets = hash_shingles(
            [" ".join(edited_words).encode(), original.encode()], 5
        )
        hashes_per_text = np.split(hashes, offsets[1:-1])
        text, source = (text_hashes.tolist() for text_hashes in hashes_per_text)
        shared = [
            (i, source.index(value)) for i, value in enumerate(text) if value in source
        ]
        expected = set()
        # Shingles are unique within a text, and shared shingles appear in the same order in both.
        for first, (a, c) in enumerate(shared):
            for num_shared, (b, d) in enumerate(shared[first:], 1):
                if (
                    min(b - a, d - c) >= 45
                    and num_shared / (b - a + d - c + 2 - num_shared) >= 0.8
                ):
                    expected.update(range(a, b + 1))
        assert {
            i
            for span, _, _ in find_similar_spans(
                *map(ShingleIndex, hashes_per_text), 46, 0.8
            )
            for i in range(*span)
        } >= expected


def make_shingles(values) -> ShingleIndex:
    return ShingleIndex(np.array(values, np.uint64))


def test_skips_pairwise_comparison_for_dissimilar_repetitive_texts():
    text, dissimilar, similar = (
        make_shingles([*range(shift, shift + 30)] * 20) for shift in (0, 5, 3)
    )
    with patch.object(
        ShingleIndex, "distinct", autospec=True, side_effect=ShingleIndex.distinct
    ) as distinct_spy:
        assert list(find_similar_spans(text, dissimilar, 46, 0.8)) == []
    assert distinct_spy.call_count == 0
    assert [
        similarity for _, _, similarity in find_similar_spans(text, similar, 46, 0.8)
    ] == [27 / 33]


def test_candidate_batch_prunes_dissimilar_texts_with_enough_shared_shingles():
    texts = [
        make_shingles([1_000 + i if 20 <= i < 20 + edits else i for i in range(50)])
        for edits in (9, 5, 8, 30)
    ]
    candidates = CandidateBatch(texts, np.arange(4) * 100, 46, 0.8)
    assert candidates.worth_aligning(np.arange(50, dtype=np.uint64), 0, np.less) == [1]


def test_candidate_batch_keeps_all_texts_with_match_at_target_position():
    def make_variant(rng: Random) -> ShingleIndex:
        values = [
            rng.randrange(1_000) if rng.random() < 0.1 else i
            for i in range(60)
            if rng.random() > 0.03
        ]
        rotation = rng.choice([0, 0, rng.randrange(50)])
        return make_shingles(values[rotation:] + values[:rotation])

    for seed in range(100):
        rng = Random(seed)
        texts, target_cumsum = [
            make_variant(rng) for _ in range(6)
        ], lengths_to_offsets([rng.random() < 0.02 for _ in range(600)])
        candidates = CandidateBatch(texts, np.arange(6) * 100, 15, 0.8)
        for first in range(5):
            source = make_variant(rng)
            selected = candidates.worth_aligning(
                source.hashes,
                first,
                lambda starts, lasts: target_cumsum[starts] < target_cumsum[lasts + 1],
            )
            for text_index in set(range(first, 6)).difference(selected):
                for (start, end), _, _ in find_similar_spans(
                    texts[text_index], source, 15, 0.8
                ):
                    assert (
                        target_cumsum[text_index * 100 + start]
                        == target_cumsum[text_index * 100 + end]
                    )
