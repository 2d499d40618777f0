"""Tests for source targets, mix schedules, and the block, document and usage outputs. All texts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.jobs import source_mix_usage, build_training_mix
from shelfline.llm.mix_schedule import MixSchedule, permute, source_targets
from shelfline.llm.mixing import PackedSources
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table_rows, words


def reference_targets(sizes, weights, total) -> list[float]:
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        scale = (total - sum(2 * sizes[i] for i in capped)) / (uncapped_weight or 1)
        targets = [
            2 * size if i in capped else scale * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 5)), min_size=1),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_source_targets_match_iterative_redistribution(sources, scale):
    sizes, weights = zip(*sources)
    total = scale * sum(sizes)
    assert source_targets(sizes, weights, total, 2) == pytest.approx(
        reference_targets(sizes, weights, total)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_distinct_permutation_per_key(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (7, 2**63)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 16 or list(perm_a) != list(perm_b) != sorted(perm_b)


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    schedule = MixSchedule(
        np.array([100_005, 0, 300_000]), np.array([150_000, 0, 50_003]), 10, 100, seed=0
    )
    shards = [schedule.slots(shard) for shard in range(schedule.shards)]
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert list(np.bincount(slots["source_number"], slots["n_words"])) == [
        150_000,
        0,
        50_003,
    ]
    assert len(set(zip(slots["source_number"], slots["epoch"], slots["block"]))) == len(
        slots["slot"]
    )
    assert {len(shard["slot"]) for shard in shards} <= {99, 100}
    counts = [np.count_nonzero(shard["source_number"]) for shard in shards]
    assert np.std(counts) == pytest.approx((100 * 0.25 * 0.75) ** 0.5, rel=0.25)
    # One sixth of the last source is sampled, spread across its full block range.
    assert np.mean(slots["block"][slots["source_number"] == 2]) == pytest.approx(
        15_000, rel=0.05
    )


def test_blocks_documents_and_usage_have_consistent_word_counts(spark):
    # Each word encodes its document ID and position.
    rows = [
        (
            n,
            " ".join(f"{n}:{i}" for i in range(n * 7 % 60)),
            [None, "a", "b", "b"][n % 4],
        )
        for n in range(80)
    ]
    mix = PackedSources(documents(spark, rows), block_words=16).mix(
        {None: 3, "a": 2, "b": 1}, 2_400, 2, shard_blocks=9
    )
    blocks = mix.blocks().collect()
    passages = mix.documents().collect()
    counts = Counter(word for block in blocks for word in block.words)
    assert (
        counts == Counter(word for row in passages for word in row.text.split())
        and max(counts.values()) == 2
    )
    assert all(row.text in rows[row.doc_id][1] for row in passages)
    usage = mix.usage().collect()
    assert Counter(int(word.split(":")[0]) for word in counts.elements()) == Counter(
        {r.doc_id: r.taken for r in usage}
    )
    assert abs(counts.total() - 2_400) <= 1
    assert (
        len({block[:2] for block in blocks}) == len(blocks)
        and sum(len(block.words) != 16 for block in blocks) <= 6
    )


def test_mix_of_edge_case_rows_is_order_independent(spark):
    rows = [
        (doc_id, text, ["é", None, "z", ""][n % 4])
        for n, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ] * 2
    docs = documents(spark, rows)
    mix = build_training_mix(docs)
    assert list(mix.sources.sizes) == ["", "z", "é", None]
    usage = mix.usage().collect()
    mixed_docs = mix.documents()
    assert Counter((row.doc_id, row["size"]) for row in usage) == Counter(
        (i, len(words(text))) for i, text, _ in rows
    )
    assert Counter(usage) == Counter(
        build_training_mix(documents(spark, rows[::-1])).usage().collect()
    )
    assert mixed_docs.dtypes == docs.dtypes
    assert (
        sum(len(words(row.text)) for row in mixed_docs.collect())
        == sum(row.taken for row in usage)
        > 0
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mix(spark, rows):
    mix = build_training_mix(documents(spark, rows))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(
        rows
    ) and mix.documents().count() == 0


def test_each_source_meets_its_target_on_extract(spark, extract):
    result = {row.doc_id: row for row in source_mix_usage(spark, extract).collect()}
    by_source = defaultdict(list)
    for doc_id, text, source in table_rows(
        extract, "documents", "doc_id", "text", "source"
    ):
        assert (
            result[doc_id].taken <= 2 * result[doc_id]["size"] == 2 * len(words(text))
        )
        by_source[source].append(result[doc_id])
    groups = [by_source[source] for source in sorted(by_source)]
    sizes = [sum(row["size"] for row in group) for group in groups]
    targets = reference_targets(
        sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes)
    )
    for group, size, target in zip(groups, sizes, targets):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in group
        )
        assert abs(sum(row.taken for row in group) - target) <= 0.5
