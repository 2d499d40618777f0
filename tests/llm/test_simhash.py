"""Tests for SimHash near-duplicate groups against an all-pairs comparison. All texts are synthetic."""

from collections import Counter, defaultdict
from itertools import chain, combinations
from random import Random

import pytest
import xxhash

from shelfline.llm.jobs import simhash_components
from shelfline.llm.simhash import (
    block_masks,
    near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    assign_blocking_keys,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    fold_case,
    generate_text,
    table_rows,
    words,
)

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    tokens = words(fold_case(text))
    shingles = [
        " ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def expected_groups(rows) -> list[list[tuple]]:
    """Return each near-duplicate group as a list of (doc_id, fingerprint, minimum doc_id) tuples."""
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    hashes = [fingerprint for _, fingerprint in hashed_rows]
    groups = []
    for component in connected_components(hashes, close_pairs(hashes)):
        members = [row for row in hashed_rows if row[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        groups.append([(*member, min_doc_id) for member in members])
    return groups


ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(n % 4, 400) + " " + generate_text(n, n % 7))
        for n in range(40)
    ),
]


def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark):
    result = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    expected = Counter(chain(*expected_groups(ROWS)))
    assert (
        Counter(
            (key.doc_id, bits & ALL_BITS, canonical.doc_id)
            for key, bits, canonical in result
        )
        == expected
    )


def test_groups_match_reference_on_extract(spark, extract):
    expected = chain(
        *expected_groups(table_rows(extract, "documents", "doc_id", "text"))
    )
    assert sorted(simhash_components(spark, extract).collect()) == sorted(
        (d, f"{f:016x}", c) for d, f, c in expected
    )


def test_deduplication_retains_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_docs.collect()) == Counter(
        group[0][2] for group in expected_groups(ROWS)
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_any_three_bit_flips_leave_a_blocking_key_unchanged():
    masks = block_masks(3)
    for flipped in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in flipped)
        assert any(not mask & flip_mask for mask in masks)


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 1024), (3, 16), (1, 16)])
def test_dense_cluster_yields_exact_components_with_bounded_edge_count(
    spark, distance, tile_size
):
    rng = Random(1)
    dense_cluster = {rng.getrandbits(10) for _ in range(600)}
    chains = {-1 << 20 ^ ((1 << step) - 1) << 22 for step in (0, 3, 6, 9, 13, 16, 17)}
    hashes = (
        dense_cluster | chains | {rng.getrandbits(64) - (1 << 63) for _ in range(100)}
    )
    fingerprints = spark.createDataFrame(
        [(bits,) for bits in hashes], "fingerprint long"
    )
    edges = near_duplicate_edges(fingerprints, distance, tile_size).collect()
    pairs = close_pairs(hashes, distance)
    assert connected_components(hashes, edges) == connected_components(hashes, pairs)
    assert len(edges) <= 8 * len(hashes)


def test_splitting_skewed_keys_preserves_all_near_duplicate_pairs(spark):
    rng = Random(2)
    varying_bits = [-1 << 63, *(1 << bit for bit in range(46, 63))]
    hashes = {
        sum(bit for bit in varying_bits if rng.random() < 0.5) for _ in range(500)
    }
    fingerprints = spark.createDataFrame(
        [(bits,) for bits in hashes], "fingerprint long"
    )
    pairs = close_pairs(hashes)
    keys_by_hash = defaultdict(set)
    block_sizes = Counter()
    for block, _, bits in assign_blocking_keys(
        fingerprints, 3, tile_size=8, tiles_per_key=2
    ).collect():
        keys_by_hash[bits].add(block)
        block_sizes[block] += 1
    assert max(block_sizes.values()) <= 16
    assert len(pairs) > 300 and all(keys_by_hash[a] & keys_by_hash[b] for a, b in pairs)
    edges = near_duplicate_edges(
        fingerprints, 3, tile_size=8, tiles_per_key=2
    ).collect()
    assert connected_components(hashes, edges) == connected_components(hashes, pairs)


def test_key_splitting_terminates_when_all_fingerprints_are_near_duplicates(spark):
    edges = near_duplicate_edges(
        spark.range(8).toDF("fingerprint"), 3, tile_size=2, tiles_per_key=1
    ).collect()
    assert connected_components(range(8), edges) == {frozenset(range(8))}


def test_blocking_keys_are_materialized_before_tile_join(spark):
    fingerprints = spark.range(2_000).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) AS fingerprint"
    )
    assert "Generate" not in get_executed_plan(assign_blocking_keys(fingerprints, 3))
