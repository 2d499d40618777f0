"""Tests for transfer plans against brute force and resharded output against its input. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, lit

from shelfline.folders import Folder
from shelfline.llm.flow import FlowNetwork
from shelfline.llm.jobs import balanced_shards
from shelfline.llm.shards import Shards
from shelfline.llm.transfers import plan_transfers
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table_rows


def shard_sizes(shards: Shards, expected_rows) -> list[int]:
    """Assert that the shards contain exactly the expected rows in contiguous slots, and return their sizes in bytes."""
    actual_rows = shards.read().collect()
    sizes = Counter()
    slots = defaultdict(list)
    assert Counter((doc.doc_id, doc.text) for _, _, doc in actual_rows) == Counter(
        row[:2] for row in expected_rows
    )
    for shard, slot, doc in actual_rows:
        sizes[shard] += len((doc.text or "").encode()) + 1
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(max(sizes, default=-1) + 1)]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_solves_assignment_problem(seed):
    rng, network = Random(seed), FlowNetwork(12)
    costs = {(i, j): rng.randrange(20) for i in range(5) for j in range(5)}
    for i in range(5):
        network.add_arc(10, i, 1)
        network.add_arc(5 + i, 11, 1)
    arcs = {
        (i, j): network.add_arc(i, 5 + j, 1, cost) for (i, j), cost in costs.items()
    }
    network.send_cheapest(10, 11)
    assignment = [pair for pair, arc in arcs.items() if network.flow(arc)]
    min_cost = min(
        sum(costs[pair] for pair in enumerate(perm)) for perm in permutations(range(5))
    )
    assert len(assignment) == 5 and sum(costs[pair] for pair in assignment) == min_cost


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 99), max_size=9),
    st.lists(st.integers(0, 99), min_size=1, max_size=9),
)
def test_transfer_plan_minimizes_total_and_cross_site_bytes(sizes, capacities):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    plan = plan_transfers(sizes, capacities, site=lambda shard: shard % 3)
    assert [
        sum(t.size for t in plan if t.origin == shard) for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum(t.size for t in plan if t.target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    assert sum(t.size for t in plan if t.origin == t.target) == sum(
        map(min, sizes, capacities)
    )
    overflow = sum(
        max(sum(sizes[site::3]) - sum(capacities[site::3]), 0) for site in range(3)
    )
    assert sum(t.size for t in plan if t.origin % 3 != t.target % 3) == overflow


def test_reshard_rewrites_only_split_files(spark, tmp_path):
    rows = [(n, generate_text(n, 20 + n % 30), f"s {n % 2}%") for n in range(1_500)]
    folder = Folder(spark, str(tmp_path))
    documents(spark, rows).write.partitionBy("source").parquet(f"{tmp_path}/a table")
    table = Shards.of_table(spark, f"{tmp_path}/a table")
    two_shards = table.reshard(2, folder / "two")
    assert (
        len(
            {file.path for file in table.files}
            - {file.path for file in two_shards.files}
        )
        <= 2
        < len(table.files)
    )

    three_shards = Shards.load(folder / "two").reshard([1, 1, 2], folder / "three")
    sizes = shard_sizes(three_shards, rows)
    assert [size / sum(sizes) for size in sizes] == pytest.approx(
        [0.25, 0.25, 0.5], rel=0.02
    )
    before, after = (
        {doc.doc_id: (shard, doc.source) for shard, _, doc in s.read().collect()}
        for s in (two_shards, three_shards)
    )
    assert all(
        after[n] in (before[n], (2, source)) and after[n][1] == source
        for n, _, source in rows
    )


def test_reshard_colocates_duplicates_except_for_skewed_keys(spark, tmp_path):
    rows = [(n, generate_text(n % 500 if n % 3 else -1, 30)) for n in range(3_000)]
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/table")
    shards = Shards.of_table(spark, f"{tmp_path}/table").reshard(
        8, Folder(spark, f"{tmp_path}/eight")
    )
    sizes = shard_sizes(shards, rows)
    assert len(sizes) == 8 and max(sizes) < 1.06 * min(sizes)
    multi_shard = (
        shards.read()
        .groupBy("row.text")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert [row.text for row in multi_shard.collect()] == [generate_text(-1, 30)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], [(1, None)]], ids=["odd rows", "no rows", "one byte"]
)
def test_reshard_preserves_rows_and_schema(spark, tmp_path, rows):
    docs = documents(spark, rows).withColumn("_metadata", lit(1))
    docs.write.parquet(f"{tmp_path}/table")
    shards = Shards.of_table(spark, f"{tmp_path}/table").reshard(
        5, Folder(spark, f"{tmp_path}/five")
    )
    assert (
        len(shard_sizes(shards, rows)) <= 5
        and shards.read().select("row.*").dtypes == docs.dtypes
    )


def test_extract_is_split_into_sixteen_balanced_shards(spark, extract):
    result = balanced_shards(spark, extract).collect()
    sizes = Counter()
    texts = [
        (i, text.encode())
        for i, text in table_rows(extract, "documents", "doc_id", "text")
    ]
    assert sorted(row[:4] for row in result) == sorted(
        (i, len(t) + 1, zlib.crc32(t), "bytes") for i, t in texts
    )
    for row in result:
        sizes[row.shard] += row["size"]
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
