"""Test graph operators against pure-Python traversals on synthetic graphs with chains, hubs and cycles."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from shelfline.operators.graphs import chain_ends, connected_components, subtree_sums


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    rng = Random(5)
    nodes = rng.sample(range(400), 400)
    parent_by_node = dict(pairwise([*nodes[:70], None]))
    for cycle in (nodes[70:71], nodes[71:73], nodes[73:89], nodes[89:126]):
        parent_by_node |= dict(pairwise([*cycle, cycle[0]]))
    parent_by_node |= dict(pairwise([*nodes[126:146], nodes[72]]))
    for index in range(146, 400):
        parent_by_node[nodes[index]] = rng.choice(
            [nodes[60], rng.choice(nodes[:index]), None, 999]
        )
    return parent_by_node


def walk_ancestors(parents, node) -> tuple[list[int], bool]:
    """Return the path from ``node`` through its ancestors, and whether it reaches a cycle."""
    path = [node]
    while (parent := parents.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    return path, parent is not None


def test_chain_ends(spark, parents):
    edges = [edge for edge in parents.items() if edge[1] is not None]
    walks = [walk_ancestors(parents, node) for node, _ in sorted(edges)]
    expected = [
        (path[0], None, None) if has_cycle else (path[0], path[-1], len(path) - 1)
        for path, has_cycle in walks
    ]
    assert (
        sorted(
            chain_ends(spark.createDataFrame(edges, "node int, target int")).collect()
        )
        == expected
    )


def test_subtree_sums(spark, parents):
    df = spark.createDataFrame(
        [(*edge, edge[0] - 100) for edge in parents.items()],
        "node int, parent int, v long",
    )
    sums = Counter()
    for node in parents:
        sums.update(dict.fromkeys(walk_ancestors(parents, node)[0], node - 100))
    assert sorted(subtree_sums(df, ["v"]).collect()) == [
        (node, node - 100, sums[node]) for node in sorted(parents)
    ]


def test_subtree_sums_do_not_overflow_on_cycles(spark):
    rows = [(0, 0, 2**62)] + [(node, node - 1, 1) for node in range(1, 5)]
    result_df = subtree_sums(
        spark.createDataFrame(rows, "node int, parent int, v long"), ["v"]
    )
    assert [row.subtree_v for row in sorted(result_df.collect())] == [
        2**62 + 4,
        4,
        3,
        2,
        1,
    ]


def test_connected_components(spark, parents):
    edges = [edge for edge in parents.items() if edge[1] is not None] + list(
        pairwise(range(1000, 1100))
    )
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component), len(component))
        for node, component in sorted(components.items())
    ]
    assert (
        sorted(
            connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
        )
        == expected
    )
