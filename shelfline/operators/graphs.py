"""Graph algorithms for chains, trees and connected components, using O(log depth) iterations.

Each iteration is materialized to truncate lineage and tolerate executor loss. Resolved nodes are excluded from
later iterations, and joins run between materialized tables, so Spark can split joins skewed by high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, try_sum

from shelfline.scratch import (
    store,
    store_with_count,
    store_with_metrics,
    stores_only_its_result,
)


@stores_only_its_result
def chain_ends(links: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node by following ``links`` (node, target), which has one row per node.

    Returns (node, end, hops), with null ``end`` and ``hops`` if the chain enters a cycle. Each iteration replaces
    a node's target with its target's target (pointer jumping). The unresolved node closest to a terminal node is
    resolved in every iteration, so once an iteration makes no progress, only chains that enter a cycle remain.
    """
    state, pending_count = store_with_count(
        links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    resolved_dfs: list[DataFrame] = []
    made_progress = True
    while pending_count and made_progress:
        next_hops = reduce(DataFrame.union, resolved_dfs, state).toDF(
            "target", "far_target", "far_hops", "far_ended"
        )
        next_state = state.join(next_hops, "target", "left").selectExpr(
            "node",
            "coalesce(far_target, target) AS target",
            "hops + coalesce(far_hops, 0) AS hops",
            "coalesce(far_ended, true) AS ended",
        )
        next_state, metrics = store_with_metrics(
            next_state, pending=count_if(~col("ended"))
        )
        made_progress = metrics["pending"] < pending_count
        pending_count = metrics["pending"]
        resolved_dfs.append(next_state.filter("ended"))
        state = next_state.filter("NOT ended")
    return reduce(DataFrame.union, resolved_dfs, state).selectExpr(
        "node", "IF(ended, target, NULL) AS end", "int(IF(ended, hops, NULL)) AS hops"
    )


@stores_only_its_result
def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add ``subtree_<value>`` to ``nodes`` (node, parent, values): the sum over each node and its descendants.

    After k iterations, a node holds the sum over its descendants fewer than 2**k hops away and points to its
    ancestor 2**k hops up, which receives that sum in the next iteration. Ancestor-descendant pairs are never
    enumerated. Nodes that keep receiving sums are on a cycle, and get the total over all nodes that reach it.
    """
    sum_columns = {f"subtree_{name}": col(name) for name in values}
    state = store(nodes.withColumns({**sum_columns, "least": col("node")}))
    resolved_dfs: list[DataFrame] = []
    previous_receiver_count = None
    while True:
        state, metrics = store_with_metrics(
            _propagate_sums_to_ancestors(state, values, list(sum_columns)),
            receivers=count_if("received"),
            relabelled=count_if(expr("received AND relabelled")),
        )
        if (
            metrics["receivers"] in (0, previous_receiver_count)
            and not metrics["relabelled"]
        ):
            break
        previous_receiver_count = metrics["receivers"]
        is_active = expr("received OR parent IS NOT NULL")
        resolved_dfs.append(state.filter(~is_active))
        state = state.filter(is_active)
    resolved_dfs.append(state.filter("NOT received"))
    if metrics["receivers"]:
        resolved_dfs.append(_compute_cycle_sums(state, values))
    return reduce(
        DataFrame.union,
        (df.select("node", *values, *sum_columns) for df in resolved_dfs),
    )


@stores_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node in ``edges`` (a, b). A component's ID is its minimum node ID.

    Each iteration draws a new ordering and merges every node into the first among itself and its neighbours,
    which shrinks any graph by a constant factor on average (randomised contraction: Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = store_with_count(edges.select("a", "b"))
    contractions: list[DataFrame] = []
    while edge_count or not contractions:
        # Callers link group members to the minimum ID, so ordering the first iteration by ID resolves most groups.
        order_template = (
            f"struct(xxhash64({len(contractions)}, {{0}}), {{0}})"
            if contractions
            else "{0}"
        )
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates = endpoints.selectExpr("node", "explode(array(a, b)) AS other")
        representative = min_by("other", expr(order_template.format("other")))
        contraction = store(
            candidates.groupBy("node").agg(representative.alias("label"))
        )
        contractions.append(contraction)
        edges, edge_count = store_with_count(
            edges.join(contraction.toDF("a", "x"), "a")
            .join(contraction.toDF("b", "y"), "b")
            .filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.toDF("label", "later")
        labels = store(
            contraction.join(final_labels, "label", "left").selectExpr(
                "node", "coalesce(later, label) AS label"
            )
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(store(components), "label").drop("label")


def _propagate_sums_to_ancestors(
    state: DataFrame, values: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    # Sums on a cycle double every iteration. They are discarded later, so overflow must not raise an error.
    incoming_sums = state.groupBy(col("parent").alias("node")).agg(
        lit(True).alias("any_handed"),
        *(try_sum(name).alias(f"handed_{name}") for name in sum_columns),
    )
    ancestors = state.selectExpr(
        "node AS parent", "parent AS far_parent", "least AS far_least"
    )
    return (
        state.join(ancestors, "parent", "left")
        .join(incoming_sums, "node", "left")
        .selectExpr(
            "node",
            "far_parent AS parent",
            *values,
            *(
                f"IF(any_handed, try_add({name}, handed_{name}), {name}) AS {name}"
                for name in sum_columns
            ),
            "least(least, far_least) AS least",
            "far_least < least AS relabelled",
            "any_handed IS NOT NULL AS received",
        )
    )


def _compute_cycle_sums(state: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the subtree sums for nodes on a cycle.

    Expects a converged ``state``: ``least`` identifies each cycle, and every node that reaches a cycle points to
    a node on it.
    """
    cycle_nodes = state.filter("received").select("node", "least", *values)
    incoming_sums = state.groupBy(col("parent").alias("node")).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    cycle_sums = (
        incoming_sums.join(cycle_nodes.select("node", "least"), "node")
        .groupBy("least")
        .agg(*(F.sum(name).alias(f"subtree_{name}") for name in values))
    )
    return cycle_nodes.join(store(cycle_sums), "least")
