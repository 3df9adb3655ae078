"""Iterative graph algorithms whose number of passes is logarithmic in the path length.

Each pass is written to the shared checkpoint directory, so query plans stay small and losing an executor costs at most
one pass. Passes process only unresolved rows, of which customer and trade-in data have few after the first pass.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from forecourt.operators.shape import union_all
from forecourt.operators.skew import join_many_to_one
from forecourt.sources.scratch import materialize, materialize_with_counts

PASSES_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (minimum node id) and component `size`.

    `edges` must have two columns of integer ids.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each pass merges every node into the neighbour
    ranked first by a reseeded hash, which shrinks any graph, even an ordered chain, by a constant fraction. The first
    passes rank by id instead, because most components are stars around their minimum id and contract immediately.
    """
    merges = []
    edges = materialize(edges.toDF("node", "other"))
    for iteration in count():
        merges.append(_choose_merge_targets(edges, seed=iteration))
        edges, (edge_count,) = materialize_with_counts(
            _contract_edges(edges, merges[-1]), lit(True)
        )
        if not edge_count:
            break
    labels = materialize(reduce(_compose_merges, reversed(merges)))
    components = labels.groupBy("merged").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_many_to_one(labels, components, "merged").drop("merged")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_column):
        return (
            col(node_column)
            if seed < PASSES_BY_ID
            else xxhash64(lit(seed), node_column)
        )

    min_endpoint = when(rank("node") < rank("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(min_by("first", rank("first")).alias("merged"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        edges.transform(join_many_to_one, merges, "node")
        .transform(
            join_many_to_one,
            merges.toDF("other", "other_merged"),
            "other",
            sample_from=edges,
        )
        .filter("merged != other_merged")
        .selectExpr(
            "least(merged, other_merged) AS node",
            "greatest(merged, other_merged) AS other",
        )
        .distinct()
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = join_many_to_one(earlier, later.toDF("merged", "final"), "merged", "left")
    return joined.select("node", coalesce("final", "merged").alias("merged"))


def traverse_chains(edges: DataFrame) -> DataFrame:
    """Follow each node's successors until the chain ends or would revisit a node.

    `edges` has the columns node, successor (nullable) and weight, with one row per node. The result has `node`, `last`
    (the final node, which may have no row in `edges`), `length` and `weight` (computed over the visited nodes that have
    a row), and `has_loop`.
    """
    walks = materialize(_init_walks(edges.toDF("node", "next", "weight")))
    finished, cyclic = _run_pointer_doubling(walks)
    if cyclic is not None:
        # Treat each full cycle as a finished walk, then rerun the nodes leading into a cycle until they reach one.
        cycle_nodes = (
            cyclic.selectExpr("next AS node")
            .distinct()
            .join(cyclic.select("node", "lowest"), "node")
        )
        tail_walks = walks.join(cyclic, "node", "left_semi").join(
            cycle_nodes, "node", "left_anti"
        )
        cycle_walks = _traverse_cycles(walks.drop("lowest").join(cycle_nodes, "node"))
        resolved, _ = _run_pointer_doubling(
            materialize(union_all([tail_walks, cycle_walks]))
        )
        finished = union_all([finished, resolved])
    return finished.select("node", "last", "length", "weight", "has_loop")


def _init_walks(edges: DataFrame) -> DataFrame:
    """Create walks of length one. `is_target` marks nodes with a predecessor, the only ones ever looked up."""
    source_struct = "struct(node, next, weight, true AS has_row)"
    target_struct = (
        "struct(next AS node, NULL AS next, NULL AS weight, false AS has_row)"
    )
    return (
        edges.selectExpr(f"inline(array({source_struct}, {target_struct}))")
        .groupBy("node")
        .agg(
            *[F.max(c).alias(c) for c in ("next", "weight", "has_row")],
            (~F.min("has_row")).alias("is_target"),
        )
        .filter("has_row")
        .drop("has_row")
        .selectExpr(
            "*", "node AS last", "1L AS length", "false AS has_loop", "node AS lowest"
        )
    )


def _run_pointer_doubling(walks: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Run pointer doubling and return the finished walks and the cyclic walks (None if there are none).

    Iteration on cyclic walks stops only when their `next` nodes are exactly the nodes on cycles, and each of those has
    its cycle's minimum id in `lowest`.
    """
    finished = walks.filter("next IS NULL")
    active = walks.dropna(subset="next")
    while True:
        extended, (active_count, changed_count) = materialize_with_counts(
            _extend_walks(active, union_all([finished, active])),
            isnotnull("next"),
            col("changed"),
        )
        previous = active
        active = extended.drop("changed").dropna(subset="next")
        finished = union_all(
            [finished, extended.drop("changed").filter("next IS NULL")]
        )
        if not active_count:
            return finished, None
        if (
            not changed_count
            and _distinct_next_nodes(previous)
            .subtract(_distinct_next_nodes(active))
            .isEmpty()
        ):
            return finished, active


def _distinct_next_nodes(walks: DataFrame) -> DataFrame:
    return walks.select("next").distinct()


def _extend_walks(active_walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each active walk with the walk that starts at its `next` node."""
    successor_walks = all_walks.filter("is_target").selectExpr(
        "node AS next", "struct(next, last, length, weight, has_loop, lowest) AS onward"
    )
    return join_many_to_one(active_walks, successor_walks, "next", "left").selectExpr(
        "node",
        "is_target",
        "onward.next AS next",
        "coalesce(onward.last, next) AS last",
        "length + coalesce(onward.length, 0) AS length",
        "weight + coalesce(onward.weight, 0) AS weight",
        "coalesce(onward.has_loop, false) AS has_loop",
        "least(lowest, onward.lowest) AS lowest",
        "onward.next IS NULL OR onward.lowest < lowest AS changed",
    )


def _traverse_cycles(cycle_nodes: DataFrame) -> DataFrame:
    """For each node on a cycle, return one full traversal of the cycle, ending at the node's predecessor."""
    totals = cycle_nodes.groupBy("lowest").agg(
        F.count("*").alias("length"), F.sum("weight").alias("weight")
    )
    walks = cycle_nodes.selectExpr(
        "next AS node",
        "node AS last",
        "lowest",
        "true AS has_loop",
        "true AS is_target",
    )
    return join_many_to_one(walks, totals, "lowest")
