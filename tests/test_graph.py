"""Test connected components and chain traversal against pure Python reference implementations."""

import random

import pytest

from forecourt.operators.graph import connected_components, traverse_chains
from tests.support import create_df, rows


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_chains(successors):
    """Traverse the chain from each node, using node IDs as weights."""
    for start in sorted(successors):
        path = [start]
        while successors.get(path[-1]) not in (None, *path):
            path.append(successors[path[-1]])
        known_nodes = [node for node in path if node in successors]
        yield start, path[-1], len(known_nodes), sum(known_nodes), successors.get(
            path[-1]
        ) is not None


def generate_mixed_edges():
    rng = random.Random(3)
    ordered_chain = [(node, node + 1) for node in range(1000, 1200)]
    star_edges = [(-5, node) for node in range(2000, 2200)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    return ordered_chain + star_edges + random_edges + [(2**62, 2**62), (1000, 1001)]


def generate_mixed_successors():
    rng = random.Random(4)
    random_successors = {
        node: rng.choice([None, 999, 5, *rng.sample(range(150), 9)])
        for node in range(150)
    }
    long_chain = {node: node + 1 for node in range(1000, 1070)}
    chain_into_cycle = {node: node + 1 for node in range(2000, 2040)} | {2040: 2035}
    long_cycle = {node: node + 1 for node in range(3000, 3031)} | {
        3031: 3000,
        2999: 3017,
    }
    return (
        random_successors
        | long_chain
        | chain_into_cycle
        | long_cycle
        | {4000: 4000, 4001: 4000}
    )


@pytest.mark.parametrize("edges", [[], generate_mixed_edges()], ids=["empty", "mixed"])
def test_connected_components_match_reference(spark, edges):
    assert rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    "successors",
    [{}, {node: min(node + 1, 40) for node in range(41)}, generate_mixed_successors()],
    ids=["empty", "long approach to a loop", "mixed"],
)
def test_chain_traversal_matches_reference(spark, successors):
    edges = create_df(
        spark,
        "node bigint, next bigint, weight bigint",
        [(*edge, edge[0]) for edge in successors.items()],
    )
    assert rows(traverse_chains(edges)) == list(reference_chains(successors))
