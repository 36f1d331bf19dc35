"""Test reachability and strongly connected components against the transitive closure."""

from __future__ import annotations

import random
from collections import defaultdict

from deskferry.operators.reachability import (
    propagate_min_labels,
    strongly_connected_components,
)
from deskferry.scratch import materialize
from tests.helpers import assert_rows_equal, create_df, collect_tuples


def closure(edges: list[tuple]) -> dict[int, set[int]]:
    edges = [edge for edge in edges if None not in edge]
    reachable = {node: {node} for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= not reachable[dst] <= reachable[src]
            reachable[src] |= reachable[dst]
    return reachable


def make_small_graphs() -> list[tuple]:
    rng = random.Random(0)
    edges = [
        (base + rng.randrange(5), base + rng.randrange(5))
        for base in range(0, 400, 5)
        for _ in range(6)
    ]
    return [*edges, (None, 1), (2, None)]


def test_propagates_min_label_to_reachable_nodes(spark, as_if_large):
    edges = make_small_graphs()
    seeds = [(node, -node % 7) for node in range(0, 420, 3)]
    reachable, expected = closure(edges), {}
    for seed_node, label in seeds:
        expected |= {
            node: min(label, expected.get(node, label))
            for node in reachable.get(seed_node, {seed_node})
        }
    seeds_df = create_df(
        spark, "node long, label long", [*seeds, *seeds[:3], (None, 0), (1, None)]
    )
    assert_rows_equal(
        propagate_min_labels(
            materialize(create_df(spark, "src long, dst long", edges)), seeds_df
        ),
        list(expected.items()),
    )


def test_components_contain_mutually_reachable_nodes(spark):
    edges = make_small_graphs()
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        strongly_connected_components(create_df(spark, "src long, dst long", edges))
    ):
        nodes_by_component[component].append(node)
    reachable = closure(edges)
    expected = {
        tuple(sorted(other for other in descendants if node in reachable[other]))
        for node, descendants in reachable.items()
    }
    assert sorted(
        tuple(sorted(nodes)) for nodes in nodes_by_component.values()
    ) == sorted(expected)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert (
        strongly_connected_components(
            create_df(spark, "src long, dst long", [])
        ).count()
        == 0
    )
