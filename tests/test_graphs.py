"""Tests for tree, connected-component and fuzzy-match operators against reference implementations."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.components import connected_components
from deskferry.operators.hierarchy import (
    build_hierarchy,
    with_parent_links,
    build_nested_set,
)
from deskferry.operators.joins import repartition_if_small
from deskferry.operators.similarity import (
    CHUNK_LENGTH,
    MAX_VARIED_CHARS,
    find_one_edit_pairs,
    find_two_edit_pairs,
)
from deskferry.scratch import materialize
from tests.helpers import (
    AGGRESSIVE_SKEW_SETTINGS,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    get_largest_partition_share,
    settings,
    shuffled_rows,
)


def nodes(spark, parents: dict):
    return create_df(spark, "id long, parent_id long", list(parents.items()))


def get_ancestors(parents: dict, node: int) -> list[int]:
    """Return the node and its ancestors, stopping at a root, a missing parent or a repeated node."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("depth", [3, 4, 15, 16])
@pytest.mark.parametrize(("above_top", "ends"), [(None, "root"), (-1, "missing")])
def test_traversal_terminates_at_iteration_boundary_depths(
    spark, depth, above_top, ends
):
    # Node 99 is a self-loop, so one traversal never terminates.
    parents = {0: above_top, 99: 99} | {node: node - 1 for node in range(1, depth + 1)}
    walks_df = (
        trace_ancestry(nodes(spark, parents))
        .walks.where("id != 99")
        .select("id", "ends", "depth")
    )
    assert_rows_equal(
        walks_df,
        [(node, ends, node + (ends == "missing")) for node in range(depth + 1)],
    )


def test_deep_chain_converges_in_few_iterations(spark):
    length = 3000
    chain = random.Random(0).sample(range(length), length)
    ancestry = trace_ancestry(nodes(spark, dict(zip(chain, [None, *chain]))))
    assert len(ancestry.rungs) == 6
    bounds_df = build_nested_set(ancestry).select("id", "depth", "lft", "rgt")
    assert_rows_equal(
        bounds_df,
        [
            (node, depth, depth + 1, 2 * length - depth)
            for depth, node in enumerate(chain)
        ],
    )


def test_skewed_parent_key_is_split_across_tasks(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "deskferry.operators.ancestry.materialize", record_plan_and_materialize
    )
    # Chains of ten nodes, with a third of all nodes under the last node of the first chain. This takes two iterations.
    tree_df = spark.range(30_000).selectExpr(
        "id", "IF(id >= 20000, 9, IF(id % 10 = 0, NULL, id - 1)) AS parent_id"
    )
    with settings(spark, AGGRESSIVE_SKEW_SETTINGS):
        ancestry = trace_ancestry(tree_df)
        assert ["skew=true" in plan for plan in plans] == [True, True]
        assert "_tile" in get_executed_plan(build_nested_set(ancestry))
        assert get_largest_partition_share(ancestry.closure()) < 0.08


def test_nested_set_bounds_match_depth_first_traversal(spark, as_if_large):
    rng = random.Random(1)
    ids = rng.sample(range(1000), 300)
    parents = {
        node: rng.choice([None, ids[0], ids[0], *ids[:n][-3:]]) if n else None
        for n, node in enumerate(ids)
    }
    counter, expected = itertools.count(1), []

    def visit_children(parent):
        for node in sorted(child for child in parents if parents[child] == parent):
            lft = next(counter)
            visit_children(node)
            expected.append((node, lft, next(counter)))

    visit_children(None)
    assert_rows_equal(
        build_nested_set(trace_ancestry(nodes(spark, parents))).select(
            "id", "lft", "rgt"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "shape", ["random", "long cycle", "long tail", "as long as a pass"]
)
def test_cycle_detection_and_transitive_closure(spark, shape):
    rng = random.Random(2)
    parents = {
        "random": {node: rng.choice([None, *range(152)]) for node in range(150)},
        "long cycle": {node: (node + 1) % 70 for node in range(72)},
        "long tail": {node: node + 1 for node in range(70)} | {70: 69},
        "as long as a pass": {node: node + 1 for node in range(7)} | {7: 4},
    }[shape]
    paths = {node: get_ancestors(parents, node) for node in parents}
    cycle_entries = {
        node: parents[path[-1]]
        for node, path in paths.items()
        if parents[path[-1]] in path
    }
    ancestry = trace_ancestry(nodes(spark, parents), around_cycles=True)
    assert_rows_equal(
        ancestry.closure(),
        [
            (ancestor, node, n)
            for node, path in paths.items()
            for n, ancestor in enumerate(path)
        ],
    )
    assert_rows_equal(
        ancestry.cycles(),
        [
            (node, min(paths[entry]), node == entry)
            for node, entry in cycle_entries.items()
        ],
    )


def test_hierarchy_supports_more_than_three_levels(spark):
    top_df = create_df(spark, "source_id long, name string", [(9, "b"), (5, "a")])
    middle_df, bottom_df = (
        create_df(spark, "source_id long, name string, parent_name string", rows)
        for rows in (
            [(1, "x", "b"), (2, "x", "a"), (3, "lost", None)],
            [(1, "leaf", "x")],
        )
    )
    hierarchy_df = with_parent_links(
        build_hierarchy("root", top_df, middle_df, bottom_df)
    ).select("id", "name", "parent_id", "depth")
    upper_levels = [(1, "root", None, 0), (2, "a", 1, 1), (3, "b", 1, 1)]
    assert_rows_equal(
        hierarchy_df,
        [
            *upper_levels,
            (4, "x", 3, 2),
            (5, "x", 2, 2),
            (6, "leaf", 4, 3),
            (7, "leaf", 5, 3),
        ],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(300, 500)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
    ]
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    actual_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (800, 800), (801, None)])
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component))
            for component in components
            if len(component) > 1
            for node in component
        ],
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize(
    ("before", "after"),
    [(0, 0), (CHUNK_LENGTH - 3, 0), (2 * CHUNK_LENGTH - 3, CHUNK_LENGTH)],
)
def test_one_edit_pairs_match_brute_force(spark, before, after):
    rng = random.Random(4)
    infixes = {"".join(rng.choices("aé語😀", k=rng.randint(0, 6))) for _ in range(400)}
    texts = sorted("x" * before + infix + "y" * after for infix in infixes)
    actual_df = find_one_edit_pairs(
        create_df(spark, "id long, text string", list(enumerate(texts)))
    )
    expected = [
        pair for pair in itertools.combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert_rows_equal(
        actual_df.selectExpr("least(text, other_text)", "greatest(text, other_text)"),
        expected,
    )


def test_two_edit_pairs_match_levenshtein_for_short_and_long_texts(spark):
    rng, texts = random.Random(0), {""}
    for size in (
        1,
        3,
        9,
        MAX_VARIED_CHARS - 2,
        MAX_VARIED_CHARS,
        MAX_VARIED_CHARS + 1,
        3 * MAX_VARIED_CHARS,
    ):
        variants = ["".join(rng.choices("abc😀", k=size))]
        for _ in range(40):
            text = rng.choice(variants)
            pos = rng.randrange(len(text) + 1)
            variants.append(
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        texts.update(variants)
    texts_df = create_df(spark, "text string", [(text,) for text in texts])
    all_pairs_df = texts_df.crossJoin(texts_df.toDF("other_text")).where(
        "text < other_text"
    )
    expected_df = all_pairs_df.selectExpr(
        "*", "levenshtein(text, other_text) AS edits"
    ).where("edits <= 2")
    actual_df = find_two_edit_pairs(texts_df).selectExpr(
        "least(text, other_text)", "greatest(text, other_text)", "edits"
    )
    assert_rows_equal(actual_df, [tuple(row) for row in expected_df.collect()])


def test_unique_variants_are_shuffled_once(spark):
    texts_df = spark.range(100).selectExpr(
        "left(md5(string(id DIV 2)), 18) || id % 2 AS text"
    )
    texts_df = texts_df.selectExpr("IF(text < '2', text, left(md5(text), 19)) AS text")
    with shuffled_rows(spark, "variant") as shuffle_counts:
        pairs = find_two_edit_pairs(
            repartition_if_small(materialize(texts_df))
        ).collect()
    assert pairs and all(pair.edits == 1 for pair in pairs)
    assert sum(shuffle_counts) < 1.2 * 100 * math.comb(21, 2)
