"""Tests for pruned nearest-neighbour search against brute-force scoring of all pairs."""

from __future__ import annotations

from itertools import zip_longest
from math import inf, nan

import numpy as np
import pytest

from deskferry.llm.search import (
    BlockIndex,
    BlockSearch,
    nearest_neighbours,
    quantize,
    segment_statistics,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from tests.llm.frames import with_conflicting_columns


def vectors(spark, rows: list[tuple], element_type: str = "bigint"):
    return with_conflicting_columns(
        create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_knn(
    queries: list[tuple], candidates: list[tuple], k: int, metric: str
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        pairs = [
            (n, list(zip_longest(query, vector, fillvalue=0)))
            for n, vector in candidates
            if n != query_id
        ]
        if metric == "inner_product":
            scored = sorted(
                ((n, sum(a * b for a, b in components)) for n, components in pairs),
                key=lambda hit: (-hit[1], hit[0]),
            )
        else:
            scored = sorted(
                (
                    (n, sum((a - b) ** 2 for a, b in components))
                    for n, components in pairs
                ),
                key=lambda hit: hit[::-1],
            )
        neighbours += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return neighbours


@pytest.mark.parametrize(("kind", "scale"), [("bigint", 1), ("double", 0.25)])
@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_matches_brute_force_with_ties_duplicates_and_mixed_lengths(
    spark, metric, kind, scale
):
    random_walks = (
        np.random.default_rng(0).integers(-1, 2, (1200, 21)).cumsum(axis=1) * scale
    )
    rows = [
        (n, random_walks[0 if n % 3 == 0 else n, : 21 if n % 7 else n % 20].tolist())
        for n in range(1200)
    ]
    queries, candidates = rows[::40], rows + rows[:5]
    input_dfs = vectors(spark, queries * 2, kind), vectors(spark, candidates, kind)
    neighbours_df = nearest_neighbours(
        *input_dfs, 5, metric, query_block=8, candidate_block=400
    )
    assert_rows_equal(neighbours_df, brute_force_knn(queries, candidates, 5, metric))
    assert not {"BroadcastExchange", "CartesianProduct"} & set(
        get_executed_plan(neighbours_df).split()
    )


def test_lower_bounds_hold_and_tighten_with_shorter_segments():
    left, right = np.random.default_rng(1).normal(size=(2, 500, 50))
    bounds = [
        ((segment_statistics(left, n) - segment_statistics(right, n)) ** 2).sum(axis=1)
        for n in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(((left - right) ** 2).sum(axis=1))


def test_most_candidates_are_pruned_before_exact_scoring():
    random_walks = np.random.default_rng(2).normal(size=(5000, 64)).cumsum(axis=1)
    search = BlockSearch(
        10, "squared_distance", (16, 4, 2), exclude_self=True, width=64
    )
    block = [
        *(
            segment_statistics(random_walks, length)
            for length in search.segment_lengths
        ),
        random_walks,
    ]
    candidate_mask = np.arange(5000)[None] > 0
    *_, (unpruned_mask, _) = search.survivors(
        [level[:1] for level in block], block, candidate_mask, np.array([-inf])
    )
    assert 10 <= unpruned_mask.sum() < 100


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_queries_prune_most_blocks_of_structured_vectors(spark, monkeypatch, metric):
    probe_dfs, original_best = [], BlockIndex.best
    monkeypatch.setattr(
        BlockIndex,
        "best",
        lambda index, probe_df: probe_dfs.append(probe_df)
        or original_best(index, probe_df),
    )
    rows = list(
        enumerate(
            np.random.default_rng(3)
            .integers(-9, 10, (2000, 64))
            .cumsum(axis=1)
            .tolist()
        )
    )
    neighbours_df = nearest_neighbours(
        vectors(spark, rows[:20]), vectors(spark, rows), 3, metric, candidate_block=50
    )
    assert_rows_equal(neighbours_df, brute_force_knn(rows[:20], rows, 3, metric))
    assert probe_dfs[-1].count() < 0.4 * 20 * 40


def test_invalid_vectors_are_ignored(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0]), (3, []), (None, [1.0, 1.0])]
    rows += enumerate([None, [1.0, None], [nan, 1.0], [1.0, inf], [-inf, 1.0]], 4)
    vectors_df = vectors(spark, rows, "float").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df.where("vec_id NOT IN (2, 3)"), vectors_df),
        [(1, 1, 2, 510 * 1024), (1, 2, 3, 0)],
    )


def test_large_integer_scores_are_exact_and_clamped_to_long_range(spark):
    vectors_df = vectors(
        spark, [(1, [2**40, 2**40, 1]), (2, [2**40, -(2**40), 3]), (3, [2**40, 0, 0])]
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df.limit(1), vectors_df),
        [(1, 1, 3, 2**63 - 1), (1, 2, 2, 3)],
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    assert [
        collect_tuples(nearest_neighbours(*input_dfs))
        for input_dfs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]
