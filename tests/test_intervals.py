"""Tests for interval nesting against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

from deskferry import Setup
from deskferry.operators.intervals import nest_intervals, sum_within_intervals
from deskferry.specs import load_spec_sql
from deskferry.trees.bounds import parents_from_bounds
from tests.helpers import assert_equals_sql, assert_rows_equal, create_df


def encloses(outer: tuple, inner: tuple) -> bool:
    return outer[1] < inner[1] and outer[2] > inner[2]


def intervals_conflict(a: tuple, b: tuple) -> bool:
    overlaps = a != b and a[1] <= b[2] and b[1] <= a[2]
    return overlaps and not encloses(a, b) and not encloses(b, a)


def test_nesting_matches_brute_force_for_arbitrary_bounds(spark, as_if_large):
    rng = random.Random(0)
    bounds = [
        (start := rng.randint(-60, 60), start + rng.choice([1, 2, 3, 9, 70]))
        for _ in range(150)
    ]
    bounds += [
        *bounds[:20],
        (-(2**63), 2**63 - 1),
        (5, 5),
        (9, 3),
        (None, 4),
        (4, None),
    ]
    rows = sorted(
        (n, *pair) for n, pair in zip(rng.sample(range(-99, 999), len(bounds)), bounds)
    )
    valid_rows = [row for row in rows if None not in row and row[1] < row[2]]
    expected = []
    for row in valid_rows:
        enclosing = [
            (-other[1], other[2], other[0])
            for other in valid_rows
            if encloses(other, row)
        ]
        conflicting_ids = [
            other[0] for other in valid_rows if intervals_conflict(row, other)
        ]
        parent_id = min(enclosing)[-1] if enclosing else None
        expected.append(
            (
                row[0],
                parent_id,
                len(enclosing),
                len(conflicting_ids),
                min(conflicting_ids, default=None),
            )
        )
    nesting = nest_intervals(
        create_df(spark, "id long, lft long, rgt long", rows), fan_out=4
    )
    assert_rows_equal(nesting.summary(), expected)
    assert_rows_equal(
        nesting.clashes(),
        [(*a, *b) for a, b in combinations(valid_rows, 2) if intervals_conflict(a, b)],
    )


def test_nesting_scales_to_deep_and_wide_tree(spark):
    chain_df = spark.range(30_000).selectExpr(
        "id", "id AS lft", "1000000 - id AS rgt", "nullif(id - 1, -1)", "id"
    )
    leaves_df = spark.range(30_000, 60_000).selectExpr(
        "id", "2 * id", "2 * id + 1", "29999L", "30000L"
    )
    tree_df = chain_df.union(leaves_df).toDF(
        "id", "lft", "rgt", "true_parent", "true_depth"
    )
    actual_df = nest_intervals(tree_df).summary().join(tree_df, "id")
    assert (
        actual_df.where(
            "parent_id <=> true_parent AND depth = true_depth AND clash_count = 0"
        ).count()
        == 60_000
    )


def test_writes_each_conflicting_project_pair_once(spark, awkward, tmp_path):
    parents_from_bounds(spark, Setup(awkward, output=str(tmp_path)))
    conflicts_df = spark.read.parquet(str(tmp_path / "clashing_bounds.parquet"))
    assert assert_equals_sql(conflicts_df, awkward, load_spec_sql("clashing_bounds"))


def test_sums_points_in_every_containing_interval(spark, as_if_large):
    rng = random.Random(1)
    valid_rows = [
        (n, start := rng.randint(-30, 30), start + rng.randint(1, 40))
        for n in range(120)
    ]
    valid_rows += [(200, -(2**63), 2**63 - 1), (201, 500, 600)]
    points = [
        (rng.choice([7, rng.randint(-40, 80)]), rng.randint(-5, 9)) for _ in range(400)
    ]
    intervals_df = create_df(
        spark,
        "id long, lft long, rgt long",
        [*valid_rows, (300, 7, 7), (301, 9, 3), (302, None, 9)],
    )
    actual_df = sum_within_intervals(
        intervals_df,
        create_df(spark, "place long, value long", [*points, (None, 1), (550, None)]),
    )
    assert_rows_equal(
        actual_df,
        [
            (n, sum(value for pos, value in points if lft <= pos <= rgt))
            for n, lft, rgt in valid_rows
        ],
    )
