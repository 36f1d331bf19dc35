"""Test approximate keys and functional dependencies against a brute-force search of column subsets."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from deskferry.mining.structure import (
    MAX_CROSSWALK_COLUMNS,
    DEFAULT_TOLERANCE,
    discover_near_dependencies,
    near_key_conflicts,
)
from deskferry.operators.dependencies import discover
from deskferry.operators.near_keys import discover_nearly, find_key_conflicts
from deskferry.sources.schemas import SOURCE_SCHEMAS
from tests.helpers import (
    assert_rows_equal,
    make_random_df,
    create_df,
    get_largest_partition_share,
    get_sample_dir,
    shuffled_rows,
    collect_tuples,
)

SCHEMA = "id long, low long, high long, day long, `blank.text` string, `values` string, row long"


def find_duplicate_groups(
    column_names: list[str], rows: list[tuple], key_columns: tuple[str, ...]
) -> list[list[tuple]]:
    groups = defaultdict(list)
    key_indices = [column_names.index(name) for name in key_columns]
    for row in rows:
        groups[tuple(row[index] for index in key_indices)].append(row)
    return [group for group in groups.values() if len(group) > 1]


def find_differing_columns(column_names: list[str], group: list[tuple]) -> list[str]:
    return [
        name for name, values in zip(column_names, zip(*group)) if len(set(values)) > 1
    ]


def find_approximate_dependencies(
    column_names: list[str], rows: list[tuple], tolerance: Fraction, max_columns: int
) -> list[tuple]:
    @cache
    def summarize_groups(columns: tuple[str, ...]) -> list[tuple]:
        return [
            (len(group), [None, *find_differing_columns(column_names, group)])
            for group in find_duplicate_groups(column_names, rows, columns)
        ]

    def count_violations(
        columns: tuple[str, ...], dependent: str | None
    ) -> tuple[int, int]:
        sizes = [
            size
            for size, differing_columns in summarize_groups(columns)
            if dependent in differing_columns
        ]
        return sum(sizes), len(sizes)

    determinants = [
        lhs
        for size in range(max_columns + 1)
        for lhs in combinations(column_names, size)
    ]
    candidates = [
        (lhs, rhs)
        for lhs in determinants
        for rhs in [*column_names, None]
        if rhs not in lhs
    ]
    valid = [
        candidate
        for candidate in candidates
        if count_violations(*candidate)[0] <= tolerance * len(rows)
    ]
    minimal = [
        (lhs, rhs)
        for lhs, rhs in valid
        if not any(
            set(other_lhs) < set(lhs) and rhs == other_rhs
            for other_lhs, other_rhs in valid
        )
    ]
    return [(*candidate, *count_violations(*candidate)) for candidate in minimal]


def conflicts(
    column_names: list[str], rows: list[tuple], keys: list[tuple]
) -> list[tuple]:
    conflict_rows = []
    for key in keys:
        for group in find_duplicate_groups(column_names, rows, key):
            min_id = min((row[0] for row in group if row[0] is not None), default=None)
            group_summary = (
                min_id,
                len(group),
                ",".join(find_differing_columns(column_names, group)),
            )
            conflict_rows += [(",".join(key), row[0], *group_summary) for row in group]
    return conflict_rows


def make_dirty_rows(count: int) -> list[tuple]:
    """Build rows with one duplicate id, (low, high) pairs that repeat after 400 rows, and one long string that violates a dependency."""
    rng, rows = random.Random(0), []
    for n in range(count):
        texts = [None, ""][n % 7 % 2], "x" * 40 + str(n % 7 if n != 399 else 9)
        rows.append((n or 1, n % 20, n // 20 % 20, n % 7, *texts, rng.randrange(3)))
    return rows


@pytest.mark.parametrize(
    "count, tolerance",
    [(0, 0), (1, 0), (410, Fraction(20, 410)), (410, Fraction(1, 7))],
)
def test_approximate_dependencies_of_all_sizes_match_brute_force(
    spark, count, tolerance
):
    df = create_df(spark, SCHEMA, rows := make_dirty_rows(count))
    actual = discover_nearly(df, tolerance, sets_per_pass=12)
    assert set(actual) == set(
        find_approximate_dependencies(df.columns, rows, tolerance, 7)
    ) and len(actual) == len(set(actual))


def test_zero_tolerance_returns_exact_dependencies(spark):
    df = create_df(spark, SCHEMA, make_dirty_rows(400))
    assert {dependency[:2] for dependency in discover_nearly(df, Fraction(0))} == set(
        discover(df)
    )


def test_conflicts_on_skewed_key_are_spread_across_partitions(spark, as_if_large):
    rows = [*make_dirty_rows(900), *[(None, 0, 0, 0, None, None, None)] * 2]
    df = create_df(spark, SCHEMA, rows)
    keys = [("id",), ("blank.text",), ("low", "high"), ()]
    conflicts_df = find_key_conflicts(df, "id", keys)
    assert_rows_equal(conflicts_df, conflicts(df.columns, rows, keys))
    assert get_largest_partition_share(conflicts_df.where("determinant = ''")) < 0.5


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_source_approximate_keys_and_conflicts_match_brute_force(
    spark, request, tables
):
    input_dir = (
        get_sample_dir("sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    expected_dependencies, expected_conflicts = [], []
    for name, schema in SOURCE_SCHEMAS.items():
        rows = collect_tuples(
            pq.read_table(f"{input_dir}/{name}.parquet", columns=schema.names)
        )
        dependencies = find_approximate_dependencies(
            schema.names, rows, DEFAULT_TOLERANCE, MAX_CROSSWALK_COLUMNS
        )
        for columns, dependent, *violation_counts in dependencies:
            kind = "dependency" if dependent else "key"
            expected_dependencies.append(
                (
                    name,
                    kind,
                    ",".join(columns),
                    dependent or "",
                    len(columns),
                    *violation_counts,
                )
            )
        keys = [columns for columns, dependent, *_ in dependencies if dependent is None]
        expected_conflicts += [
            (name, *row) for row in conflicts(schema.names, rows, keys)
        ]
    assert_rows_equal(
        discover_near_dependencies(spark, input_dir), expected_dependencies
    )
    assert_rows_equal(near_key_conflicts(spark, input_dir), expected_conflicts)
    assert expected_conflicts or tables == "empty"


def test_counting_violations_for_all_column_pairs_has_bounded_shuffle_volume(spark):
    df = make_random_df(spark)
    with shuffled_rows(spark) as shuffle_counts:
        actual = discover_nearly(df, Fraction(1, 10), 2)
    assert actual and set(actual) == set(
        find_approximate_dependencies(
            df.columns, collect_tuples(df), Fraction(1, 10), 2
        )
    )
    assert sum(shuffle_counts) < 4 * 8 * 2000
