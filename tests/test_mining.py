"""Test functional dependencies, frequent sequences and survival curves against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from deskferry.mining.lifecycles import backlog_forecast, closing_curves
from deskferry.mining.structure import discover_dependencies, discover_references
from deskferry.operators.dependencies import discover
from deskferry.operators.patterns import mine_frequent_sequences
from deskferry.operators.row_groups import RowGroups
from deskferry.operators.survival import forecast_survivors, kaplan_meier
from deskferry.scratch import materialize
from deskferry.sources.schemas import FOREIGN_KEYS, SOURCE_SCHEMAS
from deskferry.specs import load_spec_sql
from tests.helpers import (
    assert_rows_equal,
    make_random_df,
    create_df,
    get_largest_partition_share,
    run_sql,
    get_sample_dir,
    shuffled_rows,
    collect_tuples,
    write_inputs,
)


def powerset(items) -> list[tuple]:
    return [
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    ]


def find_minimal_dependencies(column_names: list[str], rows: list[tuple]) -> set[tuple]:
    """Find minimal keys and functional dependencies from the distinct count of every column subset."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    distinct_counts = {
        frozenset(subset): len(set(zip([0] * len(rows), *map(columns.get, subset))))
        for subset in powerset(column_names)
    }

    def dependency_holds(determinant: frozenset, dependent: str | None) -> bool:
        return distinct_counts[determinant] == (
            len(rows)
            if dependent is None
            else distinct_counts[determinant | {dependent}]
        )

    return {
        (subset, dependent)
        for subset in powerset(column_names)
        for dependent in {*column_names, None} - set(subset)
        if dependency_holds(frozenset(subset), dependent)
        and not any(
            dependency_holds(frozenset(subset) - {name}, dependent) for name in subset
        )
    }


def test_source_dependencies_match_brute_force(spark, awkward):
    expected = [
        (
            name,
            "key" if dependent is None else "dependency",
            ",".join(determinant),
            dependent or "",
            len(determinant),
        )
        for name, schema in SOURCE_SCHEMAS.items()
        for determinant, dependent in find_minimal_dependencies(
            schema.names, collect_tuples(pq.read_table(f"{awkward}/{name}.parquet"))
        )
    ]
    assert_rows_equal(discover_dependencies(spark, awkward), expected)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_discovery_detects_single_violation_and_distinguishes_null_from_empty_string(
    spark, count
):
    rows = [
        (n, n % 7, [None, ""][n % 7 % 2], "x" * 99 + str(n % 7 if n != 2999 else 9), 1)
        for n in range(count)
    ]
    df = create_df(
        spark,
        "id long, day long, `blank.text` string, long_text string, fixed long",
        rows,
    )
    assert set(discover(df, sets_per_pass=3)) == find_minimal_dependencies(
        df.columns, rows
    )


def test_checks_up_to_two_columns_in_one_pass_over_preaggregated_rows(
    spark, monkeypatch
):
    rows = [(n, n % 2, n % 3) for n in range(3000)]
    df = create_df(spark, "id long, half long, third long", rows)
    original_kinds = RowGroups.kinds
    rows_read = []

    def record_rows_read(groups, claims):
        result_df = original_kinds(groups, claims)
        rows_read.append(
            sum(pq.read_table(file).num_rows for file in result_df.inputFiles())
        )
        return result_df

    monkeypatch.setattr(RowGroups, "kinds", record_rows_read)
    assert set(discover(df)) == find_minimal_dependencies(df.columns, rows)
    assert rows_read == [2 * 3]


def test_preaggregation_preserves_groups_with_nulls_duplicates_and_rare_values(spark):
    rows = [
        (n or None, [None, "", "x"][n % 3], n % 2 if n > 20 else 7 + n // 2, n // 2)
        for n in range(3000)
    ]
    rows += rows[:5]
    row_groups = RowGroups.of(
        create_df(spark, "id long, text string, mixed long, pair long", rows)
    )
    expected, actual = Counter(), Counter()
    for key_mask in range(16):
        groups = {}
        for row in rows:
            groups.setdefault(
                tuple(value for n, value in enumerate(row) if key_mask >> n & 1), []
            ).append(row)
        for group in (group for group in groups.values() if len(group) > 1):
            agree_mask = sum(
                1 << n for n, values in enumerate(zip(*group)) if len(set(values)) == 1
            )
            expected.update(
                {
                    (key_mask, agree_mask, "size"): len(group),
                    (key_mask, agree_mask, "groups"): 1,
                }
            )
    for key_mask, agree_mask, row_count, group_count in collect_tuples(
        row_groups.kinds(range(16))
    ):
        actual.update(
            {
                (key_mask, agree_mask, "size"): row_count,
                (key_mask, agree_mask, "groups"): group_count,
            }
        )
    assert actual == expected


def test_discovers_all_known_foreign_keys(spark):
    references_df = discover_references(spark, get_sample_dir("sf0.01")).select(
        "table_name", "column_name", "referenced_table"
    )
    assert {
        (name, *key) for name, keys in FOREIGN_KEYS.items() for key in keys.items()
    } <= set(collect_tuples(references_df))


@pytest.mark.parametrize("piece_items", [256, 2])
def test_frequent_sequences_match_brute_force(spark, piece_items):
    rng = random.Random(0)
    groups = rng.choices([None, 1, 1], k=200)
    sequences = [
        (group, tuple(rng.choices("aabbc", k=rng.randint(1, 6)))) for group in groups
    ]
    supports = Counter(
        (group, pattern)
        for group, items in sequences
        for pattern in set(powerset(items))
    )
    exact_counts = Counter(sequences)
    expected = [
        (
            group,
            "".join(pattern),
            support,
            exact_counts[group, pattern],
            supports[group, ()],
        )
        for (group, pattern), support in supports.items()
        if pattern and support >= max(5, supports[group, ()] / 20)
    ]
    rows = [
        (n, group, *event)
        for n, (group, items) in enumerate(sequences)
        for event in enumerate([None, *items])
    ]
    events_df = create_df(
        spark,
        "sequence long, group long, time long, item string",
        rng.sample(rows, len(rows)),
    )
    patterns_df = mine_frequent_sequences(
        events_df, ["time"], 5, Fraction(1, 20), piece_items
    )
    assert_rows_equal(
        patterns_df.selectExpr(
            "group", "array_join(pattern, '')", *patterns_df.columns[2:]
        ),
        expected,
    )


def test_kaplan_meier_curves_and_forecasts_match_sequential_reference(
    spark, as_if_large
):
    rng = random.Random(0)
    cases = [
        (rng.choice([None, 1, 1, 1]), rng.randrange(300), rng.random() < 0.7)
        for _ in range(900)
    ]
    cases += [(2, 5, True), (2, 5, True), (3, 0, False)]
    expected_curves, expected_forecast = {}, {}
    for group in (None, 1, 2, 3):
        group_cases, survival, greenwood_sum, curve = (
            [case[1:] for case in cases if case[0] == group],
            1.0,
            0.0,
            {},
        )
        for age in sorted({age for age, _ in group_cases}):
            at_risk = sum(duration >= age for duration, _ in group_cases)
            event_count = group_cases.count((age, True))
            curve[age] = survival = survival * (1 - event_count / at_risk)
            greenwood_sum += event_count / at_risk / max(at_risk - event_count, 1)
            expected_curves[group, age] = (
                at_risk,
                event_count,
                group_cases.count((age, False)),
                survival,
                survival * math.sqrt(greenwood_sum),
            )
        survival_probs = [
            curve[max(t for t in curve if t <= age + 30)] / curve[age]
            for age, ended in group_cases
            if not ended
        ]
        expected_forecast[group] = pytest.approx(
            (len(survival_probs), sum(survival_probs))
        )
    cases_df = create_df(
        spark,
        "kind long, duration long, ended boolean",
        [*cases, (1, None, True), (1, 4, None)],
    )
    curves_df = kaplan_meier(cases_df, ["kind"])
    assert {
        row[:2]: pytest.approx(row[2:], rel=1e-9, abs=0)
        for row in collect_tuples(curves_df)
    } == expected_curves
    assert get_largest_partition_share(curves_df.where("kind = 1")) < 0.8
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            forecast_survivors(materialize(curves_df), ["kind"], {"n": 30})
        )
    } == expected_forecast


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_closing_curves_match_sql_spec_within_tolerance(spark, request, tables):
    input_dir = (
        get_sample_dir("sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    actual = closing_curves(spark, input_dir).toArrow()
    expected = run_sql(input_dir, load_spec_sql("closing_curves"))
    assert (
        actual.schema.types == expected.schema.types
        and actual.column_names == expected.column_names
    )
    shares = [
        {row[:-1]: row[-1] for row in collect_tuples(table)}
        for table in (actual, expected)
    ]
    assert actual.num_rows == expected.num_rows and shares[0] == pytest.approx(
        shares[1], rel=1e-9, abs=0
    )


def test_backlog_forecast_uses_historical_close_times(spark, tmp_path):
    lifecycles = [
        ("2024-01-01", "2024-01-06", 6),
        ("2024-01-01", "2024-03-01", 6),
        ("2024-12-31", None, 1),
    ]
    jobs = [
        dict(zip(("id", "created", "closed", "status_id"), (n, *lifecycle)))
        for n, lifecycle in enumerate(lifecycles)
    ]
    assert collect_tuples(
        backlog_forecast(spark, write_inputs(tmp_path, job=jobs))
    ) == [pytest.approx((None, 1, 0.5, 0.5, 0))]


def test_dependency_discovery_has_bounded_shuffle_volume(spark):
    df = make_random_df(spark)
    with shuffled_rows(spark) as shuffle_counts:
        actual = discover(df)
    assert set(actual) == find_minimal_dependencies(df.columns, collect_tuples(df))
    assert sum(shuffle_counts) < 4 * 8 * 2000
