"""Test the operators that filter, update and append rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, lit

from deskferry.operators import rows
from tests.helpers import assert_rows_equal, create_df


@pytest.fixture
def listed(spark):
    return create_df(
        spark,
        "id long, name string, position long",
        [(1, "a", 1), (2, " ", 2), (3, "", 3), (4, None, None)],
    )


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_filters_exclude_nulls(listed):
    assert ids(rows.filter_all_conditions(listed, "position > 1", col("id") < 3)) == [2]
    assert ids(rows.filter_any_of(listed, "name", ["a", ""])) == [1, 3]
    assert ids(rows.filter_exclude(listed, "name", ["a"])) == [2, 3]
    assert ids(rows.filter_exclude(listed, "name", [])) == [1, 2, 3]
    assert ids(rows.filter_like(listed, "name", "A%", negate=True)) == [2, 3]


def test_whitespace_is_not_treated_as_missing(listed):
    assert ids(rows.filter_missing(listed, "name", empty_is_missing=False)) == [4]
    assert ids(rows.filter_missing(listed, "name", empty_is_missing=True)) == [3, 4]
    assert ids(
        rows.filter_missing(listed, "name", empty_is_missing=True, negate=True)
    ) == [1, 2]


def test_update_evaluates_assignments_against_original_row(spark):
    pairs_df = create_df(spark, "a long, b long", [(1, 2), (4, 3), (None, 5)])
    swapped_df = rows.update_where(
        pairs_df, expr("a < b"), {"a": col("b"), "b": col("a")}
    )
    assert_rows_equal(swapped_df, [(2, 1), (4, 3), (None, 5)])


def test_projection_supports_renamed_repeated_and_literal_columns(listed):
    projected_df = rows.project_rows(
        listed.where("id = 1"), {"title": "name", "slug": "name", "kind": lit("x")}
    )
    assert projected_df.columns == ["title", "slug", "kind"]
    assert_rows_equal(projected_df, [("a", "a", "x")])


def test_appends_rows_by_name_or_position(spark, listed):
    new_df = create_df(spark, "x int, name string, y string", [(9, "z", "7")])
    by_name_df = rows.append_rows(
        listed.limit(0), new_df, ["name"], defaults={"position": 0, "name": "unused"}
    )
    assert_rows_equal(by_name_df, [(None, "z", 0)])
    by_position_df = rows.append_rows(listed.where("id = 1"), new_df)
    assert by_position_df.dtypes == listed.dtypes
    assert_rows_equal(by_position_df, [(1, "a", 1), (9, "z", 7)])


def test_literals_are_not_parsed_as_sql(listed):
    assert_rows_equal(
        rows.append_literals(listed.limit(0), [{"name": "it's `x`\\"}]),
        [(None, "it's `x`\\", None)],
    )
    assert rows.append_literals(listed, []).count() == 4


def test_insert_shifts_only_later_positions(spark, listed):
    result_df = rows.insert_at_position(
        listed,
        create_df(spark, "id long, position long", [(5, 2), (6, 3)]),
        after=1,
        gap=2,
    )
    assert_rows_equal(
        result_df.drop("name"), [(1, 1), (5, 2), (6, 3), (2, 4), (3, 5), (4, None)]
    )


def test_clones_rows_only_when_template_exists(listed):
    overrides = [{"title": "x"}, {"title": "y"}]
    assert_rows_equal(
        rows.clone_template(listed, col("id") == 1, ["name"], overrides),
        [("a", "x"), ("a", "y")],
    )
    assert_rows_equal(
        rows.clone_template(listed, col("id") == 9, ["name"], overrides), []
    )


def test_routes_row_to_every_matching_branch(listed):
    branches = [
        (expr("position <= 2"), {"side": "low"}),
        (expr("position >= 2"), {"side": col("name")}),
    ]
    routed_df = rows.route_and_union(listed, branches)
    assert_rows_equal(
        routed_df.select("id", "side"), [(1, "low"), (2, "low"), (2, " "), (3, "")]
    )
