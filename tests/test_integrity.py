"""Tests for duplicate, null and orphaned key checks, and for their shuffle cost on valid data."""

from __future__ import annotations

from deskferry.operators import integrity
from tests.helpers import assert_rows_equal, create_df, shuffled_rows

REFERENCES = {"child": {"one": "parent", "other": "parent"}}


def test_valid_foreign_keys_are_not_shuffled_individually(spark, as_if_large):
    child_df = spark.range(20_000).selectExpr("id", "id AS one", "19999 - id AS other")
    with shuffled_rows(spark) as shuffle_counts:
        assert not integrity.find_unmatched_keys(
            {"parent": spark.range(20_000), "child": child_df}, REFERENCES
        ).collect()
    assert sum(shuffle_counts) < 4000


def test_counts_null_and_orphaned_foreign_keys_adjacent_to_valid_keys(spark):
    parent_df = create_df(spark, "id long", [(-1,), (63,), (None,)])
    child_df = create_df(
        spark,
        "one long, other long",
        [(-1, None), (62, None), (62, 63), (-65, -1), (None, 63)],
    )
    unmatched_df = integrity.find_unmatched_keys(
        {"parent": parent_df, "child": child_df}, REFERENCES
    )
    assert_rows_equal(
        unmatched_df,
        [
            ("child.one", 62, 2),
            ("child.one", -65, 1),
            ("child.one", None, 1),
            ("child.other", None, 2),
        ],
    )


def test_duplicate_keys_include_nulls_and_exclude_adjacent_unique_keys(spark):
    unique_keys = [(1, 0), (1, 63), (1, -1), (None, 63), (1, None)]
    for duplicate_keys in ([], [(1, -1)], [(1, None)], [(None, 63)]):
        duplicates_df = integrity.repeated_keys(
            create_df(spark, "owner long, id long", unique_keys + duplicate_keys)
        )
        assert_rows_equal(duplicates_df, [(*key, 2) for key in duplicate_keys])
