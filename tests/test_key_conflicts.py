"""Tests the shuffle cost of finding uniqueness violations across many candidate keys."""

from __future__ import annotations

from itertools import combinations

from deskferry.operators.near_keys import find_key_conflicts
from tests.helpers import (
    assert_rows_equal,
    make_random_df,
    shuffled_rows,
    collect_tuples,
)
from tests.test_near_keys import conflicts


def test_rows_are_not_shuffled_once_per_key(spark):
    df = make_random_df(spark)
    keys = list(combinations(df.columns, 3))
    with shuffled_rows(spark) as shuffle_counts:
        conflicts_df = find_key_conflicts(df, "a", keys)
    assert_rows_equal(conflicts_df, conflicts(df.columns, collect_tuples(df), keys))
    assert sum(shuffle_counts) < 4 * 8 * 2000
