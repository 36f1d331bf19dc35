"""Tests that joins and aggregations match their naive equivalents and spread hot keys across partitions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col

from deskferry.operators import expansion, joins
from deskferry.operators.aggregates import (
    group_concat_having,
    deduplicate_by_key,
    with_group_totals,
)
from deskferry.operators.components import connected_components
from deskferry.operators.crosswalks import crosswalk_by_rules
from deskferry.operators.hierarchy import build_hierarchy, with_parent_links
from deskferry.operators.joins import BITMAP_WORDS, id_filter
from deskferry.plans.access import compute_level_positions
from deskferry.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    get_broadcast_join_keys,
    get_executed_plan,
    create_df,
    get_largest_partition_share,
    settings,
    collect_tuples,
)


@pytest.fixture
def many_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return materialize(
        spark.range(0, 20_000, 1, 1).selectExpr("id AS key", "-id AS value")
    )


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup_join(facts, "id", {"key": lookup})
    )


def test_large_compressible_lookup_does_not_fit_broadcast(spark):
    compressible_df = materialize(
        spark.range(3_000_000).selectExpr("id DIV 100000 AS key", "id % 2 AS value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert not joins.fits_broadcast(compressible_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted(facts, lookup, many_tasks, how):
    joined_df = joins.lookup_join(facts, "id", {"key": lookup}, how)
    # Only the short list of hot keys is broadcast.
    assert get_broadcast_join_keys(joined_df) == {"_hash"}
    assert_rows_equal(joined_df, collect_tuples(facts.join(lookup, "key", how)))
    assert get_largest_partition_share(joined_df) < 0.15


def test_group_totals_are_joined_back_without_skew(facts, many_tasks):
    agg_exprs = ["min(id) AS first", "count(1) AS size"]
    duplicates_df = with_group_totals(
        facts, "id", ["key"], agg_exprs, having="size > 1"
    )
    assert_rows_equal(
        duplicates_df, [(7, n, 0, 10_001) for n in (7, *range(0, 30_000, 3))]
    )
    assert get_largest_partition_share(duplicates_df) < 0.15
    assert (
        with_group_totals(facts, "id", ["key"], agg_exprs, how="left")
        .where("size IS NULL")
        .count()
        == 10_000
    )


def test_salted_join_with_aggregate_avoids_skew(facts, many_tasks):
    joined_df = joins.salted_join(facts, "id", facts.groupBy("key").count(), "key")
    assert joined_df.where("count = 10001").count() == 10_001
    assert get_largest_partition_share(joined_df) < 0.2


def test_fan_out_join_salts_many_hot_keys_without_map_literal(spark):
    right_df = spark.range(1_200 * 300).selectExpr("id % 1200 AS key", "id AS right_id")
    joined_df = joins.fan_out_join(
        spark.range(1_200).toDF("key"), right_df, "key", "right_id"
    )
    key_partitions_df = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).distinct()
    assert "map(keys" not in get_executed_plan(key_partitions_df)
    # With eight partitions, a key's two salt buckets hash to the same partition an eighth of the time.
    assert key_partitions_df.count() > 1_200 * 1.8


def test_source_file_size_is_not_trusted_for_broadcast(spark, small):
    assert not joins.fits_broadcast(spark.read.parquet(f"{small}/survey.parquet"))


def test_parent_join_avoids_skew_when_children_share_one_parent(spark, many_tasks):
    surveys_df = spark.range(30_000).selectExpr("id AS source_id", "string(id) AS name")
    linked_df = with_parent_links(build_hierarchy("root", surveys_df))
    assert get_largest_partition_share(linked_df) < 0.15
    assert (
        get_largest_partition_share(
            compute_level_positions(linked_df).select("parent.before")
        )
        < 0.15
    )


def test_giant_component_is_labelled_without_skew(spark, many_tasks):
    # Two star graphs whose centres, 0 and 1, are only merged in the second iteration.
    edges_df = (
        spark.range(2, 30_000)
        .selectExpr("id", "IF(id < 10, 0, 1)")
        .union(spark.sql("SELECT 2, 1"))
    )
    components_df = connected_components(edges_df)
    assert_rows_equal(components_df.groupBy("component").count(), [(0, 30_000)])
    assert get_largest_partition_share(components_df) < 0.15


def test_fan_out_join_salts_hot_key(spark):
    left_df = spark.range(0, 40, 1, 1).selectExpr(
        "nullif(id % 4, 3) AS key", "id AS left_id"
    )
    right_df = spark.range(0, 9_000, 1, 1).selectExpr(
        "IF(id < 20, nullif(id, 3), 0) AS key", "id AS right_id"
    )
    joined_df = joins.fan_out_join(left_df, right_df, "key", "right_id").select(
        "left_id", "right_id"
    )
    assert_rows_equal(
        joined_df, collect_tuples(left_df.join(right_df, "key").drop("key"))
    )
    assert get_largest_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("option_count", [0, 3, 2 * expansion.MAX_SHORT_LIST_ROWS + 1])
def test_cross_join_options_returns_all_pairs_without_cartesian_plan(
    spark, option_count
):
    entities_df = create_df(spark, "entity string", [("a",), ("a",), (None,)])
    pairs_df = expansion.cross_join_options(
        entities_df, spark.range(option_count).selectExpr("id DIV 2 AS option")
    )
    assert_rows_equal(
        pairs_df,
        [(entity, n // 2) for entity in ("a", "a", None) for n in range(option_count)],
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_executed_plan(pairs_df).split()
    )


def test_cross_join_options_avoids_skew_with_few_entities_and_many_options(spark):
    options_df = spark.range(500).toDF("option")
    assert (
        get_largest_partition_share(
            expansion.cross_join_options(spark.range(0, 80, 1, 1), options_df)
        )
        < 0.2
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    repeat_counts = {
        "none": 0,
        "one": 1,
        "many": 30 * expansion.MAX_SHORT_LIST_ROWS + 1,
    }
    repeated_df = expansion.repeat_rows(
        create_df(spark, "name string, times long", list(repeat_counts.items())),
        "times",
    )
    assert_rows_equal(
        repeated_df,
        [(name,) for name, count in repeat_counts.items() for _ in range(count)],
    )
    assert get_largest_partition_share(repeated_df) < 0.4


def test_transition_pairs_link_distinct_states_in_both_directions(spark):
    transitions_df = expansion.build_transition_pairs(
        spark.range(4), "old", "new", create_df(spark, "scope string", [("x",), ("y",)])
    )
    assert_rows_equal(
        transitions_df,
        [
            (scope, *pair)
            for scope in "xy"
            for pair in itertools.permutations(range(4), 2)
        ],
    )


def test_attach_lookup_returns_one_row_per_match(spark):
    lookup_df = create_df(spark, "id long, name string", [(1, "a"), (2, "a")])
    assert_rows_equal(
        expansion.attach_lookup(spark.range(1), lookup_df, col("name") == "a", "found"),
        [(0, 1), (0, 2)],
    )
    assert_rows_equal(
        expansion.attach_lookup(spark.range(1), lookup_df, col("name") == "b", "found"),
        [],
    )


def test_group_concat_keeps_duplicates_and_skips_nulls(spark):
    labels_df = create_df(
        spark,
        "id long, label string",
        [(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None), (3, "x")],
    )
    assert_rows_equal(
        group_concat_having(labels_df, ["id"], "label", "labels != 'x'"),
        [(1, "B,b,b", 3)],
    )


def test_deduplicate_by_key_preserves_nulls_in_selected_row(spark):
    rows = [(1, 1, 9, "old"), (1, 2, 1, "x"), (1, 2, 2, None)]
    versions_df = create_df(spark, "id long, day long, n long, text string", rows)
    assert_rows_equal(
        deduplicate_by_key(versions_df, ["id"], ["day", "n"]), [(1, 2, 2, None)]
    )
    assert_rows_equal(
        deduplicate_by_key(versions_df, ["id"], ["day", "n"], last=False),
        [(1, 1, 9, "old")],
    )


def test_crosswalk_with_overlapping_rules_matches_brute_force(spark, either_plan):
    rng = random.Random(0)
    values = [None, None, "", "a", ":1:a", "b", "c", "d"]
    source_rows, target_rows = (
        [(n, *rng.choices(values, k=3)) for n in range(60)] + [(60, None, None, None)]
        for _ in "st"
    )
    matches = {
        old[0]: [
            new[0]
            for new in target_rows
            if any(a is not None and a == b for a, b in zip(old[1:], new[1:]))
        ]
        for old in source_rows
    }
    input_dfs = (
        create_df(spark, "id long, a string, b string, c string", rows)
        for rows in (source_rows, target_rows)
    )
    crosswalk = crosswalk_by_rules(*input_dfs, [("a", "a"), ("b", "b"), ("c", "c")])
    assert_rows_equal(
        crosswalk.pairs(),
        [(old, new) for old, new_ids in matches.items() for new in new_ids],
    )
    assert_rows_equal(
        crosswalk.summary(),
        [
            (old, len(new_ids), min(new_ids, default=None))
            for old, new_ids in matches.items()
        ],
    )
    assert "NestedLoop" not in get_executed_plan(crosswalk.pairs())


@pytest.mark.parametrize(
    "far", [[], [5 + 64 * BITMAP_WORDS]], ids=["within the bitmap", "sharing its bits"]
)
def test_id_filter_is_exact_semi_or_anti_join(spark, far):
    filter_ids = [-(2**63) + 64, -1, 0, 63, 63, 200, None, *far]
    input_ids = [*filter_ids, 5, 5, 64, -65, 63 + 64 * BITMAP_WORDS, 2**63 - 1]
    filter_by_id = id_filter(
        create_df(spark, "id long", [(value,) for value in filter_ids])
    )
    df = create_df(spark, "key long", [(value,) for value in input_ids])
    assert_rows_equal(
        filter_by_id(df, "key"),
        [(value,) for value in input_ids if value is not None and value in filter_ids],
    )
    assert_rows_equal(
        filter_by_id(df, "key", keep=False),
        [(value,) for value in input_ids if value is None or value not in filter_ids],
    )


def test_repartition_with_salt_only_salts_hot_keys(spark, many_tasks):
    df = materialize(
        spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, NULL, id DIV 10) AS key")
    )
    salted_df = joins.repartition_with_salt(df, ["id"], "key", 32)
    assert_rows_equal(
        salted_df.selectExpr("id", "key", "tile IS NULL"),
        [(n, key, key is not None) for n, key in collect_tuples(df)],
    )
    assert get_largest_partition_share(salted_df) < 0.15


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([], []),
        ([], [3, None]),
        ([1, 1, -70], [1, 2, 200]),
        ([1], [2**26 + 2]),
        ([1, 2**26 + 2], [3]),
    ],
)
def test_id_filter_union_handles_nulls_duplicates_and_bitmap_word_collisions(
    spark, first, second
):
    keys = [None, -70, 1, 1, 2, 3, 200, 2**26 + 1, 2**26 + 2]
    df, *filter_dfs = (
        create_df(spark, "id long", [(n,) for n in ids])
        for ids in (keys, first, second)
    )
    union_filter = id_filter(filter_dfs[0]).union(id_filter(filter_dfs[1]))
    filter_ids = {*first, *second} - {None}
    assert_rows_equal(union_filter(df, "id"), [(n,) for n in keys if n in filter_ids])
    assert_rows_equal(
        union_filter(df, "id", keep=False), [(n,) for n in keys if n not in filter_ids]
    )
