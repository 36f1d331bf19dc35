"""Test row numbering and window functions computed over range partitions."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskferry.operators.ordering import (
    DistributedWindow,
    assign_surrogate_keys,
    next_non_null,
    number_rows,
    previous_non_null,
    sum_preceding,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    get_largest_partition_share,
    settings,
    collect_tuples,
)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, either_plan, partitions
):
    rng = random.Random(partitions)
    rows = [
        (rng.choice([None, "", "a", "a", "a", "\uffff", "😀"]), n)
        for n in rng.sample(range(-300, 300), 400)
    ]
    df = create_df(spark, "text string, n long", rows).repartition(partitions)
    numbered = number_rows(df, ["text", "n"], "id", after=2**40)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert numbered.total == 400
    assert_rows_equal(
        numbered.rows,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40 + 1)],
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, as_if_large):
    numbered = number_rows(create_df(spark, "n long", [(1,), (2,)] * 20), ["n"], "id")
    assert_rows_equal(
        numbered.rows, [(1 + index // 20, index + 1) for index in range(40)]
    )


def test_row_numbers_are_checkpointed_and_not_recomputed(spark, as_if_large):
    # The token column is nondeterministic, so recomputing it would change the sort order.
    nondeterministic_df = spark.range(200).selectExpr(
        "id AS n", "reflect('java.util.UUID', 'randomUUID') AS token"
    )
    numbered_df = number_rows(nondeterministic_df, ["token"], "id").rows
    assert "Exchange" not in get_executed_plan(numbered_df)
    assert "ReliableCheckpointRDD" in numbered_df.rdd.toDebugString().decode()
    assert_rows_equal(numbered_df.select("id"), [(n,) for n in range(1, 201)])
    assert_rows_equal(
        numbered_df.select("n", "id"), collect_tuples(numbered_df.select("n", "id"))
    )


def test_row_numbers_are_correct_after_shuffle_file_loss(spark, as_if_large):
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    num_rows = 100_000
    num_partitions = 300
    running_stages = []
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            number_rows, spark.range(num_rows).selectExpr("-id AS n"), ["n"], "id"
        )
        while not running_stages and not future.done():
            stages = map(
                status_tracker.getStageInfo, status_tracker.getActiveStageIds()
            )
            running_stages = [
                stage
                for stage in stages
                if stage
                and stage.numTasks == num_partitions
                and stage.numCompletedTasks
            ]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    numbered = future.result()
    assert (
        numbered.total
        == numbered.rows.where(f"id = n + {num_rows}").count()
        == num_rows
    )
    if (
        not running_stages
        or not status_tracker.getStageInfo(running_stages[0].stageId).currentAttemptId
    ):
        pytest.skip("the sort was over before its files could be taken away")


def test_surrogate_keys_start_after_max_existing_id(spark):
    new_df = create_df(spark, "name string", [("b",), ("a",)])
    assert_rows_equal(
        assign_surrogate_keys(
            new_df, create_df(spark, "id long", [(-9,), (-5,)]), ["name"]
        ),
        [("a", -4), ("b", -3)],
    )
    assert_rows_equal(
        assign_surrogate_keys(new_df, create_df(spark, "id long", []), ["name"]),
        [("a", 1), ("b", 2)],
    )
    assert_rows_equal(
        assign_surrogate_keys(
            new_df.limit(0), create_df(spark, "id long", []), ["name"]
        ),
        [],
    )


def test_distributed_window_matches_native_window(spark, either_plan):
    rng = random.Random(0)
    groups = [None, 3, 3, 3, 3, 3, 3, 3, 3, 1, 2, 4, 5]
    # Non-null values are sparse enough that a whole partition can contain only nulls.
    rows = [(rng.choice(groups), n, n if n % 97 == 0 else None) for n in range(400)]
    df = create_df(spark, "family long, n long, value long", rows)
    window_spec = "PARTITION BY family ORDER BY n"
    expected_df = df.where("n NOT BETWEEN 100 AND 250").selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({window_spec}), 0) - coalesce(value, 0)",
        f"lag(value) IGNORE NULLS OVER ({window_spec})",
        f"lead(value) IGNORE NULLS OVER ({window_spec})",
    )
    distributed_window = DistributedWindow.of(df, ["family"], ["n"]).where(
        "n NOT BETWEEN 100 AND 250"
    )
    actual = distributed_window.with_columns(
        total=sum_preceding("value"),
        before=previous_non_null("value"),
        after=next_non_null("value"),
    )
    assert_rows_equal(actual.rows(), collect_tuples(expected_df))


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 10 = 0, id, -1) AS family", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        result_df = (
            DistributedWindow.of(skewed_df, ["family"], ["id"])
            .with_columns(before=sum_preceding("1"))
            .rows()
        )
        assert get_largest_partition_share(result_df) < 0.25
