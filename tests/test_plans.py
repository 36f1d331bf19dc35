"""Verify scalability claims by inspecting physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from deskferry.audits.profiles import (
    close_time_quantiles,
    key_cardinalities,
    review_sample,
)
from deskferry.changes.jobs import job_status_history
from deskferry.identity.pairing import match_similar_projects
from deskferry.learning.jobs import suggest_assignee
from deskferry.mining.lifecycles import closing_curves
from deskferry.plans.jobs import migrate_issues
from deskferry.plans.run import migrate_all
from deskferry.plans.threads import migration_waves
from deskferry.trees.bounds import parents_from_bounds
from deskferry.trees.jobs import nested_set
from tests.helpers import LARGE_DATA_SETTINGS, settings


def collect_plan_operators(
    spark, job, input_dir: str, planning: dict[str, str] = LARGE_DATA_SETTINGS
) -> list[str]:
    """Return the physical operator descriptions for the job's result and every DataFrame it writes or checkpoints."""
    captured_dfs = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def capture_write(writer, path):
        captured_dfs.append(writer._df)
        return original_write(writer, path)

    def capture_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch, settings(spark, planning):
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        patch.setattr(df_class, "checkpoint", capture_checkpoint)
        captured_dfs.append(job(spark, input_dir))
        explain = spark._jvm.PythonSQLUtils.explainString
        plans = [
            explain(df.select("*")._jdf.queryExecution(), "formatted")
            for df in captured_dfs
        ]
    return [
        block
        for plan in plans
        for block in re.findall(r"^\(\d+\) (.*?)\n\n", plan, re.MULTILINE | re.DOTALL)
    ]


@pytest.fixture(scope="module")
def migration(spark, awkward) -> list[str]:
    return collect_plan_operators(spark, migrate_all, awkward)


def assert_plan_is_scalable(operators: list[str]) -> None:
    operator_names = {operator.split()[0] for operator in operators}
    assert "Window" in operator_names
    assert not operator_names & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    # Each window partition is limited to one range of the sorted data or to one member's few grants.
    partition_columns = {
        name
        for operator in operators
        for name in re.findall(r"windowspecdefinition\((\w+)", operator)
    }
    assert partition_columns <= {"_slice", "_group", "member_id"}


def test_migration_plan_is_scalable(migration):
    assert_plan_is_scalable(migration)


@pytest.mark.parametrize(
    "job",
    [
        nested_set,
        job_status_history,
        migration_waves,
        parents_from_bounds,
        closing_curves,
    ],
)
def test_order_dependent_job_plans_are_scalable(spark, awkward, job):
    assert_plan_is_scalable(collect_plan_operators(spark, job, awkward))


@pytest.mark.parametrize("job", [match_similar_projects, parents_from_bounds])
def test_similarity_and_containment_use_equi_joins_even_on_small_tables(
    spark, awkward, job
):
    operator_names = {
        operator.split()[0]
        for operator in collect_plan_operators(spark, job, awkward, planning={})
    }
    assert not operator_names & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }


@pytest.mark.parametrize("job", [review_sample, suggest_assignee])
def test_top_k_per_group_applies_limit_before_shuffle(spark, awkward, job):
    limits = [
        operator
        for operator in collect_plan_operators(spark, job, awkward)
        if operator.startswith("WindowGroupLimit")
    ]
    assert any("Partial" in operator for operator in limits)


def test_migration_broadcasts_only_bounded_hot_key_lists_above_threshold(migration):
    broadcast_inputs = [
        operator.splitlines()[1]
        for operator in migration
        if operator.startswith("BroadcastExchange")
    ]
    assert all(
        re.findall(r"(\w+)#", columns) == ["_hash", "_tiles"]
        for columns in broadcast_inputs
    )


def test_descriptions_are_read_once_and_shuffled_once(migration):
    description_operators = [
        operator for operator in migration if "description#" in operator
    ]
    assert (
        sum(operator.startswith("Exchange") for operator in description_operators) == 1
    )
    assert (
        sum(
            operator.startswith("Scan") and "/job.parquet" in operator
            for operator in description_operators
        )
        == 1
    )


def test_empty_resolution_filter_is_pushed_down_to_scan(migration):
    assert any(
        "Not(EqualTo(resolution,))" in operator
        for operator in migration
        if operator.startswith("Scan")
    )


def test_issue_migration_scans_jobs_twice_even_without_broadcasts(spark, awkward):
    operators = collect_plan_operators(spark, migrate_issues, awkward)
    assert (
        sum(
            operator.startswith("Scan") and "/job.parquet" in operator
            for operator in operators
        )
        == 2
    )


@pytest.mark.parametrize("job", [key_cardinalities, close_time_quantiles])
def test_sketches_are_built_at_full_parallelism_and_merged_in_two_stages(
    spark, awkward, job
):
    operators = collect_plan_operators(spark, job, awkward)
    exchanges = [operator for operator in operators if operator.startswith("Exchange")]
    assert not [operator for operator in operators if operator.startswith("Coalesce")]
    assert len(exchanges) == 2 and re.search(r"hashpartitioning\(.*lot#", exchanges[0])
