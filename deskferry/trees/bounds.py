"""Consistency checks between a live tracker's nested-set bounds and its parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskferry.concurrency import run_in_parallel
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.intervals import nest_intervals, sum_within_intervals
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace


def parents_from_bounds(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Derive each live project's parent from its bounds, and flag partial overlaps and ``parent_id`` mismatches.

    The tracker renders its tree from the bounds but resolves inheritance through ``parent_id``, so the two
    should agree. Bounds are ``usable`` if ``lft < rgt``; otherwise the derived columns are null. Every
    pair of projects whose bounds overlap without nesting is written to ``clashing_bounds``.
    """
    workspace = Workspace(spark, where)
    projects = workspace.target["live_projects"]
    nesting = nest_intervals(projects)
    workspace.output.write("clashing_bounds", nesting.clashes())
    nesting_summary = nesting.summary().withColumnRenamed(
        "parent_id", "bounds_parent_id"
    )
    return projects.join(nesting_summary, "id", "left").selectExpr(
        "id",
        "depth IS NOT NULL AS usable",
        "bounds_parent_id",
        "depth",
        "clash_count",
        "first_clash_id",
        "IF(depth IS NULL, NULL, bounds_parent_id <=> parent_id) AS agrees",
    )


def compare_overview_totals(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Compare each live project's subtree issue count by bounds and by parent links, to measure the impact of bad bounds.

    ``by_bounds`` is what the tracker displays: the issue count of all projects whose ``lft`` lies within the
    bounds, or null if the bounds are unusable. ``by_links`` follows ``parent_id`` and is null on or below a cycle.
    """
    workspace = Workspace(spark, where)
    projects, issues = workspace.target.open("live_projects", "live_issues")
    issue_counts = issues.groupBy("project_id").count().toDF("id", "own_issues")
    with_counts = materialize(
        projects.select("id", "parent_id", "lft", "rgt").join(
            issue_counts, "id", "left"
        )
    )
    with_counts = with_counts.fillna({"own_issues": 0})
    by_bounds, ancestry = run_in_parallel(
        spark,
        lambda: sum_within_intervals(
            with_counts, with_counts.selectExpr("lft AS place", "own_issues AS value")
        ),
        lambda: trace_ancestry(with_counts.select("id", "parent_id")),
    )
    acyclic = with_counts.join(
        ancestry.walks.where("ends != 'open'"), "id", "left_semi"
    )
    by_links = ancestry.sum_up(acyclic.selectExpr("id", "own_issues AS by_links"))
    totals = with_counts.join(by_bounds.toDF("id", "by_bounds"), "id", "left").join(
        by_links, "id", "left"
    )
    return totals.selectExpr(
        "id",
        "own_issues",
        "by_bounds",
        "by_links",
        "by_bounds - by_links AS difference",
    )
