"""Remove a trial migration from a live tracker so that the final migration does not duplicate issues."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from deskferry.concurrency import run_in_parallel
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize
from deskferry.sources.store import write_tables
from deskferry.workspace import SetupLike, Workspace


def _flag_removed(rows: DataFrame, column: str, removed_ids: DataFrame) -> DataFrame:
    """Add a boolean ``gone`` column that is true where ``column`` is in the materialized ``removed_ids``."""
    # Journals have no id, so salt skewed keys with a hash of the whole row.
    salted = rows.selectExpr("*", f"{column} AS removed_id", "xxhash64(*) AS salt")
    joined = lookup_join(
        salted,
        "salt",
        {"removed_id": removed_ids.selectExpr("id AS removed_id", "1 AS hit")},
        "left",
    )
    return joined.selectExpr(*rows.columns, "hit IS NOT NULL AS gone")


def _find_dependent_ids(
    rows: DataFrame, column: str, removed_ids: DataFrame
) -> DataFrame:
    return materialize(
        lookup_join(
            rows.select("id", column), "id", {column: removed_ids.toDF(column)}
        ).select("id")
    )


def _find_subtree_ids(
    nodes: DataFrame, parent_column: str, is_removed: Column
) -> DataFrame:
    """Return the materialized ids of the removed nodes and all their descendants, including those in cycles."""
    removed_flag = coalesce(is_removed, lit(False))
    # Nulling a removed node's parent makes it a root, so every traversal that reaches it stops there.
    edges = materialize(
        nodes.select(
            "id",
            when(~removed_flag, col(parent_column)).alias("parent_id"),
            removed_flag.alias("gone"),
        )
    )
    return _find_dependent_ids(
        trace_ancestry(edges).rooted(), "top", edges.where("gone").select("id")
    )


def compact_nested_set(kept: DataFrame, removed: DataFrame) -> DataFrame:
    """Decrease each ``lft`` and ``rgt`` in ``kept`` by the number of distinct smaller bounds in ``removed``."""
    removed_bounds = (
        removed.selectExpr("explode(array(lft, rgt)) AS bound")
        .distinct()
        .selectExpr("bound", "1 AS freed")
    )
    kept_bounds = kept.selectExpr(
        "id", "stack(2, 'lft', lft, 'rgt', rgt) AS (side, bound)", "0 AS freed"
    )
    bounds = (
        union_all([kept_bounds, removed_bounds])
        .where("bound IS NOT NULL")
        .selectExpr("*", "1 AS axis")
    )
    with_offsets = DistributedWindow.of(
        bounds, ["axis"], ["bound", "freed", "id"]
    ).with_columns(below=sum_preceding("freed"))
    bound_aggs = [
        expr(f"max(IF(side = '{side}', bound - below, NULL)) AS {side}")
        for side in ("lft", "rgt")
    ]
    compacted_bounds = (
        with_offsets.rows().where("freed = 0").groupBy("id").agg(*bound_aggs)
    )
    return (
        kept.drop("lft", "rgt")
        .join(compacted_bounds, "id", "left")
        .select(*kept.columns)
    )


def remove_project_tree(
    live: Mapping[str, DataFrame], root_name: str
) -> dict[str, DataFrame]:
    """Return the four live tables after a cascading delete of the root projects named ``root_name``."""
    projects = live["live_projects"]
    access = live["live_access"]
    issues = live["live_issues"]
    removed_project_ids = _find_subtree_ids(
        projects, "parent_id", isnull("parent_id") & (col("name") == root_name)
    )

    def prune_projects() -> dict[str, DataFrame]:
        kept, removed = (
            projects.join(removed_project_ids, "id", how)
            for how in ("left_anti", "left_semi")
        )
        return {"live_projects": compact_nested_set(kept, removed)}

    def prune_access() -> dict[str, DataFrame]:
        members, grants = (
            access.where(col("target_table") == name)
            for name in ("members", "member_roles")
        )
        removed_member_ids = _find_dependent_ids(
            members, "project_id", removed_project_ids
        )
        removed_grant_ids = _find_subtree_ids(
            _flag_removed(grants, "member_id", removed_member_ids),
            "inherited_from",
            col("gone"),
        )
        removed_keys = removed_member_ids.selectExpr("'members'", "id").union(
            removed_grant_ids.selectExpr("'member_roles'", "id")
        )
        return {
            "live_access": access.join(
                removed_keys.toDF("target_table", "id"),
                ["target_table", "id"],
                "left_anti",
            )
        }

    def prune_issues() -> dict[str, DataFrame]:
        removed_issue_ids = _find_dependent_ids(
            issues, "project_id", removed_project_ids
        )
        journals = (
            _flag_removed(live["live_journals"], "journalized_id", removed_issue_ids)
            .where("NOT gone")
            .drop("gone")
        )
        return {
            "live_issues": issues.join(removed_issue_ids, "id", "left_anti"),
            "live_journals": journals,
        }

    results = run_in_parallel(
        projects.sparkSession, prune_projects, prune_access, prune_issues
    )
    return {name: df for tables in results for name, df in tables.items()}


def remove_trial_migration(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the live target without the project trees of trial migrations and return the remaining rows.

    The delete cascades to members, issues, their grants and journals, and all grants inherited from those.
    The remaining projects' nested-set bounds are compacted. All other data is unchanged, even if invalid.
    """
    workspace = Workspace(spark, where)
    written = write_tables(
        workspace.output,
        remove_project_tree(workspace.target, workspace.rules.root_project),
    )
    return union_all(
        [
            written["live_projects"].selectExpr(
                "'projects' AS table_name", "id", "lft", "rgt"
            ),
            written["live_issues"].selectExpr(
                "'issues' AS table_name", "id", "lft", "rgt"
            ),
            written["live_access"].selectExpr("target_table AS table_name", "id"),
            written["live_journals"].selectExpr(
                "'journals' AS table_name", "journalized_id AS id"
            ),
        ]
    )
