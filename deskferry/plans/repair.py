"""Repair integrity errors in a live tracker so that a migration does not build on invalid data.

Every row is either kept, merged into another, or quarantined with a reason. The repair is
idempotent. The description and note columns pass through only one join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from deskferry.concurrency import run_in_parallel
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.hierarchy import flat_nested_set, build_nested_set
from deskferry.operators.joins import lookup_join
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize
from deskferry.sources.schemas import LIVE_TARGET_SCHEMAS, TARGET_BASE_SCHEMAS
from deskferry.sources.store import write_tables
from deskferry.sources.tables import require_tables
from deskferry.workspace import SetupLike, Workspace

Tables = dict[str, DataFrame]


def _with_quarantine_reason(
    rows: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reason``: 'unknown_COLUMN' for the first foreign key that matches no ``id`` in its materialized table."""
    # Journals have no id, so salt skewed keys with a hash of the whole row.
    salted = rows.selectExpr("*", "xxhash64(*) AS salt")
    lookups = {
        column: ids.selectExpr(f"id AS {column}", f"true AS has_{column}")
        for column, ids in references.items()
    }
    when_clauses = " ".join(
        f"WHEN has_{column} IS NULL THEN 'unknown_{column}'" for column in references
    )
    return lookup_join(salted, "salt", lookups, "left").selectExpr(
        *rows.columns, f"CASE {when_clauses} END AS reason"
    )


def _split_valid_and_quarantined(name: str, validated: DataFrame) -> Tables:
    return {
        f"live_{name}": validated.where("reason IS NULL").drop("reason"),
        f"quarantined_{name}": validated.where("reason IS NOT NULL"),
    }


def repair_projects(projects: DataFrame) -> Tables:
    """Promote orphaned projects and the lowest id in each cycle to roots, then rebuild all nested-set bounds."""
    ancestry = trace_ancestry(projects.select("id", "parent_id"), around_cycles=True)
    orphans = ancestry.walks.where("ends = 'missing' AND depth = 1").selectExpr(
        "id", "'missing_parent' AS reason"
    )
    new_roots = materialize(
        orphans.union(
            ancestry.cycles().where("id = cycle_id").selectExpr("id", "'cycle'")
        )
    )
    flagged = projects.select("id", "parent_id").join(new_roots, "id", "left")
    bounds = build_nested_set(
        trace_ancestry(
            materialize(
                flagged.selectExpr(
                    "id", "IF(reason IS NULL, parent_id, NULL) AS parent_id"
                )
            )
        )
    )
    return {
        "live_projects": projects.drop("parent_id", "lft", "rgt")
        .join(bounds, "id")
        .select(*projects.columns),
        "new_roots": flagged.where("reason IS NOT NULL").withColumnRenamed(
            "parent_id", "old_parent_id"
        ),
    }


def _find_orphaned_grants(grants: DataFrame) -> DataFrame:
    """Return the ids of grants whose inheritance chain changes role or does not end at a direct grant."""
    edges = grants.selectExpr("id", "inherited_from AS parent_id", "role_id")
    chains = trace_ancestry(
        edges, role_id="IF(role_id = next_role_id, role_id, NULL)"
    ).walks
    return chains.where("ends != 'root' OR role_id IS NULL").select("id")


def repair_access(
    access: DataFrame, projects: DataFrame, users: DataFrame, roles: DataFrame
) -> Tables:
    """Quarantine members and grants with broken references, and deduplicate members by user and project."""
    members, grants = (
        access.where(col("target_table") == name)
        for name in ("members", "member_roles")
    )
    members = materialize(
        _with_quarantine_reason(members, {"project_id": projects, "user_id": users})
    )
    valid_members = members.where("reason IS NULL")
    valid_members = materialize(
        with_group_totals(
            valid_members, "id", ["user_id", "project_id"], ["min(id) AS merged_into"]
        )
    )
    merged_members = valid_members.where("id != merged_into").select(
        "id", "merged_into", "user_id", "project_id"
    )
    grants = materialize(
        _with_quarantine_reason(grants, {"member_id": valid_members, "role_id": roles})
    )
    orphaned_grants = _find_orphaned_grants(grants.where("reason IS NULL")).selectExpr(
        "id", "'broken_inheritance' AS broken"
    )
    merge_lookups = {
        "member_id": materialize(
            merged_members.selectExpr("id AS member_id", "merged_into")
        )
    }
    grants = (
        lookup_join(grants, "id", merge_lookups, "left")
        .join(orphaned_grants, "id", "left")
        .withColumns(
            {
                "reason": coalesce("reason", "broken"),
                "member_id": expr(
                    "IF(coalesce(reason, broken) IS NULL, coalesce(merged_into, member_id), member_id)"
                ),
            }
        )
    )
    other_rows = access.where("target_table NOT IN ('members', 'member_roles')")
    validated = union_all(
        [
            members.where("reason IS NOT NULL"),
            valid_members.where("id = merged_into"),
            grants,
            other_rows,
        ]
    )
    return _split_valid_and_quarantined(
        "access", validated.select(*access.columns, "reason")
    ) | {"merged_members": merged_members}


def repair_issues(
    issues: DataFrame, journals: DataFrame, projects: DataFrame
) -> Tables:
    """Quarantine issues with no project and journals with no valid issue, and recompute issue bounds from ids."""
    tables = _split_valid_and_quarantined(
        "issues", materialize(_with_quarantine_reason(issues, {"project_id": projects}))
    )
    valid_issue_ids = materialize(tables["live_issues"].select("id"))
    tables["live_issues"] = flat_nested_set(tables["live_issues"].drop("lft", "rgt"))
    return tables | _split_valid_and_quarantined(
        "journals",
        materialize(
            _with_quarantine_reason(journals, {"journalized_id": valid_issue_ids})
        ),
    )


def repair_live_target(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the live target with a valid project tree and no orphaned rows, and return the remaining rows.

    In addition to the four ``live_`` tables, writes ``quarantined_access``, ``quarantined_issues`` and
    ``quarantined_journals`` with a ``reason`` for each row, and the ``new_roots`` and ``merged_members`` reports.
    """
    workspace = Workspace(spark, where)
    require_tables((workspace.target, LIVE_TARGET_SCHEMAS | TARGET_BASE_SCHEMAS))
    projects, access, issues, journals = workspace.target.open(*LIVE_TARGET_SCHEMAS)
    project_ids = materialize(projects.select("id"))
    users, roles = (
        materialize(workspace.preset(name).select("id")) for name in ("users", "roles")
    )
    results = run_in_parallel(
        spark,
        lambda: repair_projects(projects),
        lambda: repair_access(access, project_ids, users, roles),
        lambda: repair_issues(issues, journals, project_ids),
    )
    written = write_tables(
        workspace.output,
        {name: df for tables in results for name, df in tables.items()},
    )
    access = written["live_access"].withColumnRenamed("target_table", "table_name")
    report_dfs = [
        written["live_projects"].selectExpr(
            "'projects' AS table_name", "id", "parent_id", "lft", "rgt"
        ),
        access.where("table_name = 'members'").select("table_name", "id", "project_id"),
        access.where("table_name != 'members'").select(
            "table_name", "id", "member_id", "inherited_from"
        ),
        written["live_issues"].selectExpr(
            "'issues' AS table_name", "id", "project_id", "lft", "rgt"
        ),
        written["live_journals"].selectExpr(
            "'journals' AS table_name", "journalized_id AS id"
        ),
    ]
    foreign_keys = ["parent_id", "project_id", "member_id", "inherited_from"]
    return union_all(report_dfs).select("table_name", "id", *foreign_keys, "lft", "rgt")
