"""Spark jobs that each run one stage of the migration and write its tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskferry.concurrency import run_in_parallel
from deskferry.operators.rows import union_all
from deskferry.plans.issues import build_lossless_issues, attach_job_ids
from deskferry.plans.migration import Migration
from deskferry.workspace import SetupLike


def _write(migration: Migration, table: str) -> DataFrame:
    return migration.output.write(table, getattr(migration, table))


def _write_in_parallel(migration: Migration, *tables: str) -> list[DataFrame]:
    return run_in_parallel(
        migration.spark, *(partial(_write, migration, table) for table in tables)
    )


def migrate_config(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the settings, trackers, roles and statuses required by the source jobs, and return their union."""
    tables = ("settings", "trackers", "roles", "issue_statuses")
    written_dfs = _write_in_parallel(Migration(spark, where), *tables)
    combined_df = union_all(
        df.selectExpr(f"'{table}' AS target_table", "*")
        for table, df in zip(tables, written_dfs)
    )
    return combined_df.select(
        "target_table",
        "id",
        "name",
        "value",
        "position",
        "permissions",
        "assignable",
        "is_closed",
    )


def migrate_workflows(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the workflows that allow managers to make any status transition on the added trackers."""
    return _write(Migration(spark, where), "workflows")


def migrate_projects(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write surveys and sweeps as a three-level project hierarchy with nested-set bounds."""
    return _write(Migration(spark, where), "projects")


def enable_modules(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the rows that enable the standard modules in every project."""
    return _write(Migration(spark, where), "enabled_modules")


def enable_trackers(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the rows that enable every added tracker in every project."""
    return _write(Migration(spark, where), "projects_trackers")


def migrate_people(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the target's existing users, the five access groups, and one user per real source account."""
    return _write(Migration(spark, where), "users")


def classify_members(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the user-to-group assignments derived from email addresses and source labels."""
    return _write(Migration(spark, where), "groups_users")


def expand_memberships(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write a membership in every project for each privileged group and each of its users."""
    return _write(Migration(spark, where), "members")


def migrate_access(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write the members and their roles, inherited from the root project, and return all grants."""
    migration = Migration(spark, where)
    _write_in_parallel(migration, "members", "member_roles")
    return migration.grants


def migrate_issues(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write jobs as issues with new ids and remapped foreign keys, and return them with their source ``job_id``."""
    migration = Migration(spark, where)
    return attach_job_ids(
        _write(migration, "issues"), migration.numbered_issues, migration.rules
    )


def migrate_journals(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write each job's resolution as a journal note on the issues that have its lineage marker."""
    return _write(Migration(spark, where), "journals")


def migrate_issues_lossless(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write exactly one issue per job, flagging unmatched and ambiguous keys for review."""
    migration = Migration(spark, where)
    issues = build_lossless_issues(
        *migration.together("jobs", "key_summaries"), migration.rules
    )
    return migration.output.write("lossless_issues", issues)
