"""Per-job migration outcomes: how many issues each job produces and what data is lost.

A job produces one issue per combination of matches on its six foreign keys. These reports multiply
the match counts instead of building the issues, so they stay cheap even under the join fan-out
that they are meant to detect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from deskferry.functions.text import has_text
from deskferry.functions.times import parse_time
from deskferry.operators.hierarchy import aggregate_subtrees
from deskferry.operators.joins import lookup_join, salted_join
from deskferry.plans.issues import (
    FOREIGN_KEY_MAPPING,
    filter_jobs_with_resolution,
    resolve_job_matches,
    with_updated_text,
)
from deskferry.plans.migration import Migration
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike


def _job_outcomes(migration: Migration, **carried: Column) -> DataFrame:
    """Return each job's key matches, plus the ``carried`` columns computed from the job and its ``updated_text``."""
    jobs, summaries = migration.together("jobs", "key_summaries")
    extra_columns = [column.alias(name) for name, column in carried.items()]
    return resolve_job_matches(
        with_updated_text(jobs, migration.rules), summaries, *extra_columns
    )


def _with_open_count(outcomes: DataFrame, open_status_summary: DataFrame) -> DataFrame:
    """Add ``open_count``, the number of issues in ``issue_count`` that have an open status."""
    open_matches = open_status_summary.selectExpr(
        "old_id AS status_id", "matches AS open_matches"
    )
    open_count_expr = "IF(issue_count = 0, 0, issue_count DIV status_id_matches * open_matches) AS open_count"
    return outcomes.join(open_matches, "status_id", "left").selectExpr(
        "*", open_count_expr
    )


def dropped_jobs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Quarantine the full rows of jobs that produce no issue, with all drop reasons, and return the reasons."""
    migration = Migration(spark, where)
    reasons_sql = ", ".join(
        f"'{key}:' || CASE WHEN {key} IS NULL THEN 'null' WHEN {key}_matches IS NULL THEN 'unknown'"
        f" WHEN {key}_matches = 0 THEN 'unmapped' END"
        for key in FOREIGN_KEY_MAPPING
    )
    dropped = _job_outcomes(migration).where("issue_count = 0")
    drop_reasons = dropped.selectExpr(
        "job_id AS id", f"concat_ws(',', {reasons_sql}) AS reasons"
    )
    quarantine = migration.output.write(
        "dropped_jobs", migration.jobs.join(drop_reasons, "id")
    )
    return quarantine.selectExpr(
        "id AS job_id", "reasons", "bigint(size(split(reasons, ','))) AS reason_count"
    )


def multiplied_jobs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find the jobs that fan out into multiple issues, with the match count for each foreign key."""
    aliases = ("trackers", "projects", "statuses", "priorities", "authors", "assignees")
    count_exprs = [
        f"{key}_matches AS {alias}" for key, alias in zip(FOREIGN_KEY_MAPPING, aliases)
    ]
    return (
        _job_outcomes(Migration(spark, where))
        .where("issue_count > 1")
        .selectExpr("job_id", "issue_count", *count_exprs)
    )


def lost_resolutions(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the resolutions that are not migrated to a journal because their job is dropped or gets no marker."""
    jobs, summaries = Migration(spark, where).together("jobs", "key_summaries")
    jobs_with_resolution = filter_jobs_with_resolution(jobs)
    outcomes = resolve_job_matches(
        jobs_with_resolution, summaries, expr("description IS NULL AS unmarked")
    )
    lost = outcomes.where("issue_count = 0 OR unmarked")
    causes = lost.selectExpr(
        "job_id", "IF(issue_count = 0, 'job_dropped', 'no_marker') AS cause"
    )
    return causes.join(
        jobs_with_resolution.selectExpr("id AS job_id", "resolution"), "job_id"
    )


def reconcile_by_survey(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Reconcile each survey's job counts with the resulting issue and journal counts, for sign-off."""
    migration = Migration(spark, where)
    outcomes = _job_outcomes(
        migration, noted=has_text("resolution") & isnotnull("description")
    )
    metrics = {
        "source_jobs": "count(1)",
        "migrated_jobs": "count_if(issue_count > 0)",
        "dropped_jobs": "count_if(issue_count = 0)",
        "issue_count": "sum(issue_count)",
        "journal_count": "sum(IF(noted, issue_count, 0))",
    }
    per_sweep = (
        outcomes.groupBy("sweep_id")
        .agg(*map(expr, metrics.values()))
        .toDF("sweep_id", *metrics)
    )
    surveys = migration.source["survey"].toDF("survey_id", "survey_name")
    sweeps = migration.source["sweep"].selectExpr("id AS sweep_id", "survey_id")
    sweep_surveys = lookup_join(sweeps, "sweep_id", {"survey_id": surveys})
    combined = per_sweep.join(sweep_surveys, "sweep_id", "left").unionByName(
        surveys, allowMissingColumns=True
    )
    return combined.groupBy(*surveys.columns).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics)
    )


def reconcile_statuses(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Count the resulting open issues, closed issues and lost close dates for each source status."""
    migration = Migration(spark, where)
    open_statuses, _ = migration.together("open_status_summary", "key_summaries")
    outcomes = _job_outcomes(
        migration, closed_on=parse_time("closed"), updated_on=parse_time("updated_text")
    )
    per_status = outcomes.groupBy("status_id", "status_id_matches").agg(
        expr("count(1) AS source_jobs"),
        expr("count_if(issue_count > 0) AS migrated_jobs"),
        expr(
            "count_if(issue_count > 0 AND closed_on IS NOT NULL AND NOT closed_on <=> updated_on) AS dates_lost"
        ),
        expr("sum(issue_count) AS issue_count"),
    )
    status_names = migration.source["job_status"].toDF("status_id", "status_name")
    return (
        _with_open_count(per_status, open_statuses)
        .join(status_names, "status_id", "left")
        .selectExpr(
            *status_names.columns,
            "source_jobs",
            "migrated_jobs",
            "open_count AS open_issues",
            "issue_count - open_count AS closed_issues",
            "dates_lost",
        )
    )


def project_issue_rollup(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Roll up issue counts over each project and its descendants, matching the target's overview."""
    migration = Migration(spark, where)
    open_statuses, _ = migration.together("open_status_summary", "key_summaries")
    outcomes = _with_open_count(
        _job_outcomes(migration, updated_on=parse_time("updated_text")), open_statuses
    )
    agg_exprs = [
        expr("sum(issue_count) AS issue_count"),
        expr("sum(open_count) AS open_count"),
        expr("max(updated_on) AS updated_on"),
    ]
    # A job's issues are split evenly across all projects that match the sweep's name.
    allocations = outcomes.where("issue_count > 0").selectExpr(
        "sweep_id",
        "issue_count DIV sweep_id_matches AS issue_count",
        "open_count DIV sweep_id_matches AS open_count",
        "updated_on",
    )
    sweeps = migration.source["sweep"].selectExpr(
        "id AS sweep_id", "name AS source_name"
    )
    per_name = (
        allocations.groupBy("sweep_id")
        .agg(*agg_exprs)
        .join(sweeps, "sweep_id")
        .groupBy("source_name")
        .agg(*agg_exprs)
    )
    projects = materialize(migration.arranged_projects).selectExpr("*", "id AS own_id")
    projects = salted_join(projects, "id", per_name, "source_name", "left")
    rollup_exprs = [
        "max(IF(id = own_id, name, NULL)) AS name",
        "coalesce(sum(IF(id = own_id, issue_count, 0)), 0) AS own_issues",
        "coalesce(sum(issue_count), 0) AS total_issues",
        "coalesce(sum(open_count), 0) AS open_issues",
        "max(updated_on) AS last_updated_on",
    ]
    return aggregate_subtrees(projects, rollup_exprs).withColumnRenamed(
        "id", "project_id"
    )


def assignees_without_access(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find users who are assigned open issues in projects of which they are not members.

    Principals are members of every project and other users are members of none, so checking the
    principals is sufficient and the members table isn't needed.
    """
    migration = Migration(spark, where)
    principals, open_statuses, _ = migration.together(
        "principals", "open_status_summary", "key_summaries"
    )
    outcomes = _with_open_count(
        _job_outcomes(migration, created_on=parse_time("created")), open_statuses
    )
    agg_exprs = [
        expr("sum(open_issues) AS open_issues"),
        expr("min(oldest_created_on) AS oldest_created_on"),
    ]
    # A job's issues are split evenly across all users that match the assignee.
    allocations = outcomes.where("open_count > 0").selectExpr(
        "assignee_id",
        "sweep_id_lowest",
        "sweep_id_matches",
        "open_count DIV assignee_id_matches AS open_issues",
        "created_on AS oldest_created_on",
    )
    assigned_users = migration.people_crosswalk.pairs().toDF("assignee_id", "user_id")
    non_members = assigned_users.join(principals.rows, "user_id", "left_anti")
    # Any two sweeps match identical or disjoint sets of projects, so the lowest project id identifies the set.
    project_set_keys = ["sweep_id_lowest", "sweep_id_matches"]
    per_assignee = materialize(
        allocations.groupBy("assignee_id", *project_set_keys).agg(*agg_exprs)
    )
    non_member_assignments = salted_join(
        per_assignee, "sweep_id_lowest", non_members, "assignee_id"
    )
    per_project_set = non_member_assignments.groupBy("user_id", *project_set_keys).agg(
        *agg_exprs
    )
    per_user = per_project_set.groupBy("user_id").agg(
        *agg_exprs, expr("sum(sweep_id_matches) AS project_count")
    )
    with_email = per_user.join(
        migration.users.selectExpr("id AS user_id", "mail"), "user_id"
    )
    return with_email.selectExpr(
        "user_id", "mail", "open_issues", "project_count", "oldest_created_on"
    )


def project_name_collisions(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find identifiers that multiple projects would share, including collisions caused only by name rewrites."""
    projects = Migration(spark, where).arranged_projects.where("name IS NOT NULL")
    agg_exprs = [
        "count(1) AS project_count",
        "min(id) AS first_project_id",
        "max(id) AS last_project_id",
        "count(DISTINCT source_name) AS source_names",
        "count(DISTINCT parent_id) AS parent_count",
    ]
    return (
        projects.groupBy(expr("name AS identifier"))
        .agg(*map(expr, agg_exprs))
        .where("project_count > 1")
    )
