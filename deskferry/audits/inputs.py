"""Input data quality checks that do not require running the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from deskferry.functions.digests import row_sha256
from deskferry.functions.text import has_text
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.cleaning import normalize_timestamps
from deskferry.operators.integrity import count_foreign_key_values, find_unmatched_keys
from deskferry.operators.rows import filter_any_of, filter_exclude, union_all
from deskferry.plans.issues import is_closed
from deskferry.scratch import materialize
from deskferry.sources.schemas import (
    FOREIGN_KEYS,
    JOB_FIELDS,
    SOURCE_SCHEMAS,
    get_key_column,
)
from deskferry.workspace import SetupLike, Workspace


def _profile_table(name: str, rows: DataFrame) -> DataFrame:
    def build_stats_expr(column: str, dtype: str) -> str:
        empty_count, max_length = (
            (f"count_if({column} = '')", f"max(length({column}))")
            if dtype == "string"
            else ("0", "NULL")
        )
        return (
            f"struct('{column}' AS column_name, count(1) AS row_count, count(1) - count({column}) AS null_count,"
            f" bigint({empty_count}) AS empty_count, bigint({max_length}) AS max_length)"
        )

    stats_sql = ", ".join(
        build_stats_expr(column, dtype) for column, dtype in rows.dtypes
    )
    return rows.selectExpr(f"array({stats_sql}) AS facts").selectExpr(
        f"'{name}' AS table_name", "inline(facts)"
    )


def input_profile(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Validate every input against its declared schema and return per-column statistics."""
    workspace = Workspace(spark, where)
    workspace.check_inputs()
    tables = workspace.inputs()
    return union_all(_profile_table(name, df) for name, df in tables.items())


def preflight_checks(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Count the violations of each assumption that the migration makes about its inputs."""
    workspace = Workspace(spark, where)
    rules = workspace.rules
    surveys, sweeps, accounts, query_types, statuses = workspace.source.open(
        "survey", "sweep", "tg_user", "query_type", "job_status"
    )
    trackers = workspace.preset("trackers")
    name_col = col("name")
    project_names = surveys.select(name_col).union(sweeps.select(name_col))
    required_roles = {rules.manager_role, rules.template_role}
    is_closed_by_name = coalesce(
        name_col.isin(list(rules.closed_source_statuses)), lit(False)
    )

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).count().where("count > 1")

    # Check name -> (rows to aggregate, SQL expression for the violation count).
    checks = {
        "project_names_unique": (
            find_duplicates(
                filter_exclude(project_names, "name", [rules.catch_all_name])
            ),
            "count(1)",
        ),
        "one_na_survey": (
            surveys.where(name_col == rules.catch_all_name),
            "abs(count(1) - 1)",
        ),
        "root_name_free": (
            project_names.where(name_col == rules.root_project),
            "count(1)",
        ),
        "one_without_mail": (
            accounts.where(~has_text("email_address")),
            "greatest(count(1) - 1, 0)",
        ),
        "mails_unique": (
            find_duplicates(accounts.select("email_address").dropna()),
            "count(1)",
        ),
        "tracker_names_new": (
            query_types.join(trackers, "name", "left_semi"),
            "count(1)",
        ),
        "default_trackers": (
            trackers.where(f"id > {rules.last_default_tracker:d}"),
            "count(1)",
        ),
        "roles_present": (
            filter_any_of(workspace.preset("roles"), "name", required_roles),
            f"{len(required_roles)} - count(DISTINCT name)",
        ),
        "closed_status_ids": (
            statuses.where(
                expr(f"id > {rules.last_open_status:d}") != is_closed_by_name
            ),
            "count(1)",
        ),
    }
    violation_counts = union_all(
        df.selectExpr(f"'{check_name}' AS check_name", f"{count_expr} AS violations")
        for check_name, (df, count_expr) in checks.items()
    )
    return violation_counts.selectExpr("*", "violations = 0 AS passed")


def orphan_references(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find every null or dangling foreign key value in the source, and the rows that contain it."""
    tables = Workspace(spark, where).source.open(*SOURCE_SCHEMAS)
    return find_unmatched_keys(dict(zip(SOURCE_SCHEMAS, tables)), FOREIGN_KEYS)


def unused_entities(spark: SparkSession, where: SetupLike) -> DataFrame:
    """List the lookup codes, surveys, sweeps and accounts that no job references and that need not be migrated."""
    source = Workspace(spark, where).source
    name_columns = dict.fromkeys([*FOREIGN_KEYS["job"].values(), "survey"], "name") | {
        "tg_user": "display_name"
    }
    jobs, *tables = source.open("job", *name_columns)
    entities = union_all(
        df.selectExpr(
            f"'{table}' AS source_table",
            f"{get_key_column(table)} AS id",
            f"{name_column} AS name",
        )
        for (table, name_column), df in zip(name_columns.items(), tables)
    )
    used_sweeps = source["sweep"].join(
        jobs.selectExpr("sweep_id AS id").distinct(), "id", "left_semi"
    )
    used_keys = count_foreign_key_values(jobs, FOREIGN_KEYS["job"]).selectExpr(
        "parent AS source_table", "value AS id"
    )
    used_keys = used_keys.union(
        used_sweeps.selectExpr("'survey'", "survey_id").distinct()
    )
    return entities.join(used_keys, ["source_table", "id"], "left_anti")


def job_state_conflicts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find jobs with inconsistent status, dates and resolution. The migration resolves these silently."""
    workspace = Workspace(spark, where)
    jobs = normalize_timestamps(
        workspace.source["job"], {"created": "created_on", "closed": "closed_on"}
    )
    closed_expr = is_closed(workspace.rules)
    conflicts = {
        "closed_without_date": f"{closed_expr} AND closed IS NULL",
        "closed_without_resolution": f"{closed_expr} AND NOT answered",
        "open_with_date": f"NOT {closed_expr} AND closed IS NOT NULL",
        "open_with_resolution": f"NOT {closed_expr} AND answered",
        "closed_before_created": "closed_on < created_on",
    }
    conflicts_sql = ", ".join(
        f"IF({condition}, '{conflict}', NULL)"
        for conflict, condition in conflicts.items()
    )
    flagged_jobs = jobs.withColumn("answered", has_text("resolution"))
    return flagged_jobs.selectExpr(
        "id AS job_id", f"explode(array({conflicts_sql})) AS conflict"
    ).where("conflict IS NOT NULL")


def repeated_jobs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find jobs that duplicate an earlier job in every column except the id.

    Each job is read once, and the SHA-256 hash of its content is shuffled instead of the full row.
    """
    jobs = Workspace(spark, where).source["job"]
    content_hashes = materialize(
        jobs.select("id", row_sha256(JOB_FIELDS)).toDF("job_id", "content")
    )
    agg_exprs = ["min(job_id) AS kept_id", "count(1) AS copies"]
    duplicates = with_group_totals(
        content_hashes, "job_id", ["content"], agg_exprs, having="copies > 1"
    )
    return duplicates.where("job_id != kept_id").drop("content")
