"""Batch jobs over the snapshot and the change data captured since.

Merges persist the latest change per job, so ``job_change`` may hold either the full history or only
new changes. Results are published atomically, so readers never see a partial merge.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.types import BooleanType, StructType

from deskferry.changes.feed import (
    CHANGE_ORDER,
    IS_DELETE,
    get_non_deleted_jobs,
    get_latest_changes,
)
from deskferry.concurrency import run_in_parallel
from deskferry.operators.expansion import build_transition_pairs
from deskferry.operators.merge import differing_columns, replace_rows
from deskferry.operators.ordering import (
    DistributedWindow,
    assign_surrogate_keys,
    next_non_null,
    previous_non_null,
    sum_preceding,
)
from deskferry.operators.rows import union_all
from deskferry.plans import issues
from deskferry.plans.migration import Migration
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.sources.keyed import KeyedTable, id_range_expr
from deskferry.sources.schemas import ISSUE_FIELDS, JOB_FIELDS, LONG, TEXT, TIME, table
from deskferry.sources.store import PartitionedTable
from deskferry.workspace import SetupLike, Workspace

CURRENT_JOBS = table(id=LONG, **JOB_FIELDS, last_change_id=LONG)
CURRENT_ISSUES = table(
    id=LONG, job_id=LONG, **ISSUE_FIELDS, needs_review=BooleanType(), outcome=TEXT
)
# A deleted job leaves a tombstone row with no issue fields, which keeps its id in case the job is re-inserted.
STORED_ISSUES = StructType([*CURRENT_ISSUES, *table(changed_at=TIME, change_id=LONG)])


def _get_or_init_latest_version(
    versions: PartitionedTable, start: Callable[[], DataFrame]
) -> tuple[int, DataFrame]:
    """Return the latest version number and its rows, writing ``start()`` as version 0 if none exists."""
    version = versions.newest()
    return (
        (0, versions.put(0, start()))
        if version is None
        else (version, versions.read([version]))
    )


def _merge_latest_changes(workspace: Workspace) -> DataFrame:
    """Store and return the latest change per job across the current input and all previous runs."""
    changes = workspace.source["job_change"]
    versions = PartitionedTable(
        workspace.output, "current_jobs_changes", "version", changes.schema
    )
    if (version := versions.newest()) is None:
        return versions.put(1, get_latest_changes(changes))
    return versions.put(
        version + 1, get_latest_changes(changes.union(versions.read([version])))
    )


def apply_job_changes(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Merge the changes into a stored copy of the jobs, so that the cut-over starts from current data.

    Each run writes a full table to ``current_jobs/version=N``, which a migration can use as its jobs input.
    """
    workspace = Workspace(spark, where)
    versions = PartitionedTable(
        workspace.output, "current_jobs", "version", CURRENT_JOBS
    )

    def read_snapshot() -> DataFrame:
        return workspace.source["job"].selectExpr("*", "bigint(NULL) AS last_change_id")

    (version, stored_jobs), latest_changes = run_in_parallel(
        spark,
        lambda: _get_or_init_latest_version(versions, read_snapshot),
        lambda: _merge_latest_changes(workspace),
    )
    merged = replace_rows(
        stored_jobs,
        latest_changes.selectExpr("job_id AS id"),
        get_non_deleted_jobs(latest_changes),
        ["id"],
    )
    return versions.put(version + 1, merged)


def job_snapshot_diff(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Diff the snapshot against the current jobs column by column, to show what a trial run missed."""
    jobs, changes = Workspace(spark, where).source.open("job", "job_change")
    latest_changes = materialize(get_latest_changes(changes))
    fields_struct = f"struct({', '.join(JOB_FIELDS)})"
    after = latest_changes.selectExpr(
        "job_id", f"IF({IS_DELETE}, NULL, {fields_struct}) AS after"
    )
    before = jobs.selectExpr("id AS job_id", f"{fields_struct} AS before").join(
        latest_changes, "job_id", "left_semi"
    )
    diff = after.join(before, "job_id", "left").where("NOT before <=> after")
    diff_type = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns = when(
        expr(f"{diff_type} = 'changed'"),
        differing_columns("before", "after", JOB_FIELDS),
    )
    return diff.select("job_id", expr(diff_type), changed_columns).toDF(
        "job_id", "difference", "changed_columns"
    )


def build_changed_issues(
    existing_issues: DataFrame,
    latest_changes: DataFrame,
    key_summaries: Mapping[str, DataFrame],
    rules: Rules,
) -> DataFrame:
    """Return the issue resulting from each job's latest change, with its ``outcome`` and existing ``id``, if any."""
    jobs = get_non_deleted_jobs(latest_changes)
    mapped = issues.resolve_lossless_keys(jobs, key_summaries).join(
        issues.build_lossless_content(jobs, rules), "job_id"
    )
    values_struct = f"struct({', '.join(ISSUE_FIELDS)}, needs_review)"
    before = existing_issues.selectExpr(
        "job_id", "id", f"IF(outcome = 'deleted', NULL, {values_struct}) AS before"
    )
    outcome = f"""CASE
        WHEN {IS_DELETE} THEN 'deleted'
        WHEN before IS NULL THEN 'inserted'
        WHEN before <=> {values_struct} THEN 'unchanged'
        ELSE 'updated'
    END AS outcome"""
    joined = (
        latest_changes.select("job_id", *CHANGE_ORDER, "op")
        .join(mapped, "job_id", "left")
        .join(before, "job_id", "left")
    )
    return joined.selectExpr("* EXCEPT (before, op)", outcome)


def upsert_issues(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Upsert the job changes into the stored issues, one per job, preserving existing issue ids.

    Each run maps and writes only the jobs whose latest change is new, and compares them only against
    their own key ranges of the table. From the other ranges it reads only the ids, to find the maximum.
    """
    migration = Migration(spark, where)
    issue_table = KeyedTable(
        migration.output,
        "current_issues",
        STORED_ISSUES,
        ["job_id"],
        id_range_expr("job_id"),
    )
    if not issue_table.next_batch():
        initial_issues = issues.build_lossless_issues(
            *migration.together("jobs", "key_summaries"), migration.rules
        )
        null_change_columns = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        ]
        issue_table.upsert(
            0,
            initial_issues.selectExpr(
                "*", "'inserted' AS outcome", *null_change_columns
            ),
        )
    batch_id = issue_table.next_batch()
    latest_changes = materialize(
        issue_table.winners(batch_id, migration.source["job_change"], CHANGE_ORDER)
    )
    changed = build_changed_issues(
        issue_table.look_up(batch_id, latest_changes),
        latest_changes,
        migration.key_summaries,
        migration.rules,
    )
    changed = materialize(changed)
    is_new = expr("id IS NULL AND outcome = 'inserted'")
    new_issues = assign_surrogate_keys(
        changed.where(is_new).drop("id"), issue_table.versions(), ["job_id"]
    )
    issue_table.upsert(batch_id, union_all([changed.where(~is_new), new_issues]))
    current = issue_table.read(batch_column="run").where("outcome != 'deleted'")
    return current.withColumn(
        "outcome", expr(f"IF(run = {batch_id}, outcome, 'unchanged')")
    ).select(*CURRENT_ISSUES.names)


def build_status_periods(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per job: numbered periods of constant status, assignee and deleted flag."""
    active_state = "struct(false AS deleted, status_id, assignee_id)"
    deleted_state = "struct(true AS deleted, bigint(NULL) AS status_id, bigint(NULL) AS assignee_id)"
    events = changes.selectExpr(
        "job_id", *CHANGE_ORDER, "op", "status_id", "assignee_id"
    ).distinct()
    events = events.selectExpr(
        "job_id",
        *CHANGE_ORDER,
        f"IF({IS_DELETE}, {deleted_state}, {active_state}) AS state",
    )
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    initial_states = jobs.selectExpr(
        "id", null_timestamp, "bigint(NULL)", active_state
    ).toDF(*events.columns)
    changed_jobs = changes.select("job_id").distinct()
    states = DistributedWindow.of(
        initial_states.join(changed_jobs, "job_id", "left_semi").union(events),
        ["job_id"],
        CHANGE_ORDER,
    )
    period_starts = states.with_columns(state_before=previous_non_null("state")).where(
        "NOT state <=> state_before"
    )
    periods = period_starts.with_columns(
        periods_before=sum_preceding("1"), valid_to=next_non_null("changed_at")
    ).rows()
    # Most jobs never change, so they get a single open-ended period and skip the sort.
    unchanged = initial_states.join(changed_jobs, "job_id", "left_anti").selectExpr(
        "job_id", "1L", "state.*", null_timestamp, null_timestamp
    )
    columns = [
        "job_id",
        "periods_before + 1 AS period_number",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    ]
    return periods.selectExpr(*columns).union(unchanged)


def job_status_history(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Rebuild each job's status and assignee history, so that it is preserved after the cut-over."""
    return build_status_periods(
        *Workspace(spark, where).source.open("job", "job_change")
    )


def transition_usage(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Count the occurrences of every possible status transition, to show which a workflow could forbid."""
    jobs, changes, statuses = Workspace(spark, where).source.open(
        "job", "job_change", "job_status"
    )
    events = (
        changes.where(f"NOT {IS_DELETE}")
        .selectExpr("job_id", *CHANGE_ORDER, "status_id")
        .distinct()
    )
    initial_states = jobs.selectExpr("id AS job_id", "NULL", "NULL", "status_id")
    history = events.union(
        initial_states.join(changes.select("job_id").distinct(), "job_id", "left_semi")
    )
    transitions = DistributedWindow.of(history, ["job_id"], CHANGE_ORDER).with_columns(
        status_before=previous_non_null("status_id")
    )
    join_keys = ["old_status_id", "new_status_id"]
    counts = (
        transitions.rows()
        .groupBy("status_before", "status_id")
        .count()
        .toDF(*join_keys, "transitions")
    )
    return (
        build_transition_pairs(statuses, *join_keys)
        .join(counts, join_keys, "left")
        .fillna({"transitions": 0})
    )
