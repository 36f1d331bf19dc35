"""Migrate incrementally while the tracker's users continue to create and edit issues.

The first run copies the live target to the output and adds everything except the jobs: projects,
people and access. From then on, the output *is* the live tracker. Its users may add and rewrite the
``issues`` and ``journals`` files between runs, and later runs read only the source and that output.

Each run determines the pending work from the stored state. It assigns issue ids after the current
maximum id and records receipts for the issues and notes it writes. This makes runs idempotent: no
job is migrated twice and no issue gets a duplicate resolution, even after a repeated or interrupted run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from deskferry.concurrency import run_in_parallel, shared
from deskferry.functions.lineage import extract_trailing_id
from deskferry.operators.hierarchy import flat_nested_set
from deskferry.operators.joins import IdFilter, id_filter, salted_join
from deskferry.operators.ordering import highest_key
from deskferry.operators.rows import union_all
from deskferry.plans.issues import (
    FOREIGN_KEY_MAPPING,
    filter_jobs_with_resolution,
    to_journals,
    build_issues,
    number_issues,
)
from deskferry.plans.live import APPENDED_TABLES, OffsetMigration
from deskferry.plans.run import ChangedInputsError, compute_input_digest
from deskferry.scratch import materialize, materialize_with_metrics
from deskferry.sources.schemas import LONG, SOURCE_SCHEMAS, TARGET_SCHEMAS, table
from deskferry.sources.shared import SharedTable
from deskferry.sources.store import TableStore
from deskferry.sources.tables import require_tables
from deskferry.workspace import SetupLike

# The job id and the six foreign keys uniquely identify a migrated issue.
_ISSUE_RECEIPT_SCHEMA = table(
    id=LONG, job_id=LONG, **dict.fromkeys(FOREIGN_KEY_MAPPING.values(), LONG)
)
_ID_PAIR_SCHEMA = table(old_id=LONG, new_id=LONG)


class RollingMigration(OffsetMigration):
    """A single incremental run against the stored tracker, with migration state kept in its ``_migration`` folder."""

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        super().__init__(spark, where)
        self.records = TableStore(spark, self.output.folder.path("_migration"))
        self.moved_jobs = self.records.appendable("moved_jobs", table(id=LONG))
        self.stored_issues = SharedTable(
            self.output, "issues", TARGET_SCHEMAS["issues"], "id", _ISSUE_RECEIPT_SCHEMA
        )
        self.stored_journals = SharedTable(
            self.output,
            "journals",
            TARGET_SCHEMAS["journals"],
            "journalized_id",
            table(journalized_id=LONG),
        )
        self._written_pairs: dict[str, DataFrame] = {}

    def _keep_pairs(self, column: str) -> None:
        if not self.records.has(column):
            offset = (
                self.offsets["projects"]
                if FOREIGN_KEY_MAPPING[column] == "project_id"
                else 0
            )
            pairs = self.key_pairs[column].withColumn("new_id", col("new_id") + offset)
            self.records.write(column, pairs)
            self._written_pairs[column] = pairs

    def _copy_existing(self, name: str) -> None:
        if not self.output.has(name):
            df = self.existing(name)
            self.output.write(name, _recompute_bounds(df) if name == "issues" else df)

    def prepare(self) -> None:
        """Write the 14 tables and the crosswalks once. On later runs, verify that only the jobs have changed."""
        require_tables((self.source, SOURCE_SCHEMAS))
        digest = compute_input_digest(
            {name: self.source[name] for name in SOURCE_SCHEMAS if name != "job"},
            self.rules,
        )
        if stored_digests := self.records.folder.children("_prepared"):
            if stored_digests != [digest]:
                raise ChangedInputsError(
                    f"{self.output.folder.location} was prepared from other lists or rules"
                )
            return
        self._claim()
        write_tasks = [
            partial(
                self._copy_existing if name in APPENDED_TABLES else self._write_fixed,
                name,
            )
            for name in TARGET_SCHEMAS
        ]
        run_in_parallel(
            self.spark,
            *write_tasks,
            *(partial(self._keep_pairs, column) for column in FOREIGN_KEY_MAPPING),
        )
        self.records.folder.touch(f"_prepared/{digest}")

    @shared
    def stored_pairs(self) -> dict[str, DataFrame]:
        """The persisted crosswalks as scratch tables. Those written by this run are reused without being read back."""
        columns_to_read = [
            column
            for column in FOREIGN_KEY_MAPPING
            if column not in (*self._written_pairs, "assignee_id")
        ]
        read_tasks = (
            partial(materialize, self.records.read(column, _ID_PAIR_SCHEMA))
            for column in columns_to_read
        )
        pairs = self._written_pairs | dict(
            zip(columns_to_read, run_in_parallel(self.spark, *read_tasks))
        )
        # Loggers and assignees share the people crosswalk.
        pairs["assignee_id"] = pairs["logger_id"]
        return {column: pairs[column] for column in FOREIGN_KEY_MAPPING}

    def _add_issues(self, jobs: DataFrame, batch_filter: IdFilter) -> None:
        initial_stamps = self.stored_issues.stamps()
        max_issue_id = highest_key(self.stored_issues.read())

        def check_no_id_conflict() -> None:
            if (
                self.stored_issues.stamps() != initial_stamps
                and highest_key(self.stored_issues.read()) > max_issue_id
            ):
                raise ChangedInputsError(
                    "an issue was filed during the run, which has added none; start it again"
                )

        # Pending jobs only have issues already if a previous run was interrupted.
        existing_receipts = batch_filter(self.stored_issues.receipts(), "job_id")
        issues_to_skip = None if existing_receipts.isEmpty() else existing_receipts
        numbered = number_issues(
            jobs, self.stored_pairs, self.rules, max_issue_id, issues_to_skip
        )
        if not numbered.isEmpty():
            issues = build_issues(numbered, batch_filter(self.jobs, "id"), self.rules)
            self.stored_issues.append(issues, numbered, check_no_id_conflict)

    def _add_notes(self, migrated_filter: IdFilter) -> None:
        """Append each migrated job's resolution to the issues that reference it, skipping any that already received one."""
        issues_with_description = self.stored_issues.read().where(
            "description IS NOT NULL"
        )
        issue_markers = issues_with_description.select(
            "id",
            "author_id",
            "updated_on",
            extract_trailing_id("description").alias("named"),
        )
        has_note_filter = id_filter(self.stored_journals.receipts())
        receipts = has_note_filter(
            self.stored_issues.receipts().select("id", "job_id"), "id", keep=False
        )
        pending_issues = has_note_filter(issue_markers, "id", keep=False).join(
            receipts, "id", "left"
        )
        pending_issues = pending_issues.select(
            "id",
            "author_id",
            "updated_on",
            coalesce("job_id", "named").alias("marked_job_id"),
        )
        pending_issues = materialize(pending_issues.dropna(subset="marked_job_id"))
        referenced_jobs = id_filter(pending_issues.select("marked_job_id"))(
            filter_jobs_with_resolution(self.jobs), "id"
        )
        migrated_jobs = migrated_filter(referenced_jobs, "id")
        issues_with_resolution = salted_join(
            pending_issues,
            "id",
            migrated_jobs.selectExpr("id AS marked_job_id", "resolution"),
            "marked_job_id",
        )
        notes, metrics = materialize_with_metrics(
            materialize, to_journals(issues_with_resolution), rows="count(1)"
        )
        if metrics["rows"]:
            self.stored_journals.append(notes, notes)

    def move(self, chosen: Column | str) -> dict[str, DataFrame]:
        self.prepare()
        self.stored_issues.correct(
            expr("NOT (lft <=> 2 * id - 1 AND rgt <=> 2 * id)"), _recompute_bounds
        )
        migrated_filter = id_filter(self.moved_jobs.read())
        pending_jobs = migrated_filter(self.jobs.where(chosen), "id", keep=False)
        pending_ids, metrics = materialize_with_metrics(
            materialize, pending_jobs.select("id"), jobs="count(1)"
        )
        if metrics["jobs"]:
            batch_filter = id_filter(pending_ids)
            self._add_issues(pending_jobs, batch_filter)
            self.moved_jobs.put(len(self.moved_jobs.numbers()) + 1, pending_ids)
            migrated_filter = migrated_filter.union(batch_filter)
        self._add_notes(migrated_filter)
        return {
            name: self.output.read(name, schema)
            for name, schema in TARGET_SCHEMAS.items()
        }

    def origins(self) -> DataFrame:
        """Return each migrated issue's ``id``, its ``job_id``, and the 1-based ``run`` that completed that job."""
        parts_by_run = {0: [], **{run: [run] for run in self.moved_jobs.numbers()}}
        job_runs = union_all(
            self.moved_jobs.read(parts).selectExpr("id", f"{run}L AS run")
            for run, parts in parts_by_run.items()
        )
        return (
            self.stored_issues.receipts()
            .select("id", "job_id")
            .join(job_runs.toDF("job_id", "run"), "job_id", "left")
        )


def _recompute_bounds(issues: DataFrame) -> DataFrame:
    return flat_nested_set(issues.drop("lft", "rgt"))


def migrate_jobs(
    spark: SparkSession, setup: SetupLike, chosen: Column | str = "true"
) -> dict[str, DataFrame]:
    """Migrate the pending jobs that match the ``chosen`` predicate into the tracker at the output location.

    Returns the 14 tables read back from the output. Existing issues keep their ids and content, but their
    nested-set bounds are recomputed from their ids. Users must not write to the tracker during a run: a run
    that detects a new issue aborts before appending any of its own.
    """
    return RollingMigration(spark, setup).move(chosen)
