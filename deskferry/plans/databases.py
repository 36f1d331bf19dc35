"""Migration between two databases in the session catalog.

All 14 tables are first staged as ``NAME_migrated``, leaving the existing target tables untouched.
They are then published by renaming, and any table they replace is kept as ``NAME_before_migration``.
Each new table is tagged with a digest of the inputs, so a run can be interrupted at any point and
resumed. Rolling back only requires renaming tables.

``issues`` is bucketed by ``job_id`` to match the bucketing of the source ``job`` table by ``id``.
This avoids a shuffle both when copying job text to issues and in later joins between the two.
"""

from __future__ import annotations

import uuid
from functools import partial
from itertools import count, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from deskferry.concurrency import ThreadSafeCache, run_in_parallel, shared
from deskferry.operators.joins import fits_broadcast, lookup_join, get_task_count
from deskferry.plans.issues import build_issues, build_journals_by_job_id
from deskferry.plans.migration import Migration
from deskferry.plans.run import ChangedInputsError, compute_input_digest
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.sources.catalog import BucketSpec, Database
from deskferry.sources.schemas import (
    LONG,
    PRESET_SCHEMAS,
    SOURCE_SCHEMAS,
    TARGET_SCHEMAS,
)
from deskferry.sources.tables import require_tables
from deskferry.workspace import Setup, SetupLike, Workspace

# Table schemas of the target database after the migration.
MIGRATED_SCHEMAS = (
    PRESET_SCHEMAS
    | TARGET_SCHEMAS
    | {"issues": StructType([*TARGET_SCHEMAS["issues"], StructField("job_id", LONG)])}
)

_STAGED = "{}_migrated"
_REPLACED = "{}_before_migration"
_UNDONE = "{}_undone_{}"
INPUTS_TAG = "deskferry.inputs"

# Issue foreign key -> (lookup table, display name column, output alias).
_REFERENCE_LOOKUPS = {
    "tracker_id": ("trackers", "name", "tracker"),
    "project_id": ("projects", "name", "project"),
    "status_id": ("issue_statuses", "name", "status"),
    "priority_id": ("enumerations", "name", "priority"),
    "author_id": ("users", "login", "author"),
    "assigned_to_id": ("users", "login", "assignee"),
}


class DatabaseMigration(Migration):
    """A single migration run between two databases. All state from previous runs is read from the target database."""

    def __init__(
        self, spark: SparkSession, source: str, target: str, rules: Rules = Rules()
    ) -> None:
        super().__init__(spark, Setup(source, target, rules=rules))
        self.source = Database(spark, source, SOURCE_SCHEMAS)
        schemas = PRESET_SCHEMAS | TARGET_SCHEMAS
        self.target = Database(
            spark,
            target,
            schemas | {_REPLACED.format(name): schemas[name] for name in schemas},
        )
        self._staged = ThreadSafeCache()

    def _original(self, table: str) -> str:
        """Return the current name of a preset table, which is its backup name once it has been replaced."""
        return (
            _REPLACED.format(table)
            if self.target.exists(_REPLACED.format(table))
            else table
        )

    def preset(self, table: str) -> DataFrame:
        return self.target[self._original(table)]

    def inputs(self) -> dict[str, DataFrame]:
        return dict(self.source) | {
            table: self.preset(table) for table in PRESET_SCHEMAS
        }

    def check_inputs(self) -> None:
        require_tables(
            (self.source, SOURCE_SCHEMAS),
            (self.target, [self._original(table) for table in PRESET_SCHEMAS]),
        )

    @shared
    def mark(self) -> str:
        return compute_input_digest(self.inputs(), self.rules)

    def _written_as(self, table: str) -> str | None:
        """Return the published or staging name of a migrated table, or None if it has not been written."""
        for name in (table, _STAGED.format(table)):
            if stored_digest := self.target.tag(name, INPUTS_TAG):
                if stored_digest != self.mark:
                    raise ChangedInputsError(
                        f"{self.target.name}.{name} was made from other inputs or rules"
                    )
                return name
        return None

    def _check_target(self) -> None:
        """Check that any pre-existing non-preset tables are empty, since their new ids start at 1."""
        for table in TARGET_SCHEMAS:
            if (
                not self.is_preset(table)
                and self._written_as(table) != table
                and self.target.exists(table)
            ):
                if not self.spark.table(self.target.qualified(table)).isEmpty():
                    raise FileExistsError(
                        f"{self.target.name}.{table} has rows; migrate into it as a target in use"
                    )

    @shared
    def layout(self) -> dict[str, BucketSpec]:
        job_bucket_spec = self.source.buckets("job")
        num_buckets = (
            job_bucket_spec.count
            if job_bucket_spec and job_bucket_spec.column == "id"
            else get_task_count(self.spark)
        )
        return {
            "issues": BucketSpec("job_id", num_buckets),
            "journals": BucketSpec("journalized_id", num_buckets),
        }

    def _build(self, table: str) -> DataFrame:
        if table == "issues":
            return build_issues(self.numbered_issues, self.jobs, self.rules).select(
                *MIGRATED_SCHEMAS[table].names
            )
        if table == "journals":
            # Every description ends with its job's lineage marker, so join on the bucket column instead of parsing it.
            marked_issues = self._stage("issues").where("description IS NOT NULL")
            return build_journals_by_job_id(marked_issues, "job_id", self.jobs)
        return getattr(self, table)

    def _stage(self, table: str) -> DataFrame:
        def read_or_write() -> DataFrame:
            if name := self._written_as(table):
                return self.spark.table(self.target.qualified(name))
            df = self._build(table)
            return self.target.write(
                _STAGED.format(table),
                df,
                self.layout.get(table),
                {INPUTS_TAG: self.mark},
            )

        return self._staged.get(table, read_or_write)

    def stage(self) -> None:
        """Validate both databases and write any missing migrated tables under their staging names."""
        self.check_inputs()
        run_in_parallel(
            self.spark, *(partial(self._written_as, table) for table in TARGET_SCHEMAS)
        )
        self._check_target()
        run_in_parallel(
            self.spark,
            lambda: self.mark,
            *(partial(self._stage, table) for table in TARGET_SCHEMAS),
        )

    def publish(self, table: str) -> None:
        """Rename a staged table to its final name, backing up any table it replaces."""
        if self._written_as(table) == _STAGED.format(table):
            if self.target.exists(table):
                self.target.rename(table, _REPLACED.format(table))
            self.target.rename(_STAGED.format(table), table)

    def run(self) -> Database:
        self.stage()
        for table in TARGET_SCHEMAS:
            self.publish(table)
        return Database(self.spark, self.target.name, MIGRATED_SCHEMAS)


def store_databases(
    workspace: Workspace, source: str, target: str, buckets: int | None = None
) -> None:
    """Copy the source tables into one database and the preset target tables into another.

    Missing databases are created under the workspace's output directory. ``buckets`` sets the
    bucket count for ``job`` and defaults to the number of shuffle partitions.
    """
    workspace.check_inputs()
    spark = workspace.spark
    source_db = Database(spark, source, SOURCE_SCHEMAS)
    target_db = Database(spark, target, PRESET_SCHEMAS)
    for database in (source_db, target_db):
        database.create(workspace.output.folder.uri(f"{database.name}.db"))
    bucket_specs = {"job": BucketSpec("id", buckets or get_task_count(spark))}
    run_in_parallel(
        spark,
        lambda: source_db.write_tables(
            {name: workspace.source[name] for name in SOURCE_SCHEMAS}, bucket_specs
        ),
        lambda: target_db.write_tables(
            {name: workspace.preset(name) for name in PRESET_SCHEMAS}
        ),
    )


def migrate_database(
    spark: SparkSession, source: str, target: str, rules: Rules = Rules()
) -> Database:
    """Run or resume a migration between two databases and return the target. The source is not modified.

    Nothing is written if a database, table or column is missing, or if the target is already in use.
    """
    return DatabaseMigration(spark, source, target, rules).run()


def rollback_migration(spark: SparkSession, target: str) -> list[str]:
    """Restore the original tables after a completed or interrupted migration, without reading or writing rows.

    The migrated tables, including any rows added since, are archived as ``NAME_undone_N``.
    Returns the archived table names. If the rollback is interrupted, call it again to resume.
    """
    target_db = Database(spark, target, PRESET_SCHEMAS)
    archived_names = []
    for table in TARGET_SCHEMAS:
        for name in (table, _STAGED.format(table)):
            if target_db.tag(name, INPUTS_TAG):
                archived_names.append(
                    next(
                        filterfalse(
                            target_db.exists,
                            (_UNDONE.format(table, n) for n in count(1)),
                        )
                    )
                )
                target_db.rename(name, archived_names[-1])
        if target_db.exists(_REPLACED.format(table)):
            target_db.rename(_REPLACED.format(table), table)
    require_tables((target_db, PRESET_SCHEMAS))
    return archived_names


def trace_jobs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Join each source job to its migrated issues and resolve their foreign keys to display names.

    A job without an issue produces one row, with only ``job_id`` and ``topic`` populated.
    """
    target_db = Database(spark, target, MIGRATED_SCHEMAS)
    jobs = Database(spark, source, SOURCE_SCHEMAS)["job"].selectExpr(
        "id AS job_id", "topic"
    )
    issues = target_db["issues"].selectExpr(
        "job_id", "id AS issue_id", *_REFERENCE_LOOKUPS, "updated_on"
    )
    lookup_specs = list(
        dict.fromkeys(
            (table, column) for table, column, _ in _REFERENCE_LOOKUPS.values()
        )
    )
    lookup_dfs = run_in_parallel(
        spark,
        *(
            partial(materialize, target_db[table].select("id", column))
            for table, column in lookup_specs
        ),
    )
    dfs_by_spec = dict(zip(lookup_specs, lookup_dfs))
    lookups = {
        key: dfs_by_spec[table, column].toDF(key, alias)
        for key, (table, column, alias) in _REFERENCE_LOOKUPS.items()
    }
    notes = target_db["journals"].selectExpr("journalized_id AS issue_id", "notes")
    lineage_df = jobs.join(issues, "job_id").join(notes, "issue_id", "left")
    # Join lookups too large to broadcast to the key columns alone, so topics and names are each shuffled once, by issue.
    for key in [key for key, lookup in lookups.items() if not fits_broadcast(lookup)]:
        issue_keys = issues.select("job_id", "issue_id", key).distinct().drop("job_id")
        resolved_df = lookup_join(
            issue_keys, "issue_id", {key: lookups.pop(key)}, "left"
        )
        lineage_df = lineage_df.drop(key).join(resolved_df.drop(key), "issue_id")
    lineage_df = lookup_join(lineage_df, "issue_id", lookups, "left")
    aliases = [alias for *_, alias in _REFERENCE_LOOKUPS.values()]
    # Add jobs without an issue after the joins, since their null keys would skew into a single task.
    return lineage_df.select(
        "job_id", "issue_id", "topic", *aliases, "updated_on", "notes"
    ).unionByName(jobs.join(issues, "job_id", "left_anti"), allowMissingColumns=True)


def migrate_named_databases(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Load the source and target into new catalog databases, run the migration, and return job-to-issue lineage."""
    suffix = uuid.uuid4().hex[:12]
    source = f"desk_{suffix}"
    target = f"tracker_{suffix}"
    workspace = Workspace(spark, where)
    store_databases(workspace, source, target)
    migrate_database(spark, source, target, workspace.rules)
    return trace_jobs(spark, source, target)
