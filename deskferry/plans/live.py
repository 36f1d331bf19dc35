"""Incremental migration, in waves, into a live tracker.

Existing rows keep their ids. New rows are built as in a standard migration, with their ids offset
past the existing ones. The first run writes all 14 tables. Later runs only append a ``run=N``
partition to ``issues`` and ``journals``; partition 0 holds the target's pre-existing rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskferry.concurrency import run_in_parallel, shared
from deskferry.operators.hierarchy import flat_nested_set
from deskferry.operators.joins import id_filter
from deskferry.operators.ordering import highest_key
from deskferry.operators.rows import union_all
from deskferry.plans.issues import (
    build_citing_journals,
    build_issues,
    build_journals,
    number_issues,
    extract_job_markers,
)
from deskferry.plans.migration import Migration
from deskferry.plans.run import claim_output
from deskferry.plans.threads import DEFAULT_NUM_WAVES, assign_waves
from deskferry.sources.schemas import (
    LIVE_TARGET_SCHEMAS,
    TARGET_SCHEMAS,
    TARGET_FOREIGN_KEYS,
)
from deskferry.sources.tables import require_tables
from deskferry.workspace import SetupLike, Workspace

# Tables whose ids start at 1 in a standard migration.
RENUMBERED_TABLES = ("projects", "members", "member_roles", "issues")
APPENDED_TABLES = ("issues", "journals")


class OffsetMigration(Migration):
    """A migration that offsets new ids to avoid collisions with the rows of a live target."""

    @shared
    def offsets(self) -> dict[str, int]:
        """The maximum existing id of each write-once renumbered table, and the maximum project bound as ``bounds``."""
        existing_dfs = {
            name: self.existing(name)
            for name in RENUMBERED_TABLES
            if name not in APPENDED_TABLES
        }
        existing_dfs["bounds"] = existing_dfs["projects"].selectExpr(
            "greatest(lft, rgt) AS id"
        )
        return dict(
            zip(
                existing_dfs,
                run_in_parallel(
                    self.spark,
                    *(partial(highest_key, df) for df in existing_dfs.values()),
                ),
            )
        )

    def _raised(self, name: str, rows: DataFrame) -> DataFrame:
        """Offset the ids, foreign keys and nested-set bounds of a table's new rows past the existing values."""
        offset_keys = {"id": name, **TARGET_FOREIGN_KEYS.get(name, {})}
        offset_keys |= dict.fromkeys(
            ("lft", "rgt") if name == "projects" else (), "bounds"
        )
        column_offsets = {
            column: self.offsets[key]
            for column, key in offset_keys.items()
            if key in self.offsets
        }
        return rows.withColumns(
            {column: col(column) + offset for column, offset in column_offsets.items()}
        )

    def _write_fixed(self, name: str) -> None:
        if not self.output.has(name):
            df = self._raised(name, getattr(self, name))
            # Preset tables already include their existing rows.
            self.output.write(
                name,
                df if self.is_preset(name) else self.existing(name).unionByName(df),
            )

    def _claim(self) -> None:
        """Validate the source and the live target, and bind the output to their current contents."""
        self.check_inputs()
        require_tables((self.target, LIVE_TARGET_SCHEMAS))
        claim_output(
            self,
            {
                f"existing_{name}": self.existing(name)
                for name in TARGET_SCHEMAS
                if not self.is_preset(name)
            },
        )


class LiveMigration(OffsetMigration):
    """A single run that migrates a set of waves. All state from previous runs is read from the output."""

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        super().__init__(spark, where)
        self.issue_parts, self.journal_parts = (
            self.output.appendable(name, TARGET_SCHEMAS[name])
            for name in APPENDED_TABLES
        )

    def _plan_runs(self, waves: Collection[int]) -> list[list[int]]:
        """Record any unassigned waves as a new run, and return the waves of every run so far."""
        folder = self.output.folder
        runs = [
            run_waves
            for _, *run_waves in sorted(
                [*map(int, name.split("-"))] for name in folder.children("_runs")
            )
        ]
        if new_waves := sorted(set(waves).difference(*runs)):
            runs.append(new_waves)
            folder.touch(f"_runs/{'-'.join(map(str, [len(runs), *new_waves]))}")
        return runs

    @shared
    def waves(self) -> DataFrame:
        if self.output.has("migration_waves"):
            return self.output.read("migration_waves")
        return self.output.write("migration_waves", assign_waves(self.jobs))

    def _append(self, run_id: int, waves: list[int]) -> None:
        """Append the issues and journals for the given waves, unless the run has already completed."""
        if self.journal_parts.has(run_id):
            return
        wave_assignments, key_pairs = self.together("waves", "key_pairs")
        jobs = id_filter(
            wave_assignments.where(col("wave").isin(waves)).select("job_id")
        )(self.jobs, "id")
        if not self.issue_parts.has(run_id):
            numbered_issues = number_issues(
                jobs,
                key_pairs,
                self.rules,
                after=highest_key(self.issue_parts.read_before(run_id)),
            )
            self.issue_parts.put(
                run_id,
                self._raised("issues", build_issues(numbered_issues, jobs, self.rules)),
            )
        journals = build_journals(
            extract_job_markers(self.issue_parts.read([run_id]), self.rules), jobs
        )
        # A pre-existing issue whose description ends with a job id also gets that job's note, in the run that migrates the job.
        self.journal_parts.put(
            run_id,
            journals.unionByName(
                build_citing_journals(self.issue_parts.read([0]), jobs)
            ),
        )

    def _write_appended(self, runs: list[list[int]]) -> None:
        self.issue_parts.put(
            0, flat_nested_set(self.existing("issues").drop("lft", "rgt"))
        )
        self.journal_parts.put(0, self.existing("journals"))
        for run_id, waves in enumerate(runs, 1):
            self._append(run_id, waves)

    def move(self, waves: Collection[int]) -> dict[str, DataFrame]:
        if invalid_waves := set(waves).difference(range(1, DEFAULT_NUM_WAVES + 1)):
            raise ValueError(
                f"There is no wave {min(invalid_waves)}; they run from 1 to {DEFAULT_NUM_WAVES}."
            )
        self._claim()
        write_once_tasks = [
            partial(self._write_fixed, name)
            for name in TARGET_SCHEMAS
            if name not in APPENDED_TABLES
        ]
        run_in_parallel(
            self.spark,
            *write_once_tasks,
            partial(self._write_appended, self._plan_runs(waves)),
        )
        return {
            name: self.output.find(name, schema)
            for name, schema in TARGET_SCHEMAS.items()
        }


def migrate_waves(
    spark: SparkSession, setup: SetupLike, waves: Collection[int]
) -> dict[str, DataFrame]:
    """Migrate the given waves of source jobs into a live target, and return the 14 tables read from the output.

    The target itself is not modified; both existing and new rows are written to the output. Waves
    assigned to a previous run are not migrated again, and any interrupted run is completed first.
    """
    return LiveMigration(spark, setup).move(waves)


def list_renumbered(target: Mapping[str, DataFrame]) -> DataFrame:
    """Union a target's projects, members, grants and issues, adding a ``journal_count`` for each issue."""
    tables = {name: target[name] for name in RENUMBERED_TABLES}
    journal_counts = (
        target["journals"].groupBy("journalized_id").count().toDF("id", "journal_count")
    )
    tables["issues"] = (
        tables["issues"].join(journal_counts, "id", "left").fillna({"journal_count": 0})
    )
    combined_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )
    foreign_keys = [
        "parent_id",
        "project_id",
        "user_id",
        "member_id",
        "role_id",
        "inherited_from",
    ]
    return combined_df.select(
        "table_name", "id", *foreign_keys, "subject", "lft", "rgt", "journal_count"
    )


def migrate_into_live_target(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Migrate a pilot wave and then the rest into a live target, and return its projects, members, grants and issues."""
    workspace = Workspace(spark, where)
    setup = replace(workspace.setup, output=workspace.output.folder.location)
    migrate_waves(spark, setup, [1])
    return list_renumbered(migrate_waves(spark, setup, range(2, DEFAULT_NUM_WAVES + 1)))
