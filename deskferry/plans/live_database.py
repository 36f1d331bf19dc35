"""Migration into the catalog database of a live tracker.

Tables are staged and published as in ``databases``, so a run can be interrupted, resumed and rolled
back in the same way. Existing rows keep their ids, and the ids of new rows are offset past them.

Tables are not bucketed here because of skew: existing issues have no ``job_id`` and would all hash to
one bucket, as would the notes of a heavily commented issue. Existing rows are copied without a shuffle.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskferry.concurrency import run_in_parallel, shared
from deskferry.operators.hierarchy import flat_nested_set
from deskferry.operators.ordering import highest_key
from deskferry.operators.rows import union_all
from deskferry.plans.databases import (
    INPUTS_TAG,
    MIGRATED_SCHEMAS,
    DatabaseMigration,
    store_databases,
)
from deskferry.plans.issues import build_citing_journals, number_issues
from deskferry.plans.live import OffsetMigration, list_renumbered
from deskferry.rules import Rules
from deskferry.sources.catalog import BucketSpec, Database
from deskferry.sources.schemas import (
    LIVE_TARGET_SCHEMAS,
    PRESET_SCHEMAS,
    TARGET_SCHEMAS,
)
from deskferry.sources.tables import create_empty_df, require_tables
from deskferry.workspace import SetupLike, Workspace

# Tables that are empty in a freshly installed tracker.
_NON_PRESET_TABLES = [name for name in TARGET_SCHEMAS if name not in PRESET_SCHEMAS]


class LiveDatabaseMigration(DatabaseMigration, OffsetMigration):
    """A single run into a live target database. Any table may have rows, and only the preset tables must exist."""

    @shared
    def in_use(self) -> dict[str, str]:
        """A mapping from each pre-existing non-preset table to its current name."""

        def find_existing_name(table: str) -> str | None:
            name = self._original(table)
            return (
                name
                if self.target.exists(name) and not self.target.tag(name, INPUTS_TAG)
                else None
            )

        names = run_in_parallel(
            self.spark,
            *(partial(find_existing_name, table) for table in _NON_PRESET_TABLES),
        )
        return {table: name for table, name in zip(_NON_PRESET_TABLES, names) if name}

    def existing(self, table: str) -> DataFrame:
        if self.is_preset(table):
            return self.preset(table)
        return (
            self.target[self.in_use[table]]
            if table in self.in_use
            else create_empty_df(self.spark, TARGET_SCHEMAS[table])
        )

    def inputs(self) -> dict[str, DataFrame]:
        return super().inputs() | {
            table: self.existing(table) for table in _NON_PRESET_TABLES
        }

    def _check_target(self) -> None:
        require_tables((self.target, self.in_use.values()))

    @shared
    def layout(self) -> dict[str, BucketSpec]:
        return {}

    @shared
    def numbered_issues(self) -> DataFrame:
        return number_issues(
            self.jobs,
            self.key_pairs,
            self.rules,
            after=highest_key(self.existing("issues")),
        )

    def _build(self, table: str) -> DataFrame:
        new_df = self._raised(table, super()._build(table))
        existing_df = self.existing(table)
        if self.is_preset(table):
            return new_df
        if table == "issues":
            existing_df = flat_nested_set(existing_df.drop("lft", "rgt"))
        if table == "journals":
            existing_df = existing_df.unionByName(
                build_citing_journals(self.existing("issues"), self.jobs)
            )
        return union_all([existing_df, new_df]).select(*MIGRATED_SCHEMAS[table].names)


def migrate_live_database(
    spark: SparkSession, source: str, target: str, rules: Rules = Rules()
) -> Database:
    """Run or resume a migration into a live database and return the target.

    Pause use of the tracker until this completes. An interrupted run cannot resume if the target has changed.
    Repair dangling foreign keys first: any above the current maximum id will end up referencing new rows.
    """
    return LiveDatabaseMigration(spark, source, target, rules).run()


def store_live_databases(
    workspace: Workspace, source: str, target: str, buckets: int | None = None
) -> None:
    """Like ``store_databases``, but also copy the target's ``live_`` tables under their unprefixed names."""
    require_tables((workspace.target, LIVE_TARGET_SCHEMAS))
    store_databases(workspace, source, target, buckets)
    Database(workspace.spark, target, TARGET_SCHEMAS).write_tables(
        {name: workspace.existing(name) for name in _NON_PRESET_TABLES}
    )


def migrate_into_live_database(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Load the source and a live target into new catalog databases, migrate, and return the renumbered tables' rows."""
    suffix = uuid.uuid4().hex[:12]
    source = f"desk_{suffix}"
    target = f"tracker_{suffix}"
    workspace = Workspace(spark, where)
    store_live_databases(workspace, source, target)
    return list_renumbered(
        migrate_live_database(spark, source, target, workspace.rules)
    )
