"""Run configuration and access to a job's input and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from deskferry.concurrency import shared
from deskferry.rules import Rules
from deskferry.scratch import new_scratch_path
from deskferry.sources import schemas
from deskferry.sources.catalog import CATALOG_PREFIX, TrackerDatabase
from deskferry.sources.locations import open_tables
from deskferry.sources.store import TableStore
from deskferry.sources.tables import TableSet, create_empty_df, require_tables


@dataclass(frozen=True)
class Setup:
    """Storage locations and rules for a run.

    ``target`` contains ``target_base``, plus the ``live_`` tables if the tracker is live. It defaults
    to ``source``. If ``output`` is unset, tables are written to a new directory on the shared scratch
    storage. ``paths`` overrides the location of individual input tables, for example to read the jobs
    table after changes have been merged into it.

    A source or target of the form ``catalog:NAME`` refers to a database in the session catalog. A
    catalog target stores the tracker's tables under their native names.
    """

    source: str
    target: str | None = None
    output: str | None = None
    rules: Rules = field(default_factory=Rules)
    paths: Mapping[str, str] = field(default_factory=dict)


# Every job accepts either a ``Setup`` or the path of a directory containing all of its inputs.
SetupLike = Setup | str | PathLike


class Workspace:
    """Lazy access to the source tables, the preset target tables and the output store."""

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        self.spark = spark
        self.setup = where if isinstance(where, Setup) else Setup(fspath(where))
        self.rules = self.setup.rules
        target_schemas = (
            schemas.TARGET_BASE_SCHEMAS
            | schemas.LIVE_TARGET_SCHEMAS
            | schemas.OPTIONAL_LIVE_TARGET_SCHEMAS
        )
        target_paths = {
            name: path
            for name, path in self.setup.paths.items()
            if name in target_schemas
        }
        source_paths = {
            name: path
            for name, path in self.setup.paths.items()
            if name not in target_schemas
        }
        source = self.setup.source
        target = self.setup.target or self.setup.source
        self.source = open_tables(
            spark,
            source,
            schemas.SOURCE_SCHEMAS | schemas.SIDE_INPUT_SCHEMAS,
            source_paths,
        )
        if target.startswith(CATALOG_PREFIX):
            self.target = TrackerDatabase(
                spark, target.removeprefix(CATALOG_PREFIX), target_paths
            )
        else:
            self.target = TableSet(spark, target, target_schemas, target_paths)

    @shared
    def output(self) -> TableStore:
        return TableStore(self.spark, self.setup.output or new_scratch_path(self.spark))

    def preset(self, table: str) -> DataFrame:
        """Return a target table's pre-migration rows from ``target_base``."""
        return (
            self.target["target_base"]
            .where(f"target_table = '{table}'")
            .selectExpr(*schemas.PRESET_SCHEMAS[table].names)
        )

    @staticmethod
    def is_preset(table: str) -> bool:
        return table in schemas.PRESET_SCHEMAS

    def existing(self, table: str) -> DataFrame:
        """Return the pre-migration rows of any table in a live target."""
        if self.is_preset(table):
            return self.preset(table)
        schema = schemas.TARGET_SCHEMAS[table]
        live_table = f"live_{table}"
        if table in ("members", "member_roles"):
            return (
                self.target["live_access"]
                .where(f"target_table = '{table}'")
                .select(*schema.names)
            )
        if (
            live_table in schemas.OPTIONAL_LIVE_TARGET_SCHEMAS
            and not self.target.exists(live_table)
        ):
            return create_empty_df(self.spark, schema)
        return self.target[live_table]

    def inputs(self) -> dict[str, DataFrame]:
        """Return the migration's input tables, keyed by name."""
        return {name: self.source[name] for name in schemas.SOURCE_SCHEMAS} | {
            "target_base": self.target["target_base"]
        }

    def check_inputs(self) -> None:
        """Validate the migration's input tables, raising a single error that lists every problem."""
        require_tables(
            (self.source, schemas.SOURCE_SCHEMAS),
            (self.target, schemas.TARGET_BASE_SCHEMAS),
        )

    def create_views(self) -> None:
        """Register the source and preset target tables as temp views, such as ``source_job`` and ``target_users``."""
        for table in schemas.SOURCE_SCHEMAS:
            self.source[table].createOrReplaceTempView(f"source_{table}")
        for table in schemas.PRESET_SCHEMAS:
            self.preset(table).createOrReplaceTempView(f"target_{table}")
