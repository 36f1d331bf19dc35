"""Run the full migration or resume an interrupted one."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from deskferry.concurrency import ThreadSafeCache, run_in_parallel
from deskferry.functions.digests import row_hash
from deskferry.operators.rows import union_all
from deskferry.plans.issues import build_journals, extract_job_markers
from deskferry.plans.migration import Migration
from deskferry.rules import Rules
from deskferry.sources.schemas import TARGET_SCHEMAS
from deskferry.workspace import SetupLike


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(1) AS row_count")
        for name, df in tables.items()
    )
    return union_all(counts)


class ChangedInputsError(RuntimeError):
    """Raised when the output contains tables built from different inputs or rules."""


def fingerprint_tables(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Fingerprint each non-empty table by its row count and sum of row hashes, independent of row order and file layout."""
    hashes = (
        df.select(lit(name), row_hash(df.columns)).toDF("name", "hashed")
        for name, df in tables.items()
    )
    fingerprint = expr("concat_ws(':', count(1), sum(CAST(hashed AS decimal(28, 0))))")
    return dict(union_all(hashes).groupBy("name").agg(fingerprint).collect())


def compute_input_digest(inputs: Mapping[str, DataFrame], rules: Rules) -> str:
    """Compute a SHA-256 digest of the rules and the contents of the input tables."""
    payload = [sorted(inputs), fingerprint_tables(inputs), asdict(rules)]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()


def claim_output(
    migration: Migration, more_inputs: Mapping[str, DataFrame] | None = None
) -> None:
    """Write a marker file with the digest of the inputs and rules, or validate the output's existing marker.

    Ids generated from different inputs are incompatible, so such tables must not be mixed.
    """
    digest = compute_input_digest(
        migration.inputs() | dict(more_inputs or {}), migration.rules
    )
    folder = migration.output.folder
    if folder.children("_inputs") not in ([], [digest]):
        raise ChangedInputsError(
            f"{folder.location} was begun with other inputs or rules; choose another output"
        )
    folder.touch(f"_inputs/{digest}")


def write_missing_tables(
    migration: Migration, tables: Iterable[str] = TARGET_SCHEMAS
) -> dict[str, DataFrame]:
    """Write any of ``tables`` missing from the output in parallel, and return all of them read back from the output."""
    migration.check_inputs()
    migration.finished = [name for name in TARGET_SCHEMAS if migration.output.has(name)]
    cache = ThreadSafeCache()
    # Input fingerprinting runs concurrently with id assignment, and every write blocks until it completes.
    ensure_claimed = partial(cache.get, claim_output, partial(claim_output, migration))

    def write_if_missing(name: str) -> DataFrame:
        if name in migration.finished:
            return getattr(migration, name)
        if name == "journals":
            # Read the markers from the written issues to avoid recomputing the issues.
            df = build_journals(
                extract_job_markers(get_table("issues"), migration.rules),
                migration.jobs,
            )
        else:
            df = getattr(migration, name)
        ensure_claimed()
        return migration.output.write(name, df)

    def get_table(name: str) -> DataFrame:
        return cache.get(name, partial(write_if_missing, name))

    names = list(tables)
    return dict(
        zip(
            names,
            run_in_parallel(
                migration.spark,
                *(partial(get_table, name) for name in names),
                ensure_claimed,
            ),
        )
    )


def run_migration(
    spark: SparkSession, where: SetupLike, tables: Iterable[str] = TARGET_SCHEMAS
) -> DataFrame:
    """Start or resume the migration, by default for all target tables.

    Tables completed by an earlier run are reused, and downstream stages read them from the output. Ids depend
    only on the inputs, so a resumed run produces the same target as an uninterrupted one.
    Returns each table's name, its row count in the output, and whether it was ``reused``.
    """
    migration = Migration(spark, where)
    counts = count_rows(write_missing_tables(migration, tables))
    return counts.withColumn("reused", col("table_name").isin(migration.finished))


def migrate_all(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Run the full migration and return the row count of each of the 14 written tables."""
    return run_migration(spark, where).drop("reused")
