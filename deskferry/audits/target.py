"""Integrity checks on the written target tables, before they are loaded into the issue tracker."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from deskferry.concurrency import run_in_parallel
from deskferry.operators.aggregates import with_total_count
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.integrity import repeated_keys, find_unmatched_keys
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, previous_non_null
from deskferry.operators.rows import create_literal_df, union_all
from deskferry.plans.migration import Migration
from deskferry.plans.run import write_missing_tables
from deskferry.sources.schemas import (
    NULLABLE_FOREIGN_KEYS,
    TARGET_SCHEMAS,
    TARGET_FOREIGN_KEYS,
)
from deskferry.sources.tables import create_empty_df
from deskferry.workspace import SetupLike

# Maps each check name to the rows that violate it.
ViolationsByCheck = dict[str, DataFrame]


def _with_parent(rows: DataFrame, parent_column: str) -> DataFrame:
    """Self-join on ``parent_column``, returning the rows that have a parent with that row as a ``parent`` struct."""
    return lookup_join(
        rows,
        "id",
        {
            parent_column: rows.selectExpr(
                f"id AS {parent_column}", "struct(*) AS parent"
            )
        },
    )


def _key_violations(tables: Mapping[str, DataFrame]) -> ViolationsByCheck:
    ids = {name: df.select("id") for name, df in tables.items() if "id" in df.columns}
    unique_checks = {f"{name}.id is unique": df for name, df in ids.items()}
    unique_checks["members are unique"] = tables["members"].select(
        "user_id", "project_id"
    )
    duplicates = run_in_parallel(
        tables["members"].sparkSession,
        *(partial(repeated_keys, keys) for keys in unique_checks.values()),
    )
    return {
        f"{name}.id is set": df.where("id IS NULL") for name, df in ids.items()
    } | dict(zip(unique_checks, duplicates))


def _nested_set_violations(tables: Mapping[str, DataFrame]) -> ViolationsByCheck:
    """Find invalid nested set bounds. The project checks all pass if and only if the bounds encode the parent links."""
    projects = tables["projects"].select("id", "parent_id", "lft", "rgt")
    bounds = projects.selectExpr("explode(array(lft, rgt)) AS bound")
    siblings = DistributedWindow.of(
        projects, ["parent_id"], ["lft", "id"]
    ).with_columns(rgt_before=previous_non_null("rgt"))
    is_within_parent = "parent.lft < lft AND lft < rgt AND rgt < parent.rgt"
    return {
        "project bounds are unique": repeated_keys(bounds),
        "project bounds run from 1 to 2n": with_total_count(bounds, "n").where(
            "(bound BETWEEN 1 AND n) IS NOT TRUE"
        ),
        "project bounds are in order": projects.where("(lft < rgt) IS NOT TRUE"),
        "projects lie within their parents": _with_parent(projects, "parent_id").where(
            f"({is_within_parent}) IS NOT TRUE"
        ),
        "sibling projects are disjoint": siblings.rows().where("rgt_before >= lft"),
        "issue bounds follow their ids": tables["issues"].where(
            "(lft = 2 * id - 1 AND rgt = 2 * id) IS NOT TRUE"
        ),
    }


def _grant_violations(tables: Mapping[str, DataFrame]) -> ViolationsByCheck:
    grants = tables["member_roles"].select("id", "inherited_from", "role_id")
    # Deduplicate by id: duplicates are reported by another check and would fan out the traversal.
    edges = (
        grants.where("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("max(inherited_from) AS parent_id"))
    )
    return {
        "inherited grants keep their role": _with_parent(
            grants, "inherited_from"
        ).where("role_id != parent.role_id"),
        "grants stem from a direct grant": trace_ancestry(edges).walks.where(
            "ends != 'root'"
        ),
    }


def validate_target_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``check_name``, ``violations`` and ``passed`` for every constraint that the tracker relies on.

    ``tables`` contains ``enumerations`` and the target tables. A missing target table fails its own
    existence check and is treated as empty by the other checks.
    """
    spark = tables["enumerations"].sparkSession
    base_counts = {
        f"{name} is written": int(name not in tables) for name in TARGET_SCHEMAS
    }
    tables = {
        name: create_empty_df(spark, schema)
        for name, schema in TARGET_SCHEMAS.items()
        if name not in tables
    } | dict(tables)
    tasks = (
        partial(validator, tables)
        for validator in (_key_violations, _nested_set_violations, _grant_violations)
    )
    key_violations, bound_violations, grant_violations, unmatched = run_in_parallel(
        spark, *tasks, lambda: find_unmatched_keys(tables, TARGET_FOREIGN_KEYS)
    )
    violations = key_violations | bound_violations | grant_violations
    count_dfs = [
        df.selectExpr(f"'{check_name}' AS check_name", "1L AS count")
        for check_name, df in violations.items()
    ]

    is_nullable = col("reference").isin(*NULLABLE_FOREIGN_KEYS)
    unmatched = unmatched.where(isnotnull("missing_id") | ~is_nullable)
    check_name_expr = (
        "reference || IF(missing_id IS NULL, ' is set', ' exists') AS check_name"
    )
    count_dfs.append(unmatched.selectExpr(check_name_expr, "row_count AS count"))

    # Add zero counts so that checks without violations still appear in the result.
    references = [
        f"{table}.{column}"
        for table, foreign_keys in TARGET_FOREIGN_KEYS.items()
        for column in foreign_keys
    ]
    not_null_checks = [
        f"{reference} is set"
        for reference in references
        if reference not in NULLABLE_FOREIGN_KEYS
    ]
    base_counts |= dict.fromkeys(
        [
            *violations,
            *not_null_checks,
            *(f"{reference} exists" for reference in references),
        ],
        0,
    )
    count_dfs.append(
        create_literal_df(
            spark,
            [
                {"check_name": name, "count": count}
                for name, count in base_counts.items()
            ],
        )
    )
    violation_counts = (
        union_all(count_dfs).groupBy("check_name").agg(expr("sum(count) AS violations"))
    )
    return violation_counts.selectExpr("*", "violations = 0 AS passed")


def verify_target(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Check that all target tables exist at the output and have valid keys, nested set bounds and grants.

    A configured output is never modified. If there is none, run a trial migration to scratch storage and check that.
    """
    migration = Migration(spark, where)
    if migration.setup.output is None:
        write_missing_tables(migration)
    output_tables = {
        name: migration.output.find(name, schema)
        for name, schema in TARGET_SCHEMAS.items()
    }
    existing_tables = {name: df for name, df in output_tables.items() if df is not None}
    return validate_target_tables(
        existing_tables | {"enumerations": migration.preset("enumerations")}
    )
