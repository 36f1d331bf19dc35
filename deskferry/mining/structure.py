"""Discover undeclared constraints and association rules in the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from deskferry.concurrency import run_in_parallel
from deskferry.operators.dependencies import discover
from deskferry.operators.inclusions import compute_value_overlaps
from deskferry.operators.joins import lookup_join
from deskferry.operators.near_keys import discover_nearly, find_key_conflicts
from deskferry.operators.patterns import (
    derive_association_rules,
    mine_frequent_itemsets,
)
from deskferry.operators.row_groups import RowGroups
from deskferry.operators.rows import union_all
from deskferry.plans.people import account_labels, derive_groups_from_labels
from deskferry.scratch import materialize
from deskferry.sources.schemas import LONG, SOURCE_SCHEMAS, TEXT, table
from deskferry.workspace import SetupLike, Workspace

_DEPENDENCY_SCHEMA = table(
    table_name=TEXT, kind=TEXT, determinant=TEXT, dependent=TEXT, column_count=LONG
)
_APPROXIMATE_DEPENDENCY_SCHEMA = StructType(
    [*_DEPENDENCY_SCHEMA, *table(doubtful_rows=LONG, doubtful_values=LONG)]
)

# Maximum fraction of a table's rows that may violate an approximate key or dependency.
DEFAULT_TOLERANCE = Fraction(1, 20)
# Maximum number of columns in a crosswalk's join key.
MAX_CROSSWALK_COLUMNS = 2


def _load_source_tables(spark: SparkSession, where: SetupLike) -> Sequence[DataFrame]:
    return Workspace(spark, where).source.open(*SOURCE_SCHEMAS)


def discover_dependencies(spark: SparkSession, where: SetupLike) -> DataFrame:
    """List the minimal keys and functional dependencies of the source tables, for use in crosswalks.

    ``kind`` is 'key' or 'dependency'. ``determinant`` lists the columns that form the unique key or
    determine the ``dependent`` column. Each result holds for every row of its table.
    """
    tables = _load_source_tables(spark, where)
    rows = [
        (
            name,
            "key" if dependent is None else "dependency",
            ",".join(columns),
            dependent or "",
            len(columns),
        )
        for name, dependencies in zip(
            SOURCE_SCHEMAS,
            run_in_parallel(spark, *(partial(discover, df) for df in tables)),
        )
        for columns, dependent in dependencies
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=_DEPENDENCY_SCHEMA.names), _DEPENDENCY_SCHEMA
    )


def discover_near_dependencies(
    spark: SparkSession,
    where: SetupLike,
    tolerance: Fraction = DEFAULT_TOLERANCE,
    max_columns: int | None = MAX_CROSSWALK_COLUMNS,
) -> DataFrame:
    """List approximate keys and functional dependencies that a crosswalk could use after data cleaning.

    Returns the columns of ``discover_dependencies``, plus the number of rows for which a lookup by the
    determinant is ambiguous (``doubtful_rows``) and their number of distinct values (``doubtful_values``).
    """
    tasks = (
        partial(discover_nearly, df, tolerance, max_columns)
        for df in _load_source_tables(spark, where)
    )
    rows = [
        (
            name,
            "key" if dependent is None else "dependency",
            ",".join(columns),
            dependent or "",
            len(columns),
            *violation_counts,
        )
        for name, dependencies in zip(SOURCE_SCHEMAS, run_in_parallel(spark, *tasks))
        for columns, dependent, *violation_counts in dependencies
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=_APPROXIMATE_DEPENDENCY_SCHEMA.names),
        _APPROXIMATE_DEPENDENCY_SCHEMA,
    )


def near_key_conflicts(
    spark: SparkSession,
    where: SetupLike,
    tolerance: Fraction = DEFAULT_TOLERANCE,
    max_columns: int | None = MAX_CROSSWALK_COLUMNS,
) -> DataFrame:
    """List the rows that violate the uniqueness of each approximate key, as a worklist for data cleaning.

    ``row_id`` is the row's first column. Rows with the same ``determinant`` value form a group of size
    ``group_rows``, share a ``first_row_id``, and differ in ``differing_columns``.
    """

    def find_table_conflicts(name: str, df: DataFrame) -> DataFrame:
        row_groups = RowGroups.of(df, df.columns[0])
        dependencies = discover_nearly(row_groups, tolerance, max_columns)
        keys = [
            dep.determinant
            for dep in dependencies
            if dep.dependent is None and dep.doubtful_rows
        ]
        return find_key_conflicts(row_groups, df.columns[0], keys).select(
            lit(name).alias("table_name"), "*"
        )

    tables = zip(SOURCE_SCHEMAS, _load_source_tables(spark, where))
    return union_all(
        run_in_parallel(
            spark, *(partial(find_table_conflicts, name, df) for name, df in tables)
        )
    )


def discover_references(
    spark: SparkSession, where: SetupLike, max_dangling: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Infer candidate foreign keys from the source data and count the rows that would violate each.

    A column may reference any other unique column if the unmatched fraction of its ``filled_rows`` is at
    most ``max_dangling``. Small integers match many keys, so ``best`` flags the candidate with the most
    matched rows, weighted by the ratio of ``used_keys`` to ``all_keys``.
    """
    numerator, denominator = max_dangling.as_integer_ratio()
    overlaps = compute_value_overlaps(
        dict(zip(SOURCE_SCHEMAS, _load_source_tables(spark, where)))
    )
    within_tolerance = (
        f"(own.rows - covered_rows) * {denominator} <= {numerator} * own.rows"
    )
    return overlaps.where(
        f"other.values = other.rows AND {within_tolerance}"
    ).selectExpr(
        "own.table_name",
        "own.column_name",
        "other.table_name AS referenced_table",
        "other.column_name AS referenced_column",
        "own.rows AS filled_rows",
        "own.rows - covered_rows AS dangling_rows",
        "shared_values AS used_keys",
        "other.values AS all_keys",
        "rank() OVER (PARTITION BY own ORDER BY covered_rows * (shared_values / other.values) DESC) = 1 AS best",
    )


def _load_account_labels(workspace: Workspace) -> DataFrame:
    user_labels = account_labels(
        *workspace.source.open("tg_user", "user_group", "tg_group")
    )
    return user_labels.selectExpr("user_id AS holder", "group_id AS item")


def frequent_label_sets(
    spark: SparkSession, where: SetupLike, min_accounts: int = 2
) -> DataFrame:
    """Mine frequent itemsets of account labels and flag whether each maps to an access group.

    ``support`` counts the accounts with every label in a set, and ``exact_support`` those with only these labels.
    A set is ``covered`` if an internal user with exactly these labels would be assigned to at least one group.
    """
    workspace = Workspace(spark, where)
    itemsets = mine_frequent_itemsets(_load_account_labels(workspace), min_accounts)
    members = itemsets.selectExpr("items", "explode(items) AS group_id", "1 AS links")
    named_members = lookup_join(
        members, "items", {"group_id": materialize(workspace.source["tg_group"])}
    )
    labels_sql = "array_join(sort_array(collect_list(struct(group_id, group_name))).group_name, ',') AS labels"
    group_indexes = {group: index for index, group in enumerate(workspace.rules.groups)}
    access_groups = derive_groups_from_labels(
        named_members, "items", group_indexes, workspace.rules
    )
    return (
        itemsets.join(named_members.groupBy("items").agg(expr(labels_sql)), "items")
        .join(access_groups, "items")
        .selectExpr(
            "array_join(CAST(items AS array<string>), ',') AS group_ids",
            "labels",
            "bigint(size(items)) AS label_count",
            "support",
            "exact_support",
            "array_max(map_values(links_by_group)) > 0 AS covered",
        )
    )


def label_implications(
    spark: SparkSession,
    where: SetupLike,
    min_accounts: int = 2,
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine association rules, with exception counts, to find labels that one group rule could combine.

    ``confidence`` is the fraction of accounts with all ``group_ids`` that also have the implied label.
    ``lift`` is that confidence divided by the implied label's frequency among accounts with any label.
    """
    workspace = Workspace(spark, where)
    user_labels = materialize(_load_account_labels(workspace))
    itemsets, account_count = run_in_parallel(
        spark,
        lambda: mine_frequent_itemsets(user_labels, min_accounts),
        user_labels.select("holder").distinct().count,
    )
    lookups = {
        "implied": materialize(workspace.source["tg_group"]).toDF(
            "implied", "implied_label"
        )
    }
    return lookup_join(
        derive_association_rules(itemsets, account_count, min_confidence),
        "given",
        lookups,
    ).selectExpr(
        "array_join(CAST(given AS array<string>), ',') AS group_ids",
        "implied AS implied_id",
        "implied_label",
        "support",
        "exceptions",
        "confidence",
        "lift",
    )
