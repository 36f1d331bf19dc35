"""Row-level filter, update and append operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    named_struct,
    when,
)

from deskferry.functions.text import has_text, like


def project_rows(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select one output column per mapping entry, from an input column name or an expression."""
    return df.select(*mapping.values()).toDF(*mapping)


def filter_all_conditions(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows that satisfy every condition."""
    return reduce(DataFrame.where, conditions, df)


def filter_any_of(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where the column equals one of the values."""
    return df.where(col(column).isin(list(values)))


def filter_exclude(df: DataFrame, column: str, sentinels: Iterable[Any]) -> DataFrame:
    """Keep rows where the column is neither null nor one of the sentinel values."""
    return df.where(isnotnull(column) & ~col(column).isin(list(sentinels)))


def filter_like(
    df: DataFrame, column: str, pattern: str, negate: bool = False
) -> DataFrame:
    """Keep rows that match a ``LIKE`` pattern (or don't, with ``negate``), ignoring ASCII case. Nulls are dropped."""
    matches = like(column, pattern)
    return df.where(~matches if negate else matches)


def filter_missing(
    df: DataFrame, column: str, empty_is_missing: bool, negate: bool = False
) -> DataFrame:
    """Keep rows where the value is missing (or present, with ``negate``). Whitespace counts as present."""
    is_present = has_text(column) if empty_is_missing else isnotnull(column)
    return df.where(is_present if negate else ~is_present)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Update columns on matching rows. The condition and all values are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _inline_records(records: Sequence[Mapping[str, Any]]) -> Column:
    structs = [
        named_struct(*(lit(arg) for item in record.items() for arg in item))
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from one or a few literal records with the same fields, without a Python worker."""
    return spark.range(0, 1, 1, 1).select(_inline_records(records))


def append_rows(
    target: DataFrame,
    new_rows: DataFrame,
    columns: Sequence[str] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Append rows to the target, cast to its schema.

    If ``columns`` is given, those are selected from ``new_rows`` by name, and the target's other columns
    get their default or null. Otherwise ``new_rows`` must have all the target's columns, in the same order.
    """
    source = (
        new_rows.toDF(*target.columns) if columns is None else new_rows.select(*columns)
    )
    default_columns = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in source.columns
    }
    if default_columns:
        source = source.withColumns(default_columns)
    quoted_names = {name: f"`{name}`" for name in source.columns}
    aligned = source.selectExpr(
        *(
            f"CAST({quoted_names.get(name, 'NULL')} AS {dtype})"
            for name, dtype in target.dtypes
        )
    )
    return target.union(aligned)


def append_literals(
    target: DataFrame, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Append literal records to the target, filling omitted columns with null."""
    if not records:
        return target
    return append_rows(
        target, create_literal_df(target.sparkSession, records), list(records[0])
    )


def insert_at_position(
    target: DataFrame,
    new_rows: DataFrame,
    after: int,
    gap: int,
    column: str = "position",
) -> DataFrame:
    """Shift positions greater than ``after`` by ``gap`` and append rows that already have their positions set."""
    position = col(column)
    shifted = update_where(target, position > after, {column: position + gap})
    return append_rows(
        shifted, new_rows, [name for name in target.columns if name in new_rows.columns]
    )


def clone_template(
    df: DataFrame,
    is_template: Column,
    copy_columns: Sequence[Column | str],
    overrides: Sequence[Mapping[str, Any]],
) -> DataFrame:
    """Return one new row per template row and override, with ``copy_columns`` taken from the template."""
    return df.where(is_template).select(*copy_columns, _inline_records(overrides))


def first_matching_branch(conditions: Sequence[Column]) -> Column:
    """Return the 1-based index of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions, 1))
    ).cast("long")


def route_and_union(
    df: DataFrame, branches: Sequence[tuple[Column, Mapping[str, Any]]]
) -> DataFrame:
    """Return one row per input row and matching branch, with that branch's values added as columns.

    Equivalent to a union of one filtered copy per branch, but scans the input once. Branches may
    overlap, and rows that match no branch are dropped.
    """
    branch_structs = [
        when(
            condition,
            named_struct(*(lit(arg) for item in values.items() for arg in item)),
        )
        for condition, values in branches
    ]
    routed = df.withColumn("_branch", explode(array(*branch_structs))).where(
        "_branch IS NOT NULL"
    )
    return routed.select("*", "_branch.*").drop("_branch")
