"""Referential integrity checks for tables whose first column is the primary key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from deskferry.operators.aggregates import count_values
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize

# Table name -> foreign key column -> referenced table.
ForeignKeys = Mapping[str, Mapping[str, str]]


def count_foreign_key_values(
    df: DataFrame, parent_tables: Mapping[str, str]
) -> DataFrame:
    """Return the row ``count`` and ``parent`` table for each foreign key (``column_name``) and ``value``."""
    when_clauses = " ".join(
        f"WHEN '{column}' THEN '{parent}'" for column, parent in parent_tables.items()
    )
    return count_values(df, list(parent_tables)).selectExpr(
        "*", f"CASE column_name {when_clauses} END AS parent"
    )


def _build_bitmaps(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and ``block`` of 64 integers, returning a bitmap of ``value`` (``bits``) and a ``count``."""
    grouped = df.groupBy(*keys, expr("shiftright(value, 6) AS block"))
    return grouped.agg(
        expr("bit_or(shiftleft(1L, int(value & 63))) AS bits"),
        expr("count(1) AS count"),
    )


def repeated_keys(keys: DataFrame) -> DataFrame:
    """Return the duplicate rows with their ``count``. The last column must be an integer.

    A first pass compares the row count with the number of set bits in each block of 64 keys.
    Individual keys are counted only if these differ.
    """
    *leading_cols, last_col = keys.columns
    bitmaps = _build_bitmaps(keys.withColumnRenamed(last_col, "value"), *leading_cols)
    candidates = (
        keys.limit(0)
        if bitmaps.where("count > coalesce(bit_count(bits), 1)").isEmpty()
        else keys
    )
    return candidates.groupBy(*keys.columns).count().where("count > 1")


def find_unmatched_keys(
    tables: Mapping[str, DataFrame], foreign_keys: ForeignKeys
) -> DataFrame:
    """Return ``reference``, ``missing_id`` and ``row_count`` for every null or orphaned foreign key value.

    Foreign and primary keys are first compared as bitmaps of 64 keys per row. Only the columns that
    contain an orphaned value are then counted per value.
    """
    references = [
        (table, column, parent)
        for table, keys in foreign_keys.items()
        for column, parent in keys.items()
    ]
    ref_names = lit([f"{table}.{column}" for table, column, _ in references])
    pk_dfs = {
        parent: tables[parent].selectExpr(f"{tables[parent].columns[0]} AS value")
        for *_, parent in references
    }
    ref_indexes = {reference[:2]: index for index, reference in enumerate(references)}
    stack_args = {
        table: ", ".join(f"{ref_indexes[table, key]}, {key}" for key in keys)
        for table, keys in foreign_keys.items()
    }
    fk_df = union_all(
        tables[table].selectExpr(
            f"stack({len(keys)}, {stack_args[table]}) AS (place, value)"
        )
        for table, keys in foreign_keys.items()
    )
    parent_indexes = [list(pk_dfs).index(parent) for *_, parent in references]
    fk_df = _build_bitmaps(fk_df, "place").withColumn(
        "parent", get(lit(parent_indexes), "place")
    )
    pk_df = union_all(
        keys.selectExpr(f"{index} AS parent", "value")
        for index, keys in enumerate(pk_dfs.values())
    )
    pk_df = _build_bitmaps(pk_df, "parent").selectExpr(
        "parent", "block", "bits AS known"
    )
    unmatched = fk_df.join(pk_df, ["parent", "block"], "left").where(
        "block IS NULL OR bits & ~coalesce(known, 0) != 0"
    )
    unmatched = materialize(unmatched.select("place", "block", "count"))
    violations = [
        unmatched.where("block IS NULL").select(
            get(ref_names, "place"), "block", "count"
        )
    ]
    for (index,) in (
        unmatched.where("block IS NOT NULL").select("place").distinct().collect()
    ):
        table, column, parent = references[index]
        fk_counts = count_foreign_key_values(tables[table], {column: parent}).where(
            "value IS NOT NULL"
        )
        violations.append(
            fk_counts.join(pk_dfs[parent], "value", "left_anti").select(
                get(ref_names, index), "value", "count"
            )
        )
    return union_all(
        df.toDF("reference", "missing_id", "row_count") for df in violations
    )
