"""Aggregations that use map-side partial aggregation before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
)


def with_total_count(
    df: DataFrame, alias: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add the row count of ``counted`` (default: ``df``) to every row."""
    return df.withColumn(
        alias, (df if counted is None else counted).selectExpr("count(1)").scalar()
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for several columns of the same type in a single scan."""
    value_counts = df.select(posexplode(array(*columns))).groupBy("pos", "col").count()
    return value_counts.select(get(lit(list(columns)), "pos"), "col", "count").toDF(
        "column_name", "value", "count"
    )


def with_group_totals(
    df: DataFrame,
    row_id: str,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add aliased per-group SQL aggregates to each row without shuffling a whole group to one task.

    Rows are salted into 64 buckets by ``row_id``. The aggregation records each group's salts in a
    bitmask, and the aggregates are joined back once per salt. Rows whose group fails ``having`` or
    has a null key are dropped, or get null aggregates if ``how`` is 'left'.
    """
    salted = df.selectExpr("*", f"int(pmod(xxhash64(`{row_id}`), 64)) AS _salt")
    groups = salted.groupBy(*keys).agg(
        *map(expr, agg_exprs), expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    replicated = groups.where(having).selectExpr(
        "*", "explode(sequence(0, 63)) AS _salt"
    )
    return salted.join(
        replicated.where("bit_get(_salts, _salt) = 1"), [*keys, "_salt"], how
    ).drop("_salt", "_salts")


def group_concat_having(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    having: Column | str,
    weight: str = "1",
) -> DataFrame:
    """Return each group's sorted, comma-separated non-null values (``labels``) and their ``label_count``.

    Each row counts ``weight`` times. Values are pre-aggregated, so a group collects one entry per
    distinct value regardless of its row count. Only groups that satisfy ``having`` are returned.
    """
    value_counts = (
        df.where(isnotnull(column))
        .groupBy(*keys, column)
        .agg(expr(f"sum({weight}) AS _times"))
    )
    entries_sql = f"sort_array(collect_list(struct(`{column}` AS label, _times)))"
    repeated_sql = f"transform({entries_sql}, e -> repeat(e.label || ',', int(e._times) - 1) || e.label)"
    labels = expr(f"array_join({repeated_sql}, ',') AS labels")
    label_count = expr("sum(_times) AS label_count")
    return value_counts.groupBy(*keys).agg(labels, label_count).where(having)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = True
) -> DataFrame:
    """Keep the last (or first) row per key by ``order_by``. Tied rows must be exact duplicates."""
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = (max_by if last else min_by)(
        struct(*value_columns), struct(*order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_picked"))
        .selectExpr(*keys, "_picked.*")
    )
