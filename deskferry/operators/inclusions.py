"""Discover exact and approximate inclusion dependencies between columns.

All columns of all tables are compared at once, without a join (Kruse, Papenbrock and Naumann, "Scaling
out the discovery of inclusion dependencies", 2015). Cells are pre-aggregated per value and column on the
map side, so a heavily skewed value costs no more than any other. The columns containing each value are
then collected into a list, whose length is bounded by the total number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, get, inline, lit, struct

from deskferry.functions.digests import value_identity
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize


def compute_value_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a row per ordered pair of same-typed columns (``own``, ``other``) that share a non-null value.

    Both are structs of ``table_name``, ``column_name``, the distinct count (``values``) and the non-null
    count (``rows``). ``shared_values`` is the number of distinct values of ``own`` that also occur in
    ``other``, and ``covered_rows`` is the number of rows of ``own`` with those values.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    dtypes = [dtype for *_, dtype in columns]

    def unpivot_table(table: str) -> DataFrame:
        cell_structs = (
            struct(
                lit(dtypes.index(dtype)),
                value_identity(name).alias("value"),
                lit(column_index),
            )
            for column_index, (source_table, name, dtype) in enumerate(columns)
            if source_table == table
        )
        return (
            tables[table]
            .select(inline(array(*cell_structs)))
            .toDF("kind", "value", "place")
            .dropna()
        )

    value_counts = (
        union_all(map(unpivot_table, tables)).groupBy("kind", "value", "place").count()
    )
    columns_by_value = value_counts.groupBy("kind", "value").agg(
        expr("collect_list(struct(place, count)) AS holders")
    )
    exploded = columns_by_value.selectExpr("inline(holders)", "holders.place AS places")
    column_pairs = exploded.selectExpr(
        "place", "count", "explode(places) AS other_place"
    )
    agg_exprs = expr("count(1) AS shared_values"), expr("sum(count) AS covered_rows")
    overlaps = materialize(column_pairs.groupBy("place", "other_place").agg(*agg_exprs))
    stats_struct = struct(
        get(lit([table for table, *_ in columns]), "place").alias("table_name"),
        get(lit([name for _, name, _ in columns]), "place").alias("column_name"),
        col("shared_values").alias("values"),
        col("covered_rows").alias("rows"),
    )
    # A column's overlap with itself gives its own counts. With one row per column, this is safe to broadcast.
    column_stats = broadcast(
        overlaps.where("place = other_place").select("place", stats_struct)
    )
    cross_overlaps = overlaps.where("place != other_place").join(
        column_stats.toDF("place", "own"), "place"
    )
    return cross_overlaps.join(
        column_stats.toDF("other_place", "other"), "other_place"
    ).drop("place", "other_place")
