"""Merge changes into a table and compare two versions of a row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def replace_rows(
    table: DataFrame, changed_keys: DataFrame, new_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply inserts, updates and deletes by removing the rows matching ``changed_keys`` and appending ``new_rows``.

    Only the key columns are joined to the table. If they are small enough to broadcast, the table is not shuffled.
    """
    unchanged_rows = table.join(changed_keys.select(*keys), list(keys), "left_anti")
    return unchanged_rows.selectExpr(*table.columns).unionByName(new_rows)


def differing_columns(before: str, after: str, columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns, using null-safe equality."""
    diff_exprs = [
        f"IF({before}.`{name}` <=> {after}.`{name}`, NULL, '{name}')"
        for name in columns
    ]
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")
