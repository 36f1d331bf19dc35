"""Cleaning operators for text columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from deskferry.functions.names import ASCII_NAME_CHARACTERS, first_name, last_name
from deskferry.functions.times import parse_time
from deskferry.operators.rows import update_where


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each given column with its default value."""
    return df.fillna(dict(defaults))


def split_names(
    df: DataFrame, column: str, name_chars: str = ASCII_NAME_CHARACTERS
) -> DataFrame:
    """Add ``firstname`` and ``lastname``, splitting at the first character outside the class ``name_chars``."""
    return df.withColumns(
        {
            "firstname": first_name(column, name_chars),
            "lastname": last_name(column, name_chars),
        }
    )


def normalize_timestamps(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Parse each text column into the timestamp column it maps to; unparseable values become null."""
    return df.withColumns(
        {
            output_col: parse_time(input_col)
            for input_col, output_col in column_mapping.items()
        }
    )


class RewriteRule(NamedTuple):
    """A named label rewrite, defined by a predicate and a replacement expression."""

    name: str
    applies: Callable[[Column], Column]
    result: Callable[[Column], Column]


def rewrite_labels(
    df: DataFrame, column: str, rules: Sequence[RewriteRule], fired: str | None = None
) -> DataFrame:
    """Apply the rewrite rules in order, each to the output of the previous one.

    ``fired`` names an output column for the comma-separated rules that matched; it is null if none did.
    """
    label = col(column)
    if fired:
        df = df.selectExpr("*", f"string(NULL) AS `{fired}`")
    for rule in rules:
        updates = {column: rule.result(label)}
        if fired:
            updates[fired] = concat_ws(",", fired, lit(rule.name))
        df = update_where(df, rule.applies(label), updates)
    return df
