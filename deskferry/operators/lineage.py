"""Embed source ids in a text column, and extract them later as join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskferry.functions.lineage import (
    extract_marker_id,
    extract_trailing_id,
    append_marker,
)
from deskferry.operators.joins import lookup_join
from deskferry.scratch import materialize


def embed_lineage(
    df: DataFrame, text_col: str, source_id_col: str, label: str
) -> DataFrame:
    """Append a marker containing each row's source id to ``text_col``. Null text stays null."""
    return df.withColumn(text_col, append_marker(text_col, source_id_col, label))


def extract_lineage(
    df: DataFrame, text_col: str, output_col: str, label: str | None = None
) -> DataFrame:
    """Extract the trailing id of ``text_col`` into ``output_col``. With ``label``, only a complete marker matches."""
    return df.withColumn(
        output_col,
        (
            extract_trailing_id(text_col)
            if label is None
            else extract_marker_id(text_col, label)
        ),
    )


def join_on_lineage(
    df: DataFrame, id_col: str, source_df: DataFrame, text_col: str, source_id_col: str
) -> DataFrame:
    """Join rows to ``source_df`` on the trailing id of ``text_col``. Many rows may reference the same source row.

    The ids are extracted and materialized before the join, so the text is read once and never shuffled.
    """
    keyed_df = (
        extract_lineage(df, text_col, source_id_col)
        .drop(text_col)
        .dropna(subset=[source_id_col])
    )
    return lookup_join(materialize(keyed_df), id_col, {source_id_col: source_df})
