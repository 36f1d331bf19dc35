"""Helpers for building and checking DataFrames of synthetic documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df
from tests.llm.plain import CONFLICTING_COLUMNS


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "meta.url"])
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, plus conflicting columns. Trailing fields are optional."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(result_df.drop("doc_id", "text", "lang", "source").first()) == {"extra"}
