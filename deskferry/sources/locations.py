"""Open a table set by location: a directory, or ``catalog:NAME`` for a catalog database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from deskferry.sources.catalog import CATALOG_PREFIX, Database
from deskferry.sources.tables import TableSet, require_tables


def open_tables(
    spark: SparkSession,
    location: str,
    schemas: Mapping[str, StructType],
    paths: Mapping[str, str] | None = None,
) -> TableSet:
    """Open the declared tables at a location, validating each on first use. ``paths`` overrides table locations."""
    table_set_cls = Database if location.startswith(CATALOG_PREFIX) else TableSet
    return table_set_cls(spark, location.removeprefix(CATALOG_PREFIX), schemas, paths)


def load_tables(
    spark: SparkSession, location: str, schemas: Mapping[str, StructType]
) -> TableSet:
    """Open and eagerly validate all declared tables at a location."""
    tables = open_tables(spark, location, schemas)
    require_tables((tables, schemas))
    return tables
