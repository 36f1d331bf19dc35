"""Sources and sinks backed by databases in the Spark session catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deskferry.concurrency import run_in_parallel
from deskferry.sources.schemas import (
    LIVE_TARGET_SCHEMAS,
    OPTIONAL_LIVE_TARGET_SCHEMAS,
    PRESET_SCHEMAS,
    TARGET_SCHEMAS,
    TARGET_BASE_SCHEMAS,
)
from deskferry.sources.tables import (
    SchemaError,
    TableSet,
    validate_columns,
    create_empty_df,
    require_tables,
)

# A location with this prefix refers to a database instead of a directory.
CATALOG_PREFIX = "catalog:"


class BucketSpec(NamedTuple):
    """A table's bucket column and count. Tables with equal counts can be joined on that column without a shuffle."""

    column: str
    count: int


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise SchemaError(
            f"{name!r} cannot name a database or table; use letters, digits and underscores"
        )
    return f"`{name}`"


class Database(TableSet):
    """The declared tables of a database, each validated against its schema on first access.

    Tables can be created and renamed, but are never overwritten or dropped. A new table is registered
    in the catalog only after all its files are written, so an interrupted write never appears as a table.
    Tables listed in ``paths`` are read from those paths instead of the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schemas: Mapping[str, StructType],
        paths: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, name, schemas, paths)
        self.name = name
        self._in_files = set(paths or {})

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def create(self, location: str | None = None) -> None:
        """Create the database if it does not exist. The location defaults to the session's warehouse directory."""
        location_clause = (
            ""
            if location is None
            else " LOCATION '{}'".format(re.sub(r"['\\]", r"\\\g<0>", location))
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}{location_clause}"
        )

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _open(self, name: str) -> DataFrame:
        if name in self._in_files:
            return super()._open(name)
        if not self.spark.catalog.databaseExists(_quote_identifier(self.name)):
            raise SchemaError(f"database {self.name} is missing")
        if not self.exists(name):
            raise SchemaError(f"table {self.name}.{name} is missing")
        df = self.spark.table(self.qualified(name))
        schema = self._schemas[name]
        validate_columns(f"{self.name}.{name}", df, schema)
        return df.select(*schema.names)

    def _description(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
            ).first()[0]
        )

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None unless it is bucketed by exactly one column."""
        metadata = self._description(name)
        bucket_columns = metadata.get("bucket_columns", [])
        return (
            BucketSpec(bucket_columns[0], int(metadata["num_buckets"]))
            if len(bucket_columns) == 1
            else None
        )

    def tag(self, name: str, key: str) -> str | None:
        """Return a tag value stored by ``write``, or None if the table or tag does not exist."""
        return (
            self._description(name).get("storage_properties", {}).get(key)
            if self.exists(name)
            else None
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
        tags: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a new table and read it back from the catalog. The table and its tags are registered atomically."""
        if self.exists(name):
            raise FileExistsError(
                f"table {self.name}.{name} exists already; choose another database"
            )
        if buckets is None:
            writer = df.write
        else:
            # Repartition to one task per bucket so that each bucket is one sorted file, not one file per task.
            repartitioned_df = df.repartition(buckets.count, buckets.column)
            writer = repartitioned_df.write.bucketBy(
                buckets.count, buckets.column
            ).sortBy(buckets.column)
        writer.format("parquet").options(**(tags or {})).saveAsTable(
            self.qualified(name)
        )
        return self.spark.table(self.qualified(name))

    def write_tables(
        self,
        tables: Mapping[str, DataFrame],
        buckets: Mapping[str, BucketSpec] | None = None,
    ) -> dict[str, DataFrame]:
        """Write multiple new tables in parallel. Fail before writing anything if any of them already exists."""
        if existing_tables := [name for name in tables if self.exists(name)]:
            raise FileExistsError(
                f"database {self.name} already has {', '.join(existing_tables)}; choose another"
            )
        write_tasks = (
            partial(self.write, name, df, (buckets or {}).get(name))
            for name, df in tables.items()
        )
        return dict(zip(tables, run_in_parallel(self.spark, *write_tasks)))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, invalidating any DataFrames that read it. ``new_name`` must not already exist."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )


class TrackerDatabase(TableSet):
    """Adapter that exposes the tracker's native tables as the ``target_base`` and ``live_`` tables that jobs expect."""

    _STACKED = {
        "target_base": tuple(PRESET_SCHEMAS),
        "live_access": ("members", "member_roles"),
    }

    def __init__(
        self, spark: SparkSession, name: str, paths: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(
            spark,
            name,
            TARGET_BASE_SCHEMAS | LIVE_TARGET_SCHEMAS | OPTIONAL_LIVE_TARGET_SCHEMAS,
            paths,
        )
        self._database = Database(spark, name, PRESET_SCHEMAS | TARGET_SCHEMAS)
        self._in_files = set(paths or {})

    def _parts(self, name: str) -> tuple[str, ...]:
        return self._STACKED.get(name, (name.removeprefix("live_"),))

    def exists(self, name: str) -> bool:
        return (
            super().exists(name)
            if name in self._in_files
            else all(map(self._database.exists, self._parts(name)))
        )

    def _open(self, name: str) -> DataFrame:
        if name in self._in_files:
            return super()._open(name)
        require_tables((self._database, self._parts(name)))
        dfs = (
            self._database[table].withColumn("target_table", lit(table))
            for table in self._parts(name)
        )
        schema = self._schemas[name]
        union_df = reduce(
            lambda acc, df: acc.unionByName(df, True),
            dfs,
            create_empty_df(self.spark, schema),
        )
        return union_df.select(*schema.names)
