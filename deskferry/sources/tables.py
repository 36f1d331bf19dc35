"""Sets of Parquet tables, validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskferry.concurrency import ThreadSafeCache, run_in_parallel
from deskferry.sources.folder import HadoopDirectory


class SchemaError(ValueError):
    """An input table is missing, lacks a column or has a column of the wrong type."""


class TableSet(Mapping[str, DataFrame]):
    """The tables ``NAME.parquet`` at one location, each a file or a directory. ``paths`` overrides table locations.

    Spark would read a missing column as nulls, so every table is validated against its declared
    schema on first use. Undeclared columns are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, StructType],
        paths: Mapping[str, str] | None = None,
    ) -> None:
        if unknown_tables := set(paths or {}) - set(schemas):
            raise SchemaError(
                f"there is no input table named {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._paths = {
            name: f"{location.rstrip('/')}/{name}.parquet" for name in schemas
        } | dict(paths or {})
        self._schemas = schemas
        self._opened = ThreadSafeCache()

    def __getitem__(self, name: str) -> DataFrame:
        return self._opened.get(name, partial(self._open, name))

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def open(self, *names: str) -> list[DataFrame]:
        """Open several tables in parallel."""
        return run_in_parallel(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def exists(self, name: str) -> bool:
        return HadoopDirectory(self.spark, self._paths[name]).exists()

    def _open(self, name: str) -> DataFrame:
        expected_schema = self._schemas[name]
        path = self._paths[name]
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as error:
            raise SchemaError(
                f"table {name} is missing or unreadable at {path}"
            ) from error
        validate_columns(name, df, expected_schema)
        return self.spark.read.schema(expected_schema).parquet(path)


def validate_columns(name: str, df: DataFrame, expected_schema: StructType) -> None:
    """Raise a single ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types, errors = dict(df.dtypes), []
    for column in expected_schema:
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types:
            errors.append(f"column {name}.{column.name} is missing")
        elif actual_types[column.name] != expected_type:
            errors.append(
                f"column {name}.{column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the query optimizer knows to be empty."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def require_tables(*requirements: tuple[TableSet, Iterable[str]]) -> None:
    """Open the named tables of each set, and raise a single ``SchemaError`` listing all validation failures."""

    def get_schema_error(tables: TableSet, name: str) -> str | None:
        try:
            tables[name]
        except SchemaError as error:
            return str(error)
        return None

    checks = [
        partial(get_schema_error, tables, name)
        for tables, names in requirements
        for name in names
    ]
    if errors := [
        message
        for message in run_in_parallel(requirements[0][0].spark, *checks)
        if message
    ]:
        raise SchemaError("; ".join(dict.fromkeys(errors)))
