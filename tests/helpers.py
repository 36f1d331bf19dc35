"""Test helpers for writing input tables, comparing results and inspecting query plans."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskferry.sources.schemas import (
    LIVE_TARGET_SCHEMAS,
    SIDE_INPUT_SCHEMAS,
    SOURCE_SCHEMAS,
    TARGET_BASE_SCHEMAS,
)

INPUT_SCHEMAS = (
    SOURCE_SCHEMAS | SIDE_INPUT_SCHEMAS | TARGET_BASE_SCHEMAS | LIVE_TARGET_SCHEMAS
)

# Forces small inputs through the large-table code paths: multiple partitions per sort and no automatic broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}

# Scales AQE's skew thresholds down to kilobytes, without forcing skew join optimisation beyond Spark's defaults.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table: str, rows: Sequence[tuple | dict]) -> None:
    """Write one Parquet file. Each row is a tuple in column order, or a dict whose omitted columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(input_dir: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write every input table, empty unless its rows are given, and return the directory path."""
    for table in INPUT_SCHEMAS:
        write_rows(input_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{input_dir}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(expected)
    is_equal = actual_counts == expected_counts
    assert (
        is_equal
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}; missing: {list(expected_counts - actual_counts)[:5]}"


def assert_equals_sql(actual: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that the column names, types and rows match the DuckDB query result, and return the row count."""
    actual_table = actual.toArrow()
    expected_table = run_sql(input_dir, sql)
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_rows_equal(actual_table, collect_tuples(expected_table))
    return actual_table.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_broadcast_join_keys(df: DataFrame) -> set[str]:
    """Run the query and return the first join key of each broadcast join."""
    return set(re.findall(r"Broadcast\w+Join \[?(\w+)", get_executed_plan(df)))


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to verify that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _iter_exchanges(plan) -> Iterator[tuple[set[str], int]]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from _iter_exchanges(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    if node_type == "ShuffleExchangeExec":
        yield set(plan.schema().fieldNames()), plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    for index in range(plan.children().size()):
        yield from _iter_exchanges(plan.children().apply(index))


@contextmanager
def shuffled_rows(
    spark: SparkSession, column: str | None = None
) -> Iterator[list[int]]:
    """Record the row count of each shuffle in a block's collects and Parquet writes, optionally only shuffles containing ``column``."""
    counts, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def instrumented_collect(df):
        rows = original_collect(df)
        exchanges = _iter_exchanges(df._jdf.queryExecution().executedPlan())
        counts.extend(
            [count for names, count in exchanges if column is None or column in names]
        )
        return rows

    def instrumented_write(writer, path):
        original_write(writer, path)
        if (
            column is None
            or column in writer._df._jdf.queryExecution().analyzed().toString()
        ):
            instrumented_collect(writer._df.select("*"))

    with patch.object(df_class, "collect", instrumented_collect), patch.object(
        DataFrameWriter, "parquet", instrumented_write
    ):
        yield counts


def make_random_df(spark: SparkSession) -> DataFrame:
    """Generate 2,000 rows of low-cardinality columns whose combinations are mostly unique. The first column is often null."""
    columns = [f"pmod(xxhash64(id, '{name}'), 150) AS {name}" for name in "bcdefgh"]
    return spark.range(2000).selectExpr(
        "IF(id % 5 = 0, NULL, pmod(xxhash64(id), 150)) AS a", *columns
    )
