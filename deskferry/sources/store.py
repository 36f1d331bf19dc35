"""Output storage that stages and commits writes, so a partial write is never read as a table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskferry.concurrency import run_in_parallel
from deskferry.sources.folder import HadoopDirectory
from deskferry.sources.tables import create_empty_df


class TableStore:
    """A store of write-once Parquet tables ``NAME.parquet``, which are never overwritten or deleted.

    A table is staged under ``_unfinished``, given an empty commit marker whose name records its size, and
    then renamed. Anything an interrupted run leaves under ``_unfinished`` is ignored. Where renames are not
    atomic, an interruption can leave a partial table at the final path; the marker check reports that as an error.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, location)

    def has(self, name: str) -> bool:
        return self.holds(f"{name}.parquet")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.folder.path(f"{name}.parquet"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and return it as read back from storage."""
        table_dir = f"{name}.parquet"
        if self.folder.exists(table_dir):
            raise FileExistsError(
                f"{self.folder.path(table_dir)} exists already; choose another output"
            )
        self.publish(self.stage(name, df), table_dir)
        return self.read(name, df.schema)

    def appendable(self, name: str, schema: StructType) -> PartitionedTable:
        """Return a table to which each run appends one partition."""
        return PartitionedTable(self, f"{name}.parquet", "run", schema)

    def find(self, name: str, schema: StructType) -> DataFrame | None:
        """Read a table, whether unpartitioned or partitioned by run. Return None if it is missing or incomplete."""
        table = self.appendable(name, schema)
        if partition_ids := table.numbers():
            return (
                table.read(partition_ids)
                if all(
                    self._is_sealed(table.part(partition_id))
                    for partition_id in partition_ids
                )
                else None
            )
        return self.read(name, schema) if self._is_sealed(f"{name}.parquet") else None

    def unfinished(self, name: str) -> str:
        """Return a unique staging directory name that readers ignore."""
        return f"_unfinished/{name}-{uuid.uuid4().hex}"

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new staging directory and return the directory's name."""
        staging_dir = self.unfinished(name)
        df.write.parquet(self.folder.path(staging_dir))
        return staging_dir

    def publish(self, staging_dir: str, target_dir: str) -> None:
        """Write the commit marker to a staging directory and rename it to ``target_dir``."""
        self.folder.touch(self._seal(staging_dir))
        self.folder.rename(staging_dir, target_dir)

    def holds(self, subdir: str) -> bool:
        """Return whether a subdirectory exists. Raise if its commit marker is missing or does not match its size."""
        if not self.folder.exists(subdir):
            return False
        if not self._is_sealed(subdir):
            raise FileExistsError(
                f"{self.folder.path(subdir)} is incomplete; take it away and start again"
            )
        return True

    def _is_sealed(self, subdir: str) -> bool:
        return self.folder.exists(subdir) and self.folder.exists(self._seal(subdir))

    def _seal(self, subdir: str) -> str:
        return f"{subdir}/_COMPLETE-{self.folder.size(subdir)}-BYTES"


def write_tables(
    store: TableStore, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write several new tables in parallel and return them as read back from storage."""
    written_dfs = run_in_parallel(
        store.spark, *(partial(store.write, name, df) for name, df in tables.items())
    )
    return dict(zip(tables, written_dfs))


class PartitionedTable:
    """An append-only table with one partition ``NAME/LABEL=N`` per version or streaming micro-batch."""

    def __init__(
        self, store: TableStore, name: str, label: str, schema: StructType
    ) -> None:
        self.schema = schema
        self._store = store
        self._name = name
        self._prefix = f"{label}="

    def part(self, partition_id: int) -> str:
        """Return the subdirectory of a partition."""
        return f"{self._name}/{self._prefix}{partition_id}"

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the ids of the stored partitions in ascending order."""
        dir_names = self._store.folder.children(self._name)
        partition_ids = (
            int(name.removeprefix(self._prefix))
            for name in dir_names
            if name.startswith(self._prefix)
        )
        return sorted(
            partition_id
            for partition_id in partition_ids
            if before is None or partition_id < before
        )

    def has(self, partition_id: int) -> bool:
        return self._store.holds(self.part(partition_id))

    def newest(self) -> int | None:
        """Return the highest partition id, if any. An interrupted run can leave only that partition incomplete."""
        return next(filter(self.has, reversed(self.numbers())), None)

    def put(self, partition_id: int, df: DataFrame) -> DataFrame:
        """Write a partition unless it already exists, and return its stored rows."""
        if not self.has(partition_id):
            staging_dir = self._store.stage(
                self._name, df.selectExpr(*self.schema.names)
            )
            self._store.publish(staging_dir, self.part(partition_id))
        return self.read([partition_id])

    def read(self, partition_ids: list[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        partition_ids = self.numbers() if partition_ids is None else partition_ids
        paths = [
            self._store.folder.path(self.part(partition_id))
            for partition_id in partition_ids
        ]
        spark = self._store.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def read_before(self, partition_id: int) -> DataFrame:
        """Read all earlier partitions, so that a retried batch sees the same rows as its first attempt."""
        return self.read(self.numbers(before=partition_id))
