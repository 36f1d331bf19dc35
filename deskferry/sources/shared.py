"""Parquet tables that external writers may modify between the runs that append to them.

A shared table is a plain directory of files that anyone may append to or rewrite, so its contents do not
show what earlier runs wrote. Each append is therefore first committed to a directory under ``_parcels``,
with a receipt (an audit record) for every row, and then moved into the table file by file. Rows still in
that directory were not delivered, which tells a later run exactly where an interrupted one stopped.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2
from pyspark.sql.types import StructType

from deskferry.operators.rows import union_all
from deskferry.sources.store import TableStore
from deskferry.sources.tables import create_empty_df


@dataclass(frozen=True)
class SharedTable:
    """The table ``NAME.parquet`` in a store. Within one append, ``key`` is the join key between rows and receipts."""

    store: TableStore
    name: str
    schema: StructType
    key: str
    receipt_schema: StructType

    @property
    def _home(self) -> str:
        return f"{self.name}.parquet"

    def _subfolders(self, parent_dir: str) -> list[str]:
        return [
            f"{parent_dir}/{self.name}/{child}"
            for child in self.store.folder.children(f"{parent_dir}/{self.name}")
        ]

    def _files(self, subdir: str) -> list[str]:
        return [
            name
            for name in self.store.folder.children(subdir)
            if not name.startswith(("_", "."))
        ]

    def _read(self, subdir: str, schema: StructType) -> DataFrame:
        if not self._files(subdir):
            return create_empty_df(self.store.spark, schema)
        return self.store.spark.read.schema(schema).parquet(
            self.store.folder.path(subdir)
        )

    def _move_in(self, subdir: str) -> None:
        # Add a prefix to avoid collisions: one write can produce the same file name in several subdirectories.
        prefix = uuid.uuid4().hex[:8]
        for file_name in self._files(subdir):
            self.store.folder.rename(
                f"{subdir}/{file_name}", f"{self._home}/{prefix}-{file_name}"
            )

    def read(self) -> DataFrame:
        return self._read(self._home, self.schema)

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return each file's size and modification time. If these are unchanged, so are the rows."""
        return self.store.folder.stamps(self._home)

    def receipts(self) -> DataFrame:
        """Return the receipts of all rows delivered by ``append``, even those since modified or deleted."""
        delivered_dfs = [create_empty_df(self.store.spark, self.receipt_schema)]
        for append_dir in self._subfolders("_parcels"):
            undelivered_df = self._read(f"{append_dir}/rows", self.schema)
            receipts_df = self._read(f"{append_dir}/receipts", self.receipt_schema)
            delivered_dfs.append(
                receipts_df.join(undelivered_df, self.key, "left_anti")
            )
        return union_all(delivered_dfs)

    def append(
        self,
        df: DataFrame,
        receipts_df: DataFrame,
        pre_commit_check: Callable[[], None] = lambda: None,
    ) -> None:
        """Append rows. ``pre_commit_check`` runs once they are staged; if it raises, the table is left unchanged."""
        folder = self.store.folder
        staging_dir = self.store.unfinished(self.name)
        receipts_df.select(*self.receipt_schema.names).write.parquet(
            folder.path(f"{staging_dir}/receipts")
        )
        df.select(*self.schema.names).write.parquet(folder.path(f"{staging_dir}/rows"))
        pre_commit_check()
        append_dir = f"_parcels/{self.name}/{uuid.uuid4().hex}"
        self.store.publish(staging_dir, append_dir)
        self._move_in(f"{append_dir}/rows")

    def correct(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the files with a row matching ``condition``, archiving the originals under ``_corrections``.

        Each file is moved out before its replacement is moved in. If a run is interrupted between the
        two steps, the next call completes the swap before it reads the table.
        """
        folder = self.store.folder
        reader = self.store.spark.read.schema(self.schema)
        for previous_dir in self._subfolders("_corrections"):
            for file_name in self._files(f"{previous_dir}/old"):
                self._move_in(f"{previous_dir}/new/{_get_partition_name(file_name)}")
        affected_files_df = (
            reader.parquet(folder.path(self._home))
            .where(condition)
            .select("_metadata.file_name")
            .distinct()
        )
        if not (file_names := [row.file_name for row in affected_files_df.collect()]):
            return
        affected_df = reader.parquet(
            *(folder.path(f"{self._home}/{file_name}") for file_name in file_names)
        )
        affected_df = affected_df.withColumn("_file", sha2("_metadata.file_name", 256))
        staging_dir = self.store.unfinished(self.name)
        correction_dir = f"_corrections/{self.name}/{uuid.uuid4().hex}"
        transform(affected_df).select(*affected_df.columns).write.partitionBy(
            "_file"
        ).parquet(folder.path(f"{staging_dir}/new"))
        self.store.publish(staging_dir, correction_dir)
        for file_name in file_names:
            folder.rename(
                f"{self._home}/{file_name}", f"{correction_dir}/old/{file_name}"
            )
            self._move_in(f"{correction_dir}/new/{_get_partition_name(file_name)}")


def _get_partition_name(file_name: str) -> str:
    return f"_file={hashlib.sha256(file_name.encode()).hexdigest()}"
