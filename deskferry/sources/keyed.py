"""Keyed tables whose per-batch cost depends on the data touched, not on the table's size or history.

Rows are partitioned by *range*, such as a block of consecutive ids. A batch reads only the ranges that
contain its keys and writes only the rows that it changes, to ``NAME/batch=N/_range=R``. Each batch also
writes a manifest of the active parts, so no batch has to list the others.

Once a range has accumulated a few parts, the next batch that touches it compacts the small ones into its
own. A part is compacted only once the newer ones together have as many rows. So ``n`` similar batches write
each changed row about ``log2(n)`` times at most, and a large old part stays until that many rows have changed.

A process deletes the parts that it wrote itself one batch after they were compacted. Parts written by an
earlier process are left in place; ``replaced_parts`` lists them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from deskferry.operators.aggregates import deduplicate_by_key
from deskferry.operators.joins import broadcast_if_small
from deskferry.operators.merge import replace_rows
from deskferry.scratch import checkpoint, materialize, materialize_with_metrics
from deskferry.sources.store import PartitionedTable, TableStore
from deskferry.sources.tables import create_empty_df

# A range spans 2 ** RANGE_BITS ids. Range ids wrap around at MAX_RANGES, which bounds the manifest size.
RANGE_BITS = 20
MAX_RANGES = 2**16

_PARTS_FILE = "_parts.json"


class Part(NamedTuple):
    batch: int
    rows: int


# Maps each range id to its active parts, oldest first.
Parts = dict[int, list[Part]]


def id_range_expr(column: str) -> str:
    return f"shiftright({column}, {RANGE_BITS})"


def day_range_expr(column: str) -> str:
    return f"unix_date(date({column}))"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, updated by batches that are numbered consecutively from 0.

    ``range_of`` is a SQL expression over the key columns. Batches are idempotent: each one reads only
    what earlier batches committed, and writes nothing if it is already committed.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    range_of: str = "0"
    parts_before_folding: int = 4
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    @cached_property
    def _batches(self) -> PartitionedTable:
        versioned_schema = StructType([*self.schema, StructField("_batch", LongType())])
        return PartitionedTable(self.store, self.name, "batch", versioned_schema)

    @property
    def _range(self) -> str:
        return f"int(pmod({self.range_of}, {MAX_RANGES}))"

    def next_batch(self) -> int:
        latest_batch_id = self._batches.newest()
        return 0 if latest_batch_id is None else latest_batch_id + 1

    def _parts_before(self, batch_id: int) -> Parts:
        if batch_id == 0:
            return {}
        manifest = json.loads(
            self.store.folder.read_text(
                f"{self._batches.part(batch_id - 1)}/{_PARTS_FILE}"
            )
        )
        return {
            range_id: [Part(*part) for part in range_parts]
            for range_id, range_parts in manifest
        }

    def _folders(
        self, parts: Parts, range_ids: Iterable[int], part_slice: slice = slice(None)
    ) -> list[str]:
        return [
            f"{self._batches.part(part.batch)}/_range={range_id}"
            for range_id in range_ids
            for part in parts.get(range_id, [])[part_slice]
        ]

    def _read_parts(
        self, parts: Parts, range_ids: Iterable[int], part_slice: slice = slice(None)
    ) -> DataFrame:
        part_dirs = self._folders(parts, range_ids, part_slice)
        spark = self.store.spark
        schema = self._batches.schema
        if not part_dirs:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            *map(self.store.folder.path, part_dirs)
        )

    def versions(self) -> DataFrame:
        """Return the rows of all active parts. This includes superseded versions but avoids a shuffle."""
        parts = self._parts_before(self.next_batch())
        return self._read_parts(parts, parts)

    def read(self, batch_column: str | None = None) -> DataFrame:
        """Return the latest row per key, with the id of the batch that last changed it in ``batch_column`` if given."""
        parts = self._parts_before(self.next_batch())
        base_df, updates_df = (
            self._read_parts(parts, parts, part_slice)
            for part_slice in (slice(1), slice(1, None))
        )
        df = replace_rows(
            base_df,
            updates_df,
            deduplicate_by_key(updates_df, self.keys, ["_batch"]),
            self.keys,
        )
        return (
            df.withColumnRenamed("_batch", batch_column)
            if batch_column
            else df.drop("_batch")
        )

    def _matching(self, batch_id: int, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows from earlier batches that match ``df`` on ``keys``, including superseded versions."""
        parts = self._parts_before(batch_id)
        if not parts:
            return self._read_parts(parts, [])
        keys_df, metrics = materialize_with_metrics(
            materialize,
            df.select(*keys).distinct(),
            ranges=f"collect_set({self._range})",
        )
        return self._read_parts(parts, metrics["ranges"]).join(
            broadcast_if_small(keys_df), list(keys), "left_semi"
        )

    def look_up(
        self, batch_id: int, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest rows before ``batch_id`` that match ``df`` on ``keys`` (default: the table's keys)."""
        versions_df = self._matching(batch_id, df, keys or self.keys)
        return deduplicate_by_key(versions_df, self.keys, ["_batch"]).select(
            *self.schema.names
        )

    def _due(self, parts: list[Part]) -> list[Part]:
        """Return the parts of a range that are due for compaction by the next batch to touch it."""
        to_compact, newer_row_count = [], 0
        if len(parts) >= self.parts_before_folding:
            for index in reversed(range(len(parts))):
                to_compact = (
                    parts[index:]
                    if parts[index].rows <= newer_row_count
                    else to_compact
                )
                newer_row_count += parts[index].rows
        return to_compact

    def _write(self, df: DataFrame, staging_dir: str) -> dict[int, int]:
        """Write ``df`` to the staging directory, partitioned by range, and return the row count per range."""
        path = self.store.folder.path(staging_dir)
        partitioned_df = df.selectExpr("*", f"{self._range} AS _range").hint(
            "rebalance", "_range"
        )
        partitioned_df.write.partitionBy("_range").parquet(path)
        return dict(
            self.store.spark.read.schema(partitioned_df.schema)
            .parquet(path)
            .groupBy("_range")
            .count()
            .collect()
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if self._batches.has(batch_id):
            return
        folder = self.store.folder
        previous_parts = self._parts_before(batch_id)
        df, compacted_parts = (
            df.selectExpr(*self.schema.names, f"{batch_id}L AS _batch"),
            {},
        )
        if any(map(self._due, previous_parts.values())):
            df, metrics = materialize_with_metrics(
                materialize, df, ranges=f"collect_set({self._range})"
            )
            compacted_parts = {
                range_id: self._due(previous_parts.get(range_id, []))
                for range_id in metrics["ranges"]
            }
            df = deduplicate_by_key(
                df.union(self._read_parts(compacted_parts, compacted_parts)),
                self.keys,
                ["_batch"],
            )
        staging_dir = self.store.unfinished(self.name)
        updated_parts = {
            range_id: [
                *(
                    part
                    for part in previous_parts.get(range_id, [])
                    if part not in compacted_parts.get(range_id, [])
                ),
                Part(batch_id, row_count),
            ]
            for range_id, row_count in self._write(df, staging_dir).items()
        }
        folder.write_text(
            f"{staging_dir}/{_PARTS_FILE}",
            json.dumps(sorted((previous_parts | updated_parts).items())),
        )
        self.store.publish(staging_dir, self._batches.part(batch_id))
        # Retain the parts in the previous manifest, because a retry of this batch would read them again.
        for part_dir in self._written.difference(
            self._folders(previous_parts, previous_parts)
        ):
            folder.delete(part_dir)
            self._written.remove(part_dir)
        self._written.update(
            self._folders(updated_parts, updated_parts, slice(-1, None))
        )

    def replaced_parts(self) -> list[str]:
        """Return the paths of obsolete parts, which no batch will read again and are safe to delete."""
        last_batch_id = max(self.next_batch() - 1, 0)
        folder = self.store.folder
        retained_parts = self._parts_before(last_batch_id)
        batch_dirs = map(
            self._batches.part, self._batches.numbers(before=last_batch_id)
        )
        part_dirs = {
            f"{batch_dir}/{name}"
            for batch_dir in batch_dirs
            for name in folder.children(batch_dir)
            if name.startswith("_range=")
        }
        return sorted(
            map(
                folder.path,
                part_dirs.difference(self._folders(retained_parts, retained_parts)),
            )
        )

    def insert_new(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Insert the distinct rows whose keys appear in no earlier batch, and return them."""
        df = df.select(*self.schema.names)
        existing_df = self._matching(batch_id, df, self.keys)
        self.upsert(
            batch_id, df.distinct().join(existing_df, list(self.keys), "left_anti")
        )
        parts = self._parts_before(batch_id + 1)
        written_ranges = [
            range_id
            for range_id, range_parts in parts.items()
            if range_parts[-1].batch == batch_id
        ]
        written_df = self._read_parts(parts, written_ranges, slice(-1, None))
        return written_df.where(f"_batch = {batch_id}").drop("_batch")

    def winners(
        self, batch_id: int, df: DataFrame, order_by: Sequence[str], last: bool = True
    ) -> DataFrame:
        """Return each key's last (or first) row by ``order_by``, unless a stored row outranks or ties with it."""
        rank_expr = f"struct({', '.join(order_by)})"
        aliased_keys = [f"{key} AS _{key}" for key in self.keys]
        existing_df = self._matching(batch_id, df, self.keys).selectExpr(
            *aliased_keys, f"{rank_expr} AS _rank"
        )
        join_conditions = [
            *(f"{key} = _{key}" for key in self.keys),
            f"_rank {'>=' if last else '<='} {rank_expr}",
        ]
        return deduplicate_by_key(df, self.keys, order_by, last).join(
            existing_df, expr(" AND ".join(join_conditions)), "left_anti"
        )

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Add the increments to the stored totals for each key. All non-key columns must be numeric."""
        sum_exprs = [
            expr(f"sum({name}) AS {name}")
            for name in self.schema.names
            if name not in self.keys
        ]
        increments_df = checkpoint(increments_df.groupBy(*self.keys).agg(*sum_exprs))
        totals_df = (
            self.look_up(batch_id, increments_df)
            .unionByName(increments_df)
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )
        self.upsert(batch_id, totals_df)
