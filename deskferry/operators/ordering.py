"""Row numbering and ordered window functions that never send a whole table or large group to a single task.

Rows are range-partitioned into sorted partitions of roughly equal size. Each task processes its own
partition, and needs only a summary of one or two rows from each of the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from deskferry.concurrency import run_in_parallel
from deskferry.scratch import checkpoint, materialize_with_metrics

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _sort_into_partitions(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int, int]:
    """Return the sorted rows with zero-based ``_slice`` (partition id) and ``_row``, the row count and the last partition id.

    Range boundaries are resampled on every execution of the plan, so the result is checkpointed.
    """
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = ordered.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _row"
    )
    partitioned, metrics = materialize_with_metrics(
        checkpoint, indexed, total="count(1)", last_slice="max(_slice)"
    )
    return partitioned, metrics["total"], metrics["last_slice"] or 0


class Numbered(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> Numbered:
    """Add a column of consecutive row numbers in the given order, starting at ``after + 1``.

    The numbering is independent of the input partitioning, provided that rows which tie in the
    sort order are identical.
    """
    partitioned, total, last_partition = _sort_into_partitions(rows, order_by)
    partition_sizes = (
        dict(partitioned.groupBy("_slice").count().collect()) if last_partition else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(last_partition)
        ),
        initial=after + 1,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _row"
    )
    return Numbered(
        partitioned.withColumn(name, row_number).drop("_slice", "_row"), total
    )


def highest_key(rows: DataFrame, key: str = "id") -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return rows.selectExpr(f"coalesce(max(`{key}`), 0)").collect()[0][0]


def assign_surrogate_keys(
    rows: DataFrame,
    existing: DataFrame,
    order_by: Sequence[Column | str],
    key: str = "id",
) -> DataFrame:
    """Assign consecutive surrogate keys to new rows, starting after the maximum key in ``existing``."""
    numbered, max_key = run_in_parallel(
        rows.sparkSession,
        lambda: number_rows(rows, order_by, key),
        lambda: highest_key(existing, key),
    )
    return numbered.rows.withColumn(key, expr(f"`{key}` + {max_key}L"))


class WindowFunction(NamedTuple):
    """SQL templates for a window function that can be evaluated per partition and then combined."""

    value: str
    over_window: str
    per_slice: str
    combined: str


def sum_preceding(value_sql: str) -> WindowFunction:
    """Sum a SQL expression over the group's preceding rows, giving 0 for the first row."""
    return WindowFunction(
        value_sql,
        "coalesce(sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
        "sum({value})",
        "{own} + coalesce({carried}, 0)",
    )


def previous_non_null(value_sql: str) -> WindowFunction:
    """Return the last non-null value of a SQL expression in the group's preceding rows."""
    return WindowFunction(
        value_sql,
        "lag({value}) IGNORE NULLS OVER ({window})",
        "max_by({value}, IF(({value}) IS NULL, NULL, _row))",
        "coalesce({own}, {carried})",
    )


def next_non_null(value_sql: str) -> WindowFunction:
    """Return the first non-null value of a SQL expression in the group's following rows."""
    return WindowFunction(
        value_sql,
        "lead({value}) IGNORE NULLS OVER ({window})",
        "min_by({value}, IF(({value}) IS NULL, NULL, _row))",
        "coalesce({own}, {carried})",
    )


@dataclass(frozen=True)
class DistributedWindow:
    """A ``PARTITION BY ... ORDER BY ...`` window for groups of any size. Large groups span multiple tasks."""

    _rows: DataFrame
    _cut_groups: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DistributedWindow:
        """Create a window by sorting the rows once. Nulls form their own group and sort first."""
        partitioned, _, last_partition = _sort_into_partitions(
            rows, [*group_by, *order_by]
        )
        partitioned = partitioned.withColumn("_group", struct(*group_by))
        # Only the first group in a partition can have rows in an earlier partition.
        return cls(
            partitioned,
            (
                partitioned.where("_row = 0 AND _slice > 0").select("_group")
                if last_partition
                else None
            ),
        )

    def with_columns(self, **columns: WindowFunction) -> DistributedWindow:
        """Add columns computed by ``sum_preceding``, ``previous_non_null`` or ``next_non_null``."""
        local_window = "PARTITION BY _slice, _group ORDER BY _row"
        local_exprs = [
            f"{func.over_window.format(value=func.value, window=local_window)} AS {name}"
            for name, func in columns.items()
        ]
        rows = self._rows.selectExpr("*", *local_exprs)
        if self._cut_groups is not None:
            combined_exprs = {
                name: expr(func.combined.format(own=name, carried=f"_{name}"))
                for name, func in columns.items()
            }
            rows = rows.join(
                broadcast(self._carried(columns)), ["_slice", "_group"], "left"
            )
            rows = rows.withColumns(combined_exprs).drop(
                *(f"_{name}" for name in columns)
            )
        return replace(self, _rows=rows)

    def _carried(self, columns: dict[str, WindowFunction]) -> DataFrame:
        """Compute the carry-over values for groups that span partitions: at most two rows per partition."""
        partial_aggs = [
            expr(f"{func.per_slice.format(value=func.value)} AS {name}")
            for name, func in columns.items()
        ]
        split_group_rows = self._rows.join(
            broadcast(self._cut_groups), "_group", "left_semi"
        )
        cross_partition_window = "PARTITION BY _group ORDER BY _slice"
        carry_exprs = [
            f"{func.over_window.format(value=name, window=cross_partition_window)} AS _{name}"
            for name, func in columns.items()
        ]
        return (
            split_group_rows.groupBy("_slice", "_group")
            .agg(*partial_aggs)
            .selectExpr("_slice", "_group", *carry_exprs)
        )

    def where(self, condition: Column | str) -> DistributedWindow:
        """Filter the rows. Window functions added afterwards see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_row", "_group")
