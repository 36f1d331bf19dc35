"""Find groups of rows that agree on a column set, for any number of column sets, from one index of the table.

Values are dictionary-encoded, so no check reads strings. Rows that share a *rare* value form a cluster, and the
clusters of every column are materialized once. A group lies within the cluster of its first rare value, so a task
finds it there without a shuffle. Groups whose values are all *frequent* may be huge, and use map-side aggregation.
To count them, rows with the same frequent values are pre-aggregated once, so no count rescans the whole table.
Frequent values are detected by sampling, which affects how a group is found but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from deskferry.functions.digests import value_identity
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import (
    MIN_HOT_KEY_SAMPLES,
    SAMPLE_FRACTION,
    get_task_count,
)
from deskferry.operators.refinement import count_groups, list_members
from deskferry.scratch import materialize, materialize_with_metrics, stash

MAX_COLUMNS = 62
# A value is frequent if it occurs in about this many rows, or in a quarter of the rows per task.
ROWS_PER_CLUSTER = 100_000
# Approximate number of table cells that each task sorts.
CELLS_PER_TASK = 2_000_000


def _encode_frequent_values(numbered: DataFrame, row_count: int) -> DataFrame:
    """Return the column index (``place``), ``value`` and a negative ``code`` for each frequent value."""
    threshold = min(
        row_count / (4 * get_task_count(numbered.sparkSession)), ROWS_PER_CLUSTER
    )
    cells = numbered.sample(SAMPLE_FRACTION, seed=0).selectExpr(
        "row", "posexplode(values) AS (place, value)"
    )
    value_counts = cells.groupBy("place", "value").agg(
        expr("count(1) AS n"), expr("-1 - min(row) AS code")
    )
    return materialize(
        value_counts.where(
            col("n") > max(threshold * SAMPLE_FRACTION, MIN_HOT_KEY_SAMPLES)
        ).drop("n")
    )


def _dictionary_encode_values(
    numbered: DataFrame, row_count: int, column_count: int, task_count: int
) -> DataFrame:
    """Encode the values of each ``row`` as integer codes (``c0``, ``c1``, ...). Unique values get code 0."""
    cells = numbered.selectExpr("row", "posexplode(values) AS (place, value)")
    frequent = broadcast(
        _encode_frequent_values(numbered, row_count).toDF("at", "known", "code")
    )
    join_condition = expr("place = at AND value <=> known")
    rare = cells.join(frequent, join_condition, "left_anti").repartition(
        task_count, "place", "value"
    )
    value_window = "OVER (PARTITION BY place, value)"
    rare = rare.selectExpr(
        "row",
        "place",
        f"IF(count(1) {value_window} > 1, 1 + min(row) {value_window}, 0) AS code",
    )
    # Always keep the first column so that rows with only unique values are not dropped.
    encoded_cells = rare.where("code > 0 OR place = 0").union(
        cells.join(frequent, join_condition).select(*rare.columns)
    )
    code_exprs = [
        expr(f"coalesce(max(IF(place = {i}, code, NULL)), 0) AS c{i}")
        for i in range(column_count)
    ]
    return encoded_cells.repartition(task_count, "row").groupBy("row").agg(*code_exprs)


def _collapse_equivalent_rows(
    encoded: DataFrame, code_columns: Sequence[str]
) -> DataFrame:
    """Collapse rows with the same frequent values into one, counted in ``size``. Codes that differ become 0."""
    group_keys = [expr(f"least({name}, 0) AS frequent_{name}") for name in code_columns]
    common_codes = [
        expr(f"IF(min({name}) = max({name}), min({name}), 0) AS {name}")
        for name in code_columns
    ]
    return (
        encoded.groupBy(*group_keys)
        .agg(*common_codes, expr("count(1) AS size"))
        .select(*code_columns, "size")
    )


@dataclass(frozen=True)
class RowGroups:
    """An index of a table with ``count`` rows, for grouping by column sets. A column set (``claim``) is a bitmask.

    Values are compared by their full text, and null equals only null. ``ids`` maps each ``row`` to its ``id``.
    """

    names: list[str]
    count: int
    ids: DataFrame
    _coded: DataFrame
    _merged: DataFrame
    _clusters: DataFrame
    _order: list[int]

    @classmethod
    def of(cls, df: DataFrame, id_column: str | None = None) -> RowGroups:
        """Build the index. ``id_column`` optionally names the column to expose in ``ids``."""
        column_count = len(df.columns)
        if not 0 < column_count <= MAX_COLUMNS:
            raise ValueError(
                f"A table must have between 1 and {MAX_COLUMNS} columns to be searched."
            )
        values = array(*map(value_identity, df.columns))
        numbered = df.select(
            monotonically_increasing_id(),
            f"`{id_column}`" if id_column else lit(0),
            values,
        )
        numbered, metrics = materialize_with_metrics(
            stash, numbered.toDF("row", "id", "values"), count="count(1)"
        )
        row_count = metrics["count"]
        code_columns = [f"c{i}" for i in range(column_count)]
        task_count = max(
            min(get_task_count(df.sparkSession), 1 + row_count // 1000),
            row_count * column_count // CELLS_PER_TASK,
        )
        count_exprs = {name: f"count_if({name} != 0)" for name in code_columns}
        encoded, non_unique_counts = materialize_with_metrics(
            stash,
            _dictionary_encode_values(numbered, row_count, column_count, task_count),
            **count_exprs,
        )
        cluster_key = expr(
            f"CASE home {' '.join(f'WHEN {i} THEN c{i}' for i in range(column_count))} END"
        )
        exploded = encoded.selectExpr(
            "*", f"explode(sequence(0, {column_count - 1})) AS home"
        ).where(cluster_key > 0)
        members = expr(f"collect_list(struct(row, {', '.join(code_columns)})) AS rows")
        clusters = (
            exploded.repartition(task_count, "home", cluster_key)
            .groupBy("home", cluster_key)
            .agg(members)
            .select("home", "rows")
        )
        # Put the most selective columns first, as they leave the fewest rows to split further.
        column_order = sorted(
            range(column_count), key=lambda i: non_unique_counts[f"c{i}"] or 0
        )
        collapsed = stash(_collapse_equivalent_rows(encoded, code_columns))
        return cls(
            df.columns,
            row_count,
            numbered.select("row", "id"),
            encoded,
            collapsed,
            stash(clusters),
            column_order,
        )

    def _frequent(
        self, encoded: DataFrame, column_masks: Sequence[int]
    ) -> tuple[DataFrame, list[str], str]:
        """Explode each row once per column set in which all its values are frequent.

        Return those rows, the grouping keys and the SQL aggregate for a group's agree set.
        """
        column_indices = range(len(self.names))
        frequent_mask_sql = " + ".join(
            f"IF(c{i} < 0, {1 << i}L, 0L)" for i in column_indices
        )
        candidates = encoded.selectExpr("*", f"{frequent_mask_sql} AS frequent")
        candidates = candidates.withColumn(
            "claim", explode(lit(list(column_masks)).cast("array<long>"))
        )
        candidates = candidates.where("claim & ~frequent = 0")
        key_exprs = [
            f"IF(bit_get(claim, {i}) = 1, c{i}, 0) AS k{i}" for i in column_indices
        ]
        agree_mask_sql = " + ".join(
            f"IF(min(c{i}) = max(c{i}) AND min(c{i}) != 0, {1 << i}L, 0L)"
            for i in column_indices
        )
        return (
            candidates.selectExpr("*", *key_exprs),
            ["claim", *(f"k{i}" for i in column_indices)],
            f"{agree_mask_sql} AS agreed",
        )

    def kinds(self, column_masks: Sequence[int]) -> DataFrame:
        """Count the multi-row ``groups`` and their total ``size`` per ``claim`` and agree set (``agreed``).

        The counts are partial: a combination can appear in several rows, which must be summed.
        """
        candidates, keys, agree_mask_sql = self._frequent(self._merged, column_masks)
        frequent_groups = (
            candidates.groupBy(*keys)
            .agg(expr(agree_mask_sql), expr("sum(size) AS size"))
            .where("size > 1")
        )
        count_fn = partial(count_groups, list(column_masks), self._order)
        rare_groups = self._clusters.mapInArrow(
            count_fn, "claim long, agreed long, size long, groups long"
        )
        return rare_groups.union(
            frequent_groups.selectExpr("claim", "agreed", "size", "1L")
        )

    def members(self, column_masks: Sequence[int]) -> DataFrame:
        """Return, per ``claim``, each duplicate ``row`` with its group's ``first_row``, ``size`` and ``agreed``."""
        candidates, keys, agree_mask_sql = self._frequent(self._coded, column_masks)
        aggregates = ["min(row) AS first_row", "count(1) AS size", agree_mask_sql]
        frequent_members = with_group_totals(
            candidates, "row", keys, aggregates, having="size > 1"
        )
        list_fn = partial(list_members, list(column_masks), self._order)
        rare_members = self._clusters.mapInArrow(
            list_fn, "claim long, row long, first_row long, size long, agreed long"
        )
        return rare_members.union(frequent_members.select(*rare_members.columns))
