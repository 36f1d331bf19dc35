"""Discover approximate keys and functional dependencies, and find the rows that violate such keys.

In dirty data, a single bad row invalidates a rule that a crosswalk could otherwise use. A row is a
*violation* if looking it up by a set of columns is ambiguous: for a key, if any other row has the same
values in those columns; for a dependency, if such a row differs in the dependent column (the g2 measure
of Kivinen and Mannila, "Approximate inference of functional dependencies from relations", 1995).

Adding a column never introduces a violation. The lattice is therefore searched level by level, and a
column set is tested only against dependents that failed for all of its subsets. Counts are exact and cover
every row. Each pass reads ``RowGroups``, as in ``dependencies``, and collects two counts per set and column
to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    expr,
    when,
)

from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.dependencies import COLUMN_SETS_PER_PASS
from deskferry.operators.row_groups import RowGroups
from deskferry.scratch import materialize


class ApproximateDependency(NamedTuple):
    """A ``Dependency`` violated by ``doubtful_rows`` rows, which have ``doubtful_values`` distinct determinant values."""

    determinant: tuple[str, ...]
    dependent: str | None
    doubtful_rows: int
    doubtful_values: int


def _count_violations(
    row_groups: RowGroups, column_masks: Sequence[int], num_columns: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Count violating rows and values per column set and dependent. Dependent ``num_columns`` denotes the row itself."""
    candidates = row_groups.kinds(column_masks).selectExpr(
        "*", f"explode(sequence(0, {num_columns})) AS dependent"
    )
    totals = (
        candidates.where("bit_get(agreed, dependent) = 0")
        .groupBy("claim", "dependent")
        .sum("size", "groups")
    )
    return {
        (mask, dependent): (row_count, group_count)
        for mask, dependent, row_count, group_count in totals.collect()
    }


def _generate_next_level(
    failed: Mapping[int, set[int]], num_columns: int
) -> dict[int, set[int]]:
    """Return the column sets with one more column, each mapped to the dependents that failed for all of its subsets."""
    level = {}
    for mask in {
        subset_mask | 1 << column
        for subset_mask in failed
        for column in range(num_columns)
    } - set(failed):
        columns = {column for column in range(num_columns) if mask >> column & 1}
        if (
            dependents := set.intersection(
                *(failed.get(mask ^ 1 << column, set()) for column in columns)
            )
            - columns
        ):
            level[mask] = dependents
    return level


def discover_nearly(
    rows: DataFrame | RowGroups,
    tolerance: Fraction,
    max_columns: int | None = None,
    sets_per_pass: int = COLUMN_SETS_PER_PASS,
) -> list[ApproximateDependency]:
    """Find all minimal keys and dependencies for which the fraction of violating rows is at most ``tolerance``.

    Determinants may be of any size unless limited by ``max_columns``. Values are compared as in
    ``discover``, which finds the same results as a tolerance of 0 in fewer passes.
    """
    row_groups = rows if isinstance(rows, RowGroups) else RowGroups.of(rows)
    names = row_groups.names
    num_columns = len(row_groups.names)
    max_violations = tolerance * row_groups.count
    level = {0: set(range(num_columns + 1))}
    dependencies = []
    for _ in range((num_columns if max_columns is None else max_columns) + 1):
        column_masks = sorted(level)
        violations = {}
        failed = {}
        for start in range(0, len(column_masks), sets_per_pass):
            violations |= _count_violations(
                row_groups, column_masks[start : start + sets_per_pass], num_columns
            )
        for mask in column_masks:
            determinant = tuple(
                name for index, name in enumerate(names) if mask >> index & 1
            )
            for dependent in sorted(level[mask]):
                violating_rows, violating_values = violations.get(
                    (mask, dependent), (0, 0)
                )
                if violating_rows <= max_violations:
                    dependencies.append(
                        ApproximateDependency(
                            determinant,
                            [*names, None][dependent],
                            violating_rows,
                            violating_values,
                        )
                    )
                else:
                    failed.setdefault(mask, set()).add(dependent)
        level = _generate_next_level(failed, num_columns)
    return dependencies


def find_key_conflicts(
    rows: DataFrame | RowGroups, row_id: str, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per key (``determinant``, its comma-separated columns) and input row with a duplicate key value.

    Each has the ``row_id``, the ``first_row_id`` and count (``group_rows``) of the rows with that value, and their
    ``differing_columns``, which is empty for exact duplicates. Comparisons are null-safe, and full text values are
    never shuffled. If ``rows`` is already a ``RowGroups``, it must use the same ``row_id`` for its ids.
    """
    row_groups = rows if isinstance(rows, RowGroups) else RowGroups.of(rows, row_id)
    column_masks = [
        sum(1 << row_groups.names.index(name) for name in set(key)) for key in keys
    ]
    # Only rows with a duplicate key are joined to their ids.
    duplicates = materialize(
        row_groups.members(sorted(set(column_masks))).join(
            row_groups.ids.hint("merge"), "row"
        )
    )
    conflicts = with_group_totals(
        duplicates, "row", ["claim", "first_row"], ["min(id) AS first_row_id"]
    )
    key_labels = (
        when(col("claim") == mask, ",".join(key))
        for mask, key in zip(column_masks, keys)
    )
    diff_exprs = (
        when(expr(f"bit_get(agreed, {index}) = 0"), name)
        for index, name in enumerate(row_groups.names)
    )
    return conflicts.select(
        explode(array_compact(array(*key_labels).cast("array<string>"))).alias(
            "determinant"
        ),
        col("id").alias("row_id"),
        "first_row_id",
        col("size").alias("group_rows"),
        concat_ws(",", *diff_exprs).alias("differing_columns"),
    )
