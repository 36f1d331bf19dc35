"""Discover all minimal keys and functional dependencies of a table.

The search traverses the lattice of column sets, smallest first (Huhtala et al., "TANE", 1999). The initial
candidate is that the empty set determines every column. Each pass over the rows validates a batch of
candidates by grouping on each set. A group of several rows is a *counterexample*: no subset of its agree
set (the columns in which its rows are equal) is a key or determines any of the other columns. Refuted
candidates are replaced by their minimal supersets, so one counterexample can prune many levels (Papenbrock
and Naumann, "A hybrid approach to functional dependency discovery", 2016). Only candidates validated
against all rows are reported.

The table is shuffled once, into ``RowGroups``, which every pass reuses. The driver holds only
column sets, as bitmasks, and never rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.row_groups import RowGroups

# Maximum number of column sets tested in one pass.
COLUMN_SETS_PER_PASS = 256


class Dependency(NamedTuple):
    """A functional dependency from ``determinant`` to ``dependent``, or a key if ``dependent`` is None."""

    determinant: tuple[str, ...]
    dependent: str | None


class DependencyCandidates:
    """The minimal candidate determinants of each column that no counterexample has refuted yet.

    An extra virtual column, unique per row, represents row identity: its determinants are the keys.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.sets: list[set[int]] = [{0} for _ in range(width + 1)]

    def refute(self, agree_set: int) -> None:
        """Update the candidates with a counterexample whose rows agree in exactly the columns of ``agree_set``."""
        differing_columns = [
            column for column in range(self.width) if not agree_set >> column & 1
        ]
        for dependent in [*differing_columns, self.width]:
            refuted = {
                candidate
                for candidate in self.sets[dependent]
                if candidate & ~agree_set == 0
            }
            remaining = self.sets[dependent] - refuted
            supersets = {
                candidate | 1 << column
                for candidate in refuted
                for column in differing_columns
                if column != dependent
            }
            self.sets[dependent] = remaining | {
                candidate
                for candidate in supersets
                if all(other & ~candidate for other in remaining)
            }

    def untested(self, tested: Iterable[int]) -> list[int]:
        return sorted(
            set().union(*self.sets).difference(tested),
            key=lambda candidate: (candidate.bit_count(), candidate),
        )


def _initial_column_sets(width: int) -> list[int]:
    """Return all sets of up to two columns. Most searches need most of them, so they share the first pass."""
    return [
        sum(1 << column for column in columns)
        for size in range(3)
        for columns in combinations(range(width), size)
    ]


def _find_counterexamples(
    row_groups: RowGroups, candidates: Sequence[int]
) -> list[int]:
    """Return the largest agree set for each candidate and each column that it fails to determine."""
    violations = row_groups.kinds(candidates).selectExpr(
        "*", f"explode(sequence(0, {len(row_groups.names)})) AS dependent"
    )
    largest_agree_set = expr("max(struct(bit_count(agreed), agreed)).agreed AS agreed")
    counterexamples = (
        violations.where("bit_get(agreed, dependent) = 0")
        .groupBy("claim", "dependent")
        .agg(largest_agree_set)
    )
    return [row.agreed for row in counterexamples.select("agreed").collect()]


def discover(
    rows: DataFrame, sets_per_pass: int = COLUMN_SETS_PER_PASS
) -> list[Dependency]:
    """Return every minimal key and minimal functional dependency that holds on all rows, including duplicates.

    Values are compared by their full string representation, with null-safe equality. The empty set is also a
    candidate: it determines a constant column, and is the key of a table with fewer than two rows.
    """
    column_names = rows.columns
    row_groups = RowGroups.of(rows)
    candidates = DependencyCandidates(len(column_names))
    tested = set()
    pending = _initial_column_sets(len(column_names))
    while batch := pending[:sets_per_pass]:
        for agree_set in sorted(
            set(_find_counterexamples(row_groups, batch)),
            key=int.bit_count,
            reverse=True,
        ):
            candidates.refute(agree_set)
        tested.update(batch)
        pending = candidates.untested(tested)
    return [
        Dependency(
            tuple(
                name
                for index, name in enumerate(column_names)
                if determinant >> index & 1
            ),
            dependent,
        )
        for dependent, determinants in zip([*column_names, None], candidates.sets)
        for determinant in sorted(determinants)
    ]
