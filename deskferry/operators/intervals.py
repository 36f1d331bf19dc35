"""Compute interval nesting and conflicts without joining each interval to all of its enclosing intervals.

A single sweep-line pass numbers the intervals by left endpoint and counts the intervals open at each
one. In that order, both relationships become range queries over the right endpoints:

* an interval's parent is the last interval that starts before it and ends after it;
* an interval conflicts with every interval that starts within it and does not end within it.

Queries descend a tree of block maxima with one equi-join per level, visiting only the blocks that are
at the edges of their range or contain a match. Cost therefore scales with the number of intervals and
conflicts, regardless of nesting depth or width. Identical intervals are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from deskferry.concurrency import run_in_parallel
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import (
    fits_broadcast,
    grid_join,
    lookup_join,
    salted_join,
)
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

# Number of entries per block of the search tree. Six levels hold over sixty billion intervals.
FAN_OUT = 64


@dataclass(frozen=True)
class MaxTree:
    """Range-maximum tree for finding the items in a range of positions whose ``value`` meets a threshold.

    ``levels`` is ordered from the leaves up, with one row per ``block``. Each of a block's ``entries``
    has its zero-based position on that level (``place``) and its maximum ``value``. A query is a row with
    an inclusive position range (``low``, ``high``), a threshold (``bar``) and a ``search_id``.
    """

    levels: Sequence[DataFrame]
    fan_out: int

    @classmethod
    def of(cls, items: DataFrame, item_count: int, fan_out: int = FAN_OUT) -> MaxTree:
        """Build a tree from ``item_count`` rows of ``place``, ``value`` and ``item``."""
        levels = []
        entries = items.select("place", "value", "item")
        while not levels or fan_out ** len(levels) < item_count:
            blocks = entries.groupBy(F.expr(f"place DIV {fan_out} AS block"))
            levels.append(
                materialize(
                    blocks.agg(
                        sort_array(collect_list(struct(*entries))).alias("entries")
                    )
                )
            )
            entries = levels[-1].selectExpr(
                "block AS place", "array_max(entries.value) AS value"
            )
        return cls(levels, fan_out)

    def _descend(
        self, queries: DataFrame, comparator: str, last_only: bool
    ) -> DataFrame:
        queries = queries.where("low <= high").select("search_id", "low", "high", "bar")
        frontier = []
        for height, blocks in reversed(list(enumerate(self.levels))):
            entry_width = self.fan_out**height
            block_width = self.fan_out ** (height + 1)
            # Each query starts at the lowest block that covers its entire range.
            in_one_block = f"low DIV {block_width} = high DIV {block_width}"
            new_queries = queries.where(
                f"{in_one_block} AND ({height} = 0 OR low DIV {entry_width} != high DIV {entry_width})"
            )
            probes = union_all(
                [
                    *frontier,
                    new_queries.selectExpr("*", f"low DIV {block_width} AS block"),
                ]
            )
            if not fits_broadcast(blocks):
                probes = materialize(probes)
            hits_expr = f"filter(entries, e -> e.value {comparator} bar AND e.place BETWEEN low DIV {entry_width} AND high DIV {entry_width})"
            matches = lookup_join(probes, "search_id", {"block": blocks}).selectExpr(
                *queries.columns, f"{hits_expr} AS hits"
            )
            if last_only:
                # The maximum of the range's last block may lie outside the range, so keep the previous hit too.
                hit_limit = f"IF({height} > 0 AND try_element_at(hits, -1).place = high DIV {entry_width}, 2, 1)"
                matches = matches.withColumn(
                    "hits", F.expr(f"slice(reverse(hits), 1, {hit_limit})")
                )
            matched_entries = matches.selectExpr(*queries.columns, "inline(hits)")
            frontier = [matched_entries.selectExpr(*queries.columns, "place AS block")]
        return matched_entries.select("search_id", "place", "item")

    def all_reaching(self, queries: DataFrame) -> DataFrame:
        """Return ``search_id`` and ``item`` for every item in a query's range whose value is at least ``bar``."""
        return self._descend(queries, ">=", last_only=False).drop("place")

    def last_above(self, queries: DataFrame) -> DataFrame:
        """Return ``search_id`` and the last ``item`` in each query's range whose value exceeds ``bar``, if any."""
        matches = self._descend(queries, ">", last_only=True)
        return matches.groupBy("search_id").agg(F.expr("max_by(item, place) AS item"))


@dataclass(frozen=True)
class IntervalNesting:
    """Materialized nesting and conflict relationships for a set of intervals.

    ``rows`` holds each ``id`` with its ``bounds``. Rows with identical bounds form one *span*: a struct of the
    ``bounds``, the row count (``copies``) and the ``lowest`` and ``second_lowest`` ids. ``spans`` lists each
    ``span`` with the number of rows ``open`` at its start, ``parents`` maps each span to its ``parent``
    span, and ``crossings`` lists each conflicting pair (``span``, ``other``) once.
    """

    rows: DataFrame
    spans: DataFrame
    parents: DataFrame
    crossings: DataFrame

    def summary(self) -> DataFrame:
        """Return ``parent_id``, ``depth``, ``clash_count`` and ``first_clash_id`` for each ``id``.

        The parent is the enclosing row with the highest left endpoint, with ties broken by the lowest right
        endpoint and then the lowest id. The depth is the number of enclosing rows: those open at the
        interval's start, minus those that end within it.
        """
        conflicts = self.crossings.union(
            self.crossings.select("other", "span")
        ).selectExpr(
            "span",
            "other.copies AS clashes",
            "other.lowest AS clash_id",
            "IF(other.bounds.lft < span.bounds.lft, -other.copies, 0) AS open",
        )
        combined = union_all(
            [
                self.spans.select("span", "open"),
                self.parents.selectExpr("span", "parent.lowest"),
                conflicts,
            ]
        )
        span_stats = combined.groupBy("span").agg(
            F.expr("min(lowest) AS parent_id"),
            F.expr("sum(open) AS depth"),
            F.expr("sum(clashes) AS clashes"),
            F.expr("min(clash_id) AS clash_id"),
        )
        return salted_join(
            self.rows,
            "id",
            span_stats.selectExpr("span.*", "* EXCEPT (span)"),
            "bounds",
        ).selectExpr(
            "id",
            "parent_id",
            "depth",
            "coalesce(clashes, 0) + copies - 1 AS clash_count",
            "least(clash_id, IF(id = lowest, second_lowest, lowest)) AS first_clash_id",
        )

    def clashes(self) -> DataFrame:
        """Return each conflicting pair once, with the id and endpoints of both intervals and the lower id first."""
        crossing_bounds = self.crossings.selectExpr(
            "span.bounds", "other.bounds AS other_bounds"
        )
        duplicate_bounds = self.spans.where("span.copies > 1").select(
            "span.bounds", "span.bounds"
        )
        intervals = self.rows.select("id", "bounds")
        left_matches = materialize(
            grid_join(
                intervals,
                "id",
                crossing_bounds.union(duplicate_bounds),
                "other_bounds",
                "bounds",
            )
        )
        pairs = grid_join(
            left_matches,
            "id",
            intervals.toDF("other_id", "other_bounds"),
            "other_id",
            "other_bounds",
        )
        left_expr = "struct(id, bounds)"
        right_expr = "struct(other_id AS id, other_bounds AS bounds)"
        ordered_pairs = pairs.where(
            "bounds != other_bounds OR id < other_id"
        ).selectExpr(
            f"IF(id < other_id, {left_expr}, {right_expr}) AS low",
            f"IF(id < other_id, {right_expr}, {left_expr}) AS high",
        )
        flattened = ordered_pairs.select(
            "low.id", "low.bounds.*", "high.id", "high.bounds.*"
        )
        return flattened.toDF("id", "lft", "rgt", "other_id", "other_lft", "other_rgt")


def _sweep_spans(spans: DataFrame) -> DataFrame:
    """Run a sweep-line pass to compute the position (``place``) of each ``span``.

    Also returns the positions of the spans that start within it (``low`` to ``high``) and the number of
    rows already ``open`` at its start.

    Positions are ordered by left endpoint ascending, then right endpoint descending. At each endpoint, the
    sweep first reads the open count, then opens the spans that start there, and finally closes those that end there.
    """
    stack_expr = "stack(3, span.bounds.lft, 0, 0L, span.bounds.lft, 1, span.copies, span.bounds.rgt, 2, -span.copies)"
    events = spans.selectExpr(
        "span",
        "0 AS axis",
        "~span.bounds.rgt AS wider",
        f"{stack_expr} AS (bound, step, change)",
    )
    window = DistributedWindow.of(events, ["axis"], ["bound", "step", "wider", "span"])
    running_counts = window.with_columns(
        started=sum_preceding("int(step = 1)"), unclosed=sum_preceding("change")
    ).rows()
    output_specs = {
        "low": (0, "started"),
        "open": (0, "unclosed"),
        "place": (1, "started"),
        "high": (2, "started - 1"),
    }
    agg_exprs = (
        f"max(IF(step = {step}, {expr}, NULL)) AS {name}"
        for name, (step, expr) in output_specs.items()
    )
    return running_counts.groupBy("span").agg(*map(F.expr, agg_exprs))


def nest_intervals(intervals: DataFrame, fan_out: int = FAN_OUT) -> IntervalNesting:
    """Compute nesting and conflicts for rows of (unique ``id``, ``lft``, ``rgt``), using only those with ``lft < rgt``.

    An interval encloses another if it starts before and ends after it. Two intervals conflict if they overlap,
    endpoints included, and neither encloses the other. ``fan_out`` affects only the query plan.
    """
    valid_df = intervals.where("lft < rgt").selectExpr(
        "id", "struct(lft, rgt) AS bounds"
    )
    valid_df = materialize(
        with_group_totals(valid_df, "id", ["bounds"], ["min(id) AS lowest"])
    )
    agg_exprs = F.expr("count(1) AS copies"), F.expr(
        "min(nullif(id, lowest)) AS second_lowest"
    )
    distinct_spans = materialize(
        valid_df.groupBy("bounds", "lowest")
        .agg(*agg_exprs)
        .selectExpr("struct(*) AS span")
    )
    spans, metrics = materialize_with_metrics(
        materialize, _sweep_spans(distinct_spans), count="count(1)"
    )
    tree = MaxTree.of(
        spans.selectExpr("place", "span.bounds.rgt AS value", "span AS item"),
        metrics["count"],
        fan_out,
    )
    crossing_queries = spans.selectExpr(
        "span AS search_id", "low", "high", "span.bounds.rgt AS bar"
    )
    # A literal 0 would be constant-folded into the join keys, turning the joins into nested loop joins.
    parent_queries = crossing_queries.selectExpr(
        "search_id", "least(low, 0) AS low", "low - 1 AS high", "bar"
    )
    parents, crossings = run_in_parallel(
        intervals.sparkSession,
        lambda: materialize(tree.last_above(parent_queries).toDF("span", "parent")),
        lambda: materialize(
            tree.all_reaching(crossing_queries.where("low < high"))
            .toDF("span", "other")
            .where("span != other")
        ),
    )
    return IntervalNesting(valid_df.drop("lowest"), spans, parents, crossings)


def sum_within_intervals(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """For each ``id`` with ``lft < rgt``, return the ``total`` ``value`` of the points whose ``place`` is in range.

    Both endpoints are inclusive. Each total is the difference between the prefix sums at the two endpoints,
    so the cost is one sort, no matter how many intervals contain a point. Points with a null ``place``
    or ``value`` are ignored.
    """
    point_sums = (
        points.where("place IS NOT NULL")
        .groupBy("place")
        .agg(F.expr("sum(value) AS value"), F.expr("0 AS side"))
    )
    endpoints = intervals.where("lft < rgt").selectExpr(
        "id", "stack(2, lft, -1, rgt, 1) AS (place, side)"
    )
    window = DistributedWindow.of(
        union_all([endpoints, point_sums]).selectExpr("*", "1 AS axis"),
        ["axis"],
        ["place", "side", "id"],
    )
    prefix_sums = (
        window.with_columns(before=sum_preceding("value")).rows().where("side != 0")
    )
    return prefix_sums.groupBy("id").agg(F.expr("sum(side * before) AS total"))
