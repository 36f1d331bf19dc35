"""Traverse parent-child hierarchies of any depth in a logarithmic number of passes.

Each node tracks a walk towards its root. Every pass appends the walks of the next three nodes it
reaches, so the walk length grows fourfold (pointer jumping). Two passes cover 15 levels and ten cover
a million. Each pass's jump targets are stored as a jump table. Any distance is a sum of at most one
jump per table, so values can be propagated up or down the tree with one join per table.

No step collects the children of a node. Sums use map-side aggregation, and the jump table joins salt
ancestors with many descendants. Within a pass, adaptive query execution handles that skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from deskferry.operators.joins import salted_join
from deskferry.scratch import materialize, materialize_with_metrics

JUMP_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Ancestry:
    """The result of following parent links from every node.

    ``walks`` has one row per node: its ``id`` and ``parent_id``, the ancestor ``top`` reached after
    ``depth`` links, and the termination state ``ends``. The state is 'root', 'missing' if ``top`` is
    a dangling reference, or 'open' if the links lead into a cycle.

    ``rungs[k]`` is the jump table for level ``k``, also with one row per node. Its ``stops`` are the node
    itself and its ancestors at one, two and three times ``JUMP_GROWTH_FACTOR ** k`` links, where they exist.
    """

    walks: DataFrame
    rungs: Sequence[DataFrame]

    def rooted(self) -> DataFrame:
        """Return the walks of the nodes that reach a root."""
        return self.walks.where("ends = 'root'")

    def _jumps(self) -> list[DataFrame]:
        """Explode each jump table, shortest jumps first, into one row per target ``_above`` at distance ``_links``."""
        exploded = (
            jump_table.selectExpr("*", "posexplode(stops) AS (place, _above)")
            for jump_table in self.rungs
        )
        return [
            jumps.selectExpr("*", f"place * {JUMP_GROWTH_FACTOR**k}L AS _links")
            for k, jumps in enumerate(exploded)
        ]

    def sum_up(self, values: DataFrame) -> DataFrame:
        """For each ``id``, sum every other column over the node and all its descendants."""
        value_columns = [name for name in values.columns if name != "id"]
        for jump_table in self.rungs:
            propagated = values.join(jump_table.select("id", "stops"), "id").selectExpr(
                "explode(stops) AS id", *value_columns
            )
            values = propagated.groupBy("id").agg(
                *(F.sum(name).alias(name) for name in value_columns)
            )
        return values

    def fold_down(self, values: DataFrame, agg_expr: str) -> DataFrame:
        """For each ``id``, aggregate ``value`` over the node and all its ancestors.

        ``agg_expr`` is an associative SQL aggregate of ``value``. It receives at most four path
        segments at a time, and can order them by ``_links``, their distance from the node.
        """
        for jumps in self._jumps():
            segments = _join_jump_targets(jumps, values.toDF("_above", "value"))
            values = segments.groupBy("id").agg(F.expr(f"{agg_expr} AS value"))
        return values

    def hand_down(self, df: DataFrame, within: str = "depth") -> DataFrame:
        """Propagate each row to its node ``id`` and that node's descendants, adding ``parent_id`` and ``distance``.

        ``within`` names the walk column that gives the maximum distance from which a node inherits rows.
        """
        payload_columns = [name for name in df.columns if name != "id"]
        df = df.selectExpr("*", "0L AS distance")
        for jumps in reversed(self._jumps()):
            df = _propagate_to_descendants(
                df, payload_columns, jumps.where(f"_links <= {within}")
            )
        return df

    def closure(self) -> DataFrame:
        """Return the transitive closure: ``ancestor_id``, ``descendant_id`` and minimum ``distance`` (0 for self).

        Cycles are covered only if the ancestry was traced with ``around_cycles``.
        """
        seed_exprs = ["id", "id AS ancestor_id", "0L AS distance"]
        cyclic_walks = self.walks.where("ends = 'open'")
        # One walk is long enough to reach its cycle, and a second is long enough to traverse it fully.
        cyclic = cyclic_walks.selectExpr(*seed_exprs).union(
            cyclic_walks.selectExpr("id", "top", "depth")
        )
        acyclic = self.walks.where("ends != 'open'").selectExpr(*seed_exprs)
        for jumps in reversed(self._jumps()):
            acyclic = _propagate_to_descendants(acyclic, ["ancestor_id"], jumps)
            cyclic = _propagate_to_descendants(
                cyclic, ["ancestor_id"], jumps.where("ends = 'open'")
            )
            cyclic = cyclic.groupBy("id", "ancestor_id").agg(
                F.expr("min(distance) AS distance")
            )
        return (
            acyclic.drop("parent_id")
            .union(cyclic)
            .selectExpr("ancestor_id", "id AS descendant_id", "distance")
        )

    def cycles(self) -> DataFrame:
        """For each ``id`` that leads into a cycle, return the cycle's lowest id and whether the node is on it.

        The columns are ``cycle_id`` and ``on_cycle``. Requires an ancestry traced with ``around_cycles``.
        """
        cyclic_walks = self.walks.where("ends = 'open'")
        cycle_nodes = _get_reached_nodes(cyclic_walks)
        with_cycle_id = salted_join(
            cyclic_walks.select("id", "top"),
            "id",
            cycle_nodes.selectExpr("id AS top", "lowest"),
            "top",
        )
        flagged = with_cycle_id.join(
            cycle_nodes.selectExpr("id", "true AS on_cycle"), "id", "left"
        )
        return flagged.selectExpr(
            "id", "lowest AS cycle_id", "on_cycle IS TRUE AS on_cycle"
        )


def _join_jump_targets(jumps: DataFrame, df: DataFrame) -> DataFrame:
    """Join each jump to the rows of ``df`` on its target node, ``_above``."""
    return salted_join(
        jumps.selectExpr("id", "parent_id", "_above", "_links"), "id", df, "_above"
    )


def _propagate_to_descendants(
    df: DataFrame, payload_columns: Sequence[str], jumps: DataFrame
) -> DataFrame:
    """Copy each row to the nodes that jump to its ``id``, adding the jump length to its ``distance``."""
    joined = _join_jump_targets(
        jumps, df.selectExpr("id AS _above", *payload_columns, "distance")
    )
    return joined.selectExpr(
        "id", "parent_id", *payload_columns, "distance + _links AS distance"
    )


def _get_reached_nodes(cyclic_walks: DataFrame) -> DataFrame:
    """Return the walks of the nodes that are the current ``top`` of some walk."""
    return cyclic_walks.join(
        cyclic_walks.selectExpr("top AS id").distinct(), "id", "left_semi"
    )


def _all_cycles_traversed(walks: DataFrame) -> bool:
    """Check whether every open walk has reached its cycle and is at least as long as that cycle.

    The first condition holds when extending the walks only permutes the reached nodes. The second
    holds when the walk from a reached node and its continuation have seen the same lowest id.
    """
    reached_nodes = _get_reached_nodes(walks.where("ends = 'open'"))
    endpoints = reached_nodes.selectExpr(
        "stack(2, id, 1, top, -1) AS (node, flow)", "lowest"
    )
    return (
        endpoints.groupBy("node", "lowest")
        .agg(F.expr("sum(flow) AS flow"))
        .where("flow != 0")
        .isEmpty()
    )


def _extend_walks(walks: DataFrame, accumulators: Mapping[str, str]) -> DataFrame:
    """Run one pointer-jumping pass: extend the open walks and record their jump targets in ``stops``."""
    merge_exprs = {"top": "next_top", "depth": "depth + next_depth", **accumulators}
    next_walks = walks.selectExpr(
        *(f"{name} AS next_{name}" for name in ("id", "ends", *merge_exprs))
    )
    update_exprs = {
        name: f"IF(next_id IS NULL, {name}, {expr})"
        for name, expr in merge_exprs.items()
    } | {
        "ends": "IF(ends = 'open', coalesce(next_ends, 'missing'), ends)",
        "stops": "IF(next_id IS NULL, stops, concat(stops, array(next_id)))",
    }
    walks = walks.withColumn("stops", array("id"))
    select_exprs = [
        f"{update_exprs.get(name, name)} AS {name}" for name in walks.columns
    ]
    # Shuffle a walk that has just ended by its own id to avoid skew on root nodes.
    join_condition = F.expr("ends = 'open' AND IF(ends = 'open', top, id) = next_id")
    active_walks = walks.where("ends = 'open'")
    for _ in range(JUMP_GROWTH_FACTOR - 1):
        active_walks = active_walks.join(next_walks, join_condition, "left").selectExpr(
            *select_exprs
        )
    return active_walks.union(walks.where("ends != 'open'"))


def trace_ancestry(
    nodes: DataFrame, around_cycles: bool = False, **accumulators: str
) -> Ancestry:
    """Follow ``parent_id`` from every node; ``id`` must be unique. Other columns are passed through.

    Iteration stops once every acyclic walk has ended. With ``around_cycles`` it continues until
    the remaining walks have fully traversed their cycles.

    Each entry in ``accumulators`` aggregates a column over the whole walk. Its SQL expression merges
    the value ``NAME`` of one walk with the value ``next_NAME`` of the walk that continues it.
    """
    walks = nodes.selectExpr(
        "*",
        "coalesce(parent_id, id) AS top",
        "IF(parent_id IS NULL, 0L, 1L) AS depth",
        "IF(parent_id IS NULL, 'root', 'open') AS ends",
    )
    if around_cycles:
        walks = walks.selectExpr("*", "id AS lowest")
        accumulators["lowest"] = "least(lowest, next_lowest)"
    jump_tables = []
    while True:
        walks, metrics = materialize_with_metrics(
            materialize,
            _extend_walks(walks, accumulators),
            still_open="count_if(ends = 'open')",
            longest_ended="max(IF(ends = 'open', NULL, depth))",
        )
        jump_tables.append(walks)
        # Depths are contiguous, so if no walk ended at this pass's maximum depth, no open walk will ever end.
        hit_depth_limit = (
            metrics["longest_ended"] == JUMP_GROWTH_FACTOR ** len(jump_tables) - 1
        )
        if not metrics["still_open"] or (
            not hit_depth_limit and (not around_cycles or _all_cycles_traversed(walks))
        ):
            return Ancestry(walks.drop("stops"), jump_tables)
