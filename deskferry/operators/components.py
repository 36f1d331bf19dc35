"""Connected components of a graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.joins import lookup_join, salted_join
from deskferry.scratch import checkpoint, materialize, materialize_with_metrics


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, deduplicate the edges as ``high`` and ``low``, and return them with their count."""
    directed = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    materialized, metrics = materialize_with_metrics(
        materialize, directed.distinct(), edges="count(1)"
    )
    return materialized, metrics["edges"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` that has an edge to another node with the lowest id connected to it (``component``).

    ``edges`` has two id columns. In each pass every node takes its lowest smaller neighbour as its
    parent, and each resulting tree is contracted into its root. Two passes at least halve the node
    count regardless of path length, and no step collects the neighbours of a node.
    """
    edges, edge_count = _materialize_edges(edges)
    contractions = []
    while edge_count:
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (id, lower)")
        forest = materialize(
            endpoints.groupBy("id").agg(expr("min(lower) AS parent_id"))
        )
        roots = trace_ancestry(forest).walks.selectExpr("id", "top AS component")
        contractions.append(roots)
        hashed_edges = edges.selectExpr("*", "xxhash64(high, low) AS edge")
        contracted_edges = lookup_join(
            hashed_edges,
            "edge",
            {"high": roots.toDF("high", "a"), "low": roots.toDF("low", "b")},
        )
        edges, edge_count = _materialize_edges(contracted_edges.selectExpr("a", "b"))
    components = contractions.pop() if contractions else edges.toDF("id", "component")
    for roots in reversed(contractions):
        merged = salted_join(
            roots,
            "id",
            components.toDF("component", "merged_into"),
            "component",
            "left",
        )
        components = merged.selectExpr(
            "id", "coalesce(merged_into, component) AS component"
        )
    return components


def with_component_stats(members: DataFrame) -> DataFrame:
    """Add the ``lowest`` id and the ``size`` of its ``component`` to each member ``id``."""
    return with_group_totals(
        checkpoint(members),
        "id",
        ["component"],
        ["min(id) AS lowest", "count(1) AS size"],
    )


def build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each ``id`` to the lowest id with the same keys (``hub``), avoiding all-pairs edges."""
    duplicates = with_group_totals(
        df, "id", keys, ["min(id) AS hub", "count(1) AS size"], having="size > 1"
    )
    return duplicates.where("id != hub").selectExpr("id", "hub")
