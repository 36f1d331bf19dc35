"""Reachability and strongly connected components in a directed graph.

Edges are rows of ``src`` and ``dst``, of any single orderable type. Each iteration propagates the labels that
just changed by one hop. It uses a salted join and a min aggregation with map-side combine, so node degree
is not limited. The number of iterations grows with the longest shortest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.joins import lookup_join
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics


def propagate_min_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the seeds (``node``, ``label``) with the minimum ``label`` that reaches it.

    ``edges`` should be materialized. A seed reaches itself. Edges and seeds containing a null are ignored.
    """
    edges = edges.select("src", "dst").dropna()
    messages = seeds.select("node", "label").dropna()
    previous = []
    while True:
        candidates = union_all(
            [
                messages.selectExpr("node", "label", "IF(false, label, NULL) AS held"),
                *previous,
            ]
        )
        min_labels = candidates.groupBy("node").agg(
            expr("min(label) AS lowest"), expr("min(held) AS held")
        )
        flagged = min_labels.selectExpr(
            "node", "lowest AS label", "NOT lowest <=> held AS fresh"
        )
        labels, metrics = materialize_with_metrics(
            materialize, flagged, fresh="count_if(fresh)"
        )
        if not metrics["fresh"]:
            return labels.drop("fresh")
        frontier = {"src": labels.where("fresh").selectExpr("node AS src", "label")}
        messages = lookup_join(edges, "dst", frontier).selectExpr(
            "dst AS node", "label"
        )
        previous = [labels.selectExpr("node", "label", "label AS held")]


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one member node. Edges with a null are ignored.

    Each node takes the colour of the lowest-ranked node that reaches it. Nodes of a colour that can also reach
    that root form a component, and the rest are recoloured (Orzan, "On distributed verification and
    verified distribution", 2004). Nodes are ranked by hash so that a long chain decomposes in few iterations.
    """
    all_edges = edges = materialize(edges.select("src", "dst").dropna().distinct())
    components = []
    while True:
        ranked = _distinct_nodes(edges).selectExpr(
            "node", "struct(xxhash64(node) AS rank, node) AS label"
        )
        colours = propagate_min_labels(edges, ranked)
        lookups = {
            end: colours.selectExpr(f"node AS {end}", f"label.node AS {end}_colour")
            for end in ("src", "dst")
        }
        coloured = lookup_join(
            edges.selectExpr("*", "xxhash64(src, dst) AS salt"), "salt", lookups
        )
        same_colour_edges = materialize(
            coloured.where("src_colour = dst_colour").select("src", "dst")
        )
        roots = colours.where("node = label.node").selectExpr("node", "node AS label")
        components.append(
            propagate_min_labels(
                same_colour_edges.select("dst", "src").toDF("src", "dst"), roots
            )
        )
        # Checking src is enough: a same-colour edge that ends in a component also starts in it.
        remaining = lookup_join(
            same_colour_edges,
            "dst",
            {"src": components[-1].toDF("src", "component")},
            "left",
        ).where("component IS NULL")
        edges, metrics = materialize_with_metrics(
            materialize, remaining.select("src", "dst"), edges="count(1)"
        )
        if not metrics["edges"]:
            labelled = _distinct_nodes(all_edges).join(
                union_all(components), "node", "left"
            )
            return labelled.selectExpr("node", "coalesce(label, node) AS component")
