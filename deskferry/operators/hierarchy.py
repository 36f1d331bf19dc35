"""Build hierarchies from flat tables and encode them as nested sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from deskferry.operators.ancestry import Ancestry
from deskferry.operators.joins import fan_out_join, salted_join
from deskferry.operators.ordering import (
    Numbered,
    DistributedWindow,
    number_rows,
    sum_preceding,
)
from deskferry.operators.rows import create_literal_df

ROOT_ID = 1


def build_hierarchy(
    root_name: str, top_level_df: DataFrame, *lower_level_dfs: DataFrame
) -> Numbered:
    """Combine flat tables into a single tree under a new root, with consecutive ids starting at 1.

    Rows of ``top_level_df`` (``source_id``, ``name``) become children of the root. Rows of each table in
    ``lower_level_dfs`` also have a ``parent_name``, and are attached once to every node with that name
    in an earlier level. Ids are ordered by level, source id and parent.

    Each node is identified by its ``lineage``: the level and source id of the node, then of each ancestor.
    Lineages sort in the required id order, so a single sort numbers all levels. ``with_parent_links``
    converts them to parent ids.
    """
    root = create_literal_df(
        top_level_df.sparkSession, [{"name": root_name}]
    ).selectExpr("name", "array(0L, 0L) AS lineage")
    nodes = root.union(top_level_df.selectExpr("name", "array(1L, source_id, 0L, 0L)"))
    for level, level_df in enumerate(lower_level_dfs, 2):
        children = fan_out_join(
            level_df, nodes.toDF("parent_name", "lineage"), "parent_name", "lineage"
        )
        nodes = nodes.union(
            children.selectExpr("name", f"concat(array({level}L, source_id), lineage)")
        )
    return number_rows(nodes, ["lineage"], "id")


def with_parent_links(hierarchy: Numbered) -> DataFrame:
    """Return the nodes from ``build_hierarchy`` with ``lineage`` replaced by ``parent_id`` and ``depth``."""
    nodes, node_count = hierarchy
    parents = nodes.selectExpr("lineage AS _parent", "id AS parent_id")
    children = nodes.selectExpr(
        "*",
        "size(lineage) DIV 2 - 1 AS depth",
        "slice(lineage, 3, size(lineage)) AS _parent",
    )
    return salted_join(children, "id", parents, "_parent", "left", node_count).drop(
        "_parent", "lineage"
    )


def sum_over_preceding_siblings(nodes: DataFrame, **sum_exprs: str) -> DataFrame:
    """Add a column per SQL expression, summed over the nodes with the same ``parent_id`` and a smaller ``id``."""
    window = DistributedWindow.of(nodes, ["parent_id"], ["id"])
    return window.with_columns(
        **{name: sum_preceding(expr) for name, expr in sum_exprs.items()}
    ).rows()


def count_preceding_siblings(nodes: DataFrame) -> DataFrame:
    """Add the sibling counts ``siblings_before`` (excluding the node) and ``siblings_through`` (including it)."""
    with_counts = sum_over_preceding_siblings(nodes, siblings_before="1")
    return with_counts.selectExpr("*", "siblings_before + 1 AS siblings_through")


def count_preceding_children(nodes: DataFrame) -> DataFrame:
    """Add running counts of each node's preceding siblings and their children.

    ``siblings_before`` counts the preceding siblings and ``children_before`` counts their children.
    ``children_through`` also includes the node's own children.
    """
    child_counts = (
        nodes.where("parent_id IS NOT NULL")
        .groupBy("parent_id")
        .count()
        .toDF("id", "_children")
    )
    parents = nodes.join(child_counts, "id", "left").fillna({"_children": 0})
    with_counts = sum_over_preceding_siblings(
        parents, siblings_before="1", children_before="_children"
    )
    return with_counts.selectExpr(
        "* EXCEPT (_children)", "children_before + _children AS children_through"
    )


def build_nested_set(ancestry: Ancestry) -> DataFrame:
    """Return ``id``, ``parent_id``, ``depth``, ``lft`` and ``rgt`` for every node connected to a root.

    A depth-first traversal enters a node one step after its parent, plus two steps for every node in
    the subtrees of its preceding siblings. ``lft`` is therefore a sum along the path from the root, and no
    traversal is needed. Roots are treated as siblings, so numbering continues from one tree to the next.
    """
    nodes = ancestry.rooted().selectExpr("id", "parent_id", "depth")
    subtree_sizes = ancestry.sum_up(nodes.selectExpr("id", "1L AS value")).toDF(
        "id", "size"
    )
    nodes = sum_over_preceding_siblings(nodes.join(subtree_sizes, "id"), skipped="size")
    lft_df = ancestry.fold_down(
        nodes.selectExpr("id", "1 + 2 * skipped AS value"), "sum(value)"
    ).toDF("id", "lft")
    return nodes.join(lft_df, "id").selectExpr(
        "id", "parent_id", "depth", "lft", "lft + 2 * size - 1 AS rgt"
    )


def aggregate_subtrees(nodes: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Compute SQL aggregates per ``id`` over the node and its descendants, using each node's ``path`` of ids."""
    return (
        nodes.withColumn("id", explode("path"))
        .groupBy("id")
        .agg(*map(F.expr, agg_exprs))
    )


def nested_set_from_paths(nodes: DataFrame) -> DataFrame:
    """Add ``lft`` and ``rgt`` to a shallow tree in which each node has a ``path`` of ids from the root.

    Sorting by path gives depth-first order. When the traversal enters a node, it has already entered
    every earlier node and exited all of them except the node's ancestors.
    """
    numbered = number_rows(nodes, ["path"], "_visit").rows
    with_sizes = numbered.join(
        aggregate_subtrees(numbered, ["count(1) AS _size"]), "id"
    )
    lft_expr = "2 * _visit - size(path)"
    return with_sizes.selectExpr(
        "* EXCEPT (_visit, _size)",
        f"{lft_expr} AS lft",
        f"{lft_expr} + 2 * _size - 1 AS rgt",
    )


def flat_nested_set(df: DataFrame) -> DataFrame:
    """Add ``lft`` and ``rgt`` to non-hierarchical rows, giving each ``id`` a disjoint interval."""
    return df.selectExpr("*", "2 * id - 1 AS lft", "2 * id AS rgt")
