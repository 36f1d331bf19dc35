"""Jobs that compute nested-set bounds, paths, inherited grants and defects for ``project_tree``.

A project is rooted if its parent links lead to a root. All others descend from a missing parent
or lead into a cycle; they never cause these jobs to fail or loop forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskferry.concurrency import run_in_parallel
from deskferry.operators import hierarchy
from deskferry.operators.aggregates import with_group_totals, with_total_count
from deskferry.operators.ancestry import trace_ancestry
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace


def _load_project_tree(spark: SparkSession, where: SetupLike) -> DataFrame:
    return Workspace(spark, where).source["project_tree"]


def _links(projects: DataFrame) -> DataFrame:
    return projects.selectExpr("id", "parent_id")


def compute_child_shares(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each parent's child count alongside the total node count, to detect high fan-out."""
    projects = _load_project_tree(spark, where)
    child_counts = projects.groupBy("parent_id").agg(expr("count(1) AS children"))
    return with_total_count(child_counts, "total_nodes", counted=projects)


def rank_siblings(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Rank each project among its siblings, ordered by id."""
    return hierarchy.count_preceding_siblings(_links(_load_project_tree(spark, where)))


def compute_sibling_offsets(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Count each project's preceding siblings and their children, the offsets underlying nested-set bounds."""
    links = _links(_load_project_tree(spark, where))
    offsets = hierarchy.count_preceding_children(links)
    offsets = offsets.selectExpr(
        "id", "parent_id", "siblings_before", "children_before", "children_through"
    )
    return with_total_count(offsets, "total_nodes", counted=links)


def compute_child_ranges(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the position range of each parent's children among all children of its sibling group."""
    offsets = hierarchy.count_preceding_children(
        _links(_load_project_tree(spark, where))
    )
    parents = offsets.where("children_through > children_before")
    return parents.selectExpr(
        "id",
        "parent_id",
        "children_before + 1 AS first_place",
        "children_through AS last_place",
    )


def nested_set(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Compute nested-set bounds for rooted projects, and write the other projects to ``nodes_left_out``."""
    workspace = Workspace(spark, where)
    ancestry = trace_ancestry(_links(workspace.source["project_tree"]))
    reason_expr = "IF(ends = 'missing', 'missing_parent', 'cycle') AS reason"
    unrooted = ancestry.walks.where("ends != 'root'").selectExpr(
        "id", "parent_id", reason_expr
    )
    bounds, _ = run_in_parallel(
        spark,
        lambda: hierarchy.build_nested_set(ancestry),
        lambda: workspace.output.write("nodes_left_out", unrooted),
    )
    return bounds


def build_project_paths(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Build each rooted project's full name path from the root, and flag duplicate paths."""
    projects = _load_project_tree(spark, where)
    ancestry = trace_ancestry(_links(projects))
    rooted = ancestry.rooted().selectExpr("id", "top AS root_id", "depth")
    segments = projects.join(rooted, "id", "left_semi").selectExpr(
        "id", "replace(coalesce(name, ''), '/', '-') AS value"
    )
    path_expr = (
        "array_join(sort_array(collect_list(struct(-_links, value))).value, '/')"
    )
    paths = materialize(
        rooted.join(
            ancestry.fold_down(segments, path_expr).toDF("id", "full_path"), "id"
        )
    )
    with_counts = with_group_totals(
        paths, "id", ["full_path"], ["count(1) AS uses"], having="uses > 1", how="left"
    )
    return with_counts.selectExpr(*paths.columns, "uses IS NOT NULL AS ambiguous")


def build_project_closure(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Build the closure table of ancestor-descendant pairs and their distances, for subtree filters and rollups."""
    return trace_ancestry(
        _links(_load_project_tree(spark, where)), around_cycles=True
    ).closure()


def find_tree_defects(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the projects that have no path to a root, each with the missing parent or cycle responsible."""
    ancestry = trace_ancestry(
        _links(_load_project_tree(spark, where)), around_cycles=True
    )
    orphaned = ancestry.walks.where("ends = 'missing'").selectExpr(
        "id",
        "IF(depth = 1, 'missing_parent', 'below_missing_parent') AS defect",
        "top AS cause_id",
    )
    return orphaned.union(
        ancestry.cycles().selectExpr(
            "id", "IF(on_cycle, 'on_cycle', 'below_cycle')", "cycle_id"
        )
    )


def propagate_grants(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Propagate each direct grant to the rooted projects that inherit it, recording its origin."""
    projects = _load_project_tree(spark, where)
    # For each project, count the parent links traversed before the first project that doesn't inherit.
    initial_expr = (
        "IF(inherit_members = 't' AND parent_id IS NOT NULL, 1L, 0L) AS inheriting"
    )
    merge_expr = "IF(inheriting = depth, inheriting + next_inheriting, inheriting)"
    ancestry = trace_ancestry(
        projects.selectExpr("id", "parent_id", initial_expr), inheriting=merge_expr
    )
    direct_grants = (
        projects.selectExpr("id", "inline(direct_grants)", "id AS origin_id")
        .dropna()
        .distinct()
    )
    return ancestry.hand_down(
        direct_grants.join(ancestry.rooted(), "id", "left_semi"), within="inheriting"
    ).selectExpr(
        "id AS project_id",
        "user_id",
        "role_id",
        "origin_id",
        "distance AS hops",
        "IF(distance = 0, NULL, parent_id) AS from_project_id",
    )
