"""Build the project membership and member role tables.

Both tables have a row per privileged principal and project, so they are far larger than their
inputs and are never sorted or joined. Only principals and projects are numbered, and the id of
each combination is computed arithmetically from those row numbers.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.expansion import cross_join_options
from deskferry.operators.hierarchy import ROOT_ID
from deskferry.operators.joins import salted_join
from deskferry.operators.ordering import Numbered, number_rows
from deskferry.operators.rows import filter_any_of, create_literal_df
from deskferry.rules import Rules


def filter_staff_links(
    links: DataFrame, group_ids: Mapping[str, int], rules: Rules
) -> DataFrame:
    """Keep the user-group links for groups that grant project access."""
    return filter_any_of(
        links, "group_id", [group_ids[group] for group in rules.group_roles]
    )


def number_principals(
    users: DataFrame, links: DataFrame, group_ids: Mapping[str, int], rules: Rules
) -> Numbered:
    """Number the privileged groups, then their users. Return ``user_id``, ``user_type``, ``group_ids``, ``place``."""
    user_ids = users.where("type = 'User'").selectExpr("id AS user_id")
    staff = (
        filter_staff_links(links, group_ids, rules)
        .groupBy("user_id")
        .agg(expr("collect_set(group_id) AS group_ids"))
    )
    staff = staff.join(user_ids, "user_id").selectExpr(
        "user_id", "'User' AS user_type", "group_ids"
    )
    groups = create_literal_df(
        users.sparkSession, [{"id": group_ids[group]} for group in rules.group_roles]
    )
    return number_rows(
        staff.union(groups.selectExpr("id", "'Group'", "NULL")),
        ["user_type", "user_id"],
        "place",
    )


def _member_id_sql(project_count: int, project_id: int | str = "project_id") -> str:
    """Return SQL for the member id, ordered by principal and then project. Assumes contiguous project ids."""
    return f"(place - 1) * {project_count}L + {project_id}"


def expand_memberships(
    principals: Numbered, project_ids: DataFrame, project_count: int
) -> DataFrame:
    """Make every principal a member of every project."""
    members = cross_join_options(
        project_ids, principals.rows.selectExpr("user_id", "place"), principals.total
    )
    return members.selectExpr(
        f"{_member_id_sql(project_count)} AS id", "user_id", "project_id"
    )


def build_membership_context(
    principals: Numbered, projects: DataFrame, project_count: int
) -> DataFrame:
    """Return every member with its project's name and parent, once per group that it belongs to."""
    project_details = projects.selectExpr(
        "id AS project_id", "name AS project_name", "parent_id AS parent_project_id"
    )
    return cross_join_options(
        project_details, principals.rows, principals.total
    ).selectExpr(
        f"{_member_id_sql(project_count)} AS member_id",
        "user_id",
        "user_type",
        "explode_outer(group_ids) AS group_id",
        *project_details.columns,
    )


def root_members(principals: Numbered, project_count: int) -> DataFrame:
    """Return the principals with their ``member_id`` on the root project."""
    return principals.rows.selectExpr(
        "user_id", "group_ids", f"{_member_id_sql(project_count, ROOT_ID)} AS member_id"
    )


def grant_root_roles(
    members: DataFrame, roles: DataFrame, grants: Mapping[int, str]
) -> Numbered:
    """Grant each group id in ``grants`` every role with the mapped name. Ids follow the order of the role names."""
    role_names = list(dict.fromkeys(grants.values()))
    records = [
        {"group_id": group_id, "name": name, "step": role_names.index(name)}
        for group_id, name in grants.items()
    ]
    group_roles = create_literal_df(members.sparkSession, records).join(
        roles.selectExpr("name", "id AS role_id"), "name"
    )
    direct_grants = members.join(group_roles, expr("user_id = group_id"))
    direct_grants = direct_grants.selectExpr(
        "step", "member_id", "role_id", "bigint(NULL) AS inherited_from", "user_id"
    )
    numbered = number_rows(direct_grants, ["step", "member_id", "role_id"], "id")
    return numbered._replace(rows=numbered.rows.drop("step"))


def inherit_from_groups(members: DataFrame, direct_grants: Numbered) -> Numbered:
    """Copy each group's direct grants to its users, with ids continuing after the direct grants."""
    group_grants = direct_grants.rows.selectExpr(
        "user_id AS group_id", "role_id", "id AS inherited_from"
    )
    inherited = members.selectExpr(
        "member_id", "user_id", "explode(group_ids) AS group_id"
    ).join(group_grants, "group_id")
    sort_keys = ["member_id", "role_id", "inherited_from"]
    return number_rows(
        inherited.selectExpr(*sort_keys, "user_id"),
        sort_keys,
        "id",
        after=direct_grants.total,
    )


def compute_level_positions(projects: DataFrame) -> DataFrame:
    """Return each ``project_id`` with its ``depth`` and the level positions of itself (``own``) and its ``parent``.

    A position is a struct of the number of projects in shallower levels (``above``), the level's size
    (``width``), and the project's 0-based index within the level (``before``).
    """
    ranked = number_rows(
        projects.selectExpr("id", "parent_id", "depth"), ["depth", "id"], "rank"
    ).rows
    level_sizes = [
        size for _, size in sorted(ranked.groupBy("depth").count().collect())
    ]
    offset_sql, size_sql = (
        f"array({', '.join(f'{value}L' for value in values)})[int(depth)]"
        for values in (accumulate(level_sizes, initial=0), level_sizes)
    )
    position_sql = f"struct({offset_sql} AS above, {size_sql} AS width, rank - {offset_sql} - 1 AS before) AS own"
    positions = ranked.selectExpr(
        "id AS project_id", "parent_id", "depth", position_sql
    )
    parents = positions.selectExpr("project_id AS parent_id", "own AS parent")
    return salted_join(
        positions, "project_id", parents, "parent_id", "left", sum(level_sizes)
    )


def propagate_grants_to_subprojects(
    root_grants: DataFrame, level_positions: DataFrame
) -> DataFrame:
    """Return the root grants plus a copy of each on every subproject, inheriting from the parent project's copy.

    Ids are ordered by level, then by principal and project, then by role and source grant. Every
    project repeats the root's grants, so a grant's id can be computed from the project's level
    position and the grant's rank among the root grants.
    """
    ranked_grants, grant_count = number_rows(
        root_grants, ["member_id", "role_id", "id"], "nth"
    )
    templates = ranked_grants.selectExpr(
        "*",
        "min(nth) OVER (PARTITION BY member_id) - 1 AS of_earlier_members",
        "count(1) OVER (PARTITION BY member_id) AS of_member",
    )

    def grant_id_sql(position: str) -> str:
        offset_sql = f"{position}.above * {grant_count}L + {position}.width * of_earlier_members + {position}.before * of_member"
        return f"{offset_sql} + nth - of_earlier_members"

    return cross_join_options(level_positions, templates, grant_count).selectExpr(
        f"IF(depth = 0, id, {grant_id_sql('own')}) AS id",
        f"member_id - {ROOT_ID} + project_id AS member_id",
        "role_id",
        f"CASE depth WHEN 0 THEN inherited_from WHEN 1 THEN id ELSE {grant_id_sql('parent')} END AS inherited_from",
        "user_id",
        "project_id",
    )
