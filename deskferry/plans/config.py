"""Build the target's configuration tables: settings, trackers, roles, statuses and workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from deskferry.operators.expansion import attach_lookup, build_transition_pairs
from deskferry.operators.ordering import assign_surrogate_keys, highest_key
from deskferry.operators.rows import (
    append_literals,
    append_rows,
    clone_template,
    insert_at_position,
    update_where,
)
from deskferry.rules import Rules
from deskferry.sources.schemas import TARGET_SCHEMAS
from deskferry.sources.tables import create_empty_df


def build_settings(spark: SparkSession, rules: Rules) -> DataFrame:
    """Build the settings table from the rules, as the target starts with no settings."""
    empty_df = create_empty_df(spark, TARGET_SCHEMAS["settings"])
    return append_literals(
        empty_df,
        [{"name": name, "value": value} for name, value in rules.settings.items()],
    )


def build_trackers(trackers: DataFrame, query_types: DataFrame) -> DataFrame:
    """Append a tracker for every query type, even if the target already has one with that name."""
    new_trackers = assign_surrogate_keys(
        query_types.selectExpr("id AS source_id", "name"), trackers, ["source_id"]
    )
    return append_rows(trackers, new_trackers, ["id", "name"])


def get_added_trackers(trackers: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``tracker_id`` of every tracker that is not one of the target's defaults."""
    return trackers.where(f"id > {rules.last_default_tracker:d}").selectExpr(
        "id AS tracker_id"
    )


def clone_roles(roles: DataFrame, rules: Rules) -> DataFrame:
    """Create the fixer and client roles with the template role's permissions and its id as ``template_id``."""
    new_roles = [
        {"name": name, "position": position, "assignable": "t"}
        for position, name in enumerate(
            [rules.fixer_role, rules.client_role], rules.new_roles_after + 1
        )
    ]
    is_template = col("name") == rules.template_role
    clones = clone_template(
        roles, is_template, [expr("id AS template_id"), "permissions"], new_roles
    )
    return assign_surrogate_keys(clones, roles, ["position", "template_id"])


def build_roles(roles: DataFrame, rules: Rules) -> DataFrame:
    """Insert the fixer and client roles into the target's roles at their configured positions."""
    return insert_at_position(
        roles, clone_roles(roles, rules), after=rules.new_roles_after, gap=2
    )


def build_statuses(statuses: DataFrame, rules: Rules) -> DataFrame:
    """Add the source-only statuses, and mark as closed those that the source treats as closed."""
    new_statuses = [
        {"id": new_id, "name": name, "is_closed": is_closed, "position": position}
        for new_id, (name, is_closed, position) in enumerate(
            rules.new_statuses, highest_key(statuses) + 1
        )
    ]
    new_statuses_df = append_literals(statuses.limit(0), new_statuses)
    all_statuses = insert_at_position(
        statuses, new_statuses_df, after=rules.status_gap_after, gap=1
    )
    return update_where(
        all_statuses,
        col("name").isin(list(rules.statuses_to_close)),
        {"is_closed": "t"},
    )


def filter_open_statuses(statuses: DataFrame) -> DataFrame:
    """Keep the statuses in which an issue counts as open."""
    return statuses.where("is_closed IS DISTINCT FROM 't'")


def build_workflows(
    trackers: DataFrame, statuses: DataFrame, roles: DataFrame, rules: Rules
) -> DataFrame:
    """Allow managers to make every status transition on every added tracker."""
    scopes = attach_lookup(
        get_added_trackers(trackers, rules),
        roles,
        col("name") == rules.manager_role,
        "role_id",
    )
    transitions = build_transition_pairs(
        statuses, "old_status_id", "new_status_id", scopes
    )
    return transitions.withColumn("type", lit(rules.workflow_type))
