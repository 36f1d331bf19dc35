"""Build the project hierarchy from surveys and their sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, lit, replace, substr

from deskferry.functions.text import starts_with
from deskferry.operators.cleaning import RewriteRule, rewrite_labels
from deskferry.operators.hierarchy import (
    ROOT_ID,
    build_hierarchy,
    with_parent_links,
    nested_set_from_paths,
)
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import Numbered
from deskferry.operators.rows import filter_exclude
from deskferry.rules import Rules
from deskferry.scratch import materialize


def build_name_rewrite_rules(rules: Rules) -> list[RewriteRule]:
    """Build the ordered rules that normalize source names for the target's menus and URLs."""
    # Skip the prefix plus one more character, which is assumed to be a space.
    start_pos = lit(len(rules.general_prefix) + 2)
    return [
        RewriteRule(
            "placeholder",
            lambda name: name == rules.catch_all_name,
            lambda _: lit(rules.catch_all_project),
        ),
        RewriteRule(
            "general",
            lambda name: starts_with(name, rules.general_prefix),
            lambda name: concat(substr(name, start_pos), lit(rules.general_suffix)),
        ),
        RewriteRule(
            "slash",
            lambda name: name.contains("/"),
            lambda name: replace(name, lit("/"), lit("-")),
        ),
    ]


def number_projects(surveys: DataFrame, sweeps: DataFrame, rules: Rules) -> Numbered:
    """Assign project ids to the root, surveys and sweeps, keeping their source names.

    A sweep's parent is resolved by survey name. Catch-all sweeps are excluded.
    """
    named_sweeps = filter_exclude(sweeps, "name", [rules.catch_all_name])
    sweeps_with_parent = lookup_join(
        named_sweeps,
        "id",
        {"survey_id": materialize(surveys.toDF("survey_id", "parent_name"))},
    )
    return build_hierarchy(
        rules.root_project,
        surveys.selectExpr("id AS source_id", "name"),
        sweeps_with_parent.selectExpr("id AS source_id", "name", "parent_name"),
    )


def build_project_tree(numbered_projects: Numbered, rules: Rules) -> DataFrame:
    """Return each project's ``id``, ``parent_id``, ``depth``, id ``path``, ``source_name`` and normalized ``name``."""
    path_expr = (
        f"array_distinct(array({ROOT_ID}L, coalesce(parent_id, id), id)) AS path"
    )
    project_tree = with_parent_links(numbered_projects).selectExpr(
        "id", "parent_id", "depth", path_expr, "name AS source_name", "name"
    )
    return rewrite_labels(project_tree, "name", build_name_rewrite_rules(rules))


def build_projects(project_tree: DataFrame) -> DataFrame:
    """Build the projects table with nested-set bounds, which the target needs to display a project."""
    inherit_members_expr = "IF(parent_id IS NULL, NULL, 't') AS inherit_members"
    return nested_set_from_paths(project_tree.drop("source_name")).selectExpr(
        "*", "name AS identifier", inherit_members_expr
    )


def build_enabled_modules(project_ids: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per project and standard module."""
    return project_ids.withColumn(
        "name", explode(lit(list(rules.modules)).cast("array<string>"))
    )
