"""Audits of how the migration affects users' names, group memberships and permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from deskferry.functions.text import normalize_join_key
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.cleaning import split_names
from deskferry.operators.joins import lookup_join
from deskferry.plans.migration import Migration
from deskferry.plans.people import group_name_for_id, filter_real_accounts
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace


def shared_mails(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find email addresses shared by multiple source or target accounts, and count the affected jobs."""
    workspace = Workspace(spark, where)
    source_accounts, jobs = workspace.source.open("tg_user", "job")
    accounts = source_accounts.selectExpr("user_id", "email_address AS spelling")
    accounts = accounts.union(workspace.preset("users").selectExpr("NULL", "mail"))
    accounts = accounts.withColumn("address", normalize_join_key("spelling")).where(
        "address IS NOT NULL"
    )
    duplicates = with_group_totals(
        accounts, "user_id", ["address"], ["count(1) AS holders"], having="holders > 1"
    )
    duplicates = materialize(duplicates)
    source_duplicates = duplicates.where("user_id IS NOT NULL").select(
        "user_id", "address"
    )
    lookups = {
        f"{role}_id": source_duplicates.toDF(f"{role}_id", f"{role}_address")
        for role in ("logger", "assignee")
    }
    job_addresses = lookup_join(jobs, "id", lookups, "left").selectExpr(
        "explode(array(logger_address, nullif(assignee_address, logger_address))) AS address"
    )
    job_counts = (
        job_addresses.where("address IS NOT NULL")
        .groupBy("address")
        .agg(expr("count(1) AS job_count"))
    )
    account_counts = duplicates.groupBy("address").agg(
        expr("count(user_id) AS source_accounts"),
        expr("count_if(user_id IS NULL) AS target_accounts"),
        expr("count(DISTINCT spelling) AS spellings"),
    )
    return account_counts.join(job_counts, "address", "left").fillna({"job_count": 0})


def names_for_review(spark: SparkSession, where: SetupLike) -> DataFrame:
    """List users whose display names don't split cleanly into first and last name, with the first problem found."""
    workspace = Workspace(spark, where)
    users = split_names(
        filter_real_accounts(workspace.source["tg_user"], workspace.rules),
        "display_name",
    )
    problem_expr = """
        CASE
            WHEN firstname = '' THEN 'no_firstname'
            WHEN lastname = '' THEN 'no_lastname'
            WHEN NOT startswith(display_name, firstname || ' ') THEN 'split_inside_word'
            WHEN contains(lastname, ' ') THEN 'several_words'
        END AS problem"""
    return users.selectExpr(
        "user_id", "display_name", "firstname", "lastname", problem_expr
    ).where("problem IS NOT NULL")


def group_assignment_audit(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Find users who don't have exactly one group link after the migration."""
    migration = Migration(spark, where)
    links = migration.group_links.withColumn(
        "name", group_name_for_id("group_id", migration.group_ids)
    )
    users = migration.users.where(
        f"type = 'User' AND id != {migration.rules.administrator_id:d}"
    )
    user_groups = links.groupBy("user_id").agg(
        expr("sum(links) AS links"), expr("sort_array(collect_set(name)) AS names")
    )
    flagged_users = (
        users.selectExpr("id AS user_id", "mail")
        .join(user_groups, "user_id", "left")
        .where("NOT links <=> 1")
    )
    return flagged_users.selectExpr(
        "user_id",
        "mail",
        "coalesce(links, 0) AS link_count",
        "concat_ws(',', names) AS group_names",
        "CASE WHEN links IS NULL THEN 'no_group' WHEN size(names) > 1 THEN 'several_groups' ELSE 'repeated_link' END"
        " AS problem",
    )


def access_changes(spark: SparkSession, where: SetupLike) -> DataFrame:
    """List users whose target role is higher or lower than the role implied by their own source labels."""
    migration = Migration(spark, where)
    rules = migration.rules
    # A role's index in this list is its rank.
    roles = ["none", rules.fixer_role, rules.manager_role]
    label = col("group_name")
    old_rank = when(label.isin(rules.admin_label, rules.logger_label), 2).when(
        label == rules.assignee_label, 1
    )
    links = migration.group_links
    when_clauses = [
        f"WHEN {migration.group_ids[group]} THEN {roles.index(role)}"
        for group, role in rules.group_roles.items()
    ]
    new_rank = expr(f"CASE group_id {' '.join(when_clauses)} END")
    users = migration.new_people.selectExpr("old_id", "id AS new_id")
    for prefix, memberships, rank in (
        ("old", migration.account_labels, old_rank),
        ("new", links, new_rank),
    ):
        max_ranks = (
            memberships.where(rank > 0)
            .groupBy("user_id")
            .agg(F.max(rank))
            .toDF(f"{prefix}_id", f"{prefix}_rank")
        )
        users = users.join(max_ranks, f"{prefix}_id", "left").fillna(
            {f"{prefix}_rank": 0}
        )
    changed_users = users.where("old_rank != new_rank").withColumn("roles", lit(roles))
    return changed_users.selectExpr(
        "old_id",
        "new_id",
        "roles[old_rank] AS old_role",
        "roles[new_rank] AS new_role",
        "IF(new_rank > old_rank, 'gained', 'lost') AS direction",
    )


def trace_grants(grants: DataFrame) -> DataFrame:
    """Follow ``inherited_from`` from every stored grant to the direct grant at the root of its chain.

    Most grants have no children, so only parent grants are traversed. Each inherited grant is then
    joined to its parent's result.
    """
    edges = grants.selectExpr("id", "inherited_from AS parent_id")
    parent_grants = materialize(
        edges.join(edges.selectExpr("parent_id AS id").distinct(), "id", "left_semi")
    )
    direct_grants = grants.where("inherited_from IS NULL")
    lineage = (
        trace_ancestry(parent_grants)
        .rooted()
        .selectExpr(
            "id AS inherited_from", "top AS direct_grant_id", "depth + 1 AS hops"
        )
    )
    groups = direct_grants.selectExpr("id AS direct_grant_id", "user_id AS group_id")
    lineage = materialize(lineage.join(groups, "direct_grant_id"))
    grant_columns = ["id AS grant_id", "user_id", "project_id", "role_id"]
    inherited_grants = lookup_join(
        grants, "id", {"inherited_from": lineage}
    ).selectExpr(*grant_columns, "direct_grant_id", "group_id", "hops")
    return inherited_grants.union(
        direct_grants.selectExpr(*grant_columns, "id", "user_id", "0L")
    )


def grant_provenance(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Trace every migrated grant back to the group that was granted the role directly."""
    return trace_grants(materialize(Migration(spark, where).grants))
