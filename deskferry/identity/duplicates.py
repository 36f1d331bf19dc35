"""Rule-based detection of duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskferry.functions.text import normalize_join_key
from deskferry.operators.components import (
    connected_components,
    build_star_edges,
    with_component_stats,
)
from deskferry.operators.joins import fan_out_join
from deskferry.operators.rows import filter_exclude
from deskferry.operators.similarity import find_one_edit_pairs
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

# Shorter names produce too many false positives at edit distance 1.
MIN_FUZZY_NAME_LENGTH = 8


def find_account_components(accounts: DataFrame) -> DataFrame:
    """Label each ``id`` that shares an email or login with the lowest id in its connected ``component``."""
    keys = accounts.select(
        "user_id", normalize_join_key("email_address"), normalize_join_key("user_name")
    ).toDF("id", "mail", "login")
    unpivoted_keys = keys.unpivot("id", ["mail", "login"], "kind", "key").where(
        "key IS NOT NULL"
    )
    return connected_components(build_star_edges(unpivoted_keys, ["kind", "key"]))


def identity_clusters(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Assign the same ``person_id`` to all accounts linked transitively by shared emails or logins."""
    accounts = Workspace(spark, where).source["tg_user"]
    components = with_component_stats(find_account_components(accounts))
    return accounts.join(components, expr("user_id = id"), "left").selectExpr(
        "user_id",
        "coalesce(lowest, user_id) AS person_id",
        "coalesce(size, 1) AS account_count",
    )


def _find_similar_names(accounts: DataFrame) -> DataFrame:
    """Return ``name``, ``other_name`` and ``distance`` for names one edit apart, plus self-pairs of duplicate names."""
    aggregations = expr("min(user_id) AS id"), expr("count(1) AS accounts")
    names = materialize(accounts.groupBy(expr("name AS text")).agg(*aggregations))
    fuzzy_pairs = find_one_edit_pairs(names).selectExpr(
        "text AS name", "other_text AS other_name", "1L AS distance"
    )
    return materialize(
        fuzzy_pairs.union(names.where("accounts > 1").selectExpr("text", "text", "0L"))
    )


def _expand_to_account_pairs(name_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand name pairs to account pairs, excluding pairs that share a mailbox."""
    mailboxes = accounts.selectExpr("name", "mailbox").distinct()
    other_mailboxes = mailboxes.toDF("other_name", "other_mailbox")
    mailbox_pairs = fan_out_join(
        name_pairs.join(mailboxes, "name"),
        other_mailboxes,
        "other_name",
        "other_mailbox",
    )
    different_mailbox_pairs = mailbox_pairs.where(
        "IF(distance = 0, mailbox < other_mailbox, mailbox != other_mailbox)"
    )
    left_accounts = different_mailbox_pairs.join(
        accounts, ["name", "mailbox"]
    ).selectExpr(
        "user_id",
        "distance",
        "struct(other_name AS name, other_mailbox AS mailbox) AS other",
    )
    right_accounts = accounts.selectExpr(
        "struct(name, mailbox) AS other", "user_id AS other_id"
    )
    return fan_out_join(left_accounts, right_accounts, "other", "other_id").selectExpr(
        "least(user_id, other_id) AS user_id",
        "greatest(user_id, other_id) AS other_user_id",
        "distance",
    )


def similar_people(spark: SparkSession, where: SetupLike) -> DataFrame:
    """List all account pairs whose names are within edit distance 1 and that don't share an email.

    Distinct names are compared first, then their distinct emails, and only pairs that will appear in
    the output are expanded to accounts. Duplicates of an account therefore add no comparison cost.
    """
    workspace = Workspace(spark, where)
    named_accounts = workspace.source["tg_user"].withColumn(
        "name", normalize_join_key("display_name")
    )
    named_accounts = filter_exclude(
        named_accounts, "name", workspace.rules.dummy_display_names
    )
    # Fall back to the user id, so that accounts without an email never share a mailbox.
    mailbox_expr = "coalesce('@' || email_address, string(user_id)) AS mailbox"
    accounts = named_accounts.where(
        f"length(name) >= {MIN_FUZZY_NAME_LENGTH}"
    ).selectExpr("user_id", "name", mailbox_expr)
    name_pairs = _find_similar_names(accounts)
    matched_names = name_pairs.selectExpr("explode(array(name, other_name)) AS name")
    return _expand_to_account_pairs(
        name_pairs, materialize(accounts.join(matched_names, "name", "left_semi"))
    )
