"""Map source accounts to target users and derive their group memberships."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at, when

from deskferry.functions.text import contains, starts_with
from deskferry.operators.cleaning import fill_defaults, split_names
from deskferry.operators.crosswalks import Crosswalk, MatchRule, crosswalk_by_rules
from deskferry.operators.joins import join_via_bridge, lookup_join
from deskferry.operators.ordering import number_rows
from deskferry.operators.rows import append_literals, append_rows, filter_exclude
from deskferry.rules import Rules
from deskferry.scratch import materialize


def filter_real_accounts(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return the accounts to migrate, excluding those with a null or dummy display name."""
    return filter_exclude(accounts, "display_name", rules.dummy_display_names)


def fill_required_fields(accounts: DataFrame) -> DataFrame:
    """Replace null logins and email addresses with empty strings, since the target rejects nulls."""
    return fill_defaults(accounts, {"user_name": "", "email_address": ""})


def number_people(accounts: DataFrame, id_offset: int, rules: Rules) -> DataFrame:
    """Build one user per real account, with sequential ids after ``id_offset`` and the source id as ``old_id``."""
    numbered = number_rows(
        filter_real_accounts(accounts, rules), ["user_id"], "id", id_offset
    ).rows
    return split_names(fill_required_fields(numbered), "display_name").selectExpr(
        "id",
        "user_name AS login",
        "firstname",
        "lastname",
        "email_address AS mail",
        "'User' AS type",
        "user_id AS old_id",
    )


def add_groups(users: DataFrame, group_ids: Mapping[str, int]) -> DataFrame:
    """Append the groups to ``users``. The target stores a group as a user with the group name in ``lastname``."""
    groups = [
        {"id": group_id, "lastname": name, "type": "Group"}
        for name, group_id in group_ids.items()
    ]
    return append_literals(users, groups)


def add_people(users: DataFrame, people: DataFrame) -> DataFrame:
    """Append ``people`` to the preset users without deduplicating on login or email address."""
    return append_rows(users, people, users.columns)


def group_name_for_id(id_column: str, group_ids: Mapping[str, int]) -> Column:
    """Look up the access group name for the id in ``id_column``."""
    names_by_id = map_from_arrays(
        lit(list(group_ids.values())).cast("array<long>"), lit(list(group_ids))
    )
    return try_element_at(names_by_id, id_column)


def account_labels(
    accounts: DataFrame, links: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join accounts to their named labels, returning one row per pair with its ``links`` count."""
    return join_via_bridge(
        accounts, links, labels.where("group_name IS NOT NULL"), "user_id", "group_id"
    )


def derive_groups_from_labels(
    labeled_accounts: DataFrame,
    key_column: str,
    group_ids: Mapping[str, int],
    rules: Rules,
) -> DataFrame:
    """Aggregate in-house labels (``group_name``, ``links``) into a ``links_by_group`` map per ``key_column`` value."""
    label = col("group_name")
    flagged = labeled_accounts.withColumns(
        {
            "is_client": label == rules.client_label,
            "is_admin": label == rules.admin_label,
            "like_admin": contains(label, rules.admin_label),
            "like_logger": contains(label, rules.logger_label),
            "like_assignee": contains(label, rules.assignee_label),
        }
    )
    link_count_exprs = {
        rules.in_house_clients_group: "sum(links) = 1 AND any(is_client)",
        rules.fixers_group: "any(like_assignee) AND NOT any(like_logger)",
        rules.managers_group: "any(like_logger) AND NOT any(like_admin)",
        rules.admin_group: "sum(IF(is_admin, links, 0))",
    }
    map_entries = ", ".join(
        f"{group_ids[group]}L, bigint({count_expr})"
        for group, count_expr in link_count_exprs.items()
    )
    return flagged.groupBy(key_column).agg(
        expr(f"map({map_entries}) AS links_by_group")
    )


def groups_by_mail(
    labeled_accounts: DataFrame, group_ids: Mapping[str, int], rules: Rules
) -> DataFrame:
    """Compute the link count per group for each in-house ``mail``, using the labels of all its accounts."""
    in_house_accounts = labeled_accounts.where(
        contains("email_address", rules.in_house_mail)
    )
    return materialize(
        derive_groups_from_labels(
            in_house_accounts, "email_address", group_ids, rules
        ).toDF("mail", "links_by_group")
    )


def classify_members(
    users: DataFrame,
    groups_by_mail: DataFrame,
    group_ids: Mapping[str, int],
    rules: Rules,
    exclusive: bool = False,
) -> DataFrame:
    """Return ``user_id``, ``group_id`` and the ``links`` count for each access group a user qualifies for.

    In-house users are looked up by email address in ``groups_by_mail``, the output of ``groups_by_mail``.
    The rules can overlap, and each admin label produces its own admin link. With ``exclusive``,
    each user keeps a single link to their most privileged group.
    """
    is_in_house = contains("mail", rules.in_house_mail)
    external_users = users.where(~is_in_house).where(
        f"type = 'User' AND id != {rules.administrator_id:d}"
    )
    in_house_users = lookup_join(
        users.where(is_in_house), "id", {"mail": groups_by_mail}
    )
    memberships = in_house_users.selectExpr(
        "id AS user_id", "explode(links_by_group) AS (group_id, links)"
    ).where("links > 0")
    memberships = memberships.union(
        external_users.selectExpr(
            "id", f"{group_ids[rules.external_clients_group]}L", "1L"
        )
    )
    if exclusive:
        # Group ids are assigned in ascending order of privilege.
        return memberships.groupBy("user_id").agg(
            expr("max(group_id) AS group_id"), expr("1L AS links")
        )
    return memberships


def build_match_rules(rules: Rules) -> list[MatchRule]:
    """Build the rules that match accounts to users: by email address, or by name for the unnamed caller, who has none."""
    is_unnamed_account = when(
        starts_with("user_name", rules.unnamed_login_prefix), True
    )
    is_unnamed_user = when(col("firstname") == rules.unnamed_firstname, True)
    return [("email_address", "mail"), (is_unnamed_account, is_unnamed_user)]


def match_people(users: DataFrame, accounts: DataFrame, rules: Rules) -> Crosswalk:
    """Build a crosswalk from each account to every user it matches under any rule."""
    return crosswalk_by_rules(accounts, users, build_match_rules(rules), "user_id")
