"""Crosswalks for records where exact matching finds multiple matches or none."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, nullif, when

from deskferry.concurrency import run_in_parallel, shared
from deskferry.functions.digests import serialize_row
from deskferry.functions.text import tokenize_words
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.cleaning import split_names
from deskferry.operators.crosswalks import Crosswalk, crosswalk_by_key
from deskferry.operators.matching import match_by_keys
from deskferry.operators.overlap import jaccard_similarity_join
from deskferry.operators.rows import project_rows, union_all
from deskferry.plans.issues import attach_job_ids
from deskferry.plans.migration import Migration
from deskferry.plans.people import match_people, build_match_rules
from deskferry.plans.run import write_missing_tables
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike

# Added to a candidate account-user pair's base weight of 1 when the login or the name also matches.
MATCH_WEIGHT_BONUSES = {"login": 2, "name": 1}


def pair_accounts(
    accounts: DataFrame, users: DataFrame, rules: Rules, mark_ties: bool = False
) -> DataFrame:
    """Return ``old_id``, ``group_id``, ``new_id`` and ``weight`` for each account with at least one candidate user."""
    account_keys, user_keys = (
        dict(zip(("mail", "unnamed"), side)) for side in zip(*build_match_rules(rules))
    )
    name_key = when(
        isnotnull("firstname") & isnotnull("lastname"),
        serialize_row(["firstname", "lastname"]),
    )
    account_columns = {
        "id": "user_id",
        **account_keys,
        "login": nullif("user_name", lit("")),
        "name": name_key,
    }
    return match_by_keys(
        project_rows(split_names(accounts, "display_name"), account_columns),
        project_rows(
            users, {"id": "id", **user_keys, "login": "login", "name": name_key}
        ),
        list(account_keys),
        MATCH_WEIGHT_BONUSES,
        mark_ties,
    )


def match_accounts_one_to_one(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Compute a maximum-weight one-to-one matching between accounts and their candidate users.

    Returns one row per account (``old_id``) with the ``new_id`` and ``weight`` of its match, if any, and
    its ``candidate_count``. Accounts that share candidates, directly or transitively, form a group
    with their lowest id as ``group_id`` and the sum of their weights as ``group_weight``.
    """
    migration = Migration(spark, where)
    pairs, candidate_counts = run_in_parallel(
        spark,
        lambda: pair_accounts(
            migration.source["tg_user"], migration.users, migration.rules
        ),
        lambda: materialize(
            migration.people_crosswalk.summary().selectExpr(
                "old_id", "matches AS candidate_count"
            )
        ),
    )
    accounts = candidate_counts.join(pairs, "old_id", "left").selectExpr(
        "old_id",
        "new_id",
        "weight",
        "candidate_count",
        "coalesce(group_id, old_id) AS group_id",
    )
    group_weight_expr = "coalesce(sum(weight), 0) AS group_weight"
    with_group_weight = with_group_totals(
        materialize(accounts), "old_id", ["group_id"], [group_weight_expr]
    )
    return with_group_weight.select(*accounts.columns, "group_weight")


def pairing_ties(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Report, for each account with a candidate user, whether its match is ambiguous and needs manual review.

    An account (``old_id``) is ``tied`` if another optimal matching changes its ``new_id`` or leaves it unmatched.
    All other accounts have the same result in every optimal matching. Competing accounts share a ``group_id``.
    """
    migration = Migration(spark, where)
    accounts = migration.source["tg_user"]
    pairs = pair_accounts(accounts, migration.users, migration.rules, mark_ties=True)
    return pairs.join(accounts.withColumnRenamed("user_id", "old_id"), "old_id")


class PairedMigration(Migration):
    """A migration that maps each account to a single user, so that shared email addresses do not duplicate jobs.

    If accounts outnumber their candidate users, each unpaired account falls back to its lowest-id candidate.
    """

    @shared
    def account_users(self) -> DataFrame:
        """Mapping from each account (``old_id``) to its user (``new_id``), if any, with an ``are_paired`` flag."""
        accounts = self.source["tg_user"]
        pairs = pair_accounts(accounts, self.users, self.rules).selectExpr(
            "old_id", "new_id AS paired_id"
        )
        matched = (
            match_people(self.users, accounts, self.rules)
            .summary()
            .join(pairs, "old_id", "left")
        )
        select_exprs = [
            "coalesce(paired_id, new_id) AS new_id",
            "paired_id IS NOT NULL AS are_paired",
        ]
        return materialize(matched.selectExpr("old_id", *select_exprs))

    @shared
    def people_crosswalk(self) -> Crosswalk:
        accounts = self.account_users.selectExpr("old_id AS id", "new_id AS user")
        return crosswalk_by_key(
            accounts, self.users.selectExpr("id", "id AS user"), "user", "user"
        )

    def inputs(self) -> dict[str, DataFrame]:
        """Include ``account_users`` in the inputs, so that this migration never resumes from a standard one's output."""
        return super().inputs() | {"account_users": self.account_users}


def migrate_paired_accounts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Run the full migration with one user per account, and return the issues with their source job ids.

    Retains every job that the standard migration retains. Also writes the ``account_users`` table.
    """
    migration = PairedMigration(spark, where)
    issues = write_missing_tables(migration)["issues"]
    if not migration.output.has("account_users"):
        migration.output.write("account_users", migration.account_users)
    return attach_job_ids(issues, migration.numbered_issues, migration.rules)


def match_similar_projects(
    spark: SparkSession, where: SetupLike, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match each sweep to live and migrated projects by the Jaccard similarity of the words in their names.

    ``similarity`` is ``shared_words`` divided by the number of distinct words across both names. A row
    is ``best`` if no project of the same ``origin`` is more similar to its sweep.
    """
    migration = Migration(spark, where)
    words = tokenize_words("name").alias("words")
    projects_by_origin = {
        "live": migration.target["live_projects"],
        "migrated": migration.arranged_projects,
    }
    projects = union_all(
        df.select("id", words, lit(origin).alias("kind"))
        for origin, df in projects_by_origin.items()
    )
    matches = jaccard_similarity_join(
        migration.source["sweep"].select("id", words), projects, threshold
    ).with_best()
    return matches.pairs().selectExpr(
        "left_id AS sweep_id",
        "kind AS origin",
        "right_id AS project_id",
        "shared_words",
        "similarity",
        "best",
    )
