"""Unsupervised probabilistic record linkage of accounts.

Implements the Fellegi-Sunter model. The odds that two accounts match are the prior odds times m / u,
where m is the probability of their comparison pattern among matches and u is its probability among
non-matches. The prior and m are estimated by expectation-maximization (EM). u is derived from the
frequencies of the shared values, so that a common name or a team mailbox is only weak evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from deskferry.concurrency import run_in_parallel
from deskferry.functions.text import normalize_join_key
from deskferry.identity.names import normalize_names
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.components import connected_components, build_star_edges
from deskferry.operators.joins import (
    fan_out_join,
    id_filter,
    lookup_join,
    salted_join,
    repartition_if_small,
)
from deskferry.operators.ordering import Numbered, number_rows
from deskferry.operators.rows import union_all
from deskferry.operators.similarity import find_two_edit_pairs
from deskferry.rules import Rules
from deskferry.scratch import checkpoint, materialize, materialize_with_metrics
from deskferry.workspace import SetupLike, Workspace

# Initial estimate, per field, of the probability of each comparison level given a true match.
INITIAL_M_PROBABILITIES = {
    "mail": {"same": 0.5, "different": 0.5},
    "login": {"same": 0.5, "different": 0.5},
    "name": {"same": 0.6, "near": 0.3, "different": 0.1},
    "sweep": {"same": 0.2, "different": 0.8},
}
# Expected number of unrelated people with an email or login that occurs only in the two compared accounts.
IDENTIFIER_COLLISION_RATE = 0.001
EM_STEPS = 50


@dataclass(frozen=True)
class LinkModel:
    log_prior_odds: float
    shares: dict[str, dict[str, float]]

    def probability(self) -> Column:
        """Return the match probability for each row of ``compare_pairs``."""
        terms = [f"{self.log_prior_odds}D - log_coincidence"]
        for field, m_probs in self.shares.items():
            cases = " ".join(
                f"WHEN '{level}' THEN ln({m_prob}D)"
                for level, m_prob in m_probs.items()
            )
            terms.append(f"CASE {field} {cases} ELSE 0 END")
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def build_account_features(
    accounts: DataFrame, preset_users: DataFrame, rules: Rules
) -> Numbered:
    """Union the source and target accounts, assign each a unique ``id`` and derive the comparison features."""
    target_accounts = preset_users.where("type = 'User'").selectExpr(
        "id AS target_user_id",
        "login AS user_name",
        "mail AS email_address",
        "concat_ws(' ', firstname, lastname) AS display_name",
    )
    all_accounts = accounts.unionByName(target_accounts, allowMissingColumns=True)
    numbered = number_rows(all_accounts, ["user_id", "target_user_id"], "id")
    identifiers = {
        "mail": normalize_join_key("email_address"),
        "login": normalize_join_key("user_name"),
    }
    features = (
        normalize_names(numbered.rows, rules)
        .withColumns(identifiers)
        .selectExpr(
            "id",
            "user_id",
            "target_user_id",
            *identifiers,
            "lower(array_join(words, ' ')) AS name",
        )
    )
    features = features.selectExpr(
        "*",
        "substring_index(name, ' ', 1) AS given",
        "IF(NOT contains(name, ' '), '', substring_index(name, ' ', -1)) AS family",
    )
    return numbered._replace(rows=materialize(features))


def get_account_sweeps(accounts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each ``sweep`` in which an account (``id``) logged or was assigned a job, with its ``share`` of all rows."""
    account_sweeps = (
        jobs.selectExpr(
            "explode(array(logger_id, assignee_id)) AS user_id", "sweep_id AS sweep"
        )
        .dropna()
        .distinct()
    )
    account_sweeps = lookup_join(
        materialize(account_sweeps),
        "sweep",
        {"user_id": accounts.select("user_id", "id", "name")},
    )
    account_sweeps, metrics = materialize_with_metrics(
        materialize, account_sweeps.drop("user_id"), total="count(1)"
    )
    return materialize(
        with_group_totals(
            account_sweeps,
            "id",
            ["sweep"],
            [f"count(1) / {max(metrics['total'], 1)} AS share"],
        )
    )


def generate_candidate_pairs(
    accounts: DataFrame, account_sweeps: DataFrame
) -> DataFrame:
    """Generate candidate pairs (``id``, ``other_id``) by blocking.

    Accounts are blocked by email, login and sweep, plus one global block. Within a block, names of any
    length are paired up to edit distance 2, or 1 in the global block. Accounts that share an email or
    login are paired regardless of name. In a group with equal values, each account is paired only with
    the lowest id, which keeps the group connected and the number of pairs linear.
    """
    identifiers = accounts.unpivot(
        ["id", "name"], ["mail", "login"], "kind", "value"
    ).where("value IS NOT NULL")
    blocks = [
        identifiers.selectExpr("id", "name", "xxhash64(kind, value) AS block"),
        account_sweeps.selectExpr("id", "name", "xxhash64(sweep) AS block"),
        accounts.selectExpr("id", "name", "0L AS block"),
    ]
    # Run the fuzzy search once per distinct name, however many blocks it appears in.
    name_counts = materialize(
        accounts.where("name IS NOT NULL").groupBy("name").count()
    )
    similar_names = materialize(
        find_two_edit_pairs(
            repartition_if_small(name_counts.selectExpr("name AS text"))
        )
    )
    # Skip accounts whose name has no exact or fuzzy match, since they can't pair by name in any block.
    matched_names = similar_names.selectExpr(
        "explode(array(text, other_text)) AS name"
    ).union(name_counts.where("count > 1").drop("count"))
    block_members = id_filter(
        accounts.join(matched_names, "name", "left_semi").select("id")
    )(union_all(blocks), "id")
    block_names = materialize(
        block_members.groupBy("block", "name")
        .agg(F.min("id"))
        .toDF("block", "text", "id")
    )
    candidates = fan_out_join(similar_names, block_names, "text", "block").where(
        "edits = 1 OR block != 0"
    )
    block_matches = candidates.join(
        block_names.toDF("block", "other_text", "other_id"), ["block", "other_text"]
    )
    fuzzy_pairs = block_matches.selectExpr(
        "greatest(id, other_id)", "least(id, other_id)"
    )
    exact_pairs = build_star_edges(block_members, ["block", "name"]).union(
        build_star_edges(identifiers, ["kind", "value"])
    )
    return exact_pairs.toDF("id", "other_id").union(fuzzy_pairs).distinct()


def _with_rarest_shared_sweep(pairs: DataFrame, account_sweeps: DataFrame) -> DataFrame:
    """Add ``rarest``: the minimum ``share`` among the sweeps common to both accounts, or null if there are none."""
    pair_sweeps = fan_out_join(
        pairs, account_sweeps.select("id", "sweep"), "id", "sweep"
    )
    sweep_lookup = account_sweeps.selectExpr("xxhash64(id, sweep) AS place", "share")
    keyed_pairs = pair_sweeps.selectExpr("*", "xxhash64(other_id, sweep) AS place")
    shared_sweeps = salted_join(
        materialize(keyed_pairs), "id", sweep_lookup, "place"
    ).groupBy("id", "other_id")
    return pairs.join(
        shared_sweeps.agg(expr("min(share) AS rarest")), ["id", "other_id"], "left"
    )


def _value_frequencies(accounts: DataFrame) -> DataFrame:
    """For each ``id`` with any non-unique value, count the accounts that have each of its values (null if unique)."""
    fields = ["mail", "login", "given", "family"]
    values = accounts.unpivot("id", fields, "field", "value").where("value IS NOT NULL")
    shared_values = with_group_totals(
        values, "id", ["field", "value"], ["count(1) AS holders"], having="holders > 1"
    )
    count_exprs = ", ".join(
        f"max(IF(field = '{field}', holders, NULL)) AS {field}" for field in fields
    )
    return shared_values.groupBy("id").agg(expr(f"struct({count_exprs}) AS holders"))


def compare_pairs(
    pairs: DataFrame, accounts: Numbered, account_sweeps: DataFrame
) -> DataFrame:
    """Compute each pair's comparison level per field (null if a value is missing) and its ``log_coincidence``.

    ``log_coincidence`` is the log u probability: how likely two unrelated accounts are to share the same
    values by chance. Sweeps compare as 'same' if they overlap. An overlap is stronger evidence the rarer
    the shared sweep is and the fewer sweeps the two accounts have.
    """
    sweep_counts = account_sweeps.groupBy("id").agg(expr("count(1) AS sweeps"))
    features = accounts.rows.join(_value_frequencies(accounts.rows), "id", "left").join(
        sweep_counts, "id", "left"
    )
    features = materialize(features).selectExpr("id", "struct(*)")
    pairs = materialize(_with_rarest_shared_sweep(pairs, account_sweeps)).selectExpr(
        "*", "xxhash64(id, other_id) AS pair"
    )
    lookups = {
        "id": features.toDF("id", "one"),
        "other_id": features.toDF("other_id", "other"),
    }
    pair_features = lookup_join(pairs, "pair", lookups)
    match_conditions = {
        field: f"one.{field} = other.{field}" for field in INITIAL_M_PROBABILITIES
    }
    match_conditions["sweep"] = (
        "IF(one.sweeps * other.sweeps IS NULL, NULL, rarest IS NOT NULL)"
    )
    level_exprs = {
        field: f"IF({sql}, 'same', IF(NOT {sql}, 'different', NULL))"
        for field, sql in match_conditions.items()
    }
    level_exprs["name"] = (
        f"IF(levenshtein(one.name, other.name, 2) > 0, 'near', {level_exprs['name']})"
    )
    comparisons = pair_features.withColumns(
        {field: expr(level_expr) for field, level_expr in level_exprs.items()}
    )

    def frequency_sql(field: str, discount: float = 0) -> str:
        return f"(greatest(one.holders.{field}, other.holders.{field}, 1) - {discount}D) / {max(accounts.total, 1)}"

    name_frequency = f"{frequency_sql('given')} * {frequency_sql('family')}"
    u_probs = [
        f"IF(mail = 'same', {frequency_sql('mail', discount=2 - IDENTIFIER_COLLISION_RATE)}, 1)",
        f"IF(login = 'same', {frequency_sql('login', discount=2 - IDENTIFIER_COLLISION_RATE)}, 1)",
        "IF(sweep = 'same', least(one.sweeps * other.sweeps * rarest, 1), 1)",
        f"IF(name IN ('same', 'near'), {name_frequency}, 1)",
    ]
    return comparisons.selectExpr(
        "id",
        "other_id",
        *INITIAL_M_PROBABILITIES,
        f"ln({' * '.join(u_probs)}) AS log_coincidence",
    )


def _estimate_m_probabilities(
    levels: pd.Series, expected_matches: np.ndarray, priors: dict[str, float]
) -> dict[str, float]:
    """Estimate each level's share of the expected matches. The priors add one pseudo-count, so none is zero."""
    total = expected_matches[levels.notna()].sum() + 1
    return {
        level: float((expected_matches[levels == level].sum() + prior) / total)
        for level, prior in priors.items()
    }


def fit_link_model(comparisons: DataFrame, account_count: int) -> LinkModel:
    """Fit the model by EM on the driver, using the counts of at most a few thousand comparison patterns."""
    pattern_counts = comparisons.groupBy(
        *INITIAL_M_PROBABILITIES, expr("rint(log_coincidence) AS log_coincidence")
    ).count()
    patterns = pd.DataFrame(
        pattern_counts.collect(), columns=pattern_counts.columns
    ).sort_values(pattern_counts.columns)
    pair_counts = patterns["count"].to_numpy(float)
    total_pairs = max(account_count * (account_count - 1) / 2, 1)
    model = LinkModel(
        float(np.log((pair_counts.sum() / 2 + 1) / total_pairs)),
        INITIAL_M_PROBABILITIES,
    )
    for _ in range(EM_STEPS):
        log_odds = model.log_prior_odds - patterns["log_coincidence"].to_numpy(float)
        for field, m_probs in model.shares.items():
            log_odds += np.log([m_probs.get(level, 1.0) for level in patterns[field]])
        expected_matches = pair_counts / (1 + np.exp(-log_odds))
        updated_m_probs = {
            field: _estimate_m_probabilities(patterns[field], expected_matches, priors)
            for field, priors in INITIAL_M_PROBABILITIES.items()
        }
        model = LinkModel(
            float(np.log((expected_matches.sum() + 1) / total_pairs)), updated_m_probs
        )
    return model


def link_people_learned(
    spark: SparkSession, where: SetupLike, threshold: float = 0.5
) -> DataFrame:
    """Cluster the source accounts into people by name, login, email and shared sweeps.

    Returns one row per ``user_id`` with the cluster's lowest account id (``person_id``) and
    ``account_count``, the matching existing ``target_user_id``, if any, and the ``probability`` of the
    account's strongest link, if any. All accepted links are written to ``account_links``.
    """
    workspace = Workspace(spark, where)
    source_accounts, jobs = workspace.source.open("tg_user", "job")
    accounts = build_account_features(
        source_accounts, workspace.preset("users"), workspace.rules
    )
    account_sweeps = get_account_sweeps(accounts.rows, jobs)
    comparisons = materialize(
        compare_pairs(
            materialize(generate_candidate_pairs(accounts.rows, account_sweeps)),
            accounts,
            account_sweeps,
        )
    )
    model = fit_link_model(comparisons, accounts.total)
    links = comparisons.withColumn("probability", model.probability()).where(
        col("probability") >= threshold
    )
    id_map = accounts.rows.selectExpr("id", "user_id", "target_user_id")
    link_details = links.join(id_map, "id").join(
        id_map.toDF(*(f"other_{name}" for name in id_map.columns)), "other_id"
    )
    components, _ = run_in_parallel(
        spark,
        lambda: connected_components(links.select("id", "other_id")),
        lambda: workspace.output.write(
            "account_links", link_details.drop("id", "other_id")
        ),
    )
    endpoints = links.selectExpr("explode(array(id, other_id)) AS id", "probability")
    max_probabilities = endpoints.groupBy("id").agg(
        expr("max(probability) AS probability")
    )
    members = checkpoint(components.join(id_map, "id").join(max_probabilities, "id"))
    aggregations = [
        "min(user_id) AS person_id",
        "count(user_id) AS account_count",
        "min(target_user_id) AS existing_id",
    ]
    clusters = with_group_totals(members, "id", ["component"], aggregations)
    return source_accounts.join(clusters, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(person_id, user_id) AS person_id",
        "coalesce(account_count, 1) AS account_count",
        "existing_id AS target_user_id",
        "probability",
    )
