"""Tests one-to-one matching against a sequential augmenting-path reference. All accounts are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from deskferry import Setup
from deskferry.identity.pairing import (
    match_accounts_one_to_one,
    migrate_paired_accounts,
    pairing_ties,
)
from deskferry.operators import matching
from deskferry.operators.matching import match_by_keys, match_pairs
from deskferry.specs import load_spec_sql
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_largest_partition_share,
    run_sql,
    collect_tuples,
)

Weights = dict[tuple[int, int], int]


def heaviest(weights: Weights) -> int:
    """Return the maximum matching weight, applying the best augmenting path until none has a positive gain."""
    new_to_old: dict[int, int] = {}
    while True:
        gain_by_old = dict.fromkeys(
            {old for old, _ in weights} - set(new_to_old.values()), 0
        )
        best_paths, improved = {}, True
        while improved:
            improved = False
            for (old, new), weight in weights.items():
                if (
                    old in gain_by_old
                    and new_to_old.get(new) != old
                    and (gain_by_old[old] + weight,) > best_paths.get(new, ())[:1]
                ):
                    best_paths[new], improved = (gain_by_old[old] + weight, old), True
                    if new in new_to_old:
                        gain_by_old[new_to_old[new]] = (
                            best_paths[new][0] - weights[new_to_old[new], new]
                        )
        gain, new = max(
            (
                (gain, new)
                for new, (gain, _) in best_paths.items()
                if new not in new_to_old
            ),
            default=(0, 0),
        )
        if gain <= 0:
            return sum(weights[old, new] for new, old in new_to_old.items())
        old_to_new = {old: new for new, old in new_to_old.items()}
        while new is not None:
            new_to_old[new] = best_paths[new][1]
            new = old_to_new.get(new_to_old[new])


def find_connected_components(weights: Weights) -> dict[int, Weights]:
    """Return the edge weights of each connected component, keyed by its minimum old ID."""
    labels = {("old", old): old for old, _ in weights}
    changed = True
    while changed:
        previous_labels = dict(labels)
        for old, new in weights:
            labels["old", old] = labels["new", new] = min(
                labels["old", old], labels.get(("new", new), old)
            )
        changed = labels != previous_labels
    components = defaultdict(dict)
    for (old, new), weight in weights.items():
        components[labels["old", old]][old, new] = weight
    return components


def find_tied_ids(weights: Weights) -> set[int]:
    """Return the old IDs whose assignment (or lack of one) differs between maximum-weight matchings."""

    def max_weight_without(component: Weights, old: int, new: int | None) -> int:
        return heaviest(
            {
                pair: weight
                for pair, weight in component.items()
                if pair[0] != old and pair[1] != new
            }
        )

    optimal_counts = Counter()
    for component in find_connected_components(weights).values():
        max_weight, choices = heaviest(component), component | {
            (old, None): 0 for old, _ in component
        }
        optimal_counts.update(
            old
            for (old, new), weight in choices.items()
            if weight + max_weight_without(component, old, new) == max_weight
        )
    return {old for old, count in optimal_counts.items() if count > 1}


def assert_max_weight_matching(matches: list[tuple], weights: Weights) -> None:
    assert all(weights[old, new] == weight for old, new, weight in matches)
    assert (
        len({old for old, *_ in matches})
        == len({new for _, new, _ in matches})
        == len(matches)
    )
    assert sum(weight for *_, weight in matches) == sum(
        map(heaviest, find_connected_components(weights).values())
    )


def test_match_pairs_finds_max_weight_matching_on_many_small_graphs(spark):
    rng, weights = random.Random(0), {}
    for base in range(-1000, 2000, 10):
        old_ids, new_ids = (range(base, base + rng.randint(1, 4)) for _ in range(2))
        weights |= {
            (old, new): rng.randint(1, 3)
            for old in old_ids
            for new in new_ids
            if rng.random() < 0.6
        }
    invalid_rows = [(None, 5, 3), (5, None, 3), (5, 5, None), (6, 6, 0), (7, 7, -2)]
    rows = [
        *((*pair, weight) for pair, weight in weights.items()),
        *((*pair, 1) for pair in weights),
        *invalid_rows,
    ]
    assert_max_weight_matching(
        collect_tuples(
            match_pairs(create_df(spark, "old_id long, new_id long, weight int", rows))
        ),
        weights,
    )


def test_giant_component_is_matched_without_skew_or_enumerating_pairs(
    spark, as_if_large, monkeypatch
):
    captured_bids = []
    original_award = matching._award
    monkeypatch.setattr(
        matching,
        "_award",
        lambda bids, rest: captured_bids.append(bids) or original_award(bids, rest),
    )
    # 600 million candidate pairs. Every second target user also matches one source account on login.
    source_df = spark.range(30_000).selectExpr(
        "id", "'desk@college.example' AS mail", "id AS login"
    )
    target_df = spark.range(20_000).selectExpr(
        "id", "'desk@college.example' AS mail", "IF(id % 2 = 0, 29999 - id, NULL)"
    )
    matched_df = match_by_keys(
        source_df, target_df.toDF(*source_df.columns), ["mail"], {"login": 2}
    )
    totals_df = matched_df.selectExpr(
        "count(1)",
        "count(DISTINCT new_id)",
        "count(new_id)",
        "sum(weight)",
        "max(group_id)",
    )
    assert_rows_equal(totals_df, [(30_000, 20_000, 20_000, 40_000, 0)])
    assert (
        len(captured_bids) <= 4 and get_largest_partition_share(captured_bids[0]) < 0.3
    )


def test_account_matching_maximizes_weight_per_component(spark, awkward):
    weights = {
        (old, new): weight
        for old, new, weight in collect_tuples(
            run_sql(awkward, load_spec_sql("weighted_candidates"))
        )
    }
    actual = match_accounts_one_to_one(spark, awkward).collect()
    assert_max_weight_matching(
        [row[:3] for row in actual if row.new_id is not None], weights
    )
    component_by_old = {
        old: (min_id, heaviest(edges))
        for min_id, edges in find_connected_components(weights).items()
        for old, _ in edges
    }
    candidate_counts = Counter(old for old, _ in weights)
    accounts = collect_tuples(run_sql(awkward, "SELECT user_id FROM tg_user"))
    expected = [
        (old, candidate_counts[old], *component_by_old.get(old, (old, 0)))
        for (old,) in accounts
    ]
    assert sorted((row.old_id, *row[3:]) for row in actual) == sorted(expected)


def test_empty_input_produces_no_matches(spark, empty):
    assert match_accounts_one_to_one(spark, empty).count() == 0
    assert pairing_ties(spark, empty).count() == 0


def test_paired_account_joins_do_not_drop_or_duplicate_jobs(spark, awkward, tmp_path):
    issues_df = migrate_paired_accounts(spark, Setup(awkward, output=str(tmp_path)))
    pairs_sql = f"read_parquet('{tmp_path}/account_users.parquet/*.parquet')"
    columns = [
        "job_id",
        "tracker_id",
        "project_id",
        "status_id",
        "priority_id",
        "author_id",
        "assigned_to_id",
    ]
    baseline_sql = f"({load_spec_sql('target_issues')})"
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY issue.id), {', '.join(f'issue.{name}' for name in columns)}
        FROM {baseline_sql} issue JOIN job ON job.id = job_id
        JOIN {pairs_sql} author ON (author.old_id, author.new_id) = (logger_id, author_id)
        JOIN {pairs_sql} assignee ON (assignee.old_id, assignee.new_id) = (assignee_id, assigned_to_id)
    """
    actual = collect_tuples(issues_df.select("id", *columns))
    assert_rows_equal(run_sql(awkward, expected_sql), actual)
    assert_rows_equal(
        run_sql(
            awkward, f"SELECT DISTINCT {', '.join(columns[:5])} FROM {baseline_sql}"
        ),
        [r[1:6] for r in actual],
    )


def test_marks_rows_that_differ_between_optimal_matchings_as_tied(spark):
    rng = random.Random(1)
    schema = "id long, mail long, phone long, login long"

    def make_random_rows(base: int) -> list[tuple]:
        keys = [None, base, base + 1, base + 2]
        return [(base + n, *rng.choices(keys, k=3)) for n in range(rng.randint(1, 4))]

    source_rows, target_rows = (
        [row for base in range(-500, 1500, 10) for row in make_random_rows(base)]
        for _ in range(2)
    )
    weights = {}
    for old, *source_keys in source_rows:
        for new, *target_keys in target_rows:
            same_mail, same_phone, same_login = (
                a is not None and a == b for a, b in zip(source_keys, target_keys)
            )
            if same_mail or same_phone:
                weights[old, new] = 1 + same_login
    input_dfs = (create_df(spark, schema, rows) for rows in (source_rows, target_rows))
    matched_df = match_by_keys(
        *input_dfs, ["mail", "phone"], {"login": 1}, mark_ties=True
    )
    tied_ids = find_tied_ids(weights)
    assert_rows_equal(
        matched_df.select("old_id", "tied"),
        [(old, old in tied_ids) for old in {old for old, _ in weights}],
    )
    assert 50 < len(tied_ids) < len({old for old, _ in weights}) - 50


def test_tied_accounts_match_exhaustive_search(spark, awkward):
    weights = {
        (old, new): weight
        for old, new, weight in collect_tuples(
            run_sql(awkward, load_spec_sql("weighted_candidates"))
        )
    }
    actual_df = pairing_ties(spark, awkward).select("old_id", "tied")
    tied_ids = find_tied_ids(weights)
    assert_rows_equal(
        actual_df, [(old, old in tied_ids) for old in {old for old, _ in weights}]
    )
    assert tied_ids
