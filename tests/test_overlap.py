"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from deskferry.operators.joins import grid_join
from deskferry.operators.overlap import (
    generate_candidate_pairs,
    jaccard_similarity_join,
)
from deskferry.scratch import materialize
from tests.helpers import assert_rows_equal, create_df, get_largest_partition_share


def make_word_rows(rng: random.Random, count: int) -> list[tuple]:
    """Build word sets with Zipf-distributed word frequencies, plus duplicate, empty and null sets."""
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / n for n in range(1, 41)]
    word_sets = [
        rng.choices(vocabulary, weights, k=rng.randint(1, 9)) for _ in range(count)
    ]
    return list(
        enumerate(
            [*word_sets, *[["w1", "w0"]] * 300, None, [], [None], ["w0", None]], -5
        )
    )


@pytest.mark.parametrize(
    ("threshold", "common"),
    [(Fraction(3, 5), 16), (Fraction(1, 3), 0), (Fraction(1), 1000)],
)
def test_returns_each_similar_pair_exactly_once(spark, threshold, common):
    left_rows, right_rows = (
        make_word_rows(random.Random(seed), 250) for seed in range(2)
    )
    word_sets = [
        [(n, set(words) - {None}) for n, words in side if any(words or [])]
        for side in (left_rows, right_rows)
    ]
    scored_pairs = [
        (n, m, len(a & b), Fraction(len(a & b), len(a | b)))
        for n, a in word_sets[0]
        for m, b in word_sets[1]
    ]
    scored_pairs = sorted(
        (row for row in scored_pairs if row[3] >= threshold), key=lambda row: row[3]
    )
    max_similarity = {n: similarity for n, _, _, similarity in scored_pairs}
    input_dfs = (
        create_df(spark, "id long, words array<string>", rows)
        for rows in (left_rows, right_rows)
    )
    pairs_df = (
        jaccard_similarity_join(*input_dfs, threshold, common).with_best().pairs()
    )
    expected = [
        (n, m, overlap, float(similarity), similarity == max_similarity[n])
        for n, m, overlap, similarity in scored_pairs
    ]
    assert_rows_equal(
        pairs_df.select("left_id", "right_id", "shared_words", "similarity", "best"),
        expected,
    )


def test_words_common_to_all_sets_generate_no_candidate_pairs(spark):
    content_expr = "struct(array('general', 'wave', 'a' || id DIV 2, 'b' || id DIV 2, 'c' || id) AS words) AS content"
    sets_df = spark.range(20_000).selectExpr(
        "id AS set_id", "id % 2 = 0 AS is_left", content_expr
    )
    assert generate_candidate_pairs(sets_df, Fraction(3, 5)).count() <= 2 * 20_000


def test_grid_join_distributes_key_skewed_on_both_sides(spark, as_if_large):
    left_df, right_df = (
        materialize(spark.range(900).selectExpr(f"id AS {side}", "id DIV 800 AS key"))
        for side in "ab"
    )
    joined_df = grid_join(left_df, "a", right_df, "b", "key")
    assert_rows_equal(
        joined_df.selectExpr("count(1)", "count(DISTINCT a, b)"), [(650_000, 650_000)]
    )
    assert get_largest_partition_share(joined_df) < 0.4


def test_rejects_out_of_range_threshold(spark):
    empty_df = create_df(spark, "id long, words array<string>", [])
    with pytest.raises(ValueError, match="threshold"):
        jaccard_similarity_join(empty_df, empty_df, Fraction(0))


def test_finds_nearest_match_among_duplicates_without_enumerating_pairs(
    spark, as_if_large
):
    # Enumerating all matches would produce 1.2 billion pairs.
    left_df = spark.range(30_000).selectExpr(
        "id", "array('wave', 'two', 'north') AS words"
    )
    right_df = spark.range(40_000).selectExpr(
        "id", "array('two', 'wave', IF(id % 4 = 3, 'north', NULL)) AS words"
    )
    nearest_df = jaccard_similarity_join(left_df, right_df, Fraction(3, 5)).nearest()
    summary_df = nearest_df.groupBy(
        "right_id", "similarity", "ties", "candidates"
    ).count()
    assert_rows_equal(summary_df, [(3, 1.0, 10_000, 40_000, 30_000)])
    assert get_largest_partition_share(nearest_df) < 0.5
