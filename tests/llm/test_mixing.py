"""Tests for data mixing against hand-computed targets and a reference that sorts each source by hash."""

from __future__ import annotations

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from deskferry.llm.mixing import cyclic_weights, named_weights, plan_mixture
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    get_largest_partition_share,
    collect_tuples,
)
from tests.llm.frames import assert_columns_preserved, create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, WORD_PATTERN


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus in which two thirds of the documents come from one source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'b', 'a') AS source", "id % 50 AS tokens"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # By weight alone, the 130 words would be split 50, 20, 10 and 50. Capping 'B' then pushes 'a' over its cap.
    word_counts = {"B": 2, "a": 8, "é": 70, None: 50}
    input_df = create_documents_df(
        spark,
        [
            (n, "w", None, source)
            for source, count in word_counts.items()
            for n in range(count)
        ],
    )
    mixture = plan_mixture(input_df, cyclic_weights([5, 2, 1]))
    totals_df = (
        mixture.shares()
        .groupBy("source", "source_size", F.round("target", 2))
        .sum("taken")
    )
    assert_rows_equal(
        totals_df,
        [("B", 2, 6, 6), ("a", 8, 24, 24), ("é", 70, 16.67, 17), (None, 50, 83.33, 83)],
    )
    mixed_df = mixture.apply(input_df)
    assert_rows_equal(
        mixed_df.groupBy("source").count(), [("B", 6), ("a", 24), ("é", 17), (None, 83)]
    )
    assert_columns_preserved(mixed_df, input_df)
    assert not re.search(
        r"Python|Arrow|Sort |Exchange hash", get_executed_plan(mixed_df)
    )


def test_sampling_threshold_matches_hash_sort_cutoff(spark, corpus, either_plan):
    shares_df = plan_mixture(
        corpus, named_weights({"a": 1, "b": 3}), size=col("tokens")
    ).shares()
    sorted_rows = shares_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    ).collect()
    for source, epochs in (("a", 0), ("b", 2)):
        source_rows = [row for row in sorted_rows if row.source == source]
        running_totals = accumulate(
            (row.size for row in source_rows),
            initial=epochs * source_rows[0].source_size,
        )
        assert sum(row.taken for row in source_rows) == min(
            running_totals, key=lambda total: abs(total - source_rows[0].target)
        )
        assert [row.copies for row in source_rows] == sorted(
            (row.copies for row in source_rows), reverse=True
        )
        assert {row.copies for row in source_rows} == {epochs, epochs + 1}
    assert get_largest_partition_share(shares_df) < 0.45


def test_smaller_mixture_is_subset_of_larger_regardless_of_partitioning(spark, corpus):
    small, large = (
        set(
            collect_tuples(
                plan_mixture(
                    df, named_weights({"a": 1}), fraction, size=col("tokens")
                ).apply(df)
            )
        )
        for df, fraction in ((corpus, 0.1), (corpus.repartition(3), 0.11))
    )
    assert small < large
    assert {source for _, source, _ in large} == {"a"}


def test_edge_case_rows_are_sized_and_duplicates_are_sampled_together(spark):
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, None, None, "wordless")
    ]
    rows += [(None, "two words", None, "")] * 4
    shares_df = plan_mixture(
        create_documents_df(spark, rows),
        named_weights({"": 1, "wordless": 1}),
        share=0.0002,
    ).shares()
    expected = [
        (n, len(WORD_PATTERN.findall(text or "")), 2 if n is None else 0)
        for n, text, _, _ in rows
    ]
    assert_rows_equal(shares_df.select("doc_id", "size", "taken"), expected)


def test_empty_input_returns_empty_mixture(spark):
    assert (
        plan_mixture(create_documents_df(spark, []), cyclic_weights([1]))
        .shares()
        .count()
        == 0
    )


def test_document_is_excluded_when_target_is_exactly_half_its_size(spark):
    input_df = create_documents_df(spark, [(1, "two words", None, "a")])
    sampled_sizes = [
        plan_mixture(input_df, cyclic_weights([1]), fraction).shares().first().taken
        for fraction in (0.5, 0.51)
    ]
    assert sampled_sizes == [0, 2]
