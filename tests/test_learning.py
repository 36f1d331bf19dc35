"""Tests models against simple baselines on held-out jobs, and on datasets with little or no training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from deskferry.learning.jobs import (
    estimate_close_time,
    predict_query_type,
    predict_severity,
    suggest_assignee,
)
from deskferry.learning.models import NaiveBayesClassifier
from deskferry.specs import load_spec_sql
from tests.desks import make_small_dataset
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    get_broadcast_join_keys,
    run_sql,
    get_sample_dir,
    settings,
    collect_tuples,
    write_inputs,
)


def get_train_test_results(spark, predict_fn) -> tuple[pd.DataFrame, pd.DataFrame]:
    sample_dir = get_sample_dir("sf0.01")
    ground_truth = run_sql(
        sample_dir, f"FROM job JOIN ({load_spec_sql('job_times')}) ON id = job_id"
    ).to_pandas()
    scored = (
        predict_fn(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(ground_truth, on="job_id", validate="1:1")
    )
    assert len(scored) == len(ground_truth)
    return scored[scored.subset == "train"], scored[scored.subset == "test"]


def test_query_type_model_beats_majority_class_baseline(spark):
    train, test = get_train_test_results(spark, predict_query_type)
    baseline = (test.query_type_id == train.query_type_id.mode()[0]).mean()
    assert (test.predicted_id == test.query_type_id).mean() > baseline + 0.35


def test_severity_model_beats_majority_class_baseline_with_calibrated_confidence(spark):
    train, test = get_train_test_results(spark, predict_severity)
    accuracy = (test.predicted_id == test.severity_id).mean()
    assert accuracy > (test.severity_id == train.severity_id.mode()[0]).mean() + 0.2
    assert test.confidence.between(0, 1).all()
    assert test.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_assignee_suggestions_beat_top_three_frequency_baseline(spark):
    train, test = get_train_test_results(spark, suggest_assignee)
    suggestions = test[["first_id", "second_id", "third_id"]]
    baseline = test.assignee_id.isin(train.assignee_id.value_counts().index[:3]).mean()
    assert suggestions.eq(test.assignee_id, axis=0).any(axis=1).mean() > baseline + 0.35
    assert (suggestions.nunique(axis=1) == 3).all()
    assert suggestions.isin(set(train.assignee_id)).all(axis=None)


def test_close_time_model_beats_median_baseline(spark):
    train, test = get_train_test_results(spark, estimate_close_time)
    y_train, y_test = (
        np.log1p((split.closed_on - split.created_on).dt.total_seconds() / 3600)
        for split in (train, test)
    )
    assert (np.log1p(test.predicted_hours) - y_test).abs().mean() < 0.65 * (
        y_train.median() - y_test
    ).abs().mean()


def make_labelled_job(job_id: int, label: int, topic: str | None) -> dict:
    labels = dict.fromkeys(["query_type_id", "severity_id", "assignee_id"], label)
    dates = {"created": "2020-01-01", "closed": f"2020-01-0{label + 1}"}
    return {"id": job_id, "topic": topic, "status_id": 6} | labels | dates


@pytest.mark.parametrize(
    ("job", "proposal"),
    [
        (predict_query_type, [1]),
        (predict_severity, [1, 1.0]),
        (suggest_assignee, [1, None, None]),
        (estimate_close_time, [24]),
    ],
)
def test_model_is_fitted_on_training_split_only(spark, tmp_path, job, proposal):
    non_training_jobs = [
        make_labelled_job(5, 2, "held out"),
        make_labelled_job(-10, 2, "held out"),
        {"id": 2},
    ]
    expected_subsets = [(5, "test"), (-10, "test"), (2, "unlabelled")]
    untrained_df = job(
        spark,
        write_inputs(
            tmp_path / "none", **make_small_dataset() | {"job": non_training_jobs}
        ),
    )
    assert_rows_equal(
        untrained_df, [(*row, *[None] * len(proposal)) for row in expected_subsets]
    )
    trained_df = job(
        spark,
        write_inputs(
            tmp_path / "one",
            **make_small_dataset()
            | {"job": [*non_training_jobs, make_labelled_job(1, 1, None)]},
        ),
    )
    assert [list(row[2:]) for row in collect_tuples(trained_df)] == [
        pytest.approx(proposal)
    ] * 4


@pytest.mark.parametrize(
    "job", [predict_severity, suggest_assignee, estimate_close_time]
)
def test_predictions_are_complete_and_deterministic_on_edge_cases(spark, awkward, job):
    first_run = collect_tuples(job(spark, awkward))
    assert sorted(row[:1] for row in first_run) == collect_tuples(
        run_sql(awkward, "SELECT id FROM job ORDER BY id")
    )
    assert all(None not in row for row in first_run)
    assert_rows_equal(job(spark, awkward), first_run)


def test_model_learns_hundreds_of_labels_from_large_vocabulary(spark, tmp_path):
    # Each of 120,000 alphanumeric tokens identifies one of 300 query types. Each test job has just one such token.
    def make_tokens(job_index: int) -> list[str]:
        return [f"e{job_index}x{n}" for n in range(200)]

    train = [
        {
            "id": 5 * n + 1,
            "query_type_id": n % 300,
            "description": " ".join(make_tokens(n)),
        }
        for n in range(600)
    ]
    test = [
        {
            "id": 5 * n,
            "query_type_id": n % 300,
            "topic": f"error {make_tokens(n)[n % 200]}",
        }
        for n in range(600)
    ]
    source = write_inputs(
        tmp_path, job=train + test, query_type=[(n, None) for n in range(300)]
    )
    predictions_df = (
        predict_query_type(spark, source)
        .where("subset = 'test'")
        .select("job_id", "predicted_id")
    )
    assert_rows_equal(
        predictions_df, [(job["id"], job["query_type_id"]) for job in test]
    )


def test_predictions_are_unchanged_when_model_is_too_large_to_broadcast(spark, awkward):
    broadcast_rows = collect_tuples(predict_query_type(spark, awkward))
    with settings(spark, LARGE_DATA_SETTINGS):
        shuffled_df = predict_query_type(spark, awkward)
        assert get_broadcast_join_keys(shuffled_df) <= {"_hash"}
        assert_rows_equal(shuffled_df, broadcast_rows)


def test_large_model_still_broadcasts_frequent_words(spark):
    words_expr = "array('please', 'kind' || id % 3, 'rare' || id DIV 2) AS words"
    df = spark.range(20_000).selectExpr("id", "id % 9 AS label", words_expr)
    broadcast_model = NaiveBayesClassifier.fit(df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        split_model = NaiveBayesClassifier.fit(df)
        assert (
            broadcast_model.common is None
            and split_model.common.select("word").distinct().count() == 5
        )
        assert_rows_equal(
            split_model.predict(df, "id"),
            collect_tuples(broadcast_model.predict(df, "id")),
        )


def test_close_time_model_handles_high_cardinality_categories(spark, tmp_path):
    jobs = [
        make_labelled_job(n, 1 + n // 10 % 2 * 7, None) | {"query_type_id": n // 10}
        for n in range(30_000)
    ]
    source = write_inputs(tmp_path, job=[job | {"severity_id": None} for job in jobs])
    estimates = collect_tuples(
        estimate_close_time(spark, source).select("job_id", "predicted_hours")
    )
    assert all(
        hours > 120 if job_id // 10 % 2 else hours < 40 for job_id, hours in estimates
    )


def test_scoring_parallelism_scales_with_rows_and_labels(spark):
    df = spark.range(0, 12_000, 1, 1).selectExpr(
        "id", "id % 500 AS label", "array('w' || id % 500) AS words"
    )
    predictions = (
        NaiveBayesClassifier.fit(df)
        .predict(df, "id")
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (predictions.predicted_id == predictions.label).all()
    assert predictions.task.value_counts().max() * 500 < 550_000
