"""Spark jobs that fit a model and score every row of the source ``job`` table.

Labelled rows whose id is divisible by 5 are held out as 'test', so that prediction quality can be
evaluated from the output. The remaining labelled rows are 'train', and only those are used for fitting.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskferry.audits.profiles import with_seconds_to_close
from deskferry.concurrency import run_in_parallel
from deskferry.learning.models import (
    LabelRanker,
    NaiveBayesClassifier,
    predict_smoothed_means,
    calibrate_confidence,
)
from deskferry.operators.joins import lookup_join, repartition_if_small
from deskferry.operators.rows import filter_any_of
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

SPLIT_EXPR = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS subset"
IS_TRAIN = "subset = 'train'"
WORD_DELIMITER_PATTERN = r"[^a-z0-9\p{L}\p{M}]+"


def _with_label(jobs: DataFrame, column: str, valid_ids: DataFrame) -> DataFrame:
    """Add ``label``: the column's value if it is in ``valid_ids``, otherwise null."""
    labels = materialize(valid_ids.toDF(column)).selectExpr(
        column, f"{column} AS label"
    )
    return lookup_join(jobs, "id", {column: labels}, "left")


def _filter_train_split(examples: DataFrame) -> DataFrame:
    return examples.where(IS_TRAIN)


def _build_tokenized_examples(
    jobs: DataFrame, column: str, valid_ids: DataFrame
) -> DataFrame:
    """Return each job with its label and ``words``: its full topic and description, tokenized and deduplicated per field."""
    topic_tokens, description_tokens = (
        f"array_distinct(split(lower(coalesce({text_column}, '')), r'{WORD_DELIMITER_PATTERN}'))"
        for text_column in ("topic", "description")
    )
    labelled = _with_label(repartition_if_small(jobs), column, valid_ids)
    return labelled.selectExpr(
        "id AS job_id",
        SPLIT_EXPR,
        "label",
        f"concat({topic_tokens}, {description_tokens}) AS words",
    )


def predict_query_type(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Predict a query type from each job's text, for jobs that would be dropped because they have no tracker."""
    jobs, query_types = Workspace(spark, where).source.open("job", "query_type")
    examples = _build_tokenized_examples(
        jobs, "query_type_id", query_types.select("id")
    )
    predictions = NaiveBayesClassifier.fit(_filter_train_split(examples)).predict(
        examples, "job_id"
    )
    return predictions.selectExpr("job_id", "subset", "predicted_id")


def predict_severity(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Predict a severity from each job's text, for jobs whose severity does not map to a priority."""
    workspace = Workspace(spark, where)
    jobs, severities = workspace.source.open("job", "severity")
    mapped_severity_ids = filter_any_of(
        severities, "name", workspace.rules.priority_labels
    ).select("id")
    examples = _build_tokenized_examples(jobs, "severity_id", mapped_severity_ids)
    # Fit a second model with a quarter of the training set held out, to estimate accuracy for calibration.
    train_df = _filter_train_split(examples)
    is_holdout = expr("pmod(xxhash64(job_id), 4) = 0")
    fit_tasks = [
        partial(NaiveBayesClassifier.fit, df)
        for df in (train_df, train_df.where(~is_holdout))
    ]
    model, calibration_model = run_in_parallel(spark, *fit_tasks)
    holdout_predictions = calibration_model.predict(
        train_df.where(is_holdout), "job_id"
    )
    return calibrate_confidence(
        model.predict(examples, "job_id"), holdout_predictions
    ).drop("label")


def suggest_assignee(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Suggest the top three assignees for each job from its sweep's assignments, since unassigned jobs are dropped."""
    jobs, accounts = Workspace(spark, where).source.open("job", "tg_user")
    labelled = _with_label(jobs, "assignee_id", accounts.select("user_id"))
    examples = materialize(
        labelled.selectExpr("id AS job_id", SPLIT_EXPR, "label", "sweep_id AS context")
    )
    rank_names = ("first", "second", "third")
    suggestions = LabelRanker.fit(
        _filter_train_split(examples), len(rank_names)
    ).predict(examples, "job_id")
    rank_exprs = [
        f"get(shortlist, {index}) AS {rank_name}_id"
        for index, rank_name in enumerate(rank_names)
    ]
    return suggestions.selectExpr("job_id", "subset", *rank_exprs)


def estimate_close_time(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Estimate the hours to close from query type and severity, for closed jobs without a valid date."""
    workspace = Workspace(spark, where)
    with_durations = with_seconds_to_close(workspace.source["job"], workspace.rules)
    feature_columns = ["query_type_id", "severity_id"]
    # Durations span orders of magnitude, so model the effects as additive on a log scale.
    labelled = with_durations.selectExpr("*", "log1p(seconds_to_close / 3600) AS label")
    examples = materialize(
        labelled.selectExpr("id AS job_id", SPLIT_EXPR, "label", *feature_columns)
    )
    predictions = predict_smoothed_means(examples, "job_id", feature_columns, IS_TRAIN)
    return predictions.selectExpr(
        "job_id",
        "subset",
        "IF(prediction < 0, 0, expm1(prediction)) AS predicted_hours",
    )
