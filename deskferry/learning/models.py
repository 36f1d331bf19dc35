"""Models fitted from counts and sums in a small, fixed number of passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    lookup_join,
    salted_join,
    get_task_count,
)
from deskferry.scratch import materialize, materialize_with_metrics

# Log-probabilities are summed as integer multiples of this unit, so the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-20
# Highest confidence bin. Each successive bin reduces the model's error probability by about a third.
_CALIBRATION_STEPS = 40
# Upper bound on the size of one row in the weights table.
_BYTES_PER_WEIGHT = 48
# Approximate maximum number of scores aggregated per task, with one score per row and label.
SCORES_PER_TASK = 500_000


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")


def _log(value: str) -> str:
    return f"bigint(ln({value}) / {_FIXED_POINT_UNIT})"


def _explode_hashed_words(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``words`` into hashed tokens, adding one empty-string sentinel token per input row."""
    words = df.selectExpr(
        *passthrough_columns,
        "explode(concat(array(''), array_remove(words, ''))) AS word",
    )
    return words.withColumn("word", xxhash64("word"))


def _split_weights_by_frequency(
    weights: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split the weights into rare words and as many frequent words as fit in a broadcast (None if not split)."""
    max_broadcast_rows = (
        get_broadcast_threshold(weights.sparkSession) // _BYTES_PER_WEIGHT
    )
    if max_broadcast_rows <= 0 or fits_broadcast(weights):
        return weights.drop("uses"), None
    # Eight buckets per doubling of word frequency gives at most a few hundred buckets to collect.
    bucketed = with_group_totals(
        weights, "candidate", ["word"], ["int(8 * log2(sum(uses))) AS grade"]
    ).drop("uses")
    bucketed = materialize(bucketed)
    bucket_sizes = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    broadcast_buckets = [
        bucket
        for (bucket, _), running_total in zip(
            bucket_sizes, accumulate(size for _, size in bucket_sizes)
        )
        if running_total <= max_broadcast_rows
    ]
    is_common = col("grade").isin(broadcast_buckets)
    return bucketed.where(~is_common).drop("grade"), materialize(
        bucketed.where(is_common).drop("grade").repartition(1)
    )


@dataclass(frozen=True)
class NaiveBayesClassifier:
    """Naive Bayes classifier over a ``words`` column, with no limit on vocabulary size or label count.

    With add-one smoothing, a word's probability given a label is ``(count + 1) / size``, where ``size`` is
    the label's token count plus the vocabulary size, so only observed word-label pairs need a ``weight``.
    The empty-string sentinel holds each label's prior and its ``cost`` per in-vocabulary word. One
    extra row per word, with a null ``candidate`` label, is used to count a document's in-vocabulary words.

    If the weights are too large to broadcast, those of the most frequent words are split out as ``common``.
    These are broadcast and summed within each document's partition, so only rare words need a shuffle join.
    """

    weights: DataFrame
    common: DataFrame | None = None
    label_count: int = 1

    @classmethod
    def fit(cls, train_df: DataFrame) -> NaiveBayesClassifier:
        """Fit the model to predict the integer ``label`` column."""
        counts = materialize(
            _explode_hashed_words(train_df, "label").groupBy("word", "label").count()
        )
        is_prior = "word = xxhash64('')"
        word_counts = counts.where(f"NOT {is_prior}")
        vocabulary = word_counts.select("word").distinct()
        label_totals = counts.groupBy("label").agg(
            expr(f"sum(IF({is_prior}, count, 0)) AS examples"),
            expr(f"sum(IF({is_prior}, 0, count)) AS uses"),
        )
        priors = label_totals.withColumn(
            "known", vocabulary.selectExpr("count(1)").scalar()
        ).selectExpr(
            "xxhash64('')",
            "label",
            _log("examples"),
            _log("greatest(uses + known, 1)"),
            "examples",
        )
        weights = priors.union(
            word_counts.selectExpr("word", "label", _log("count + 1"), "0L", "count")
        )
        weights = weights.union(vocabulary.selectExpr("word", "NULL", "1L", "0L", "0L"))
        weights = weights.toDF("word", "candidate", "weight", "cost", "uses")
        weights, metrics = materialize_with_metrics(
            materialize, weights, labels=f"count_if({is_prior})"
        )
        return cls(*_split_weights_by_frequency(weights), metrics["labels"])

    def _weigh(
        self, df: DataFrame, row_id: str, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Join each word to its weights, partitioning by ``row_id`` and scaling the partition count to the scores."""
        num_partitions = max(
            get_task_count(df.sparkSession),
            df.count() * (self.label_count + 1) // SCORES_PER_TASK + 1,
        )
        words = _explode_hashed_words(df, *passthrough_columns)
        partitioned_words = _explode_hashed_words(
            df.repartition(num_partitions, row_id), *passthrough_columns
        )
        if self.common is None and fits_broadcast(self.weights):
            return lookup_join(
                partitioned_words, row_id, {"word": self.weights}, "left"
            )
        if self.common is None:
            return lookup_join(
                words, row_id, {"word": self.weights}, "left"
            ).repartition(num_partitions, row_id)
        common_weights = broadcast(self.common)
        rare_words = lookup_join(
            materialize(words.join(common_weights, "word", "left_anti")),
            row_id,
            {"word": self.weights},
            "left",
        )
        return partitioned_words.join(common_weights, "word").unionByName(
            rare_words.repartition(num_partitions, row_id)
        )

    def predict(self, df: DataFrame, row_id: str) -> DataFrame:
        """Replace ``words`` with ``predicted_id`` and its confidence bin, ``sureness``; both are null without training data."""
        passthrough_columns = [name for name in df.columns if name != "words"]
        weighted_words = self._weigh(df, row_id, passthrough_columns)
        candidate_totals = weighted_words.groupBy(
            *passthrough_columns, "candidate"
        ).agg(expr("sum(weight) AS weight"), expr("sum(cost) AS cost"))
        row_window = f"OVER (PARTITION BY `{row_id}`)"
        known_word_count = (
            f"coalesce(max(IF(candidate IS NULL, weight, NULL)) {row_window}, 0)"
        )
        scored = candidate_totals.selectExpr(
            "*",
            f"IF(candidate IS NULL, NULL, weight - {known_word_count} * cost) AS score",
        )
        error_probability = f"1 - 1 / sum(exp((score - best) * {_FIXED_POINT_UNIT}))"
        return (
            scored.selectExpr("*", f"max(score) {row_window} AS best")
            .groupBy(*passthrough_columns)
            .agg(
                expr("min(IF(score = best, candidate, NULL)) AS predicted_id"),
                expr(
                    f"IF(count(score) = 0, NULL, int(least(-2 * log2({error_probability}), {_CALIBRATION_STEPS}))) AS sureness"
                ),
            )
        )


def calibrate_confidence(
    predictions: DataFrame, holdout_predictions: DataFrame
) -> DataFrame:
    """Replace ``sureness`` with ``confidence``: the accuracy of the holdout predictions in the same bin.

    Naive Bayes is too overconfident for its raw probabilities to be useful. The holdout rows must
    have a ``label`` and be excluded from their model's training data. Sparse bins are smoothed
    towards the overall accuracy, which is 1 if no holdout prediction was wrong.
    """
    by_bin = holdout_predictions.where("sureness IS NOT NULL").groupBy("sureness")
    correct_counts, total_counts = ([0] * (_CALIBRATION_STEPS + 1) for _ in range(2))
    for bin_index, correct, total in by_bin.agg(
        expr("count_if(predicted_id = label)"), expr("count(1)")
    ).collect():
        correct_counts[bin_index], total_counts[bin_index] = correct, total
    overall_accuracy = (sum(correct_counts) + 1) / (sum(total_counts) + 1)
    bin_accuracies = ", ".join(
        f"{(correct + 2 * overall_accuracy) / (total + 2)}D"
        for correct, total in zip(correct_counts, total_counts)
    )
    return predictions.selectExpr(
        "* EXCEPT (sureness)", f"get(array({bin_accuracies}), sureness) AS confidence"
    )


def predict_smoothed_means(
    df: DataFrame,
    row_id: str,
    feature_columns: Sequence[str],
    is_train: str,
    prior_weight: int = 5,
) -> DataFrame:
    """Add ``prediction``: the smoothed mean ``label`` of the training rows with the same feature values.

    ``prior_weight`` is a pseudo-count that shrinks sparse feature combinations towards the additive
    per-feature estimate, and rare feature values towards the global mean. Features may have any
    cardinality and may be null. The prediction is null if there is no training data.
    """
    keys = [f"_{column}" for column in feature_columns]
    keyed = df.selectExpr(
        "*",
        *(
            f"coalesce(string({column}), '') AS {key}"
            for column, key in zip(feature_columns, keys)
        ),
    )
    keyed = keyed.withColumn("_cell", concat_ws("/", *keys))
    # Cast to decimal so that the sum is independent of summation order.
    train_label = f"IF({is_train}, CAST(label AS decimal(18, 9)), NULL)"
    agg_exprs = expr(f"count({train_label}) AS n"), expr(
        f"coalesce(sum({train_label}), 0) AS total"
    )
    cell_stats = keyed.groupBy("_cell", *keys).agg(*agg_exprs)
    cell_stats, metrics = materialize_with_metrics(
        materialize, cell_stats, mean="double(try_divide(sum(total), sum(n)))"
    )
    if metrics["mean"] is None:
        return df.selectExpr("*", "double(NULL) AS prediction")
    global_mean = f"({metrics['mean']}D)"
    for key in keys:
        effect = f"(sum(total) - sum(n) * {global_mean}) / (sum(n) + {prior_weight}) AS effect{key}"
        cell_stats = with_group_totals(cell_stats, "_cell", [key], [effect])
    prior_mean = " + ".join([global_mean, *(f"effect{key}" for key in keys)])
    predictions = cell_stats.selectExpr(
        "_cell",
        f"(total + {prior_weight} * ({prior_mean})) / (n + {prior_weight}) AS prediction",
    )
    return lookup_join(keyed, row_id, {"_cell": materialize(predictions)}).drop(
        "_cell", *keys
    )


@dataclass(frozen=True)
class LabelRanker:
    """Rank the top-k labels for each value of a ``context`` column, with no limit on the cardinality of either.

    A label's score is its count in the context plus ``prior_weight`` times its global relative
    frequency, so sparse contexts fall back to the most frequent labels overall.
    """

    by_context: DataFrame
    overall: list[int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, top_k: int, prior_weight: int = 30
    ) -> LabelRanker:
        counts, metrics = materialize_with_metrics(
            materialize, train_df.groupBy("context", "label").count(), rows="sum(count)"
        )
        label_totals = counts.groupBy("label").agg(expr("sum(count) AS total"))
        global_top_labels = [
            row.label
            for row in label_totals.orderBy(desc("total"), "label").take(top_k)
        ]
        context_counts = counts.where("context IS NOT NULL")
        # A label never observed in a context can only reach its top k if it is in the global top k.
        fallback_candidates = (
            context_counts.select("context")
            .distinct()
            .select("context", explode(_long_array_literal(global_top_labels)), lit(0))
        )
        candidates = (
            context_counts.union(fallback_candidates)
            .groupBy("context", "label")
            .agg(expr("sum(count) AS count"))
        )
        score = f"count + {prior_weight} * total / {metrics['rows'] or 1}"
        rank_expr = f"row_number() OVER (PARTITION BY context ORDER BY {score} DESC, label) AS place"
        ranked = salted_join(
            materialize(candidates), "context", label_totals, "label"
        ).selectExpr("context", "label", rank_expr)
        shortlist = expr(
            "sort_array(collect_list(struct(place, label))).label AS shortlist"
        )
        return cls(
            materialize(
                ranked.where(f"place <= {top_k:d}").groupBy("context").agg(shortlist)
            ),
            global_top_labels,
        )

    def predict(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``shortlist``: the top-k labels, most likely first."""
        joined = lookup_join(df, row_id, {"context": self.by_context}, "left")
        return joined.withColumn(
            "shortlist", coalesce("shortlist", _long_array_literal(self.overall))
        )
