"""Toxicity scoring with two Kneser-Ney bigram models (toxic and ordinary text) that share backoff counts.

Two independent models would disagree on every rare word and on the mix of topics and languages
in their samples, and that noise would outweigh the signal from a few insults. Each bigram count and
continuation count (the number of distinct words preceding a word) is therefore split into three parts:

* up to ``discount`` of the pooled count goes to the next lower order, so rare counts back off entirely;
* a class's excess over the discount plus ``tolerance`` times the other class's rate is class-specific;
* the remainder is shared equally by both models.

A bigram is counted once per text, and is skipped inside a five-word shingle that another text of the same
class has already contributed. Every text is used, but near-duplicates and shared footers count only once.

Both models are proper distributions, and differ only where the classes clearly do. A text's ``margin``
is its per-word log-likelihood ratio, which logistic calibration converts to a score.

Words are lowercased runs of letters and digits. Edge cases: null text is treated as empty, and a text
without words has margin 0 and score 0. Texts are not truncated, and rows are scored independently.
Labels other than 0 and 1 are ignored, and training texts are deduplicated. Unless both classes have
an example with words, every text scores 0. A score equal to the threshold is toxic. Other columns
are never read, regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    xxhash64,
)

from deskferry.concurrency import run_in_parallel
from deskferry.llm.arrays import (
    TextBuffer,
    WordHashes,
    binary_array,
    release_memory,
    mix64,
    span_hashes,
)
from deskferry.llm.fingerprints import BottomKSketcher
from deskferry.llm.sampling import sample_per_label
from deskferry.operators.joins import repartition_if_small
from deskferry.scratch import materialize

# Minimum size charged to the training budget per document, so the budget also bounds the document count.
MIN_DOCUMENT_BYTES = 256
# Added to each text's word count when computing the margin, so one unusual word can't dominate a short text.
NEUTRAL_WORDS = 50
# Additive smoothing pseudocount for the unigram model. All out-of-vocabulary words are treated as one word.
BASE_COUNT = 0.5
PASSAGE_WORDS = 5
CHUNK_BYTES = 1 << 20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SCORE_SCHEMA = "n_words long, ordinary_log_likelihood double, toxic_log_likelihood double, margin double, score double"


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


class _Bigrams(NamedTuple):
    """Per-word arrays: hashes of the word, the previous word (0 at the start) and the bigram, plus the text index."""

    word: np.ndarray
    history: np.ndarray
    bigram: np.ndarray
    owner: np.ndarray


def _iter_bigrams(
    column: pa.Array, chunk_bytes: int | None
) -> Iterator[tuple[slice, _Bigrams]]:
    """Yield consecutive row slices with their bigrams. If ``chunk_bytes`` is set, long texts are split into chunks."""
    buffer, last_word = TextBuffer.of(column), 0
    whole_row_chunks = (
        (rows, buffer.rows(rows), 0) for rows in buffer.slices(CHUNK_BYTES)
    )
    for rows, chunk, start in (
        buffer.chunks(chunk_bytes) if chunk_bytes else whole_row_chunks
    ):
        texts = TextBuffer.of(pc.utf8_lower(binary_array(*chunk).view(pa.string())))
        word_mask = _IS_WORD_BYTE[texts.data]
        # These UTF-8 lead bytes start the punctuation and symbols in Latin-1 and in U+2000 to U+2FFF.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        words = WordHashes.of(texts, word_mask)
        history = np.concatenate([np.zeros(1, np.uint64), words.hashes])
        history[words.offsets[:-1]] = last_word if start else 0
        last_word = history[-1]
        hashes = (words.hashes, history[:-1], mix64(history[:-1]) + words.hashes)
        yield rows, _Bigrams(
            *(hashed.view(np.int64) for hashed in hashes), words.owners()
        )
    release_memory()


class _LookupTable(NamedTuple):
    """Numeric rows indexed by sorted keys. The last row of ``values`` is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        left, right = (
            np.searchsorted(self.keys, unique_keys, side) for side in ("left", "right")
        )
        return self.values[np.where(right > left, left, -1)[inverse]]


def _collect_lookup_table(df: DataFrame, default: list[float]) -> _LookupTable:
    keys, *values = (column.to_numpy() for column in df.toArrow().columns)
    order = np.argsort(keys)
    return _LookupTable(
        keys[order],
        np.vstack([np.column_stack(values)[order], default]).astype(np.float32),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and toxic language models, as lookup tables with a column per class, and the score calibration."""

    words: _LookupTable
    bigrams: _LookupTable
    histories: _LookupTable
    slope: float = 0.0
    intercept: float = -np.inf

    def probabilities(
        self, word: np.ndarray, history: np.ndarray, bigram: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each word given its history, under the ordinary and the toxic model."""
        totals = self.histories.look_up(history).astype(np.float64)
        backoff_mass = totals[:, :1]
        retained_mass = totals[:, 1:]
        return (
            self.bigrams.look_up(bigram) + backoff_mass * self.words.look_up(word)
        ) / (retained_mass + backoff_mass)

    def assess_batch(
        self, column: pa.Array, chunk_bytes: int = CHUNK_BYTES
    ) -> pa.Array:
        word_counts = np.zeros(len(column), np.int64)
        log_likelihoods = np.zeros((2, len(column)))
        for rows, (*hashes, text_index) in _iter_bigrams(column, chunk_bytes):
            size = rows.stop - rows.start
            word_counts[rows] += np.bincount(text_index, minlength=size)
            log_likelihoods[:, rows] += [
                np.bincount(text_index, log_probs, size)
                for log_probs in np.log(self.probabilities(*hashes)).T
            ]
        margins = (log_likelihoods[1] - log_likelihoods[0]) / (
            word_counts + NEUTRAL_WORDS
        )
        scores = np.where(
            word_counts > 0, _sigmoid(self.slope * margins + self.intercept), 0.0
        )
        names = [field.split()[0] for field in _SCORE_SCHEMA.split(",")]
        return pa.StructArray.from_arrays(
            [
                word_counts,
                *(log_likelihoods / np.maximum(word_counts, 1)),
                margins,
                scores,
            ],
            names,
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, both per-word log-likelihoods, ``margin``, and a ``score`` from 0 to 1."""

        @arrow_udf(_SCORE_SCHEMA)
        def toxicity(column: pa.Array) -> pa.Array:
            return self.assess_batch(column)

        return toxicity(_sanitize_text(text))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each bigram in each text.

    ``closes`` and ``opens`` are the hashes of the shingles that end and start with the bigram,
    or null where the shingle would extend beyond the text.
    """
    for batch in batches:
        for rows, bigrams in _iter_bigrams(batch["text"], None):
            _, first_indices = np.unique(
                bigrams.bigram + bigrams.owner, return_index=True
            )
            hashes = {
                name: getattr(bigrams, name)[first_indices]
                for name in ("word", "history", "bigram")
            }
            for name, starts in (
                ("closes", first_indices + 1 - PASSAGE_WORDS),
                ("opens", first_indices - 1),
            ):
                low, high = (
                    np.clip(index, 0, len(bigrams.word) - 1)
                    for index in (starts, starts + PASSAGE_WORDS - 1)
                )
                in_bounds = (high - low == PASSAGE_WORDS - 1) & (
                    bigrams.owner[low] == bigrams.owner[high]
                )
                shingle_hashes = span_hashes(
                    bigrams.word.view(np.uint64), low, high + 1
                )
                hashes[name] = pa.array(shingle_hashes.view(np.int64), mask=~in_bounds)
            text_metadata = {
                name: batch[name][rows].take(bigrams.owner[first_indices])
                for name in ("label", "aside", "draw")
            }
            yield pa.record_batch(hashes | text_metadata)


def _count_bigrams(texts: DataFrame, count_conditions: dict[str, str]) -> DataFrame:
    """Count the texts that match each condition per bigram, deduplicating repeated shingles.

    An occurrence counts only if its text ranks first by hash, within its class, for both of its shingles.
    """
    schema = "word long, history long, bigram long, closes long, opens long, label int, aside boolean, draw long"
    occurrences = (
        repartition_if_small(texts)
        .withColumn("draw", xxhash64("text"))
        .mapInArrow(_distinct_bigrams, schema)
    )
    is_new = " AND ".join(
        f"({shingle_col} IS NULL OR rank() OVER (PARTITION BY bigram, label, {shingle_col} ORDER BY draw) = 1)"
        for shingle_col in ("closes", "opens")
    )
    deduplicated = (
        occurrences.repartition("bigram")
        .selectExpr("*", f"{is_new} AS is_new")
        .where("is_new")
    )
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in count_conditions.items()
    )
    return deduplicated.groupBy("word", "history", "bigram").agg(*counts)


def _discount_counts(counts: DataFrame, discount: float, tolerance: float) -> DataFrame:
    """Discount the ``ordinary`` and ``toxic`` counts, and add the backoff mass as the ``freed`` column.

    Class-specific counts are scaled up to the combined size of both classes, to match the shared counts.
    """
    classes = ("ordinary", "toxic")
    sizes = dict(
        zip(classes, (size or 1 for size in counts.agg(*map(F.sum, classes)).first()))
    )
    class_specific = {}
    for name, other in (classes, classes[::-1]):
        ratio = sizes[name] / sizes[other]
        class_specific[name] = greatest(
            col(name) - discount * max(ratio, 1.0) - tolerance * ratio * col(other),
            lit(0.0),
        )
    pooled = col("ordinary") + col("toxic")
    backoff_mass = least(pooled, lit(float(discount)))
    shared = (
        pooled - backoff_mass - class_specific["ordinary"] - class_specific["toxic"]
    )
    discounted = {
        name: shared + class_specific[name] * (sum(sizes.values()) / sizes[name])
        for name in classes
    }
    return counts.withColumns({"freed": backoff_mass, **discounted})


def _estimate_kneser_ney(
    counts: DataFrame, discount: float, tolerance: float
) -> ToxicityModel:
    """Estimate interpolated Kneser-Ney models from the ``ordinary`` and ``toxic`` count of each bigram."""
    counts = counts.where("ordinary + toxic > 0")
    continuations = counts.groupBy("word").agg(
        *(expr(f"count_if({c} > 0) AS {c}") for c in ("ordinary", "toxic"))
    )
    words = _discount_counts(materialize(continuations), discount, tolerance)
    words = _collect_lookup_table(
        words.selectExpr("word", "float(ordinary + freed)", "float(toxic + freed)"),
        [0, 0],
    )
    bigrams = _discount_counts(counts, discount, tolerance)
    smoothed = words.values + BASE_COUNT
    return ToxicityModel(
        _LookupTable(
            words.keys,
            smoothed / smoothed.sum(axis=0, dtype=np.float64).astype(np.float32),
        ),
        _collect_lookup_table(
            bigrams.where("ordinary + toxic > 0").select("bigram", "ordinary", "toxic"),
            [0, 0],
        ),
        _collect_lookup_table(
            bigrams.groupBy("history").sum("freed", "ordinary", "toxic"), [1, 0, 0]
        ),
    )


def _fit_logistic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression using Newton's method with step halving.

    A weak prior, with its decision boundary at a margin of 0.02, keeps the fit stable on very small samples.
    """
    prior_mean = np.array([200.0, -4.0])
    prior_precision = np.array([1 / 150**2, 1 / 3**2])
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + prior_precision @ (coefs - prior_mean) ** 2 / 2
        )

    coefs = prior_mean
    for _ in range(30):
        predicted = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (predicted - labels)) + prior_precision * (
            coefs - prior_mean
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.diag(prior_precision)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return max(float(coefs[0]), 1.0), float(coefs[1])


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_training_bytes: int
) -> DataFrame:
    """Sample documents as ``text``, ``label`` and ``weight``, flagging about a quarter as holdout (``aside``)."""
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").where(
        "label IN (0, 1)"
    )
    cost_expr = f"greatest(octet_length(text), {MIN_DOCUMENT_BYTES}) AS cost"
    costs = documents.where("text != ''").selectExpr("doc_id", cost_expr)
    sampled_ids = sample_per_label(
        costs.join(valid_labels, "doc_id"), max_training_bytes
    )
    # Safe to broadcast: the budget limits the sample to max_training_bytes / MIN_DOCUMENT_BYTES ids.
    texts = documents.select("doc_id", _sanitize_text("text").alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    # Most near-duplicates have the same minimum shingle hash, so they are held out together and share calibration weight.
    sketched = (
        texts.select("text", "label", "weight")
        .distinct()
        .withColumn("family", BottomKSketcher(size=1).sketch("text"))
    )
    weight_expr = "weight / count(1) OVER (PARTITION BY family, label) AS weight"
    return sketched.selectExpr(
        "text", "label", weight_expr, "pmod(hash(family), 4) = 0 AS aside"
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_bytes: int = 24 << 20,
    discount: float = 5.0,
    tolerance: float = 4.0,
) -> ToxicityModel:
    """Train a model on the documents (``doc_id``, ``text``) that have labels (``doc_id``, ``toxic``).

    Each class contributes whole documents, sampled by a hash of their id, up to half of
    ``max_training_bytes``. Any single document above that limit is skipped. This bounds the size of the
    model, which is copied to every task. The calibration is fitted on a 25% holdout set, scored by
    models trained on the rest; the final models use the full sample.
    """
    texts = materialize(_sample_training_texts(documents, labels, max_training_bytes))
    classes = {"ordinary": "label = 0", "toxic": "label = 1"}
    count_conditions = classes | {
        f"{name}_aside": f"{condition} AND aside" for name, condition in classes.items()
    }
    counts = materialize(_count_bigrams(texts, count_conditions))

    def fit_calibration() -> dict[str, float]:
        if not all(counts.agg(*map(F.sum, classes)).first()):
            return {}
        train_counts = counts.withColumns(
            {name: expr(f"{name} - {name}_aside") for name in classes}
        )
        margin = (
            _estimate_kneser_ney(train_counts, discount, tolerance)
            .assess("text")["margin"]
            .alias("margin")
        )
        holdout = (
            texts.where("aside")
            .select(margin, "label", "weight")
            .toArrow()
            .sort_by("margin")
        )
        margins, true_labels, weights = (
            column.to_numpy() for column in holdout.columns
        )
        weight_scale = min(
            (weights[true_labels == label].max() for label in np.unique(true_labels)),
            default=1,
        )
        return dict(
            zip(
                ("slope", "intercept"),
                _fit_logistic_regression(margins, true_labels, weights / weight_scale),
            )
        )

    model, calibration = run_in_parallel(
        documents.sparkSession,
        lambda: _estimate_kneser_ney(counts, discount, tolerance),
        fit_calibration,
    )
    return replace(model, **calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``ToxicityModel.assess`` for each input row."""
    return documents.select("doc_id", model.assess("text").alias("assessed")).select(
        "doc_id", "assessed.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents.where(model.assess("text")["score"] < threshold)
