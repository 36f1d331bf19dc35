"""Tests for the byte-level CNN's gradients and its accuracy on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from deskferry.llm.language import (
    ByteCNN,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.frames import create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "ba ko mi ner sto",
    "bb": "ab ok im ren ots",
    "cc": "ля ко ми нер сто",
}


def make_corpus(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 2, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(8, 200), SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = make_corpus(0, 300)
    edge_case_rows = [
        (None, "no id", "xx"),
        (1000, "no label", None),
        (1001, "12 34", "xx"),
        (1002, None, "xx"),
        rows[0],
    ]
    return create_documents_df(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_documents=120, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteCNN.untrained(3, (2, 4), 3, rng)
    network = ByteCNN(
        *(weights.astype(np.float64) for weights in initial_network.parameters()),
        initial_network.reach,
    )
    windows = rng.integers(0, 256, (6, 20), np.uint8)
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        perturbation = (
            1e-7
            * rng.normal(size=weights.shape)
            * (network.reach if weights is network.filters else 1)
        )
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = make_corpus(1, 300)
    predictions_df = identify_languages(
        create_documents_df(spark, [(n, text, "misleading") for n, text, _ in rows]),
        model,
    )
    assert model.languages == tuple(SYLLABLES)
    assert_rows_equal(
        predictions_df.where("score BETWEEN 0.5 AND 1").drop("score"),
        [(n, lang) for n, _, lang in rows],
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 20_000, SYLLABLES['aa'])} {generate_text(rng, 60_000, SYLLABLES['bb'])}"
    predictions_df = identify_languages(create_documents_df(spark, [(1, text)]), model)
    assert collect_tuples(predictions_df) == [(1, "bb", pytest.approx(0.75, abs=0.03))]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in ["12 😀 — ?", *EDGE_CASE_TEXTS]] * 2
    predictions = collect_tuples(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert [lang == "und" and score == 0 for _, lang, score in predictions] == (
        [True] * 4 + [False] * 5
    ) * 2
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


def test_training_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(
        training.repartition(7), max_documents=120, steps=120
    )
    assert np.allclose(retrained_model.network.filters, model.network.filters)


def test_empty_model_predicts_undetermined_and_ties_resolve_to_first_language(
    spark, model
):
    input_df = create_documents_df(spark, [(1, "ba ko")])
    assert_rows_equal(
        identify_languages(
            input_df, train_language_model(create_documents_df(spark, []))
        ),
        [(1, "und", 0.0)],
    )
    zero_network = ByteCNN(
        *map(np.zeros_like, model.network.parameters()), model.network.reach
    )
    assert (
        identify_languages(input_df, LanguageModel(model.languages, zero_network))
        .first()
        .lang_pred
        == "aa"
    )


def compute_reference_probabilities(network: ByteCNN, window: bytes) -> np.ndarray:
    """Compute class probabilities with a naive forward pass that loops over each filter and position."""
    pooled = []
    embedded = network.embedding[list(window.ljust(140))]
    for weights, mask, bias in zip(
        network.filters.T, network.reach.T, network.filter_bias
    ):
        activations = (
            embedded[start:].ravel()[: mask.sum()] @ weights[mask]
            for start in range(128)
        )
        pooled.append(max(max(activations) + bias, 0))
    exp_logits = np.exp(np.array(pooled, float) @ network.output + network.output_bias)
    return exp_logits / exp_logits.sum()


@pytest.mark.parametrize("chunk_windows", [1, 1000])
def test_batched_inference_matches_reference_forward_pass(model, chunk_windows):
    texts = [
        " ".join(text[:150] for _, text, _ in make_corpus(seed, 3)) for seed in range(5)
    ]
    for text, prediction in zip(
        texts, model.identify_batch(pa.array(texts), chunk_windows).to_pylist()
    ):
        windows = [
            text.encode()[start : start + 128]
            for start in range(0, len(text.encode()), 128)
        ]
        votes = sum(
            compute_reference_probabilities(model.network, window)
            * len(window.replace(b" ", b""))
            for window in windows
        )
        assert prediction["lang"] == model.languages[votes.argmax()]
        assert prediction["score"] == pytest.approx(votes.max() / votes.sum(), 1e-4)
