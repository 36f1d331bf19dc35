"""Tests for toxicity scoring on synthetic text, with a few invented words as placeholders for insults."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from deskferry.llm.arrays import mix64
from deskferry.llm.sampling import sample_per_label
from deskferry.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from tests.llm.frames import assert_columns_preserved, create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

INSULTS = ["grzk", "Vlurp", "zonkö"]
DIALECTS = ["ba ko mi ner sto ul the an ri", "ez qui lo dor fa ç"]


def text(rng: random.Random, is_toxic: bool, dialect: int, num_words: int = 150) -> str:
    words = generate_text(rng, num_words, DIALECTS[dialect]).split()
    for _ in range(4 * is_toxic):
        words.insert(rng.randrange(num_words), f"“{rng.choice(INSULTS)}”,")
    return " ".join(words)


def create_labels_df(spark, rows: list[tuple]):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a sample in which the second dialect is twice as common in toxic texts, plus edge-case rows."""
    rng = random.Random(0)
    rows = [
        (n, text(rng, n % 5 == 0, rng.random() < (0.5 if n % 5 == 0 else 0.25)))
        for n in range(600)
    ]
    duplicate_rows = [(1000 + 5 * n, rows[0][1]) for n in range(100)]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 2001), (None, "no id"), rows[1]]
    labels = [(n, int(n % 5 == 0)) for n in range(2020)] + [
        (1, None),
        (2, 7),
        (3, 0),
        (None, 1),
    ]
    return train_toxicity_model(
        create_documents_df(spark, rows + duplicate_rows + edge_case_rows),
        create_labels_df(spark, labels),
    )


def test_classifies_unseen_texts_in_both_dialects(spark, model):
    rng = random.Random(1)
    input_df = create_documents_df(
        spark,
        [(n, text(rng, n % 2, n // 2 % 2, rng.randint(5, 300))) for n in range(400)],
    )
    filtered_df = drop_toxic(input_df, model)
    assert_rows_equal(filtered_df.select("doc_id"), [(n,) for n in range(0, 400, 2)])
    assert_columns_preserved(filtered_df, input_df)


def test_probabilities_sum_to_one_for_both_classes(model):
    words = np.append(model.words.keys, 12345)
    top_histories = model.histories.keys[
        np.argsort(model.histories.values[:-1, 2])[-3:]
    ]
    for history in (0, 54321, *top_histories):
        histories = np.full(len(words), history)
        bigram_keys = (mix64(histories.view(np.uint64)) + words.view(np.uint64)).view(
            np.int64
        )
        assert model.probabilities(words, histories, bigram_keys).sum(
            axis=0
        ) == pytest.approx([1, 1], abs=1e-4)


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    rng = random.Random(2)
    clean_text = text(rng, False, 0, 200_000)
    toxic_text = " ".join(text(rng, True, 0, 5) for _ in range(2000))
    rows = [
        (1, clean_text),
        (2, f"{clean_text} {toxic_text}"),
        (3, f"{toxic_text} {clean_text}"),
    ]
    scored_rows = (
        score_toxicity(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [False, True, True]
    assert scored_rows[1].n_words == 218_000
    assert scored_rows[1].margin == pytest.approx(scored_rows[2].margin, rel=0.01)


def test_scores_every_edge_case_row(spark, model):
    rows = [(None, doc_text) for doc_text in EDGE_CASE_TEXTS] * 2
    scores = [
        score
        for (score,) in collect_tuples(
            score_toxicity(create_documents_df(spark, rows), model).select("score")
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score < 0.5 for score in scores)
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("judged", [[], [(1, 1)]])
def test_score_is_zero_when_training_data_lacks_a_class(spark, judged):
    untrained_model = train_toxicity_model(
        create_documents_df(spark, [(1, "grzk")] * len(judged)),
        create_labels_df(spark, judged),
    )
    assert_rows_equal(
        score_toxicity(
            create_documents_df(spark, [(1, "grzk")]), untrained_model
        ).select("score"),
        [(0.0,)],
    )


def test_training_sample_respects_budget_and_keeps_entire_minority_class(
    spark, either_plan
):
    input_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "int(id < 30) AS label", "10 AS cost"
    )
    sample_counts_df = (
        sample_per_label(input_df, budget=2000).groupBy("label", "weight").count()
    )
    assert_rows_equal(sample_counts_df, [(0, 199.7, 100), (1, 1.0, 30)])


def bigrams(doc_text: str) -> list[tuple]:
    return list(pairwise([None, *re.findall(r"\w+", doc_text.lower())]))


def count_new_bigrams(texts: list[str]) -> Counter:
    counts, seen_contexts = Counter(), set()
    for doc_text in sorted(
        texts,
        key=lambda doc_text: xxhash.xxh64_intdigest(doc_text.encode(), 42) ^ 2**63,
    ):
        pairs = bigrams(doc_text)
        for pos in map(pairs.index, set(pairs)):
            starts = [
                start for start in (pos - 4, pos - 1) if 0 <= start <= len(pairs) - 5
            ]
            contexts = {
                (pos - start, *(word for _, word in pairs[start : start + 5]))
                for start in starts
            }
            counts[pairs[pos]] += not contexts & seen_contexts
            seen_contexts |= contexts
    return counts


def split_ngram_counts(counts: list[Counter], label: int) -> dict:
    """Map each n-gram to the count discounted for lower-order backoff and the count retained by the label's model."""
    totals = [class_counts.total() for class_counts in counts]
    split_counts = {}
    for key, pooled in (counts[0] + counts[1]).items():
        ratios = [totals[n] / totals[1 - n] for n in (0, 1)]
        excess = [
            max(
                counts[n][key]
                - 5 * max(ratios[n], 1)
                - 4 * ratios[n] * counts[1 - n][key],
                0,
            )
            for n in (0, 1)
        ]
        split_counts[key] = (
            min(pooled, 5),
            pooled
            - min(pooled, 5)
            - sum(excess)
            + excess[label] * sum(totals) / totals[label],
        )
    return split_counts


def compute_reference_log_likelihood(
    counts: list[Counter], label: int, doc_text: str
) -> float:
    bigram_counts = split_ngram_counts(counts, label)
    unigram_counts = split_ngram_counts(
        [Counter(word for _, word in class_counts) for class_counts in counts], label
    )
    unigram_total = sum(sum(parts) + 0.5 for parts in unigram_counts.values()) + 0.5
    log_probs = []
    for history, word in bigrams(doc_text):
        successor_counts = [
            parts
            for (prev_word, _), parts in bigram_counts.items()
            if prev_word == history
        ] or [(1, 0)]
        backoff_count = (
            sum(discount for discount, _ in successor_counts)
            * (sum(unigram_counts.get(word, ())) + 0.5)
            / unigram_total
        )
        log_probs.append(
            math.log(
                (bigram_counts.get((history, word), (0, 0))[1] + backoff_count)
                / sum(map(sum, successor_counts))
            )
        )
    return sum(log_probs) / len(log_probs)


def test_log_likelihoods_match_reference_with_duplicate_texts_and_shared_footer(spark):
    rng = random.Random(3)
    footer = generate_text(rng, 100)
    texts = [f"{text(rng, n % 3 == 0, 0, 20)} {footer}" for n in range(90)]
    labels_df = create_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(180)])
    trained_model = train_toxicity_model(
        create_documents_df(spark, list(enumerate(texts * 2))), labels_df
    )
    counts = [
        count_new_bigrams(texts[1::3] + texts[2::3]),
        count_new_bigrams(texts[::3]),
    ]
    unseen_texts = [text(rng, n % 2, n // 4, 30) for n in range(6)]
    expected = [
        pytest.approx(
            [
                compute_reference_log_likelihood(counts, label, doc_text)
                for label in (0, 1)
            ],
            1e-5,
        )
        for doc_text in unseen_texts
    ]
    for chunk_bytes in (1, 40, 10_000):
        actual = trained_model.assess_batch(
            pa.array(unseen_texts), chunk_bytes
        ).to_pylist()
        assert [
            [row["ordinary_log_likelihood"], row["toxic_log_likelihood"]]
            for row in actual
        ] == expected


def test_toxicity_threshold_is_inclusive(spark, model):
    input_df = create_documents_df(spark, [(1, "ba ko mi")])
    score = score_toxicity(input_df, model).first().score
    assert [
        drop_toxic(input_df, model, threshold).count()
        for threshold in (score, math.nextafter(score, 1))
    ] == [0, 1]
