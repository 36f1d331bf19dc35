"""Language identification with a small byte-level convolutional network.

The network embeds a fixed-length window of bytes, convolves it with filters of several widths,
max-pools each filter's activations, and applies a softmax over languages (Kim, "Convolutional
neural networks for sentence classification", 2014). A text is split into consecutive windows, all of
which are classified. Their probabilities are averaged, weighted by each window's letter count.

Edge cases: a null text or one without letters is labelled ``und`` with score 0, as is every text if
there was no training data. Training ignores such texts and rows with a null ``lang`` or ``doc_id``.
Ties between languages are broken by code point order. Rows are independent, so duplicate rows
produce duplicate results and empty input produces empty output. Long texts are processed in
chunks. Other columns are ignored, regardless of name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    regexp_like,
    struct,
    when,
)

from deskferry.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from deskferry.llm.sampling import sample_per_label

UNDETERMINED = "und"
WINDOW_BYTES = 128
# Number of windows per batch, for both training and inference.
BATCH_WINDOWS = 64

_PADDING = ord(" ")
# Any non-ASCII byte may be part of a letter.
_LETTER_BYTES = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _split_into_windows(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return windows of ``WINDOW_BYTES`` and the text index of each. The last window of each text is padded."""
    lengths = np.diff(texts.offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    windows = np.full((window_counts.sum(), WINDOW_BYTES), _PADDING, np.uint8)
    windows.ravel()[
        concat_ranges(lengths_to_offsets(window_counts)[:-1] * WINDOW_BYTES, lengths)
    ] = texts.data
    return windows, np.repeat(np.arange(texts.size), window_counts)


@dataclass(frozen=True)
class ByteCNN:
    """A byte-level CNN. Each filter is a column of ``filters``; ``reach`` masks out the rows beyond its width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
        embedding_dim: int = 8,
    ) -> ByteCNN:
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(256, embedding_dim)),
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights), filter_mask)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings and the filter activations, ordered by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.full(
            (windows.shape[1] + width - 1, len(windows)), _PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        patches = sliding_window_view(padded, width, axis=0)
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, inputs, (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        result = np.empty((len(windows), len(self.output_bias)))
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            result[batch] = self._classify(self._convolve(windows[batch])[2])[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        patches, inputs, activations = self._convolve(windows)
        pooled, grad_logits = self._classify(activations)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(
            grad_activations,
            activations.argmax(axis=0)[None],
            grad_pooled[None],
            axis=0,
        )
        grad_activations = grad_activations.reshape(len(inputs), -1)
        grad_inputs = (grad_activations @ self.filters.T).reshape(patches.size, -1)
        byte_ids = patches.ravel()
        grad_embedding = np.column_stack(
            [np.bincount(byte_ids, column, 256) for column in grad_inputs.T]
        )
        grad_filters = (inputs.T @ grad_activations) * self.reach
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam and linear learning rate decay, using class-balanced sampling."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (steps, BATCH_WINDOWS), p=sample_weights / sample_weights.sum()
        )
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in self.parameters()
        ]
        for step, batch in enumerate(batches, 1):
            step_size = (
                0.02
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for parameter, gradient, (first_moment, second_moment) in zip(
                self.parameters(), gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteCNN

    def identify_batch(
        self, column: pa.Array, chunk_windows: int = SLICE_BYTES // WINDOW_BYTES
    ) -> pa.Array:
        votes = np.zeros((len(column), len(self.languages)))
        for rows, texts, _ in TextBuffer.of(column).chunks(
            chunk_windows * WINDOW_BYTES, overlap=0
        ):
            windows, text_indices = _split_into_windows(texts)
            letter_counts = np.count_nonzero(_LETTER_BYTES.take(windows), axis=1)
            np.add.at(
                votes[rows],
                text_indices,
                self.network.probabilities(windows) * letter_counts[:, None],
            )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        predictions = pa.array(self.languages).take(votes.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (``lang``) and its probability (``score``)."""

        @arrow_udf("lang string, score double")
        def identify_udf(column: pa.Array) -> pa.Array:
            return self.identify_batch(column)

        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return (
            when(_has_letter(text), identify_udf(to_utf8_bytes(text))).otherwise(
                unknown
            )
            if self.languages
            else unknown
        )


def _sample_training_windows(
    per_text: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample up to ``per_text`` windows that contain letters, evenly spaced across each text."""
    for batch in batches:
        texts, text_indices, sampled_windows = TextBuffer.of(batch["text"]), [], []
        for row in range(texts.size):
            window_chunks = (
                _split_into_windows(chunk)[0]
                for _, chunk, _ in texts.rows(slice(row, row + 1)).chunks(overlap=0)
            )
            windows = np.concatenate(
                [chunk[_LETTER_BYTES[chunk].any(axis=1)] for chunk in window_chunks]
            )
            window_indices = np.linspace(
                0, len(windows) - 1, min(per_text, len(windows))
            ).astype(int)
            sampled_windows += map(bytes, windows[window_indices])
            text_indices += [row] * len(window_indices)
        labels = batch["label"].take(pa.array(text_indices, pa.int64()))
        yield pa.record_batch(
            {"label": labels, "window": pa.array(sampled_windows, pa.binary())}
        )


def train_language_model(
    documents: DataFrame,
    max_documents: int = 4000,
    windows_per_document: int = 8,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a sample of the documents, selected by a hash of ``doc_id``.

    ``max_documents`` is split evenly across languages, and each document contributes up to
    ``windows_per_document`` windows: about 4 MB in total by default. For dozens of languages,
    increase the number of documents, filters and steps.
    """
    eligible = documents.where(_has_letter("text")).where(
        "lang IS NOT NULL AND doc_id IS NOT NULL"
    )
    eligible = eligible.select(
        "doc_id", col("lang").alias("label"), to_utf8_bytes("text").alias("text")
    )
    sampled_ids = sample_per_label(
        eligible.selectExpr("doc_id", "label", "1 AS cost"), max_documents
    )
    # The sample size bounds the broadcast ids, and also the number of texts once they are deduplicated by id.
    texts = eligible.join(broadcast(sampled_ids), ["doc_id", "label"], "left_semi")
    texts = texts.groupBy("doc_id", "label").agg(expr("min(text) AS text"))
    windows = texts.mapInArrow(
        partial(_sample_training_windows, windows_per_document),
        "label string, window binary",
    )
    sample = windows.toArrow().sort_by(
        [("label", "ascending"), ("window", "ascending")]
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteCNN.untrained(len(languages), widths, filters_per_width, rng)
    if len(languages) > 1:
        network.fit(
            TextBuffer.of(sample["window"].combine_chunks()).data.reshape(
                -1, WINDOW_BYTES
            ),
            labels,
            steps,
            rng,
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document (``doc_id``, ``text``)."""
    predictions = documents.select("doc_id", model.identify("text").alias("found"))
    return predictions.selectExpr("doc_id", "found.lang AS lang_pred", "found.score")
