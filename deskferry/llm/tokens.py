"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from deskferry.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Number of 512 KiB slices whose distinct words are encoded together. Higher values are faster but use more memory.
_SLICES_PER_BATCH = 80

# A common preprocessing config that lowercases text and splits it into runs of letters, digits and punctuation.
_LOWERCASE_TOKENIZER_CONFIG = {
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# For a run of these letters, that config only lowercases it and splits it from this trailing punctuation.
_LATIN1_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_TRAILING_PUNCTUATION = '.,;:!?")*#$%&'


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts. The ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> EncodedBatch:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return EncodedBatch(
            self.ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, other: EncodedBatch) -> EncodedBatch:
        """Concatenate row-wise: each text's ids followed by those at the same index in ``other``."""
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], np.diff(other.offsets)), other.ids
        )
        return EncodedBatch(ids, self.offsets + other.offsets)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized to executors with each task."""

    definition: str

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text(encoding="utf-8")
        )

    def works_word_by_word(self) -> bool:
        """Return whether encoding each word separately is guaranteed to give the same ids as encoding the whole text."""
        config = json.loads(self.definition)
        preprocessing = (config["normalizer"] or {}) | (config["pre_tokenizer"] or {})
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            preprocessing == {"type": "Sequence", **_LOWERCASE_TOKENIZER_CONFIG}
            and bool(config["model"].get("end_of_word_suffix"))
            and all(
                token.startswith("<") and token.split() == [token]
                for token in added_tokens
            )
        )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> EncodedBatch:
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        for text in texts
    ]
    return EncodedBatch(
        np.concatenate([np.zeros(0, "<u4"), *ids]),
        lengths_to_offsets(np.array([len(text_ids) for text_ids in ids])),
    )


def _encode_distinct_values(
    encode: Callable[[pa.Array], EncodedBatch], values: pa.Array
) -> EncodedBatch:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices.to_numpy())


def _dictionary_encode_words(
    chunks: list[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words across all texts and, per chunk, its word indices and each text's offset into them.

    Each chunk is deduplicated first, so the full list of words is never held in memory at once.
    """
    dict_arrays, offsets = [], []
    for words in map(pc.ascii_split_whitespace, chunks):
        dict_arrays.append(words.flatten().dictionary_encode())
        offsets.append(lengths_to_offsets(words.value_lengths().to_numpy()))
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    return dict_arrays[0].dictionary, [
        (words.indices.to_numpy(), word_offsets)
        for words, word_offsets in zip(dict_arrays, offsets)
    ]


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded only once,
    and plain words are normalized in advance. This produces the same ids much faster.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._by_word = vocabulary.works_word_by_word()
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._by_word:
            model = self._tokenizer.model
            token_to_id = self._tokenizer.get_vocab()
            self._for_runs = Tokenizer(model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._for_runs.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            self._closing_ids = [
                token_to_id[token]
                for token in token_to_id
                if token.endswith(model.end_of_word_suffix)
            ]

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, EncodedBatch]]:
        """Yield (row slice, token ids) for consecutive chunks of a string column, which must not contain nulls."""
        slices = list(TextBuffer.of(column).slices(1 << 19))
        for start in range(0, len(slices), _SLICES_PER_BATCH):
            batch_slices = slices[start : start + _SLICES_PER_BATCH]
            chunks = [column[rows] for rows in batch_slices]
            yield from zip(
                batch_slices,
                (
                    self._encode_by_word(chunks)
                    if self._by_word
                    else map(self._encode_texts, chunks)
                ),
            )

    def _encode_by_word(self, chunks: list[pa.Array]) -> Iterator[EncodedBatch]:
        release_memory()
        distinct_words, indexed_chunks = _dictionary_encode_words(chunks)
        release_memory()
        encoded_words = self._encode_words(distinct_words)
        for word_indices, word_offsets in indexed_chunks:
            ids, offsets = encoded_words.take(word_indices)
            yield EncodedBatch(ids, offsets[word_offsets])

    def _encode_texts(self, texts: pa.Array) -> EncodedBatch:
        return _encode_each(self._tokenizer, texts.to_pylist())

    def _encode_runs(self, letter_runs: pa.Array) -> EncodedBatch:
        """Encode possibly empty runs of lowercase letters in batches, splitting the output at end-of-word tokens."""
        lines = [
            " ".join(letter_runs[i : i + 256].to_numpy(zero_copy_only=False))
            for i in range(0, len(letter_runs), 256)
        ]
        ids = _encode_each(self._for_runs, lines).ids
        ends = np.append(0, np.flatnonzero(np.isin(ids, self._closing_ids)) + 1)
        return EncodedBatch(
            ids, ends[lengths_to_offsets(pc.binary_length(letter_runs).to_numpy() > 0)]
        )

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_plain = pc.equal(pc.utf8_ltrim(stripped, _LATIN1_LETTERS), "")
        letter_runs = pc.if_else(is_plain, pc.utf8_lower(stripped), "")
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN1_LETTERS), words)
        return _encode_distinct_values(self._encode_runs, letter_runs).followed_by(
            _encode_distinct_values(self._encode_texts, remainders)
        )
