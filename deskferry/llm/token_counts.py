"""Map-side token counting with a two-tier pre-token cache.

Most tokenizers never produce a token that crosses a word boundary. A text's token count is then the sum
over its *pre-tokens*, the substrings between such safe split points, and most pre-tokens repeat often.
The first tier is a broadcast hash table mapping frequent pre-tokens to their token counts. Misses fall
through to a per-worker cache that persists across tasks, and only misses in both tiers reach the
tokenizer. Pre-tokens are never shuffled.

Both tiers compare the actual pre-token bytes, so their contents affect performance but never the
counts. Tokenizers that are not known to respect the split points receive whole texts.

A text without spaces is one long pre-token, and tokenizing it takes many times its size in memory. For a
SentencePiece model with byte fallback, it is split into chunks between characters that are not adjacent in
any piece. A run with no such split point, like 'aaaa…', is passed to a BPE model in overlapping
windows, which are validated at their boundaries. Other tokenizers receive the whole text or run.

Edge cases: null text is treated as empty and has no tokens, and invalid UTF-8 bytes count as U+FFFD. Texts
of any length are counted in full, one slice at a time. Rows are counted independently, even if ``doc_id``
is null or duplicated. A count equal to the limit does not exceed it. Other columns are ignored, regardless
of their names, and empty input produces no rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskferry.llm.arrays import (
    Batches,
    TextBuffer,
    binary_array,
    map_batches,
    lengths_to_offsets,
    mix64,
)
from deskferry.llm.tokens import Vocabulary

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# A key is three 64-bit words: the pre-token's bytes, zero padding, and its length in the last byte.
KEY_WORDS = 3
KEY_BYTES = 8 * KEY_WORDS - 1
# Each worker's cache has 2 ** CACHE_BITS slots of 25 bytes, plus an LRU cache for pre-tokens too long for a key.
CACHE_BITS = 21
LONG_ENTRIES, LONG_ENTRY_BYTES = 1 << 16, 256
# Number of tasks that count pre-tokens in the sample. Each sends at most ``entries`` keys to the driver.
SAMPLE_TASKS = 4
SLICE_BYTES = 1 << 19
# Each chunk of a long pre-token ends at the first safe split point after this many characters.
CHUNK_CHARS = 1 << 12

_SPACE_MARK = "▁"
# A code point that occurs in no piece. When prepended, it absorbs the dummy prefix that SentencePiece adds to a text.
_SENTINEL_CHAR = "\U0010ffff"
# A split point is a space between two other characters, which must not be whitespace or SentencePiece's space marker.
# Each side is checked by a single byte: the marker's last byte before, and any UTF-8 whitespace's first byte after.
_CAN_PRECEDE_SPLIT = ~np.isin(np.arange(256), [0x20, _SPACE_MARK.encode()[-1]])
_CAN_FOLLOW_SPLIT = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_KEY_MASKS = (np.tri(KEY_BYTES + 1, k=-1, dtype=np.uint8) * 255).view("<u8")


class TokenizerFile(NamedTuple):
    """The contents of a SentencePiece ``.model`` file or a Hugging Face ``tokenizers`` ``.json`` file."""

    content: bytes
    is_json: bool

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> TokenizerFile:
        """Load a local tokenizer file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
        return cls(path.read_bytes(), path.suffix == ".json")

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts tokens with the underlying library, without truncation, padding or added special tokens."""
        if not self.is_json:
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]

    def gap(self) -> int | None:
        """Return the number of bytes to skip between pre-tokens.

        This is 1 if the tokenizer does not need the space, 0 if it does, and None if splitting is unsafe.
        """
        if self.is_json:
            return (
                1
                if Vocabulary(self.content.decode()).works_word_by_word()
                else _byte_level_gap(self.content)
            )
        processor = SentencePieceProcessor(model_proto=self.content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        probe = " A  ﬁ\t\xa0é "
        only_escapes_spaces = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        respects_word_boundaries = _SPACE_MARK in pieces and not any(
            _SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces
        )
        return 1 if only_escapes_spaces and respects_word_boundaries else None

    def joined_pairs(self) -> frozenset[str] | None:
        """Return the character bigrams that a token can span, or None if splitting other bigrams may be unsafe."""
        if self.is_json or self.gap() is None:
            return None
        processor = SentencePieceProcessor(model_proto=self.content)
        # Without byte fallback, any run of unknown characters becomes a single token.
        if not any(map(processor.is_byte, range(len(processor)))):
            return None
        pieces = processor.id_to_piece(list(range(len(processor))))
        return frozenset(
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        )

    def merger(self) -> Callable[[str], list[str]] | None:
        """Return a function that encodes a mid-text substring as pieces, or None if the SentencePiece model is not pure BPE."""
        processor = SentencePieceProcessor(model_proto=self.content)
        # Only unigram models support n-best encoding.
        with suppress(RuntimeError):
            if processor.nbest_encode_as_ids("a", 2):
                return None
        if any(map(processor.is_unused, range(len(processor)))):
            return None
        num_prefix_tokens = len(processor.encode(_SENTINEL_CHAR))
        return lambda text: processor.encode(_SENTINEL_CHAR + text, out_type=str)[
            num_prefix_tokens:
        ]


def _byte_level_gap(tokenizer_json: bytes) -> int | None:
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_standard_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    added_tokens_match_spaces = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    return (
        0
        if is_standard_byte_level
        and not config["normalizer"]
        and not added_tokens_match_spaces
        else None
    )


class PreTokens(NamedTuple):
    """Byte offsets of pre-tokens in a text buffer, with packed ``keys`` for those ``short`` enough to fit in one."""

    starts: np.ndarray
    ends: np.ndarray
    short: np.ndarray
    keys: np.ndarray


def _pack_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros((0, KEY_WORDS), np.uint64)
    padded = np.concatenate(
        [data[starts[0] : starts[-1] + sizes[-1]], np.zeros(KEY_BYTES + 1, np.uint8)]
    )
    words = np.ndarray(
        (len(padded) - KEY_BYTES, KEY_WORDS), "<u8", padded, strides=(1, 8)
    )
    keys = words[starts - starts[0]] & _KEY_MASKS.take(sizes, axis=0)
    keys[:, -1] |= sizes.astype(np.uint64) << 56
    return keys


def _decode_keys(keys: np.ndarray) -> list[str]:
    key_bytes = np.ascontiguousarray(keys).view(np.uint8)
    sizes = key_bytes[:, -1]
    return (
        binary_array(
            key_bytes[np.arange(KEY_BYTES + 1) < sizes[:, None]],
            lengths_to_offsets(sizes),
        )
        .cast("string")
        .to_pylist()
    )


def iter_pre_tokens(
    texts: TextBuffer, gap: int | None, slice_bytes: int = SLICE_BYTES
) -> Iterator[PreTokens]:
    """Yield the pre-tokens that end in each successive slice of the buffer. A text may span any number of slices."""
    data, pending_start = texts.data, 0
    for low in range(1, len(data) + 1, slice_bytes):
        high = min(low + slice_bytes, len(data) + 1)
        context = np.pad(data[low - 1 : high + 1], (0, max(high + 1 - len(data), 0)))
        is_text_boundary = np.zeros(high - low + 1, bool)
        is_text_boundary[
            texts.offsets[slice(*np.searchsorted(texts.offsets, [low, high + 1]))] - low
        ] = True
        is_split = (
            (context[1:-1] == 0x20)
            & ~is_text_boundary[:-1]
            & ~is_text_boundary[1:]
            & (gap is not None)
        )
        spaces = np.flatnonzero(is_split)
        is_split[spaces] = (
            _CAN_PRECEDE_SPLIT[context[spaces]] & _CAN_FOLLOW_SPLIT[context[spaces + 2]]
        )
        ends = np.flatnonzero(is_split | is_text_boundary[:-1])
        starts = np.append(pending_start, low + ends + is_split[ends] * (gap or 0))
        starts, ends, pending_start = starts[:-1], low + ends, starts[-1]
        is_short = ends - starts <= KEY_BYTES
        yield PreTokens(
            starts,
            ends,
            is_short,
            _pack_keys(data, starts[is_short], (ends - starts)[is_short]),
        )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2])))


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the index of each input key among them."""
    values = pa.Array.from_buffers(
        pa.binary(KEY_BYTES + 1), len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    encoded = values.dictionary_encode()
    distinct_keys = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"",
        np.uint64,
        KEY_WORDS * len(encoded.dictionary),
    )
    return distinct_keys.reshape(-1, KEY_WORDS), encoded.indices.to_numpy()


class TokenCountTable(NamedTuple):
    """A fixed-size hash table mapping keys to token counts. Each key has two candidate slots and may be evicted."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def empty(cls, bits: int) -> TokenCountTable:
        return cls(
            np.zeros((1 << bits, KEY_WORDS), np.uint64), np.zeros(1 << bits, np.uint8)
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            _hash_keys(keys).view(np.uint32).reshape(-1, 2).T & (len(self.lengths) - 1)
        ).astype(np.intp)

    def _at(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        diff_bits = self.keys.take(slots, axis=0) ^ keys
        is_match = (diff_bits[:, 0] | diff_bits[:, 1] | diff_bits[:, 2]) == 0
        return np.where(is_match, self.lengths.take(slots), np.int64(-1))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 on a miss."""
        primary_slots, secondary_slots = self._slots(keys)
        counts = self._at(primary_slots, keys)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = self._at(secondary_slots[misses], keys.take(misses, axis=0))
        return counts

    def put(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Insert new keys into their primary slot if free, otherwise their secondary slot. Earlier keys take priority."""
        primary_slots, secondary_slots = self._slots(keys)
        is_pending = counts <= np.iinfo(self.lengths.dtype).max
        for slots, is_writable in (
            (primary_slots, self.keys[primary_slots, -1] == 0),
            (secondary_slots, True),
        ):
            candidates = np.flatnonzero(is_pending & is_writable)
            target_slots, first_indices = np.unique(
                slots[candidates], return_index=True
            )
            self.keys[target_slots], self.lengths[target_slots] = (
                keys[candidates[first_indices]],
                counts[candidates[first_indices]],
            )
            is_pending[candidates[first_indices]] = False


class FrequentTokenCache(NamedTuple):
    """A tokenizer and its first-tier cache. Valid for any corpus, but fastest on one similar to the sampled corpus."""

    tokenizer: TokenizerFile
    gap: int | None
    table: TokenCountTable


def _parts(
    text: str, joined_pairs: frozenset[str], part_chars: int
) -> Iterator[tuple[str, str]]:
    """Split the text at points that no token spans, yielding (preceding character, chunk) pairs."""
    start = 0
    while start < len(text):
        positions = range(start + part_chars, len(text))
        end = next(
            (
                i
                for i in positions
                if text[i - 1 : i + 1].replace(" ", _SPACE_MARK) not in joined_pairs
            ),
            len(text),
        )
        yield text[max(start - 1, 0) : start], text[start:end]
        start = end


def _count_in_windows(
    run: str, encode_pieces: Callable[[str], list[str]], window_size: int
) -> int | None:
    """Count a run's tokens in overlapping windows, accepting the first half of each window's pieces.

    Returns None if the windows are too small to determine the count. A sequence of pieces is the BPE encoding
    of its text if and only if every adjacent pair encodes to itself in isolation. This already holds within a
    window, so only the pair at each window boundary needs checking.
    """
    start, count, last_piece = 0, 0, None
    while start < len(run):
        text = run[start : start + window_size].replace(" ", _SPACE_MARK)
        pieces = encode_pieces(text)
        if "".join(pieces) != text or (
            last_piece
            and encode_pieces(last_piece + pieces[0]) != [last_piece, pieces[0]]
        ):
            return None
        accepted = (
            pieces
            if start + window_size >= len(run)
            else pieces[: (len(pieces) + 1) // 2]
        )
        start = start + sum(map(len, accepted))
        count = count + len(accepted)
        last_piece = accepted[-1]
    return count


class TwoTierCounter:
    """Per-worker token counter backed by the broadcast table and a local cache."""

    def __init__(
        self,
        frequent_cache: FrequentTokenCache,
        cache_bits: int = CACHE_BITS,
        part_chars: int = CHUNK_CHARS,
    ) -> None:
        self._frequent = frequent_cache
        self._cache = TokenCountTable.empty(cache_bits)
        self._part_chars = part_chars
        self._encode = frequent_cache.tokenizer.counter()
        self._recall = lru_cache(LONG_ENTRIES)(self._encode_one)

    @cached_property
    def _joined(self) -> frozenset[str] | None:
        return self._frequent.tokenizer.joined_pairs()

    @cached_property
    def _merge(self) -> Callable[[str], list[str]] | None:
        return self._frequent.tokenizer.merger()

    def _encode_part(self, prefix: str, chunk: str) -> int:
        window_size = self._part_chars
        while 2 * window_size < len(chunk) and self._merge:
            if count := _count_in_windows(
                chunk if prefix else f" {chunk}", self._merge, window_size
            ):
                return count
            window_size *= 4
        # The preceding character absorbs the tokenizer's dummy prefix; its own tokens are then subtracted.
        total_count, prefix_count = self._encode([prefix + chunk, prefix])
        return total_count - prefix_count

    def _encode_one(self, data: bytes) -> int:
        text = data.decode()
        if len(text) <= self._part_chars or self._joined is None:
            return self._encode([text])[0]
        return sum(
            self._encode_part(prefix, chunk)
            for prefix, chunk in _parts(text, self._joined, self._part_chars)
        )

    def _through_cache(self, keys: np.ndarray) -> np.ndarray:
        counts = self._cache.get(keys)
        if len(misses := np.flatnonzero(counts < 0)):
            counts[misses] = self._encode(_decode_keys(keys[misses]))
            self._cache.put(keys[misses], counts[misses])
        return counts

    def _short_lengths(self, keys: np.ndarray) -> np.ndarray:
        counts = self._frequent.table.get(keys)
        misses = np.flatnonzero(counts < 0)
        distinct_keys, inverse_indices = _deduplicate_keys(keys.take(misses, axis=0))
        counts[misses] = self._through_cache(distinct_keys)[inverse_indices]
        return counts

    def _long_length(self, data: bytes) -> int:
        return (
            self._recall(data)
            if len(data) <= LONG_ENTRY_BYTES
            else self._encode_one(data)
        )

    def count(self, column: pa.Array, slice_bytes: int = SLICE_BYTES) -> np.ndarray:
        """Return the token count of each text in a string column, which must not contain nulls."""
        texts = TextBuffer.of(column)
        totals = np.zeros(len(column), np.int64)
        for starts, ends, is_short, keys in iter_pre_tokens(
            texts, self._frequent.gap, slice_bytes
        ):
            counts = np.zeros(len(starts), np.int64)
            counts[is_short] = self._short_lengths(keys)
            long_spans = zip(starts[~is_short].tolist(), ends[~is_short].tolist())
            counts[~is_short] = [
                self._long_length(texts.data[start:end].tobytes())
                for start, end in long_spans
            ]
            totals += np.diff(
                lengths_to_offsets(counts)[np.searchsorted(starts, texts.offsets)]
            )
        return totals


def _aggregate_top_keys(
    partials: Iterable[tuple[np.ndarray, np.ndarray]], entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial (keys, frequencies) pairs by key, most frequent first. Each merge keeps only the top ``entries`` keys."""

    def merge_partials(
        buffered: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, frequencies = map(np.concatenate, zip(*buffered))
        keys, inverse_indices = _deduplicate_keys(keys)
        frequencies = np.bincount(inverse_indices, frequencies, len(keys)).astype(
            np.int64
        )
        top_indices = np.argsort(-frequencies, kind="stable")[:entries]
        return keys[top_indices], frequencies[top_indices]

    buffered = [(np.zeros((0, KEY_WORDS), np.uint64), np.zeros(0, np.int64))]
    for partial in partials:
        buffered.append(partial)
        if sum(len(keys) for keys, _ in buffered) > 8 * entries:
            buffered = [merge_partials(buffered)]
    return merge_partials(buffered)


def _sanitize_documents(documents: DataFrame) -> DataFrame:
    size_expr = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return documents.selectExpr(
        "doc_id", size_expr, "make_valid_utf8(coalesce(text, '')) AS text"
    )


def build_frequent_token_cache(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    entries: int = 1 << 17,
    sample_documents: int = 10_000,
) -> FrequentTokenCache:
    """Build the first-tier cache from the most frequent pre-tokens in a random sample of the documents.

    The table has two to four 25-byte slots per entry, which bounds the broadcast size (6.5 MB by default).
    """
    gap = tokenizer.gap()
    key_columns = [f"word_{i}" for i in range(KEY_WORDS)]

    def count_top_keys(batches: Batches) -> Batches:
        key_batches = (
            pre_tokens.keys
            for batch in batches
            for pre_tokens in iter_pre_tokens(TextBuffer.of(batch["text"]), gap)
        )
        keys, frequencies = _aggregate_top_keys(
            ((keys, np.ones(len(keys), np.int64)) for keys in key_batches), entries
        )
        yield pa.record_batch(
            [*keys.view(np.int64).T, frequencies], [*key_columns, "uses"]
        )

    fraction = min(sample_documents / max(documents.count(), 1), 1.0)
    sample = (
        _sanitize_documents(documents.sample(fraction, seed=0))
        .select("text")
        .repartition(SAMPLE_TASKS)
    )
    key_frequencies = map_batches(
        sample,
        count_top_keys,
        ", ".join(f"{name} long" for name in [*key_columns, "uses"]),
    ).toArrow()
    keys = np.column_stack(
        [key_frequencies[name].to_numpy() for name in key_columns]
    ).view(np.uint64)
    keys, _ = _aggregate_top_keys([(keys, key_frequencies["uses"].to_numpy())], entries)
    table = TokenCountTable.empty((2 * entries - 1).bit_length())
    # Later inserts can evict earlier ones, so insert the most frequent keys last.
    count_fn = tokenizer.counter()
    for key_batch in np.array_split(
        keys, [1 << power for power in range(len(keys).bit_length())]
    )[::-1]:
        table.put(key_batch, np.array(count_fn(_decode_keys(key_batch)), np.int64))
    return FrequentTokenCache(tokenizer, gap, table)


def count_tokens(
    documents: DataFrame, frequent_cache: FrequentTokenCache, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row (``doc_id``, ``text``)."""
    # Broadcast plain values so workers can deserialize them without this library.
    # Each worker reuses them, along with its counter, across tasks.
    payload = {
        "tokenizer": tuple(frequent_cache.tokenizer),
        "gap": frequent_cache.gap,
        "table": tuple(frequent_cache.table),
    }
    broadcast_state = documents.sparkSession.sparkContext.broadcast(payload)

    @arrow_udf("long")
    def n_tokens(column: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "counter" not in state:
            first_tier = FrequentTokenCache(
                TokenizerFile(*state["tokenizer"]),
                state["gap"],
                TokenCountTable(*state["table"]),
            )
            state["counter"] = TwoTierCounter(first_tier)
        return pa.array(state["counter"].count(column))

    with_counts = _sanitize_documents(documents).select(
        "doc_id", "n_bytes", n_tokens("text").alias("n_tokens")
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
