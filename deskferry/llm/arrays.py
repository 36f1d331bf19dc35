"""NumPy views of Arrow text columns, and array utilities shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

# Approximate number of text bytes a kernel processes at a time, so that its temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 17

# An odd multiplier and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_WHITESPACE = re.compile(rb"\s")

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


class TextBuffer(NamedTuple):
    """Texts concatenated into one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(np.frombuffer(data or b"", np.uint8), offsets).rows(
            slice(0, len(column))
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def rows(self, rows: slice) -> TextBuffer:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
        """Return row slices that each hold at most ``max_bytes`` bytes, not counting their last text."""
        boundaries = [
            *np.flatnonzero(run_start_mask(self.offsets[:-1] // max_bytes)).tolist(),
            self.size,
        ]
        return (slice(start, stop) for start, stop in pairwise(boundaries))

    def chunks(
        self, max_bytes: int = SLICE_BYTES, overlap: int | None = None
    ) -> Iterator[tuple[slice, TextBuffer, int]]:
        """Yield ``(rows, texts, byte_offset)`` chunks, splitting any text longer than ``max_bytes`` into its own chunks.

        The offset is the chunk's position within a split text, or 0 for whole texts. Texts are split at word
        boundaries. With ``overlap``, a chunk starts every ``max_bytes`` and extends that many bytes into the next.
        """
        for rows in self.slices(max_bytes):
            last_row = slice(rows.stop - 1, rows.stop)
            data = self.rows(last_row).data
            if len(data) <= max_bytes:
                yield rows, self.rows(rows), 0
                continue
            if rows.start < last_row.start:
                yield slice(rows.start, last_row.start), self.rows(
                    slice(rows.start, last_row.start)
                ), 0
            if overlap is None:
                spans = iter_chunk_bounds(data.data, max_bytes)
            else:
                spans = (
                    (start, start + max_bytes + overlap)
                    for start in range(0, len(data), max_bytes)
                )
            for start, end in spans:
                yield last_row, TextBuffer(
                    data[start:end], np.array([0, len(data[start:end])])
                ), start


def iter_chunk_bounds(
    text: bytes | memoryview, target_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` offsets of chunks that each end at the first ASCII whitespace after ``target_bytes``."""
    start = 0
    while match := _WHITESPACE.search(text, start + target_bytes):
        yield start, match.start()
        start = match.start()
    yield start, len(text)


def release_memory() -> None:
    """Release unused memory to the OS. Allocators would otherwise retain it, and workers are reused across jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` and release memory when each task ends, for kernels with large temporary arrays."""

    def run_kernel(batches: Batches) -> Batches:
        yield from kernel(batches)
        release_memory()

    return df.mapInArrow(run_kernel, schema)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** i`` modulo 2**64, for ``i`` from 0 to at least ``count``."""
    low = np.full(512, base, np.uint64)
    high = np.full(count // 512 + 1, pow(base, 512, 2**64), np.uint64)
    low[0] = high[0] = 1
    return np.outer(np.cumprod(high), np.cumprod(low)).ravel()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``data[start:end]`` from one prefix sum over bytes or other hashes."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(_HASH_BASE, len(data))[: len(data)] * data, out=prefix_sums[1:])
    polynomials = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _HASH_BASE_INVERSE, len(data)
    )[starts]
    return mix64(mix64(polynomials) + (ends - starts).astype(np.uint64))


class WordHashes(NamedTuple):
    """Word hashes for multiple texts. The hashes for text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, word_mask: np.ndarray) -> WordHashes:
        """Hash each word, defined as a maximal run of bytes in ``word_mask`` within a single text."""
        is_boundary = np.zeros(len(word_mask) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & word_mask)
        ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
        return cls(
            span_hashes(texts.data, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
