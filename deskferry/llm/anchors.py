"""Prefilter that discards text that cannot be duplicated before suffix sorting.

A *window* is the substring of the threshold length that starts at a given position. Each window has
an *anchor*: a long substring selected only by the window's content (Groot Koerkamp and Pibiri, "The
mod-minimizer", 2024). Equal windows have equal anchors, so a window whose anchor occurs in no other
document is guaranteed to be unique. Adjacent windows usually share an anchor and form a *piece*;
only one hash per piece is shuffled. A hash collision only lets an extra piece through the filter.

Input rows have the columns ``owner`` (the document ID), ``variant`` (which distinguishes texts with
the same ID) and ``data``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.llm.arrays import (
    TextBuffer,
    binary_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from deskferry.operators.joins import get_task_count

# Approximate number of text bytes whose anchors are grouped into one bucket.
BUCKET_TEXT_BYTES = 8 << 20

# Length of the seeds (short substrings) compared to select an anchor, and the bit mask for their position.
_SEED_BYTES = 6
_POSITION_MASK = np.uint64(2**32 - 1)


class Pieces(NamedTuple):
    """Parallel arrays of each piece's ``text`` index, ``start`` offset, number of ``windows`` and anchor bounds."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_start: np.ndarray
    anchor_end: np.ndarray


def _uint64_at_each_offset(data: np.ndarray, padding: int) -> np.ndarray:
    """Read a uint64 at every byte offset, including ``padding`` zero-filled offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def split_into_pieces(texts: TextBuffer, length: int) -> Pieces:
    """Group all windows of the texts into pieces.

    A window's minimizer is the seed with the lowest hash, with ties going to the leftmost. The
    anchor starts within the window's first stride, a whole number of strides before the minimizer,
    so up to a stride of consecutive windows share the same anchor.
    """
    seed_bytes = min(_SEED_BYTES, length)
    seeds_per_window = length - seed_bytes + 1
    stride = -(-seeds_per_window // 3)
    minimizers = _uint64_at_each_offset(texts.data, length) << np.uint64(
        64 - 8 * seed_bytes
    )
    minimizers *= np.uint64(0xD6E8FEB86659FD93)
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    width = 1
    while step := min(width, seeds_per_window - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    positions = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
    text_idx = np.searchsorted(texts.offsets[1:-1], positions, "right")
    range_starts = np.maximum(run_starts, texts.offsets[text_idx])
    range_ends = np.minimum(
        np.append(run_starts[1:], len(minimizers)),
        texts.offsets[text_idx + 1] - length + 1,
    )
    anchor_starts = positions - stride * np.arange(3)[:, None]
    starts = np.maximum(anchor_starts - stride + 1, range_starts)
    window_counts = np.minimum(anchor_starts + 1, range_ends) - starts
    nonempty_idx = np.flatnonzero(window_counts > 0)
    columns = (
        np.tile(text_idx, 3),
        starts,
        window_counts,
        anchor_starts,
        anchor_starts + length - stride + 1,
    )
    return Pieces(*(column.take(nonempty_idx) for column in columns))


def _iter_batch_slices(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[slice, TextBuffer, int, Pieces]]:
    """Yield text chunks with their pieces. Chunks of a long text overlap so that each window is in exactly one."""
    for rows, texts, chunk_offset in TextBuffer.of(batch["data"]).chunks(
        overlap=length - 1
    ):
        yield rows, texts, chunk_offset, split_into_pieces(texts, length)


def _anchor_hashes(texts: TextBuffer, pieces: Pieces) -> np.ndarray:
    """Hash each anchor. Anchors are sparse and equal in size, so 8-byte reads are faster than a rolling hash."""
    size = int((pieces.anchor_end - pieces.anchor_start).max(initial=0))
    words = _uint64_at_each_offset(texts.data, 0)
    hashes = np.zeros(len(pieces.start), np.uint64)
    for offset in range(0, size, 8):
        hashes = mix64(
            hashes
            + (
                words[pieces.anchor_start + offset]
                << np.uint64(8 * max(offset + 8 - size, 0))
            )
        )
    return hashes


def _build_bucket_batch(
    buckets: np.ndarray, anchors: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run of equal buckets. Buckets represent a hash's high 32 bits, so only the low 32 are kept."""
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(buckets)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (anchors.astype(np.int32), owners)
    )
    return pa.record_batch(
        [buckets[starts], *list_arrays], ["bucket", "marks", "owners"]
    )


def _iter_anchor_chunks(
    length: int, batch: pa.RecordBatch
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield a batch's anchor hashes and document IDs, in chunks that each cover a bounded amount of text."""
    doc_ids = batch["owner"].to_numpy()
    chunk = []
    chunk_bytes = 0
    for rows, texts, _, pieces in _iter_batch_slices(batch, length):
        chunk.append((_anchor_hashes(texts, pieces), doc_ids[rows][pieces.text]))
        if (chunk_bytes := chunk_bytes + len(texts.data)) >= 2 * BUCKET_TEXT_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _bucket_anchors(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign anchors to hash buckets, deduplicating within each chunk so that frequent anchors don't cause skew.

    Anchors shared by several documents in a chunk also go, with all their document IDs, to a chunk-specific bucket.
    """
    for chunk in (
        chunk for batch in batches for chunk in _iter_anchor_chunks(length, batch)
    ):
        anchors, owners = map(np.concatenate, zip(*chunk))
        order = np.argsort(anchors)
        anchors, owners = anchors[order], owners[order]
        is_distinct = run_start_mask(anchors, owners)
        anchors = anchors[is_distinct]
        owners = owners[is_distinct]
        is_first = run_start_mask(anchors)
        yield _build_bucket_batch(
            ((anchors[is_first] >> 32) * buckets >> 32).astype(np.int64),
            anchors[is_first],
            owners[is_first],
        )
        is_shared = ~(is_first & np.roll(is_first, -1))
        yield _build_bucket_batch(
            np.full(is_shared.sum(), -1 - owners[:1].sum() % 2**62),
            anchors[is_shared],
            owners[is_shared],
        )


def _find_repeated_anchors(bucket_table: pa.Table) -> pa.Table:
    short_hashes, owners = (
        pc.list_flatten(bucket_table[name]).to_numpy() for name in ("marks", "owners")
    )
    order = np.argsort(short_hashes)
    is_first = run_start_mask(short_hashes[order])
    repeated_idx = order[~(is_first & np.roll(is_first, -1))]
    return pa.table({"owner": owners[repeated_idx], "mark": short_hashes[repeated_idx]})


def find_shared_anchors(
    texts_df: DataFrame, length: int, total_bytes: int
) -> DataFrame:
    """Return ``marks`` (32-bit hashes) of anchors that may occur in other documents, per ``owner`` that has any."""
    buckets = max(
        total_bytes // BUCKET_TEXT_BYTES, 4 * get_task_count(texts_df.sparkSession)
    )
    schema = "bucket long, marks array<int>, owners array<bigint>"
    bucketed_df = map_batches(
        texts_df.select("owner", "data"),
        partial(_bucket_anchors, length, buckets),
        schema,
    )
    shared_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda table: _find_repeated_anchors(table), "owner long, mark int"
    )
    # A bucket rarely holds two hashes from the same document, so partial aggregation before the shuffle wouldn't help.
    return (
        shared_df.repartition("owner")
        .groupBy("owner")
        .agg(expr("collect_list(mark) AS marks"))
    )


def _extract_marked_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts, chunk_offset, pieces in _iter_batch_slices(batch, length):
            anchors = _anchor_hashes(texts, pieces)
            if not chunk_offset:
                marks = np.sort(batch["marks"][rows].flatten().to_numpy())
            short_hashes = anchors.astype(np.int32)
            marked_idx = np.flatnonzero(
                marks.take(np.searchsorted(marks, short_hashes), mode="clip")
                == short_hashes
            )
            # Adjacent pieces overlap, so they compress well when stored in text order.
            marked_idx = marked_idx[np.argsort(pieces.start[marked_idx])]
            text_idx, start, window_counts, anchor_start, _ = (
                column[marked_idx] for column in pieces
            )
            sizes = window_counts + length - 1
            yield pa.record_batch(
                {
                    "owner": batch["owner"][rows].take(text_idx),
                    "variant": batch["variant"][rows].take(text_idx),
                    "start": chunk_offset + start - texts.offsets[text_idx],
                    "lead": anchor_start - start,
                    "anchor": anchors[marked_idx].view(np.int64),
                    "data": binary_array(
                        texts.data[concat_ranges(start, sizes)],
                        lengths_to_offsets(sizes),
                    ),
                }
            )


def find_marked_pieces(
    texts_df: DataFrame, marks_df: DataFrame, length: int
) -> DataFrame:
    """Return every occurrence of a piece whose anchor hash is listed in ``marks_df``.

    The output columns are ``owner``, ``variant``, ``start``, ``lead`` (the anchor's byte offset in
    the piece), ``anchor`` (the anchor's hash) and ``data`` (the bytes that the piece's windows cover).
    """
    schema = "owner long, variant long, start long, lead long, anchor long, data binary"
    marked_df = texts_df.select("owner", "variant", "data").join(marks_df, "owner")
    return map_batches(marked_df, partial(_extract_marked_pieces, length), schema)
