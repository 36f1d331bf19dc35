"""Exact substring deduplication across documents, based on suffix sorting.

A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a lower
``doc_id``. Matches are evaluated on the original input and never cross document boundaries (Lee et al.,
"Deduplicating training data makes language models better", 2022).

Sorting every suffix would shuffle dozens of times the corpus size, so two steps reduce the input first.
Text that cannot be duplicated is filtered out (see ``anchors``). Identical texts (matched by SHA-256) and
identical pieces are deduplicated to their first occurrence. This resolves the interior of long duplicates
and avoids skew from a passage shared by millions of documents. The suffixes of the distinct pieces that
share an anchor are then ranked by prefix doubling (see ``doubling``), which finds the remaining duplicates
and where each one ends.

Edge cases: null text is treated as empty. Texts are never truncated; long ones are processed in chunks. Rows
with the same ``doc_id`` each get a result and are not deduplicated against each other; a null id sorts last.
Other columns are never read, regardless of their names, and empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deskferry.llm.anchors import find_marked_pieces, find_shared_anchors
from deskferry.llm.arrays import (
    TextBuffer,
    binary_array,
    map_batches,
    lengths_to_offsets,
    to_utf8_bytes,
)
from deskferry.llm.doubling import salted_grouping, by_sorting, find_duplicate_windows
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import (
    repartition_with_salt,
    salted_join,
    repartition_if_small,
    get_task_count,
)
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics, passing_tables

# Anchors with at most this many distinct pieces have their suffixes sorted within one task. Larger ("crowded")
# anchors are shuffled on every pass, and are also salted if hot, i.e. their occurrences fill much of a task.
HOT_KEY_THRESHOLD = 1_000
# Target task sizes: piece occurrences to deduplicate, and windows whose suffixes are sorted.
OCCURRENCES_PER_TASK = 150_000
WINDOWS_PER_TASK = 50_000
# Crowded anchors shuffle about this many bytes per window. They are processed in waves, each of which
# shuffles at most the corpus size or MIN_WAVE_BYTES, whichever is larger.
BYTES_PER_WINDOW = 160
MIN_WAVE_BYTES = 128 << 20

_TEXT_KEY_COLUMNS = ["owner", "variant"]

Materializer = Callable[[DataFrame], DataFrame]


def _find_exact_duplicates(
    texts: DataFrame, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Return the key and ``size`` of texts that also occur with a lower ``owner``, and the total size of all texts."""
    digests = texts.selectExpr(
        *_TEXT_KEY_COLUMNS,
        "bigint(length(data)) AS size",
        "unhex(sha2(data, 256)) AS digest",
    )
    digests, metrics = materialize_with_metrics(
        materializer, digests, total="coalesce(sum(size), 0)"
    )
    owner_aggs = ["min(owner) AS first", "max(owner) AS last"]
    grouped = with_group_totals(
        digests, "owner", ["digest"], owner_aggs, having="first < last"
    )
    return (
        materialize(
            grouped.where("first < owner").select(*_TEXT_KEY_COLUMNS, "size").distinct()
        ),
        metrics["total"],
    )


def _folded(occurrences: DataFrame, num_occurrences: int, length: int) -> DataFrame:
    """Deduplicate pieces and return the occurrences that may contain bytes to remove.

    ``piece_id`` is null if the piece also occurs with a lower ``owner``. Among the other rows, one representative
    per piece carries the ``data`` and either flags its anchor as ``hot`` or gives the anchor's distinct piece count
    (``rivals``). Hot anchors are deduplicated per tile; prefix doubling finds the duplicates across tiles.
    """
    num_tasks = max(
        get_task_count(occurrences.sparkSession),
        1 + num_occurrences // OCCURRENCES_PER_TASK,
    )
    partitioned = repartition_with_salt(
        occurrences, [*_TEXT_KEY_COLUMNS, "start"], "anchor", num_tasks
    )
    with_ids = partitioned.selectExpr(
        "*", "monotonically_increasing_id() AS occurrence", "tile IS NOT NULL AS hot"
    )
    piece_window = (
        "OVER (PARTITION BY anchor, tile, data ORDER BY owner ROWS UNBOUNDED PRECEDING)"
    )
    with_first = with_ids.selectExpr(
        "*",
        f"first(owner) {piece_window} AS first",
        f"first(occurrence) {piece_window} AS piece_id",
    )
    piece_count_expr = (
        "count_if(occurrence = piece_id) OVER (PARTITION BY anchor, tile)"
    )
    with_counts = with_first.selectExpr(
        "*", f"IF(hot, NULL, {piece_count_expr}) AS rivals"
    )
    return with_counts.where("first < owner OR hot OR rivals > 1").selectExpr(
        *_TEXT_KEY_COLUMNS,
        "start",
        f"length(data) - {length - 1} AS windows",
        "IF(first < owner, NULL, piece_id) AS piece_id",
        *(
            f"IF(occurrence = piece_id, {name}, NULL) AS {name}"
            for name in ("anchor", "lead", "hot", "rivals", "data")
        ),
    )


def _find_duplicate_extents(
    candidates: DataFrame,
    length: int,
    seed_bytes: int,
    crowded: int,
    total_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Return, per occurrence, the byte range covered by windows that also occur in an earlier piece.

    These windows overlap, so the range is contiguous.
    """
    candidates, metrics = materialize_with_metrics(
        materializer,
        candidates,
        ordinary_windows=f"coalesce(sum(IF(rivals <= {crowded}, windows, 0)), 0)",
        crowded_windows=f"coalesce(sum(IF(rivals > {crowded}, windows, 0)), 0)",
        hot_pieces="count_if(hot)",
    )
    num_tasks = max(
        candidates.sparkSession.sparkContext.defaultParallelism,
        1 + metrics["ordinary_windows"] // WINDOWS_PER_TASK,
    )
    waves = [
        (
            candidates.where(f"rivals <= {crowded}").repartition(num_tasks, "anchor"),
            by_sorting,
        )
    ]
    num_crowded_waves = math.ceil(
        metrics["crowded_windows"] * BYTES_PER_WINDOW / max(total_bytes, MIN_WAVE_BYTES)
    )
    for wave in range(num_crowded_waves):
        waves.append(
            (
                candidates.where(
                    f"rivals > {crowded} AND pmod(anchor, {num_crowded_waves}) = {wave}"
                ),
                by_sorting,
            )
        )
    if metrics["hot_pieces"]:
        waves.append((candidates.where("hot"), salted_grouping(materializer)))
    duplicate_dfs = (
        find_duplicate_windows(pieces, length, seed_bytes, grouping)
        for pieces, grouping in waves
    )
    # Repartition first: a map-side partial aggregation would compete for memory with the sorts in the same tasks.
    by_piece = (df.repartition("piece_id").groupBy("piece_id") for df in duplicate_dfs)
    extent_aggs = expr("min(place) AS lost_start"), expr(
        f"max(place) + {length} AS lost_end"
    )
    return salted_join(
        candidates,
        "start",
        union_all([materializer(grouped.agg(*extent_aggs)) for grouped in by_piece]),
        "piece_id",
    )


def _find_ranges_to_remove(
    texts: DataFrame, length: int, seed_bytes: int, crowded: int
) -> DataFrame:
    """Return the ``ranges`` (``start``, ``end``) to remove from each affected text, materialized. Ranges may overlap."""
    texts = texts.where(f"length(data) >= {length}")
    with passing_tables(texts.sparkSession) as materializer:
        exact_duplicates, total_bytes = _find_exact_duplicates(texts, materializer)
        shared_anchors = materializer(
            find_shared_anchors(
                repartition_if_small(texts).join(
                    exact_duplicates, _TEXT_KEY_COLUMNS, "left_anti"
                ),
                length,
                total_bytes,
            )
        )
        occurrences, metrics = materialize_with_metrics(
            materializer,
            find_marked_pieces(repartition_if_small(texts), shared_anchors, length),
            count="count(1)",
        )
        candidates = materializer(_folded(occurrences, metrics["count"], length))
        extents = _find_duplicate_extents(
            candidates.where("piece_id IS NOT NULL"),
            length,
            seed_bytes,
            crowded,
            total_bytes,
            materializer,
        )
        # Later occurrences of a piece are removed in full.
        removals = candidates.where("piece_id IS NULL").selectExpr(
            *_TEXT_KEY_COLUMNS, "start", f"start + windows + {length - 1} AS end"
        )
        removals = removals.union(
            extents.selectExpr(
                *_TEXT_KEY_COLUMNS, "start + lost_start", "start + lost_end"
            )
        )
        removals = removals.union(
            exact_duplicates.selectExpr(*_TEXT_KEY_COLUMNS, "0L", "size")
        )
        ranges_agg = expr("collect_list(struct(start, end)) AS ranges")
        return materialize(
            removals.repartition(*_TEXT_KEY_COLUMNS)
            .groupBy(*_TEXT_KEY_COLUMNS)
            .agg(ranges_agg)
        )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in TextBuffer.of(input_batch["data"]).slices(1 << 21)
    ):
        texts, ranges = TextBuffer.of(batch["data"]), batch["ranges"].flatten()
        # Pad each text by one position so that ranges from adjacent texts are not merged.
        padded_offsets = texts.offsets + np.arange(texts.size + 1)
        shift = padded_offsets[batch["ranges"].value_parent_indices().to_numpy()]
        starts, ends = (
            np.sort(ranges.field(name).to_numpy() + shift) for name in ("start", "end")
        )
        breaks = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.append(starts[:1], starts[breaks + 1])
        ends = np.append(ends[breaks], ends[-1:])
        row_indices = np.searchsorted(padded_offsets, starts, "right") - 1
        span_offsets = np.searchsorted(starts, padded_offsets)
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([starts - row_indices, ends - row_indices]).ravel(),
                [len(texts.data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[row_indices], ends - padded_offsets[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": binary_array(
                    texts.data[keep_mask],
                    texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 50,
    seed_bytes: int = 13,
    crowded: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``length`` bytes that also occur in a document with a lower ``doc_id``.

    For each input row (``doc_id``, ``text``), returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the
    ``kept`` bytes. Spans are maximal, with ``start`` and ``end`` given as UTF-8 byte offsets. They may split a
    character, so decode ``kept`` with ``make_valid_utf8``. ``seed_bytes`` (the initial prefix length for prefix
    doubling) and ``crowded`` (see ``HOT_KEY_THRESHOLD``) affect only the execution plan, not the result.
    """
    if length < 1:
        raise ValueError("A repeated string must have at least one byte.")
    texts = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    texts = texts.selectExpr(
        "*", f"coalesce(doc_id, {2**63 - 1}L) AS owner", "xxhash64(data) AS variant"
    )
    with_ranges = texts.join(
        _find_ranges_to_remove(texts, length, seed_bytes, crowded),
        _TEXT_KEY_COLUMNS,
        "left",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start bigint, end bigint>>, kept binary"
    return map_batches(
        with_ranges.select("doc_id", "data", "ranges"), _remove_ranges, schema
    )
