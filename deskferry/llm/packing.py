"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each document is split into full-length pieces and a remainder. The remainders are shuffled into
groups of a few hundred and bin-packed, with one bin (or window) per sequence. Within a group, each
piece starts as its own partition, in which one bin holds the piece and the others are empty. The two
most imbalanced partitions are merged, pairing the fullest bin of one with the emptiest of the other,
until a single partition of near-equal bins remains (Karmarkar and Karp, "The differencing method of
set partitioning", 1982). The bin count starts at the lower bound for the token count. An overfull bin
is rebalanced with one of the emptiest bins, or split in two if that doesn't help. A document that
fits in one sequence is never split.

Edge cases: a null text is treated as empty, and an empty text yields only the end-of-document id. Long
texts are never truncated. Every row is a separate document, even if its ``doc_id`` is null or duplicated;
identical pieces are numbered and spread across groups. Ties in length are broken by a content hash, so
the result doesn't depend on the input partitioning. Empty input produces empty output.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from deskferry.llm.arrays import Batches, binary_array, lengths_to_offsets
from deskferry.llm.tokens import Encoder, Vocabulary
from deskferry.operators.joins import get_task_count
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.scratch import materialize, materialize_with_metrics

CAPACITY = 2048
# Number of emptiest bins to try rebalancing an overfull bin with before opening a new bin.
MAX_MERGE_CANDIDATES = 64


def partition_by_differencing(sizes: Sequence[int], num_bins: int) -> list[list[int]]:
    """Partition the indices of ``sizes``, which must be positive, into at most ``num_bins`` bins with near-equal sums."""
    # Each partition stores only its non-empty bins as (sum, indices), in ascending order of sum.
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        num_pairs = max(len(left) + len(right) - num_bins, 0)
        paired = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[:num_pairs], reversed(right[:num_pairs]))
        ]
        merged = sorted(
            left[num_pairs:] + right[num_pairs:] + paired, key=itemgetter(0)
        )
        imbalance = merged[-1][0] - (merged[0][0] if len(merged) == num_bins else 0)
        heapq.heappush(heap, (-imbalance, tiebreaker, merged))
    return [indices for _, _, partition in heap for _, indices in partition]


def fill_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack the indices of ``sizes`` into bins of at most ``capacity``. The bin count is low but not always optimal."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")

    def split_into_bins(
        indices: Sequence[int], num_bins: int
    ) -> list[tuple[int, list[int]]]:
        subset_sizes = [sizes[index] for index in indices]
        partition = partition_by_differencing(subset_sizes, num_bins)
        return sorted(
            (sum(subset_sizes[i] for i in members), [indices[i] for i in members])
            for members in partition
        )

    bins = split_into_bins(
        range(len(sizes)),
        max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)),
    )
    while bins and bins[-1][0] > capacity:
        load, overfull = bins.pop()
        for position, (_, candidate) in enumerate(bins[:MAX_MERGE_CANDIDATES]):
            if (new_bins := split_into_bins(overfull + candidate, 2))[-1][0] < load:
                del bins[position]
                break
        else:
            new_bins = split_into_bins(overfull, 2)
        for new_bin in new_bins:
            insort(bins, new_bin)
    return [indices for _, indices in bins]


def _piece_lengths(num_tokens: int, capacity: int) -> list[int]:
    return [
        min(capacity, num_tokens - start) for start in range(0, num_tokens, capacity)
    ]


def _tokenize_and_chunk(
    vocabulary: Vocabulary, end_id: int, capacity: int, batches: Batches
) -> Batches:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for rows, (ids, offsets) in encoder.encode(batch["text"]):
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            lengths_by_doc = [
                _piece_lengths(num_tokens, capacity)
                for num_tokens in np.diff(offsets).tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(lengths_by_doc)), [len(x) for x in lengths_by_doc]
            )
            lengths = np.concatenate(lengths_by_doc)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": piece_offsets[:-1] - offsets[doc_indices],
                    "length": lengths,
                    "ids": binary_array(ids, piece_offsets),
                    "doc_tokens": np.diff(offsets)[doc_indices],
                }
            )


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, its ``ids`` as little-endian unsigned 32-bit
    integers, and ``doc_tokens``, the token count of its document.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return texts.mapInArrow(
        partial(_tokenize_and_chunk, vocabulary, end_id, capacity), schema
    )


def _pack_group(capacity: int, num_groups: int, group: pa.Table) -> pa.Table:
    """Assign each piece a sequence and offset. A sequence id combines the group (``lot``) and its first piece's rank."""
    group = group.sort_by([("draw", "ascending"), ("copy", "ascending")])
    sizes = group["size"].to_numpy()
    piece_ids = np.arange(len(group)) * num_groups + group["lot"].to_numpy()
    sequence_ids = piece_ids.copy()
    offsets = np.zeros_like(piece_ids)
    remainder_indices = np.flatnonzero(sizes != capacity)
    for bin_indices in fill_windows(sizes[remainder_indices].tolist(), capacity):
        members = remainder_indices[bin_indices]
        sequence_ids[members], offsets[members] = (
            piece_ids[members[0]],
            lengths_to_offsets(sizes[members])[:-1],
        )
    return pa.table(
        {
            "row": group["row"],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "copy": group["copy"],
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_size: int = 1024
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within it. Other columns are preserved.

    ``copy`` numbers identical pieces from 0. Existing columns with these three names are replaced. Sequence
    ids are unique but not consecutive. About ``group_size`` pieces are packed together: larger groups
    need less padding but take longer. Packing uses only the lengths; the other columns are shuffled once.
    """
    added_cols = ["sequence_id", "offset", "copy"]
    rows = pieces.drop(*added_cols).select(
        struct("*").alias("piece"), col("length").cast("long").alias("size")
    )
    rows = rows.selectExpr(
        "*", "xxhash64(piece) AS draw", "monotonically_increasing_id() AS row"
    )
    materialized, metrics = materialize_with_metrics(
        materialize, rows, lots=f"count(1) DIV {group_size} + 1"
    )
    numbered = (
        DistributedWindow.of(materialized.drop("piece"), ["draw"], ["row"])
        .with_columns(copy=sum_preceding("1"))
        .rows()
    )
    # Salt the hash with the copy number so that groups stay balanced and bounded even if a piece has many duplicates.
    salted = numbered.withColumn("draw", xxhash64("draw", "copy")).withColumn(
        "lot", pmod("draw", metrics["lots"])
    )
    assignments = (
        salted.repartition(get_task_count(pieces.sparkSession), "lot")
        .groupBy("lot")
        .applyInArrow(
            lambda group: _pack_group(capacity, metrics["lots"], group),
            "row long, sequence_id long, offset long, copy long",
        )
    )
    return materialized.join(assignments.hint("merge"), "row").select(
        "piece.*", *added_cols
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return the padded ``ids`` (encoded as in the pieces), ``n_tokens`` and ``piece_starts`` per ``sequence_id``."""
    pieces = expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, expr("sum(length) AS n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    return sequences.select(
        "sequence_id", padded, "n_tokens", col("pieces.offset").alias("piece_starts")
    )
