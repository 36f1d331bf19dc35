"""Near-duplicate detection using SimHash, with pigeonring filtering of candidate pairs.

The 64 bits of a fingerprint form a ring of ``m`` segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` segments contains at most
``l * d / m`` differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity
search", 2018). This is applied in two stages. Short chains allow at most one differing bit, which
yields bucket keys: 24 keys of 32 bits for a distance of three, compared with 16-bit keys under the
pigeonhole principle. Within a bucket, longer chains prune pairs before the full Hamming distance check.

Identical fingerprints are deduplicated first. Oversized buckets are split into tiles that are spread
across tasks, and each task emits only a spanning forest of its edges. Connectivity is preserved.

Edge cases: a text that is null or has no words gets fingerprint 0 and is matched like any other.
Texts are not truncated. Every input row, including duplicates, produces an output row. Rows with the
same ``doc_id`` count as one document, and a null ``doc_id`` creates no edges. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from deskferry.llm.arrays import (
    SLICE_BYTES,
    iter_chunk_bounds,
    lengths_to_offsets,
    release_memory,
    to_utf8_bytes,
)
from deskferry.operators.components import connected_components
from deskferry.operators.joins import lookup_join, salted_join
from deskferry.scratch import materialize

SEED = 42
# Larger buckets are split into parts of about this many fingerprints; each tile combines two parts.
PART_SIZE = 1024


def fingerprint_text(
    text: bytes, shingle_words: int, chunk_bytes: int = SLICE_BYTES
) -> int:
    """Compute the SimHash of a text in chunks, carrying over trailing words so that shingles span chunk boundaries."""
    words, bit_counts, shingle_count = [], 0, 0
    for start, end in iter_chunk_bounds(text, chunk_bytes):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        width = (
            shingle_words
            if shingle_count or end < len(text)
            else min(shingle_words, len(words))
        )
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > shingle_count // 2).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a repeated
    shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [fingerprint_text(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(to_utf8_bytes(text))


@dataclass(frozen=True)
class PigeonringFilter:
    """Segment masks of a fingerprint and the Hamming distance thresholds for chains of segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("The distance must lie between 0 and 31 bits.")

    @property
    def size(self) -> int:
        return 2 * (self.max_distance + 1)

    def budgets(self) -> list[int]:
        """Return the number of differing bits allowed in chains of 1, 2, ... segments, ending with ``max_distance``."""
        return [
            length * self.max_distance // self.size
            for length in range(1, self.size + 1)
        ]

    def _segments_from(self, start: int) -> list[int]:
        masks = [
            2**high - 2**low
            for low, high in pairwise(64 * n // self.size for n in range(self.size + 1))
        ]
        return masks[start:] + masks[:start]

    def chains(self, start: int) -> list[int]:
        """Return the bit masks for chains of 1, 2, ... segments beginning at ``start``."""
        return list(accumulate(self._segments_from(start)))

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs that define the bucket keys.

        Two fingerprints whose chains from some start are all within their thresholds match under at least one mask.
        """
        exact_length, one_bit_length = (
            sum(threshold <= max_bits for threshold in self.budgets())
            for max_bits in (0, 1)
        )
        return [
            (start, self.chains(start)[one_bit_length - 1] - excluded_segment)
            for start in range(self.size)
            for excluded_segment in self._segments_from(start)[
                exact_length:one_bit_length
            ]
            or [0]
        ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find array ``roots`` and return the lowest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_tiles(
    ring: PigeonringFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges by comparing tile members at offsets 1, 2, ..., vectorized over each batch."""
    chains = np.array([ring.chains(start) for start in range(ring.size)], np.uint64).T
    # The bucket key already covers chains with a threshold of zero or one bit.
    checks = [
        (masks, threshold)
        for masks, threshold in zip(chains[:-1], ring.budgets())
        if threshold > 1
    ]
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        ids, nodes = np.unique(members.field("id").to_numpy(), return_inverse=True)
        chain_starts = np.repeat(batch["start"].to_numpy(), sizes)
        tile_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        roots = np.arange(len(ids))
        active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            pairs = active = active[active + offset < tile_ends[active]]
            diff_bits = fingerprints[pairs] ^ fingerprints[pairs + offset]
            for masks, threshold in checks:
                within_threshold = (
                    np.bitwise_count(diff_bits & masks[chain_starts[pairs]])
                    <= threshold
                )
                pairs = pairs[within_threshold]
                diff_bits = diff_bits[within_threshold]
            pairs = pairs[np.bitwise_count(diff_bits) <= ring.max_distance]
            roots = _union_components(roots, nodes[pairs], nodes[pairs + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch({"id": ids[non_roots], "other_id": ids[roots[non_roots]]})


def _tiles(distinct_df: DataFrame, ring: PigeonringFilter, part_size: int) -> DataFrame:
    """Group fingerprints into tiles (``members`` lists) so that any two with the same bucket key share a tile."""
    key_exprs = (
        f"named_struct('start', {start}, 'bucket', xxhash64({index}, fingerprint & {(mask ^ 2**63) - 2**63}L))"
        for index, (start, mask) in enumerate(ring.keys())
    )
    keyed_df = distinct_df.selectExpr(
        "id", "fingerprint", f"inline(array({', '.join(key_exprs)}))"
    )
    skewed_buckets_df = (
        keyed_df.groupBy("bucket")
        .agg(expr(f"int(ceil(count(1) / {part_size})) AS parts"))
        .where("parts > 1")
    )
    with_parts_df = lookup_join(
        keyed_df, "id", {"bucket": materialize(skewed_buckets_df)}, "left"
    ).fillna({"parts": 1})
    replicated_df = with_parts_df.selectExpr(
        "*",
        "int(pmod(xxhash64(id), parts)) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tile_id = expr("least(part, other) * bigint(parts) + greatest(part, other) AS tile")
    grouped_tiles = replicated_df.where("parts = 1 OR part != other").groupBy(
        "bucket", "start", tile_id
    )
    return grouped_tiles.agg(
        expr("collect_list(struct(id, fingerprint)) AS members")
    ).where("size(members) > 1")


def _link_duplicate_ids(valid_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Return edges from each id that has multiple fingerprints to the lowest id of each of those fingerprints."""
    conflict_flags_df = valid_df.groupBy("doc_id").agg(
        expr("min(fingerprint) < max(fingerprint) AS differ")
    )
    conflicts_df = salted_join(
        valid_df,
        "fingerprint",
        conflict_flags_df.where("differ").select("doc_id"),
        "doc_id",
    )
    conflicts_df = materialize(conflicts_df.distinct())
    return salted_join(conflicts_df, "doc_id", distinct_df, "fingerprint").select(
        "doc_id", "id"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, part_size: int = PART_SIZE
) -> DataFrame:
    """Cluster fingerprints into connected components, linking those at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, which is the lowest id in the component.
    """
    ring = PigeonringFilter(max_distance)
    fingerprints = materialize(
        fingerprints.selectExpr("bigint(doc_id) AS doc_id", "fingerprint")
    )
    valid_df = fingerprints.where("doc_id IS NOT NULL")
    distinct_df = materialize(
        valid_df.groupBy("fingerprint").agg(expr("min(doc_id) AS id"))
    )
    tiles_df = _tiles(distinct_df, ring, part_size).select("start", "members")
    edges_df = tiles_df.mapInArrow(partial(_link_tiles, ring), "id long, other_id long")
    components_df = connected_components(
        edges_df.union(_link_duplicate_ids(valid_df, distinct_df))
    )
    with_components_df = distinct_df.join(components_df, "id", "left")
    groups_df = materialize(
        with_components_df.selectExpr(
            "fingerprint", "coalesce(component, id) AS component_id"
        )
    )
    result_df = lookup_join(fingerprints, "doc_id", {"fingerprint": groups_df}, "left")
    return result_df.select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row (``doc_id``, ``text``)."""
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, preserving all columns.

    Ties on id are broken by the lowest text. Rows with a null id belong to no group and are all kept.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    nested_df = documents.select("doc_id", struct("*").alias("document"))
    canonical_df = nested_df.join(
        groups_df.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    ranked_df = canonical_df.selectExpr(
        "document",
        "row_number() OVER (PARTITION BY doc_id ORDER BY document.text) AS place",
    )
    return (
        ranked_df.where("place = 1")
        .select("document.*")
        .union(documents.where("doc_id IS NULL"))
    )
