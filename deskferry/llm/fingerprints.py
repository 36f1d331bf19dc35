"""Bottom-k sketches of documents: the ``k`` smallest hashes of their distinct word shingles.

A sketch is an ascending ``array<bigint>``. Merging sketches yields exactly the sketch of the union
of their shingles, and two sketches estimate resemblance and containment (Broder, "On the
resemblance and containment of documents", 1997). With fewer than ``k`` shingles every estimate is
exact; beyond that the relative error is about ``1 / sqrt(k)``.

Words are split on ASCII whitespace, and A to Z are lowercased. Edge cases: a text shorter than one
shingle counts as a single shingle, and a null text or one without words has an empty sketch. Long
texts are processed in chunks, never truncated. Rows are independent, so duplicate rows produce
duplicate results and empty input produces empty output. Other columns are ignored, regardless of name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    lpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from deskferry.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    WordHashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    span_hashes,
    to_utf8_bytes,
)
from deskferry.llm.expressions import let
from deskferry.operators.joins import get_task_count

# Hashes are uniformly distributed between 0 and this value.
MAX_HASH = 2**63 - 1


def _bottom_k_hashes(
    words: WordHashes, size: int, shingle_words: int
) -> list[np.ndarray]:
    word_counts = np.diff(words.offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = (
        span_hashes(words.hashes, starts, starts + np.repeat(widths, shingle_counts))
        >> 1
    ).view(np.int64)
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(shingle_counts))
    )
    return [
        text_hashes[run_start_mask(text_hashes)][:size].copy()
        for text_hashes in sorted_hashes
    ]


def sketch_texts(
    texts: TextBuffer, size: int, shingle_words: int, chunk_bytes: int = SLICE_BYTES
) -> list[np.ndarray]:
    """Return the sketch of each text.

    Long texts are sketched in chunks and merged. Each chunk is prefixed with the preceding words so
    that shingles spanning a chunk boundary are included.
    """
    sketches, trailing_words = [], None
    for _, chunk, start in texts.chunks(chunk_bytes):
        data = np.frombuffer(chunk.data.tobytes().lower(), np.uint8)
        words = WordHashes.of(
            TextBuffer(data, chunk.offsets),
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
        )
        if start:
            words = WordHashes(
                np.append(trailing_words, words.hashes),
                words.offsets + [0, len(trailing_words)],
            )
        chunk_sketches = _bottom_k_hashes(words, size, shingle_words)
        if start:
            # Discard a previous sketch built from a partial shingle: it is only valid if no more words follow.
            previous_sketch = sketches.pop()[
                : size if len(trailing_words) == shingle_words else 0
            ]
            chunk_sketches = [np.union1d(previous_sketch, chunk_sketches[0])[:size]]
        sketches += chunk_sketches
        trailing_words = words.hashes[-shingle_words:]
    return sketches


@dataclass(frozen=True)
class BottomKSketcher:
    """Column expressions for fixed-size sketches. Only sketches built with the same settings are comparable."""

    size: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        size = self.size
        shingle_words = self.shingle_words

        @arrow_udf("array<bigint>")
        def sketch_udf(column: pa.Array) -> pa.Array:
            return pa.array(
                sketch_texts(TextBuffer.of(column), size, shingle_words),
                pa.list_(pa.int64()),
            )

        return sketch_udf(to_utf8_bytes(text))

    def merge(self, *sketches: Column | str) -> Column:
        """Return the sketch of the union of the inputs' shingles.

        To reproduce the sketch of a whole text, its chunks must overlap by ``shingle_words - 1`` words.
        """
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.size)

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        intersection = array_intersect(left, right)
        similarity = let(
            self.merge(left, right),
            lambda merged: _estimate_containment(merged, intersection),
        )
        return coalesce(similarity, lit(1.0))

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the query's shingles that occur in the reference; 1 for an empty query.

        Returns null if the reference is so much larger that its sketch ends below the query's smallest hash.
        """
        cutoff = coalesce(get(reference, self.size - 1), lit(MAX_HASH))
        fraction = let(
            F.filter(query, lambda h: h <= cutoff),
            lambda sample: _estimate_containment(sample, reference),
        )
        return when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Estimate the distinct shingle count from the k-th smallest hash; exact if the sketch is not full."""
        estimate = (self.size - 1.0) * MAX_HASH / (get(sketch, self.size - 1) + 1.0)
        return coalesce(estimate, F.size(sketch).cast("double"))


def _estimate_containment(sample: Column, hashes: Column | str) -> Column:
    return try_divide(F.size(array_intersect(sample, hashes)), F.size(sample))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as 16 hex digits per hash, for data stores without an array type."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for each document (``doc_id``, ``text``)."""
    sketched = documents.select("doc_id", sketcher.sketch("text").alias("sketch"))
    return sketched.withColumn(
        "distinct_shingles", sketcher.distinct_shingles("sketch")
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Replace text columns with their sketches, and compare ``text_col`` with each of ``other_cols``.

    ``text_col`` becomes a struct of ``sketch`` and ``distinct_shingles``. Each of ``other_cols`` becomes a
    struct of its ``sketch``, its ``resemblance`` to ``text_col``, and the ``containment`` of ``text_col`` in it.
    """
    sketched = df.withColumns(
        {name: sketcher.sketch(name) for name in (text_col, *other_cols)}
    )
    text_sketch = sketched[text_col]
    columns = {
        text_col: struct(
            text_sketch.alias("sketch"),
            sketcher.distinct_shingles(text_sketch).alias("distinct_shingles"),
        )
    }
    for name in other_cols:
        columns[name] = struct(
            sketched[name].alias("sketch"),
            sketcher.resemblance(text_sketch, sketched[name]).alias("resemblance"),
            sketcher.containment(text_sketch, sketched[name]).alias("containment"),
        )
    return sketched.withColumns(columns)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in ascending id order, wrapping from last to first.

    Range boundaries are computed from the ids alone, so the text is shuffled only once. Each document
    is assigned to its range, and the first document of each range is also replicated (``guest = 1``)
    to the end of the previous range. Null ids sort first.
    """
    keyed = documents.selectExpr(
        "doc_id",
        f"coalesce(doc_id, {-(2**63)}L) AS place",
        "coalesce(text, '') AS text",
    )
    num_tasks = get_task_count(documents.sparkSession)
    ranges = (
        keyed.select("place")
        .repartitionByRange(8 * num_tasks, "place")
        .groupBy(spark_partition_id())
    )
    lower_bounds = sorted(bound for _, bound in ranges.min("place").collect()) or [0]
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(len(lower_bounds).bit_length()))
    )
    binary_search_sql = f"aggregate(array({steps_sql}), 0, (low, step) -> IF(get({bounds_sql}, low + step) <= place, low + step, low))"
    replicated = keyed.selectExpr("*", f"{binary_search_sql} AS own").selectExpr(
        "*", f"explode(IF({bounds_sql}[own] = place, array(0, 1), array(0))) AS guest"
    )
    partitioned = replicated.selectExpr(
        "*", f"pmod(own - guest, {len(lower_bounds)}) AS visited"
    ).repartition(num_tasks, "visited")
    with_next = partitioned.selectExpr(
        "*",
        "lead(text) OVER (PARTITION BY visited ORDER BY guest, place, text) AS next_text",
    )
    return with_next.where("guest = 0").select("doc_id", "text", "next_text")


def merge_sketches(
    df: DataFrame, key: str, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Return the merged ``sketch`` and its ``distinct_shingles`` for each ``key``, including null.

    Each task emits only its smallest hashes per key, so a key may have any number of sketches.
    """
    hashes = df.select(
        col(key).alias("whole"), explode_outer("sketch").alias("hashed")
    ).distinct()
    ranked = hashes.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY whole ORDER BY hashed NULLS LAST) AS place",
    )
    bottom_k = ranked.where(f"place <= {sketcher.size}").groupBy("whole")
    merged = bottom_k.agg(expr("sort_array(collect_list(hashed)) AS sketch"))
    return merged.withColumn(
        "distinct_shingles", sketcher.distinct_shingles("sketch")
    ).withColumnRenamed("whole", key)
