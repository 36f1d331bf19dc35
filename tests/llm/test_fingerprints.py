"""Tests for bottom-k sketches against exact shingle sets."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from deskferry.llm.arrays import TextBuffer
from deskferry.llm.fingerprints import (
    BottomKSketcher,
    sketch_to_hex,
    compare_texts,
    fingerprint_documents,
    merge_sketches,
    sketch_texts,
    with_next_text,
)
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from tests.llm.frames import create_documents_df, with_conflicting_columns
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    generate_text,
    shingles,
    make_varied_length_texts,
)


def compute_exact_similarity(
    left: str | None, right: str | None
) -> tuple[float, float, int]:
    a = set(shingles(left, 5))
    b = set(shingles(right, 5))
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def estimate_similarity(
    spark, pairs: list[tuple], sketcher: BottomKSketcher = BottomKSketcher()
) -> list[tuple]:
    pairs_df = with_conflicting_columns(
        create_df(spark, "one string, other string", pairs)
    )
    similarity_df = compare_texts(pairs_df, "one", ["other"], sketcher)
    return collect_tuples(
        similarity_df.select(
            "other.resemblance", "other.containment", "one.distinct_shingles"
        )
    )


def test_estimates_are_exact_below_sketch_capacity(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords ",
        "a b c d e f g",
        "A b c d e f x y",
        "g f e d c b a",
    ]
    pairs = list(product(texts, repeat=2))
    assert estimate_similarity(spark, pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_long_text_estimates_are_within_tolerance_regardless_of_overlap_position(spark):
    rng = random.Random(0)
    words = generate_text(rng, 20_000).split()
    overlaps = [[], words[:10_000], words[10_000:], words[:19_000]]
    pairs = [
        (" ".join(words), " ".join([*overlap, generate_text(rng, 3000)]))
        for overlap in overlaps
    ]
    for pair, (resemblance, containment, count) in zip(
        pairs, estimate_similarity(spark, pairs, BottomKSketcher(size=1024))
    ):
        *exact_scores, exact_count = compute_exact_similarity(*pair)
        assert [resemblance, containment] == pytest.approx(exact_scores, abs=0.05)
        assert count == pytest.approx(exact_count, rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(
    spark, either_plan
):
    words = generate_text(random.Random(1), 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 504])) for start in range(0, 3000, 500)
    ]
    sketches_df = fingerprint_documents(
        create_documents_df(
            spark, [*chunks, chunks[0], (1, None), (2, " ".join(words)), (None, "")]
        )
    )
    merged = {
        row.doc_id: row for row in merge_sketches(sketches_df, "doc_id").collect()
    }
    assert merged[1][1:] == merged[2][1:]
    assert len(merged[1].sketch) == 128
    assert merged[None][1:] == ([], 0)


def test_every_row_is_sketched_and_equivalent_texts_share_a_sketch(spark):
    rows = [(None, "same words"), (1, "Same  words"), (1, "Same  words"), (2, None)]
    counts_df = (
        fingerprint_documents(create_documents_df(spark, rows))
        .groupBy(sketch_to_hex("sketch").alias("text"))
        .count()
    )
    assert_rows_equal(counts_df.select(length("text"), "count"), [(16, 3), (0, 1)])
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1, 9, 200])
def test_sketches_are_independent_of_chunk_size(chunk_bytes):
    texts = TextBuffer.of(pa.array(make_varied_length_texts()))
    assert list(map(list, sketch_texts(texts, 16, 5, chunk_bytes))) == list(
        map(list, sketch_texts(texts, 16, 5))
    )


def test_with_next_text_pairs_consecutive_documents_and_wraps_around(spark):
    rows = [(7 * n - 99, str(n)) for n in range(300)]
    assert_rows_equal(
        with_next_text(create_documents_df(spark, rows)),
        [(*row, str((n + 1) % 300)) for n, row in enumerate(rows)],
    )
