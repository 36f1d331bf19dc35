"""Tests for substring deduplication against a brute-force index of every sliding window."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deskferry.llm.anchors import split_into_pieces
from deskferry.llm.arrays import SLICE_BYTES, TextBuffer
from deskferry.llm.doubling import doubling_offsets
from deskferry.llm.substrings import remove_repeated_strings
from tests.helpers import shuffled_rows
from tests.llm.frames import create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text, remove_duplicate_substrings


def assert_equals_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> list[tuple]:
    result = remove_repeated_strings(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    expected = remove_duplicate_substrings(rows, min_length)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return expected


def make_overlapping_texts(seed: int) -> list[tuple]:
    """Build texts from overlapping excerpts of a few passages. Many excerpts are close to the length threshold."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 80, "ba ko mi nér 😀 sto") for _ in range(4)] + [
        "ab" * 100,
        "a" * 200,
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(100)
        return rng.choice(passages)[
            start : start + rng.randint(30, 90)
        ] + generate_text(rng, rng.randrange(3))

    return [
        (n, "".join(sample_excerpt() for _ in range(rng.randrange(5))))
        for n in rng.sample(range(-300, 300), 150)
    ]


def test_handles_overlapping_duplicates_and_edge_case_rows(spark):
    rows = make_overlapping_texts(0)
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        *rows[:10],
        *((n, text) for (n, _), (_, text) in zip(rows, rows[20:30])),
    ]
    assert_equals_brute_force(
        spark, [*rows, *edge_case_rows, *((None, text) for _, text in rows[:10])], 50
    )


def test_prefix_doubling_with_short_seed_and_skewed_anchors_matches_brute_force(
    spark, as_if_large
):
    assert_equals_brute_force(
        spark, make_overlapping_texts(1), 21, seed_bytes=3, crowded=6
    )


def test_threshold_is_exact_and_ignores_cross_boundary_and_intra_document_matches(
    spark,
):
    a, b, c = (generate_text(random.Random(n), 40)[:50] for n in range(3))
    rows = [
        (1, a),
        (2, f"#{a[:49]}#"),
        (3, f"+{a}+{a}"),
        (4, b[:25]),
        (5, b[25:]),
        (6, b),
        (7, c + c),
        (8, a + b),
    ]
    spans = [spans for _, _, spans, _ in assert_equals_brute_force(spark, rows, 50)]
    assert spans == [(), (), ((1, 51), (52, 102)), (), (), (), (), ((0, 100),)]


def test_ignores_hash_collisions_and_finds_duplicates_across_slice_boundaries(spark):
    # The two prefixes are crafted to have the same 64-bit polynomial hash.
    colliding_texts = [
        f"{prefix}rgqhevoipadkznbtuuosftvtjpqxcvnjlafqr"
        for prefix in ("ELGLAAAAAAEAA", "AAAAJAEQMFAGE")
    ]
    long_text = random.Random(4).randbytes(SLICE_BYTES + 10).hex()
    excerpts = [
        long_text[SLICE_BYTES - 49 :][:50],
        long_text[SLICE_BYTES:][:50],
        long_text[-60:],
    ]
    rows = list(
        enumerate(
            [
                *colliding_texts,
                *excerpts,
                long_text,
                "+" + long_text[SLICE_BYTES - 1 :][:50],
            ]
        )
    )
    assert [
        len(spans) for _, _, spans, _ in assert_equals_brute_force(spark, rows, 50)
    ] == [0, 0, 0, 0, 0, 2, 1]


def test_ranks_are_not_shuffled_without_anchor_skew(spark, as_if_large):
    rng = random.Random(2)
    passage = rng.randbytes(3000).hex()
    rows = [
        (n, passage[rng.randrange(6000) :][:120] + rng.randbytes(20).hex())
        for n in range(100)
    ]
    with shuffled_rows(spark, "rank") as counts:
        expected = assert_equals_brute_force(
            spark, [*rows, *rows[:5], (None, rows[0][1]), (None, None)], 50
        )
    assert any(spans for _, _, spans, _ in expected) and sum(counts) == 0


def test_handles_mixed_anchor_skew_with_null_and_duplicate_ids(spark, as_if_large):
    rng = random.Random(3)
    phrases = [rng.randbytes(22).hex() for _ in range(40)]
    occurrences = [phrases[0]] * 900 + phrases[1:8] * 30 + phrases[8:] * 8
    texts = [
        "".join([*rng.choices("ab", k=12), phrase, *rng.choices("ab", k=12)])
        for phrase in occurrences
    ]
    rows = [
        (rng.choice([None, *range(500)]), text * rng.choice([1, 1, 2]))
        for text in texts
    ]
    assert_equals_brute_force(spark, rows, 50, crowded=10)


def test_empty_input_returns_no_rows(spark):
    assert_equals_brute_force(spark, [], 50)


def test_doubling_offsets_extend_prefix_to_target_length():
    assert doubling_offsets(1, 50) == [1, 2, 4, 8, 16, 18]
    assert doubling_offsets(13, 100) == [13, 26, 48]
    assert doubling_offsets(1, 1) == [0]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("ab\x00", max_size=150), min_size=1), st.integers(1, 60))
def test_pieces_cover_each_window_once_and_identical_windows_share_an_anchor(
    strings, length
):
    strings = [*strings, "".join(strings)]
    buffer = TextBuffer.of(pa.array(strings))
    windows = []
    anchor_offsets = {}
    for text, start, count, anchor_start, anchor_end in zip(
        *split_into_pieces(buffer, length)
    ):
        for pos in range(start, start + count):
            windows.append((text, pos - buffer.offsets[text]))
            assert pos <= anchor_start < anchor_end <= pos + length
            assert (
                anchor_offsets.setdefault(
                    bytes(buffer.data[pos : pos + length]), anchor_start - pos
                )
                == anchor_start - pos
            )
    assert sorted(windows) == [
        (n, pos)
        for n, text in enumerate(strings)
        for pos in range(len(text) - length + 1)
    ]
