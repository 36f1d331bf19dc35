"""Tests for sequence packing against the reference tokenizer and a dense Karmarkar-Karp differencing implementation."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskferry.llm.packing import (
    assemble_sequences,
    chunk_documents,
    fill_windows,
    pack_pieces,
    partition_by_differencing,
)
from deskferry.llm.tokens import Encoder, Vocabulary
from tests.helpers import assert_rows_equal, get_largest_partition_share, collect_tuples
from tests.llm.frames import create_documents_df, with_conflicting_columns
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0'.,1aAΣİßJ̌́😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    assert vocabulary.works_word_by_word() == request.param.startswith("word")
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    batches = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        text_ids.tolist()
        for _, (ids, offsets) in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_differencing_matches_textbook_partitions():
    sizes = [8, 7, 6, 5, 4]
    for count, expected_sums in ((2, [14, 16]), (3, [8, 11, 11])):
        assert [
            sum(sizes[index] for index in window)
            for window in partition_by_differencing(sizes, count)
        ] == expected_sums
    # The optimal packing uses two windows of 15, but differencing overfills one, so a third is added.
    assert len(fill_windows(sizes, 15)) == 3


@pytest.mark.parametrize("count", [1, 2, 7, 50])
def test_omitting_empty_windows_preserves_sums(count):
    sizes = random.Random(count).sample(range(1, 10**9), 40)
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(a + b for a, b in zip(left, reversed(right))))
    actual = [
        sum(sizes[index] for index in window)
        for window in partition_by_differencing(sizes, count)
    ]
    assert actual == [total for total in partitions[0] if total]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_each_piece_is_packed_once_within_window_capacity(sizes):
    windows = fill_windows(sizes, 20)
    assert sorted(index for window in windows for index in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[index] for index in window) <= 20 for window in windows)


def test_all_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    vocabulary = Vocabulary.load()
    rows = [
        (n, generate_text(rng, int(rng.lognormvariate(3.5, 1)))) for n in range(500)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        (2000, "a " * 255),
        rows[0],
        (1, "same id, other text"),
    ]
    pieces_df = chunk_documents(
        create_documents_df(spark, rows), vocabulary, end_id=1, capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, group_size=300)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=256).collect()
    }
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ].tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert packed_df.where("length < least(doc_tokens - start, 256)").isEmpty()
    for sequence in sequences.values():
        assert np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist() == [
            7
        ] * (256 - sequence.n_tokens)
    assert sequence_lengths.total() > 0.98 * 256 * len(sequences)


def test_skewed_duplicates_are_spread_across_tasks_and_packing_is_independent_of_partitioning(
    spark, as_if_large
):
    pieces_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "doc_id % 97 + 1 AS length", "0 AS offset"
    )
    pieces_df = with_conflicting_columns(pieces_df)
    packed_df = pack_pieces(pieces_df, capacity=128, group_size=100)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
        "copy",
    ]
    assert_rows_equal(
        packed_df.where("doc_id = 0").select("copy"), [(n,) for n in range(3000)]
    )
    assert get_largest_partition_share(packed_df.where("doc_id = 0")) < 0.4
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), capacity=128, group_size=100),
        collect_tuples(packed_df),
    )


def test_duplicate_full_length_pieces_are_rarely_adjacent(spark):
    packed_df = pack_pieces(
        spark.range(3000).selectExpr("id DIV 3 AS doc_id", "8 AS length"), capacity=8
    )
    ordered_ids = collect_tuples(packed_df.orderBy("sequence_id").select("doc_id"))
    assert sum(previous == current for previous, current in pairwise(ordered_ids)) < 20


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(
        chunk_documents(create_documents_df(spark, []), Vocabulary.load(), end_id=1)
    )
    assert assemble_sequences(packed_df, pad_id=0).count() == 0
