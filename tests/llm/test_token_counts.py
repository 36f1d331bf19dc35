"""Tests for token counting against the tokenizer libraries' counts on full texts."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from deskferry.llm.arrays import TextBuffer
from deskferry.llm.token_counts import (
    CHUNK_CHARS,
    FrequentTokenCache,
    TokenCountTable,
    TokenizerFile,
    TwoTierCounter,
    count_tokens,
    build_frequent_token_cache,
    iter_pre_tokens,
)
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.frames import create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *"   \t\n\r\x00\x1c\x85\xa0 　▁'.,1aAéс語😀",
    "'s",
    "<s>",
    "</s>",
    "<|endoftext|>",
    "the",
    "x" * 22,
]


@pytest.fixture(
    scope="module",
    params=["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"],
)
def counters(request):
    """Return a counter with a cache small enough to force constant evictions, and the library's reference counter."""
    tokenizer = TokenizerFile.load(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    assert tokenizer.gap() is not None
    frequent_cache = FrequentTokenCache(
        tokenizer, tokenizer.gap(), TokenCountTable.empty(1)
    )
    return TwoTierCounter(frequent_cache, cache_bits=4), tokenizer.counter()


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    st.sampled_from([1, 7, 1000]),
)
def test_pre_token_counts_match_reference_for_any_slice_size(
    counters, texts, slice_bytes
):
    counter, reference_counter = counters
    assert counter.count(
        pa.array(texts, pa.string()), slice_bytes
    ).tolist() == reference_counter(texts)


def test_falls_back_to_full_texts_when_tokenizer_merges_across_words():
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    model = {"type": "BPE", "vocab": vocabulary, "merges": [["a", " "], ["a ", "a"]]}
    definition = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": None,
        "model": model,
    }
    tokenizer = TokenizerFile(json.dumps(definition).encode(), is_json=True)
    counter = TwoTierCounter(
        FrequentTokenCache(tokenizer, tokenizer.gap(), TokenCountTable.empty(1))
    )
    assert tokenizer.gap() is None and counter.count(
        pa.array(["a a", ""])
    ).tolist() == [1, 0]


def test_counts_every_row_without_a_shuffle(spark):
    rng = random.Random(0)
    tokenizer = TokenizerFile.load()
    rows = [(n, generate_text(rng, rng.randrange(200))) for n in range(300)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        rows[0],
        (2000, generate_text(rng, 200_000)),
        (2001, "a b c"),
    ]
    input_df = create_documents_df(spark, rows)
    processor = SentencePieceProcessor(model_proto=tokenizer.content)
    counts_df = count_tokens(
        input_df,
        build_frequent_token_cache(
            input_df, tokenizer, entries=64, sample_documents=50
        ),
        limit=3,
    )
    expected_counts = [len(processor.encode(text or "")) for _, text in rows]
    assert expected_counts[-1] == 3
    assert_rows_equal(
        counts_df,
        [
            (n, len((text or "").encode()), count, count > 3)
            for (n, text), count in zip(rows, expected_counts)
        ],
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_first_tier_cache_has_fixed_size_and_holds_most_frequent_pre_tokens(spark):
    input_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'common rare' || id || ' unbelievably common' AS text"
    )
    table = build_frequent_token_cache(input_df, TokenizerFile.load(), entries=32).table
    [pre_tokens] = iter_pre_tokens(
        TextBuffer.of(pa.array(["common unbelievably absent"])), gap=1
    )
    assert len(table.lengths) == 64 and np.sign(
        table.get(pre_tokens.keys)
    ).tolist() == [1, 1, -1]


def test_worker_encodes_each_cache_miss_once(monkeypatch):
    encoded = []
    monkeypatch.setattr(
        TokenizerFile,
        "counter",
        lambda _: lambda texts: encoded.extend(texts) or [2] * len(texts),
    )
    counter = TwoTierCounter(
        FrequentTokenCache(TokenizerFile(b"", False), 1, TokenCountTable.empty(1))
    )
    for _ in range(2):
        assert counter.count(pa.array([f"to be {'x' * 40} to be", "be"])).tolist() == [
            10,
            2,
        ]
    assert sorted(encoded) == ["be", "to", "x" * 40]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        count_tokens(
            empty_df, build_frequent_token_cache(empty_df, TokenizerFile.load())
        ).count()
        == 0
    )


@pytest.fixture(scope="module", params=[1, 5])
def in_tiny_parts(request):
    """Return a tiny-chunk counter that treats each text as one pre-token, and the library's reference counter."""
    tokenizer = TokenizerFile.load()
    full_text_cache = FrequentTokenCache(tokenizer, None, TokenCountTable.empty(1))
    return (
        TwoTierCounter(full_text_cache, cache_bits=4, part_chars=request.param),
        tokenizer.counter(),
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.text(min_size=24)
    | st.lists(st.sampled_from(FRAGMENTS), min_size=24).map("".join)
)
def test_chunked_counts_match_reference(in_tiny_parts, text):
    counter, reference_counter = in_tiny_parts
    assert counter.count(pa.array([text])).tolist() == reference_counter([text])


@pytest.mark.parametrize("separator", ["\n", ",", "語"])
def test_long_text_without_spaces_is_tokenized_in_chunks(monkeypatch, separator):
    tokenizer, input_sizes = TokenizerFile.load(), []
    text = separator.join(generate_text(random.Random(0), 30_000).split())
    reference_counter = tokenizer.counter()
    monkeypatch.setattr(
        TokenizerFile,
        "counter",
        lambda _: lambda batch: input_sizes.extend(map(len, batch))
        or reference_counter(batch),
    )
    counter = TwoTierCounter(
        FrequentTokenCache(tokenizer, tokenizer.gap(), TokenCountTable.empty(1))
    )
    assert counter.count(pa.array([text])).tolist() == reference_counter([text])
    assert max(input_sizes) < 2 * CHUNK_CHARS < len(text)


REPEATED_TEXT_STRATEGY = st.builds(
    str.__mul__,
    st.sampled_from([*"a -=.*▁e\n", "ab", "the", "- ", "ss", "я"]),
    st.integers(1, 70),
)


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(REPEATED_TEXT_STRATEGY, min_size=1, max_size=4).map("".join)
    | st.text("acegt", min_size=40)
)
def test_windowed_counts_match_reference_on_repetitive_text(in_tiny_parts, text):
    counter, reference_counter = in_tiny_parts
    assert counter.count(pa.array([text])).tolist() == reference_counter([text])


@pytest.mark.parametrize("letters", ["a", " ", "-", "ab", "acgt"])
def test_long_run_without_safe_split_point_is_tokenized_in_chunks(monkeypatch, letters):
    tokenizer = TokenizerFile.load()
    original_encode = SentencePieceProcessor.encode
    input_sizes = []
    text = "".join(random.Random(0).choices(letters, k=100_001))
    expected = tokenizer.counter()([text])

    def spy_encode(processor, inputs, **options):
        input_sizes.extend(map(len, [inputs] if isinstance(inputs, str) else inputs))
        return original_encode(processor, inputs, **options)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    counter = TwoTierCounter(
        FrequentTokenCache(tokenizer, tokenizer.gap(), TokenCountTable.empty(1))
    )
    assert (
        counter.count(pa.array([text])).tolist() == expected
        and max(input_sizes) < 2 * CHUNK_CHARS
    )
