"""Tests for the prefix trie against a brute-force index of every prefix. All conversation turns are synthetic."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskferry.llm import zfast
from deskferry.llm.jobs import build_trie_report
from deskferry.llm.trie import build_trie, extend_trie, number_turns
from deskferry.llm.zfast import ZFastTrie, two_fattest
from tests.helpers import assert_rows_equal, create_df
from tests.llm.frames import with_conflicting_columns
from tests.llm.plain import EDGE_CASE_TEXTS, group_conversations, build_trie_nodes


def create_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def make_branching_conversations(rng: random.Random, count: int) -> list[tuple]:
    """Generate turn rows for conversations that each extend a prefix of an earlier one, with random IDs."""
    messages = [
        ("user", "a"),
        ("user", "b c"),
        ("assistant", "a"),
        ("use", "ra"),
        ("", ""),
    ]
    conversations = [[]]
    for _ in range(count):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(0, 30)]
            + rng.choices(messages, k=rng.choice([0, 1, 2, 9]))
        )
    ids = rng.sample(range(-count, 2 * count), len(conversations))
    return [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in zip(ids, conversations)
        for n, turn in enumerate(turns)
    ]


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 40), st.text("ab", max_size=20)), max_size=30))
def test_insert_returns_exit_node_of_longest_existing_prefix(steps):
    trie, owner_by_prefix, text = ZFastTrie(), {}, ""
    for owner, (prefix_length, suffix) in enumerate(steps):
        text = text[:prefix_length] + suffix
        path = list(accumulate(text))
        node, match_length = trie.insert(owner, path)
        assert match_length == sum(prefix in owner_by_prefix for prefix in path)
        assert (node and node.owner) == owner_by_prefix.get(text[:match_length])
        owner_by_prefix = dict.fromkeys(path, owner) | owner_by_prefix
    assert sum(node.depth - node.top for node in trie.by_handle.values()) == len(
        owner_by_prefix
    )


def test_locate_reads_logarithmic_number_of_prefixes():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    trie = ZFastTrie()
    path = ReadCountingList([*range(700), *range(-300, 0)])
    for length in range(1, 1000):
        trie.insert(length, range(length))
    assert trie.locate(path)[1] == 700 and path.reads <= 12


@pytest.mark.parametrize(
    "plan", [{}, {"segment_turns": 4, "batch_size": 5}], ids=["whole", "in batches"]
)
def test_trie_nodes_match_brute_force(spark, as_if_large, plan):
    rows = make_branching_conversations(random.Random(0), 150)
    edge_case_rows = [
        (900 + n % 3, [None, 1][n % 2], [None, "user"][n // 4 % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    rows += [
        *edge_case_rows,
        *rows[:5],
        (None, 0, "user", "no id"),
        (2**62, 0, "user", "a"),
    ]
    empty_conversations_df = create_df(
        spark, "conv_id long", [(-999,), (5000,), (900,), (None,)]
    )
    trie = build_trie(
        number_turns(create_turns_df(spark, rows)), empty_conversations_df, **plan
    )
    expected = build_trie_nodes(group_conversations(rows) | {-999: [], 5000: []})
    assert_rows_equal(build_trie_report(trie), expected)
    assert trie.edges.count() < min(2 * trie.exits.count(), len(expected))


def test_local_trie_size_is_bounded_with_skewed_prefix_and_long_conversation(
    spark, as_if_large, monkeypatch
):
    class SizeLimitedTrie(ZFastTrie):
        def insert(self, owner, path):
            if len(path) > 50 or len(self.by_handle) > 2 * 50 * 20:
                raise MemoryError
            return super().insert(owner, path)

    monkeypatch.setattr(zfast, "ZFastTrie", SizeLimitedTrie)
    text_expr = "CASE id % 3 WHEN 0 THEN 'hello there' WHEN 1 THEN string(id % 2) ELSE string(id) END AS text"
    input_df = spark.range(18_000).selectExpr(
        "IF(id < 6000, 9999, id DIV 3) AS conv_id",
        "id AS turn",
        "'' AS role",
        text_expr,
    )
    nodes_df = build_trie(
        number_turns(input_df), segment_turns=50, batch_size=20
    ).nodes()
    top_nodes = [
        (2000, 0, None, 4001, 1, 4001, 11_999),
        (2000, 1, 2000, 4001, 2, 4001, 11_999),
    ]
    assert_rows_equal(
        nodes_df.where("depth < 2 OR depth = 6000"),
        [*top_nodes, (9999, 6000, 9999, 1, 0, 1, 0)],
    )


@pytest.mark.parametrize("turnless", [[], [7], [7, 3]])
def test_trie_without_turns_has_at_most_a_root_node(spark, turnless):
    trie = build_trie(
        number_turns(create_turns_df(spark, [])),
        create_df(spark, "conv_id long", [(n,) for n in turnless]),
    )
    assert_rows_equal(
        build_trie_report(trie), build_trie_nodes(dict.fromkeys(turnless, []))
    )


def test_extend_trie_matches_full_rebuild(spark):
    rows = make_branching_conversations(random.Random(1), 60)
    # 700 and 701 share no prefix with any new conversation. 800 owns the prefix it shares with 801 and is replaced.
    isolated_rows = [
        (n, turn, "user", text)
        for n in (700, 701)
        for turn, text in enumerate(["left alone", str(n)])
    ]
    isolated_rows += [
        (n, turn, "user", text)
        for n in (800, 801)
        for turn, text in enumerate(["shared once", "too"])
    ]
    old_rows = [*(row for row in rows if row[0] % 3), *isolated_rows]
    new_rows = [
        *(row for row in rows if row[0] % 3 == 0),
        (800, 0, "user", "a"),
        (-999, 0, "user", "owns the root"),
    ]
    trie = build_trie(
        number_turns(create_turns_df(spark, old_rows)),
        create_df(spark, "conv_id long", [(-500,)]),
    )
    conversations = group_conversations(
        [*(row for row in old_rows if row[0] != 800), *new_rows]
    ) | {-500: []}
    assert_rows_equal(
        build_trie_report(
            extend_trie(trie, number_turns(create_turns_df(spark, new_rows)))
        ),
        build_trie_nodes(conversations),
    )
