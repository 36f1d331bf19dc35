"""Build a trie of conversation prefixes and measure the savings from prefix sharing.

A node represents a distinct sequence of leading turns, and its *members* are the conversations with
that prefix. It is keyed by its depth and its lowest member id, the *owner*. Conversations are inserted in
id order, so each owns the path beyond its *exit*, the point where it diverges from all earlier ones.
Exits are found with z-fast tries (see ``zfast``), and everything else is derived from them: paths are
split into compacted nodes wherever others diverge, totals are rolled up from each conversation to its
*host* (the owner of its exit node), and finally the edges are expanded into one node per turn.

Texts are read once and never shuffled. A prefix is identified by its *signature*: a 120-bit sum of
the SHA-256 hashes of each turn and its depth. The chance of an accidental collision among a trillion
prefixes is about one in a trillion, but an additive hash does not resist deliberate collisions.

Edge cases: a null role or text is treated as empty, and texts are never truncated. Rows are ordered by ``turn``,
nulls first, with ties broken by role, text prefix and hash. Duplicate rows count as separate turns. Rows with
a null ``conv_id`` are ignored, as are extra columns of any name. Empty input produces no nodes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deskferry.functions.digests import row_sha256
from deskferry.llm.arrays import Batches
from deskferry.llm.mixing import word_count
from deskferry.llm.zfast import find_exits
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, next_non_null, sum_preceding
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

# Turns per conversation segment, and segments per batch when inserting an oversized branch.
SEGMENT_TURNS = 256
BATCH_SIZE = 1000

_TOTAL_COLUMNS = ["n_convs", "n_leaves", "shared_words"]
_HASH_LANES = {"upper": 1, "lower": 16}
_EDGE_STRIDE = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """Replace ``turn``, ``role`` and ``text`` with a 1-based ``depth`` per ``conv_id``, ``symbol`` and ``words``."""
    cleaned = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
    )
    hashed = cleaned.select(
        col("conv_id").cast("long"),
        expr("struct(turn, role, left(text, 32)) AS place"),
        row_sha256(["role", "text"]).alias("symbol"),
        word_count("text").alias("words"),
    )
    window = DistributedWindow.of(materialize(hashed), ["conv_id"], ["place", "symbol"])
    numbered = window.with_columns(before=sum_preceding("1")).rows()
    return materialize(
        numbered.selectExpr("conv_id", "before + 1 AS depth", "symbol", "words")
    )


def _prefixes(numbered_turns: DataFrame) -> DataFrame:
    """Return the prefix ``signature``, the turn's ``words`` and ``words_before`` per ``conv_id`` and ``depth``."""
    hashed = numbered_turns.selectExpr(
        "conv_id",
        "depth",
        "words",
        "sha2(symbol || binary(string(depth)), 256) AS digest",
    )
    lane_exprs = (
        f"CAST(conv(substr(digest, {offset}, 15), 16, 10) AS decimal(27, 0)) AS {lane}"
        for lane, offset in _HASH_LANES.items()
    )
    window = DistributedWindow.of(
        hashed.selectExpr("conv_id", "depth", "words", *lane_exprs),
        ["conv_id"],
        ["depth"],
    )
    running_totals = window.with_columns(
        **{f"{name}_before": sum_preceding(name) for name in (*_HASH_LANES, "words")}
    ).rows()
    signature_hex = " || ".join(
        f"lpad(hex(bigint(({lane}_before + {lane}) % {16**15})), 15, '0')"
        for lane in _HASH_LANES
    )
    return running_totals.selectExpr(
        "conv_id",
        "depth",
        f"unhex({signature_hex}) AS signature",
        "words",
        "words_before",
    )


def _split_into_segments(prefixes: DataFrame, segment_turns: int) -> DataFrame:
    sorted_prefixes = expr(
        "sort_array(collect_list(struct(depth, signature, words_before + words AS words))) AS run"
    )
    segments = prefixes.groupBy(
        "conv_id", expr(f"(depth - 1) DIV {segment_turns}")
    ).agg(sorted_prefixes)
    return segments.selectExpr(
        "conv_id",
        "run[0].depth - 1 AS depth",
        "run.signature AS signatures",
        "run.words",
    )


def _hash_member_lists(batches: Batches) -> Batches:
    """Hash each node's member ids incrementally, without collecting them. Input must be sorted by node and member."""

    def iter_digests():
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, members in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(b"%d" % next(members)[2])
            for _, _, member in members:
                digest.update(b",%d" % member)
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, 10_000)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), ["conv_id", "depth", "ends_sha256"]
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as materialized DataFrames.

    ``exits`` has one row per ``conv_id``: its ``length`` in turns, the node (``host``, ``depth``) where it diverges
    from all lower ids, and the ``shared_words`` up to that node. The lowest id has depth -1 and owns the root.

    ``edges`` has one row per compacted node, covering depths (``top``, ``depth``] on the path of ``conv_id``, with
    the ``parent_conv_id`` of its first node and the ``n_children`` of its last. All nodes on an edge have the same
    ``n_convs``, ``n_leaves`` and ``shared_words``, the last of which is summed over all members except the owner.
    """

    exits: DataFrame
    edges: DataFrame
    _prefixes: DataFrame

    def ends(self) -> DataFrame:
        """Return each ``member`` with its terminal node (``conv_id``, ``depth``)."""
        return self.exits.selectExpr(
            "IF(length > depth, conv_id, host)", "length", "conv_id"
        ).toDF("conv_id", "depth", "member")

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal node: the hash of the sorted, comma-separated ids that end there.

        SHA-256 is sequential, so each node's ids are streamed through a single task in constant memory.
        """
        sorted_ends = (
            self.ends()
            .repartition("conv_id", "depth")
            .sortWithinPartitions("conv_id", "depth", "member")
        )
        return sorted_ends.mapInArrow(
            _hash_member_lists, "conv_id long, depth long, ends_sha256 string"
        )

    def nodes(self) -> DataFrame:
        """Return every node (``conv_id``, ``depth``) with its ``parent_conv_id``, ``n_convs`` and ``n_children``.

        ``n_leaves`` and ``saved_tokens`` cover the node's subtree, including the node itself. A node saves
        its turn's word count once for each member after the first.
        """
        # Explode in two steps so that a long edge is spread across many tasks.
        strides = self.edges.selectExpr(
            "*", f"explode(sequence(top + 1, depth, {_EDGE_STRIDE})) AS first"
        )
        depth_expr = f"explode(sequence(first, least(first + {_EDGE_STRIDE - 1}, last))) AS depth"
        expanded = (
            strides.withColumnRenamed("depth", "last")
            .repartition("conv_id", "first")
            .selectExpr("*", depth_expr)
        )
        return expanded.join(self._prefixes, ["conv_id", "depth"], "left").selectExpr(
            "conv_id",
            "depth",
            "IF(depth = top + 1, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "IF(depth = last, n_children, 1) AS n_children",
            "n_leaves",
            "shared_words - (n_convs - 1) * coalesce(words_before, 0) AS saved_tokens",
        )


def _select_deepest_exits(
    segment_exits: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Select the deepest exit among each conversation's segments, defaulting to the root if there is none."""
    if conversations is not None:
        segment_exits = union_all(
            [
                segment_exits,
                conversations.selectExpr(
                    "bigint(conv_id) AS conv_id", "0L AS length"
                ).dropna(),
            ]
        )
    deepest_exit = expr(
        "max(IF(host IS NULL, NULL, struct(depth, host, shared_words))) AS exit"
    )
    exits = segment_exits.groupBy("conv_id").agg(
        expr("max(length) AS length"), deepest_exit
    )
    exits, metrics = materialize_with_metrics(
        materialize, exits, lowest="coalesce(min(conv_id), 0)"
    )
    is_root_owner = f"conv_id = {metrics['lowest']}L"
    return exits.selectExpr(
        "conv_id",
        "length",
        f"IF({is_root_owner}, NULL, coalesce(exit.host, {metrics['lowest']}L)) AS host",
        f"IF({is_root_owner}, -1L, coalesce(exit.depth, 0L)) AS depth",
        "coalesce(exit.shared_words, 0L) AS shared_words",
    )


def _build_edges(exits: DataFrame) -> DataFrame:
    """Split each path at its end and at every exit from it, and aggregate the subtree totals at each split point."""
    branch_points = exits.where("length > depth").selectExpr(
        "host AS conv_id", "depth AS length", "true AS continued"
    )
    is_leaf = "bigint(length > depth AND continued IS NULL) AS n_leaves"
    conv_stats = exits.join(
        branch_points.distinct(), ["conv_id", "length"], "left"
    ).selectExpr("*", "1L AS n_convs", is_leaf)
    conv_stats = materialize(conv_stats)
    # Omit parent links at the root from the traversal, since the root's owner would be the parent of nearly every row.
    ancestry = trace_ancestry(
        conv_stats.selectExpr("conv_id AS id", "IF(depth > 0, host, NULL) AS parent_id")
    )
    subtree_totals = ancestry.sum_up(
        conv_stats.selectExpr("conv_id AS id", *_TOTAL_COLUMNS)
    ).withColumnRenamed("id", "conv_id")
    children = (
        exits.drop("shared_words")
        .where("host IS NOT NULL")
        .join(subtree_totals, "conv_id")
    )
    paths = conv_stats.where("length > depth")
    boundaries = [
        children.selectExpr(
            "host AS conv_id",
            "depth",
            "host AS above",
            *_TOTAL_COLUMNS,
            "int(length > depth) AS forks",
        ),
        paths.selectExpr(
            "conv_id", "length AS depth", "conv_id AS above", "n_convs", "n_leaves"
        ),
        paths.selectExpr("conv_id", "depth", "host AS above"),
    ]
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*_TOTAL_COLUMNS, "forks")
    )
    split_points = (
        union_all(boundaries)
        .groupBy("conv_id", "depth", "above")
        .agg(*sum_exprs)
        .withColumn("height", -col("depth"))
    )
    deeper_totals = {f"deeper_{name}": sum_preceding(name) for name in _TOTAL_COLUMNS}
    bottom_up_window = DistributedWindow.of(split_points, ["conv_id"], ["height"])
    running_totals = bottom_up_window.with_columns(
        **deeper_totals, start=next_non_null("struct(depth, above)")
    ).rows()
    return running_totals.where("start IS NOT NULL").selectExpr(
        "conv_id",
        "start.depth AS top",
        "depth",
        "start.above AS parent_conv_id",
        "forks + int(deeper_n_convs > 0) AS n_children",
        *(f"{name} + deeper_{name} AS {name}" for name in _TOTAL_COLUMNS),
    )


def build_trie(
    numbered_turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    batch_size: int = BATCH_SIZE,
) -> PrefixTrie:
    """Build a trie from the output of ``number_turns``. ``conversations`` may add ``conv_id``s that have no turns.

    Each task's trie holds at most ``segment_turns`` times ``batch_size`` turns. Both parameters affect
    only the execution plan, not the result.
    """
    prefixes = materialize(_prefixes(numbered_turns))
    segment_exits = find_exits(
        materialize(_split_into_segments(prefixes, segment_turns)),
        batch_size,
        segment_turns * batch_size,
    )
    exits = _select_deepest_exits(segment_exits, conversations)
    return PrefixTrie(exits, materialize(_build_edges(exits)), prefixes)


def _flag_listed_prefixes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Flag the prefixes of the given conversations as ``listed``. The join salts long conversations by depth."""
    listed_ids = materialize(conversations.selectExpr("conv_id", "true AS listed"))
    return lookup_join(prefixes, "depth", {"conv_id": listed_ids}, "left").fillna(
        {"listed": False}
    )


def extend_trie(
    trie: PrefixTrie,
    numbered_turns: DataFrame,
    segment_turns: int = SEGMENT_TURNS,
    batch_size: int = BATCH_SIZE,
) -> PrefixTrie:
    """Return the trie with the given conversations upserted by ``conv_id``. New ids need not exceed existing ones.

    The result matches a full rebuild, but the original texts aren't needed. Exits are recomputed only for
    conversations that have the same first turn as a new or replaced one; all other exits are reused.
    """
    new_prefixes = materialize(_prefixes(numbered_turns))
    old_prefixes = _flag_listed_prefixes(
        trie._prefixes, new_prefixes.where("depth = 1")
    )
    prefixes = materialize(
        old_prefixes.where("NOT listed").drop("listed").unionByName(new_prefixes)
    )
    first_turn_signatures = materialize(
        union_all([new_prefixes, old_prefixes.where("listed")])
        .where("depth = 1")
        .select("signature")
        .distinct()
    )
    affected_convs = materialize(
        lookup_join(
            prefixes.where("depth = 1"), "conv_id", {"signature": first_turn_signatures}
        )
    )
    segments = materialize(
        _split_into_segments(
            _flag_listed_prefixes(prefixes, affected_convs).where("listed"),
            segment_turns,
        )
    )
    # The root's owner may change, so clear the host of root exits and let ``_select_deepest_exits`` reassign it.
    reused_exits = trie.exits.join(affected_convs, "conv_id", "left_anti").withColumn(
        "host", expr("IF(depth > 0, host, NULL)")
    )
    exits = _select_deepest_exits(
        union_all(
            [find_exits(segments, batch_size, segment_turns * batch_size), reused_exits]
        ),
        None,
    )
    return PrefixTrie(exits, materialize(_build_edges(exits)), prefixes)
