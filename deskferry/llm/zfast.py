"""Find where each conversation diverges from those with lower ids, using z-fast tries built in batches.

A z-fast trie is a compacted trie that is searched by hashing instead of traversal (Belazzougui, Boldi and
Vigna, "Dynamic z-fast tries", 2010). A compacted node spans an interval of depths, and is indexed by
its *handle*: the signature of its prefix at the *two-fattest* depth of that interval, the one with the
most trailing zeros. A *fat binary search* probes the two-fattest depth of the remaining interval,
and reaches a conversation's exit node in as many probes as its length has bits.

Spark groups the pending conversations by *branch*: their first prefix that has not yet been looked up
in any trie. A branch within the size limit is inserted in full by a single task. For an oversized branch,
only a batch of the lowest ids is inserted, replicated across salted partitions called *tiles*. The other
conversations are hash-distributed across the tiles, find their exits from that batch, and are regrouped
under deeper branches for the next pass. This bounds the size of each task's trie, and the number of
passes grows only with the nesting depth of oversized branches.

The unit of work is a *segment*: the ``signatures`` and cumulative ``words`` of a bounded range of one
conversation's prefixes, starting after the first ``depth`` turns. A signature identifies its entire
prefix, so the segments of a long conversation can be processed in parallel.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.llm.arrays import Batches
from deskferry.operators.joins import lookup_join, get_task_count
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

_SEGMENT_COLUMNS = [
    "conv_id",
    "depth",
    "signatures",
    "words",
    "length",
    "host",
    "shared_words",
]


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (``low``, ``high``] with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class TrieNode(NamedTuple):
    """A compacted node covering depths (``top``, ``depth``] on the path of ``owner``, which inserted them first."""

    top: int
    depth: int
    owner: int
    path: Sequence


class ZFastTrie:
    """A trie of paths. A path lists the signatures of its prefixes of length 1, 2, and so on."""

    def __init__(self) -> None:
        self.by_handle: dict[object, TrieNode] = {}
        self._by_first_prefix: dict[object, TrieNode] = {}

    def _file(self, node: TrieNode) -> None:
        self.by_handle[node.path[two_fattest(node.top, node.depth) - 1]] = node
        self._by_first_prefix[node.path[node.top]] = node

    def locate(self, path: Sequence) -> tuple[TrieNode | None, int]:
        """Return the exit node, which holds the path's longest matching prefix, and the length of that prefix."""
        node, low, high = None, 0, len(path)
        while low < high:
            probe = two_fattest(low, high)
            if candidate := self.by_handle.get(path[probe - 1]):
                node, low = candidate, candidate.depth
            else:
                high = probe - 1
        # If the path diverges from a node before its handle, the search finds only the node's parent.
        if low < len(path):
            node = self._by_first_prefix.get(path[low], node)
        if node is None:
            return None, 0
        edge = range(node.top, min(node.depth, len(path)))
        return node, node.top + bisect_left(
            edge, True, key=lambda i: path[i] != node.path[i]
        )

    def insert(self, owner: int, path: Sequence) -> tuple[TrieNode | None, int]:
        """Insert a path, and return the result of ``locate`` from before the insertion."""
        node, match_length = self.locate(path)
        if node and match_length < node.depth:
            # Split the node. One half reuses the old handle and the upper half the old first prefix, leaving no stale entries.
            self._file(node._replace(depth=match_length))
            self._file(node._replace(top=match_length))
        if match_length < len(path):
            self._file(TrieNode(match_length, len(path), owner, path))
        return node, match_length


def _place(batches: Batches) -> Batches:
    """Append the length (``known``) and ``owner`` of each segment's longest matching prefix.

    Input must be sorted by branch, tile and id.
    """
    trie, current_key = None, None
    for batch in (
        full_batch[offset : offset + 1000]
        for full_batch in batches
        for offset in range(0, full_batch.num_rows, 1000)
    ):
        exits, columns = (
            [],
            batch.select(
                ["conv_id", "signatures", "inserted", "branch", "tile"]
            ).to_pydict(),
        )
        for conv_id, path, should_insert, *group_key in zip(*columns.values()):
            if group_key != current_key:
                trie, current_key = ZFastTrie(), group_key
            exits.append(
                trie.insert(conv_id, path) if should_insert else trie.locate(path)
            )
        result = batch.append_column(
            "known", pa.array([match_length for _, match_length in exits], pa.int32())
        )
        yield result.append_column(
            "owner", pa.array([node and node.owner for node, _ in exits], pa.int64())
        )


def _find_oversized_branches(
    waiting: DataFrame, batch_size: int, tile_turns: int
) -> DataFrame | None:
    """Return each ``branch`` too large for one trie, with its number of ``tiles`` and its next batch's ``last`` id."""
    num_tasks = get_task_count(waiting.sparkSession)
    tile_count = expr(
        f"int(least(ceil(sum(length - depth) / {tile_turns}), {4 * num_tasks})) AS tiles"
    )
    oversized, metrics = materialize_with_metrics(
        materialize,
        waiting.groupBy("branch").agg(tile_count).where("tiles > 1"),
        n="count(1)",
    )
    if not metrics["n"]:
        return None
    lowest_ids = lookup_join(
        waiting.select("branch", "conv_id"), "conv_id", {"branch": oversized}
    )
    for partition_by in ("branch, pmod(xxhash64(conv_id), tiles)", "branch"):
        row_number = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY conv_id)"
        )
        lowest_ids = lowest_ids.withColumn("place", row_number).where(
            f"place <= {batch_size}"
        )
    return materialize(
        lowest_ids.groupBy("branch", "tiles").agg(expr("max(conv_id) AS last"))
    )


def _insert_batch(waiting: DataFrame, batch_size: int, tile_turns: int) -> DataFrame:
    """Run one pass, advancing each segment to its exit. Segments still pending keep their unmatched signatures."""
    oversized = _find_oversized_branches(waiting, batch_size, tile_turns)
    if oversized is None:
        tiled = waiting.selectExpr("*", "true AS inserted", "0 AS tile")
    else:
        with_tile_counts = lookup_join(
            waiting, "conv_id", {"branch": oversized}, "left"
        ).fillna({"tiles": 1})
        tile_ids = "IF(inserted, sequence(0, tiles - 1), array(int(pmod(xxhash64(conv_id), tiles))))"
        flagged = with_tile_counts.selectExpr(
            "*", "(conv_id <= last) IS NOT FALSE AS inserted"
        )
        tiled = flagged.selectExpr(
            *waiting.columns, "inserted", f"explode({tile_ids}) AS tile"
        )
    sorted_segments = tiled.repartition("branch", "tile").sortWithinPartitions(
        "branch", "tile", "conv_id"
    )
    matches = sorted_segments.mapInArrow(
        _place, f"{sorted_segments.schema.toDDL()}, known int, owner long"
    )
    suffix_template = "slice({0}, known + 1, IF(inserted, 0, size({0}))) AS {0}"
    return matches.where("tile = 0 OR NOT inserted").selectExpr(
        "conv_id",
        "depth + known AS depth",
        suffix_template.format("signatures"),
        suffix_template.format("words"),
        "length",
        "coalesce(owner, host) AS host",
        "coalesce(get(words, known - 1), shared_words) AS shared_words",
        "IF(inserted, NULL, get(signatures, known)) AS branch",
    )


def find_exits(segments: DataFrame, batch_size: int, tile_turns: int) -> DataFrame:
    """Return each segment's ``conv_id``, the ``length`` at its end, and its longest prefix shared with a lower id.

    The prefix is described by its ``depth``, total ``shared_words`` and lowest id (``host``), which is null if
    there is no such prefix. A branch is oversized if its segments total more than ``tile_turns`` turns.
    """
    initial_columns = [
        "depth + size(signatures) AS length",
        "bigint(NULL) AS host",
        "0L AS shared_words",
    ]
    waiting = segments.selectExpr("*", *initial_columns).selectExpr(
        *_SEGMENT_COLUMNS, "signatures[0] AS branch"
    )
    resolved = []
    while True:
        pass_result, metrics = materialize_with_metrics(
            materialize,
            _insert_batch(waiting, batch_size, tile_turns),
            waiting="count(branch)",
        )
        resolved.append(
            pass_result.where("branch IS NULL").drop("signatures", "words", "branch")
        )
        if not metrics["waiting"]:
            return union_all(resolved)
        waiting = pass_result.where("branch IS NOT NULL")
