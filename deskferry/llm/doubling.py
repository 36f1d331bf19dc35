"""Suffix sorting by prefix doubling with discarding, up to a threshold length.

Each position has a rank that identifies a prefix of its suffix, initially a few bytes long. Spark
sorts positions by the pair of their own rank and the rank at an offset, and positions with equal
pairs get a new shared rank that identifies a prefix up to twice as long. The offset grows until the
prefix reaches the threshold length. A position is discarded as soon as its prefix is unique to one
document (Dementiev et al., "Better external memory suffix array construction", 2008).

Duplicate detection needs the groups of the suffix array but not their order, so a group's rank is
simply its lowest position, and no pass needs a global numbering. Every grouping key includes the
anchor, so pieces that are already partitioned by anchor go through all passes without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskferry.operators.aggregates import with_group_totals

# Adds named SQL aggregates per key as columns, and keeps only the groups that span multiple documents.
Grouping = Callable[[DataFrame, Sequence[str], dict[str, str]], DataFrame]

_PIECE_COLUMNS = ["anchor", "piece_id", "owner", "windows"]
_OWNER_AGGREGATES = {"first": "min(owner)", "last": "max(owner)"}


def by_sorting(
    rows: DataFrame, keys: Sequence[str], totals: dict[str, str]
) -> DataFrame:
    """Add group aggregates using window functions and a single sort. Each group must fit in one task."""
    agg_exprs = [
        f"{sql} OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, sql in (totals | _OWNER_AGGREGATES).items()
    ]
    return rows.selectExpr("*", *agg_exprs).where("first < last")


def salted_grouping(materialize_fn: Callable[[DataFrame], DataFrame]) -> Grouping:
    """Return a ``Grouping`` for groups of any size. ``materialize_fn`` stores the input, which is read twice."""

    def grouping(
        rows: DataFrame, keys: Sequence[str], totals: dict[str, str]
    ) -> DataFrame:
        agg_exprs = [
            f"{sql} AS {name}" for name, sql in (totals | _OWNER_AGGREGATES).items()
        ]
        return with_group_totals(
            materialize_fn(rows), "piece_id", keys, agg_exprs, having="first < last"
        )

    return grouping


def doubling_offsets(seed_bytes: int, length: int) -> list[int]:
    """Return the offsets that extend a prefix from ``seed_bytes`` to exactly ``length``. The final halves may overlap."""
    offsets = []
    while offset := min(seed_bytes + sum(offsets), length - seed_bytes - sum(offsets)):
        offsets.append(offset)
    return offsets or [0]


def _rank_needed_sql(remaining_offsets: Sequence[int]) -> str:
    """Build a SQL predicate for the positions (``place``) in a piece whose ranks the remaining passes need."""
    shifts = {0}
    for offset in remaining_offsets:
        shifts |= {shift + offset for shift in shifts}
    return " OR ".join(
        f"place >= {shift} AND place < {shift} + windows" for shift in sorted(shifts)
    )


def _with_next_rank(ranked_df: DataFrame, offset: int, predicate: str) -> DataFrame:
    """Add ``next_rank``, the rank at ``offset``, to rows matching ``predicate``. Rows missing a rank are unique and dropped."""
    frame_sql = (
        f"ORDER BY place RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
    )
    next_rank = (
        f"max(rank) OVER (PARTITION BY anchor, piece_id {frame_sql}) AS next_rank"
    )
    return (
        ranked_df.selectExpr(*_PIECE_COLUMNS, "place", "rank", next_rank)
        .where(predicate)
        .where("next_rank IS NOT NULL")
    )


def find_duplicate_windows(
    pieces_df: DataFrame, length: int, seed_bytes: int, grouping: Grouping
) -> DataFrame:
    """Return the ``piece_id`` and ``place`` of each window that also occurs in a piece with a lower ``owner``.

    A piece's windows start at the first ``windows`` positions of its ``data``, and ``lead`` is the
    offset of its anchor. Equal windows have the same ``anchor`` at the same relative offset, so
    positions that differ in either start with different ranks. The initial ranks are the first
    ``seed_bytes`` bytes themselves, so the first pairs are read directly from the data.
    """
    seed_bytes = min(seed_bytes, -(-length // 2))
    offsets = doubling_offsets(seed_bytes, length)
    pair_bytes = seed_bytes + offsets[0]
    keys = ["anchor", "alignment", "pair"]
    positions_df = pieces_df.selectExpr(
        "*", f"explode(sequence(0, length(data) - {pair_bytes})) AS place"
    )
    pairs_df = positions_df.where(_rank_needed_sql(offsets[1:])).selectExpr(
        *_PIECE_COLUMNS,
        "place",
        f"substr(data, place + 1, {pair_bytes}) AS pair",
        "place - lead AS alignment",
    )
    for i, offset in enumerate(offsets[1:], 1):
        ranked_df = grouping(
            pairs_df, keys, {"new_rank": f"min(piece_id * {2 * length} + place)"}
        )
        pairs_df = _with_next_rank(
            ranked_df.withColumn("rank", col("new_rank")),
            offset,
            _rank_needed_sql(offsets[i + 1 :]),
        )
        keys = ["anchor", "rank", "next_rank"]
    return (
        grouping(pairs_df, keys, {}).where("first < owner").select("piece_id", "place")
    )
