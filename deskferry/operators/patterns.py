"""Mine frequent subsequences and itemsets of any length, with exact counts.

Patterns grow by one item per pass (Pei et al., "PrefixSpan", 2001). A *cursor* holds a frequent
pattern and the suffix of a sequence after its earliest match. Each distinct item in that suffix
extends the pattern, and the cursors of infrequent extensions are pruned. Identical cursors are
merged into one weighted cursor, so a million jobs with the same history cost the same as one.

Cursors are never collected by pattern or by group: supports are sums with map-side aggregation. Long
sequences are not collected either. They are split into *chunks*, a cursor holds the suffix of one
chunk, and an index records where each item next occurs after each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.operators.joins import grid_join, lookup_join
from deskferry.operators.ordering import (
    DistributedWindow,
    next_non_null,
    previous_non_null,
    sum_preceding,
)
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

ITEMS_PER_CHUNK = 256

# ``link`` identifies a cursor's chunk if more chunks follow. ``unbroken`` is true while the pattern has skipped no items.
_CURSOR_COLUMNS = ["group", "pattern", "rest", "link", "unbroken"]
_SUFFIX_AFTER_ITEM_SQL = "slice(rest, int(array_position(rest, item)) + 1, size(rest))"


def _chunk_sequences(
    events: DataFrame, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Return one row per ``sequence`` and chunk number (``piece``), with its ``group``, items (``rest``) and ``link``."""
    window = DistributedWindow.of(
        events.where("item IS NOT NULL"), ["sequence"], order_by
    )
    indexed = window.with_columns(
        place=sum_preceding("1"), next_item=next_non_null("item")
    ).rows()
    chunks = indexed.groupBy(
        "group", "sequence", expr(f"place DIV {chunk_size} AS piece")
    ).agg(
        expr("sort_array(collect_list(struct(place, item))).item AS rest"),
        expr("every(next_item IS NOT NULL) AS continued"),
    )
    link_sql = "IF(continued, struct(sequence, piece), NULL) AS link"
    # Wrap the group in a struct so that joins on it are null-safe.
    return chunks.selectExpr(
        "struct(group) AS group", "sequence", "piece", "rest", link_sql
    )


def _build_next_item_index(chunks: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Map each ``link`` and later frequent ``item`` to the ``next_rest`` and ``next_link`` after the item's next occurrence.

    ``adjoins`` is true if the item immediately follows the linked chunk.
    """
    later_items = chunks.where("piece > 0").selectExpr(
        "*", "explode(array_distinct(rest)) AS item"
    )
    later_items = lookup_join(
        later_items.selectExpr("*", "xxhash64(sequence, piece) AS salt"),
        "salt",
        {"item": frequent_items},
    )
    occurrences = later_items.selectExpr(
        "sequence",
        "piece",
        "item",
        f"{_SUFFIX_AFTER_ITEM_SQL} AS next_rest",
        "link AS next_link",
        "item = rest[0] AS leads",
    )
    gaps = (
        DistributedWindow.of(occurrences, ["sequence", "item"], ["piece"])
        .with_columns(seen=previous_non_null("piece"))
        .rows()
    )
    # Explode long gaps in two steps so that no single array grows with the sequence length.
    strides = gaps.selectExpr(
        "*", "explode(sequence(coalesce(seen, 0), piece - 1, 4096)) AS first"
    )
    source_chunks = strides.selectExpr(
        "*", "explode(sequence(first, least(first + 4096, piece) - 1)) AS source"
    )
    adjoins_sql = "leads AND source = piece - 1 AS adjoins"
    return source_chunks.selectExpr(
        "struct(sequence, source AS piece) AS link",
        "item",
        "next_rest",
        "next_link",
        adjoins_sql,
    )


def _find_frequent_items(chunks: DataFrame, min_count: int) -> DataFrame:
    item_counts = (
        chunks.selectExpr("sequence", "explode(array_distinct(rest)) AS item")
        .distinct()
        .groupBy("item")
        .count()
    )
    return materialize(item_counts.where(f"count >= {min_count:d}").select("item"))


def _advance_cursors(
    cursors: DataFrame, next_item_index: DataFrame | None
) -> DataFrame:
    """Advance every cursor past each distinct item remaining in its sequence."""
    extended_pattern_sql = "concat(pattern, array(item)) AS pattern"
    within_chunk = cursors.selectExpr(
        "*", "explode(array_distinct(rest)) AS item"
    ).selectExpr(
        "group",
        extended_pattern_sql,
        f"{_SUFFIX_AFTER_ITEM_SQL} AS rest",
        "link",
        "unbroken AND item = rest[0] AS unbroken",
        "weight",
    )
    if next_item_index is None:
        return within_chunk
    cross_chunk = grid_join(
        cursors.where("link IS NOT NULL"), "pattern", next_item_index, "item", "link"
    )
    return within_chunk.union(
        cross_chunk.where("NOT array_contains(rest, item)").selectExpr(
            "group",
            extended_pattern_sql,
            "next_rest",
            "next_link",
            "unbroken AND size(rest) = 0 AND adjoins",
            "weight",
        )
    )


def mine_frequent_sequences(
    events: DataFrame,
    order_by: Sequence[str],
    min_count: int,
    min_share: Fraction = Fraction(0),
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Find the frequent subsequences in each group. Items must occur in order but need not be contiguous.

    Each event has a ``sequence`` id, that sequence's ``group`` and an ``item``. Null is a valid group, but null
    items are ignored. A pattern must occur in at least ``min_count`` and at least ``min_share`` of the group's sequences.

    The result has ``group``, ``pattern``, ``support``, ``exact_support`` (the number of sequences equal to
    the pattern) and ``group_size``. ``chunk_size`` affects only the query plan.
    """
    numerator, denominator = min_share.as_integer_ratio()
    chunks, metrics = materialize_with_metrics(
        materialize, _chunk_sequences(events, order_by, chunk_size), cut="count(link)"
    )
    next_item_index = (
        materialize(
            _build_next_item_index(chunks, _find_frequent_items(chunks, min_count))
        )
        if metrics["cut"]
        else None
    )
    first_chunks = chunks.where("piece = 0")
    group_sizes = materialize(
        first_chunks.groupBy("group").agg(expr("count(1) AS group_size"))
    )
    cursors = first_chunks.selectExpr(
        "*", "slice(rest, 1, 0) AS pattern", "true AS unbroken", "1L AS weight"
    )
    exact_support_sql = "sum(IF(unbroken AND size(rest) = 0 AND link IS NULL, weight, 0)) AS exact_support"
    results = []
    while True:
        active_cursors = cursors.where("size(rest) > 0 OR link IS NOT NULL")
        advanced = _advance_cursors(
            materialize(
                active_cursors.groupBy(*_CURSOR_COLUMNS).agg(
                    expr("sum(weight) AS weight")
                )
            ),
            next_item_index,
        )
        supports = advanced.groupBy("group", "pattern").agg(
            expr("sum(weight) AS support"), expr(exact_support_sql)
        )
        candidates = lookup_join(
            supports.where(f"support >= {min_count:d}"),
            "pattern",
            {"group": group_sizes},
        )
        frequent, metrics = materialize_with_metrics(
            materialize,
            candidates.where(f"support * {denominator} >= {numerator} * group_size"),
            n="count(1)",
        )
        results.append(frequent)
        if not metrics["n"]:
            return union_all(results).select(
                "group.group", "pattern", "support", "exact_support", "group_size"
            )
        keyed = advanced.selectExpr(
            "*", "struct(group, pattern) AS key", "xxhash64(rest, link) AS salt"
        )
        cursors = lookup_join(
            keyed, "salt", {"key": frequent.selectExpr("struct(group, pattern) AS key")}
        )


def mine_frequent_itemsets(holder_items: DataFrame, min_count: int) -> DataFrame:
    """Find all itemsets shared by at least ``min_count`` holders, given rows of ``holder`` and ``item``.

    The result has ``items`` in ascending order, ``support``, and ``exact_support`` (the number of holders with
    exactly those items). Duplicate rows count once. Each itemset is mined as the sequence of its sorted items.
    """
    events = holder_items.selectExpr(
        "holder AS sequence", "0 AS group", "item"
    ).distinct()
    return mine_frequent_sequences(events, ["item"], min_count).selectExpr(
        "pattern AS items", "support", "exact_support"
    )


def derive_association_rules(
    itemsets: DataFrame, num_holders: int, min_confidence: Fraction
) -> DataFrame:
    """Derive association rules from frequent itemsets, with ``given`` as the antecedent and ``implied`` as the consequent.

    ``support`` counts the holders that satisfy a rule and ``exceptions`` those that violate it. ``confidence``
    is the fraction that satisfy it, and ``lift`` is the confidence divided by the implied item's share of all holders.
    """
    numerator, denominator = min_confidence.as_integer_ratio()
    supports = materialize(itemsets.select("items", "support"))
    rules = supports.where("size(items) > 1").selectExpr(
        "*", "explode(items) AS implied"
    )
    rules = rules.selectExpr(
        "*", "array_remove(items, implied) AS given", "array(implied) AS alone"
    )
    lookups = {
        side: supports.toDF(side, f"{side}_support") for side in ("given", "alone")
    }
    return (
        lookup_join(rules, "items", lookups)
        .where(f"support * {denominator} >= {numerator} * given_support")
        .selectExpr(
            "given",
            "implied",
            "support",
            "given_support - support AS exceptions",
            "support / given_support AS confidence",
            f"support / given_support / (alone_support / {num_holders:d}) AS lift",
        )
    )
