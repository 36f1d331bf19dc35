"""Exact Jaccard similarity join on sets of words, without a cross join.

Sets are deduplicated first, so a repeated name is compared only once. The words of each set are sorted
by global frequency, rarest first. If two sets must share ``n`` words, their first shared word comes
before the last ``n - 1`` words of each, that is, within their *prefixes* (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). The smaller set of a pair must share a larger
fraction of its words, so its prefix is shorter.

Candidate pairs are generated by joining on *signatures*. A rare prefix word is a signature by itself. A
common word is combined with each word that could be the second shared word, so names made of common words
become candidates only if they share two of them. Signatures that remain skewed are tiled by a grid join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from deskferry.concurrency import run_in_parallel
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import grid_join, lookup_join, salted_join
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize

# A word is common if it occurs in more than this many sets on each side. Rarer words yield a linear number of candidates.
COMMON_WORD_THRESHOLD = 16

_UNION_SIZE_SQL = (
    "(size(left_content.words) + size(right_content.words) - shared_words)"
)


@dataclass(frozen=True)
class SimilarSets:
    """A similarity join result: the rows of both sides (``id``, ``content``) and the ``links`` between distinct contents.

    A link has ``left_content``, ``right_content``, ``shared_words`` and ``similarity``. Duplicate
    sets do not add links; only ``pairs`` expands them to row-level pairs.
    """

    left: DataFrame
    right: DataFrame
    links: DataFrame

    def with_best(self) -> SimilarSets:
        """Add ``best``: whether the link has the highest similarity for its left set and right ``kind``."""
        links = self.links.withColumn("rival_kind", col("right_content.kind"))
        with_max_similarity = with_group_totals(
            links,
            "right_content",
            ["left_content", "rival_kind"],
            ["max(similarity) AS top"],
        )
        return replace(
            self,
            links=materialize(
                with_max_similarity.selectExpr(
                    *self.links.columns, "similarity = top AS best"
                )
            ),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, the right ``kind`` and ``right_id`` for every matching pair of rows, with the link's metrics."""
        left = self.left.toDF("left_id", "left_content")
        right = self.right.toDF("right_id", "right_content")
        left_links = grid_join(
            left, "left_id", self.links, "right_content", "left_content"
        ).drop("left_content")
        row_pairs = grid_join(
            materialize(left_links), "left_id", right, "right_id", "right_content"
        )
        return row_pairs.withColumn("kind", col("right_content.kind")).drop(
            "right_content"
        )

    def nearest(self) -> DataFrame:
        """Return the match with the highest ``similarity`` per linked ``left_id`` and ``kind``, preferring the lowest ``right_id``.

        ``ties`` counts the right rows with that similarity, and ``candidates`` counts all linked right rows.
        """
        agg_exprs = expr("min(id) AS right_id"), expr("count(1) AS ties")
        distinct_right = self.right.groupBy(col("content").alias("right_content")).agg(
            *agg_exprs
        )
        links = salted_join(self.links, "left_content", distinct_right, "right_content")
        by_similarity = links.groupBy(
            "left_content", expr("right_content.kind AS kind"), "similarity"
        )
        similarity_totals = by_similarity.agg(
            expr("min(right_id) AS right_id"), expr("sum(ties) AS ties")
        )
        best_match_expr = expr(
            "max_by(struct(right_id, similarity, ties), similarity) AS top"
        )
        best_matches = similarity_totals.groupBy("left_content", "kind").agg(
            best_match_expr, expr("sum(ties) AS candidates")
        )
        matched = salted_join(
            self.left.toDF("left_id", "left_content"),
            "left_id",
            best_matches,
            "left_content",
        )
        return matched.select("left_id", "kind", "top.*", "candidates")

    def hubs(self, thresholds: Sequence[Fraction]) -> DataFrame:
        """Convert each link and its rows to a hub for ``match_in_hubs``, weighted by the number of thresholds it reaches."""
        ratios = map(Fraction.as_integer_ratio, thresholds)
        weight_sql = " + ".join(
            f"bigint(shared_words * {denominator} >= {numerator} * {_UNION_SIZE_SQL})"
            for numerator, denominator in ratios
        )
        links = materialize(
            self.links.selectExpr(
                "*", "monotonically_increasing_id() AS hub", f"{weight_sql} AS weight"
            )
        )

        def build_memberships(rows: DataFrame, side: str) -> DataFrame:
            endpoints = links.selectExpr(
                "hub",
                "weight",
                f"{side == 'left'} AS is_bidder",
                f"{side}_content AS content",
            )
            return grid_join(rows, "id", endpoints, "hub", "content").drop("content")

        return union_all(
            [
                build_memberships(self.left, "left"),
                build_memberships(self.right, "right"),
            ]
        )


def _materialize_word_sets(rows: DataFrame) -> DataFrame:
    kind_sql = "kind" if "kind" in rows.columns else "''"
    content_sql = f"struct(sort_array(array_distinct(array_compact(words))) AS words, {kind_sql} AS kind) AS content"
    return materialize(rows.selectExpr("id", content_sql)).where(
        "size(content.words) > 0"
    )


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    """Return each set's ``words`` as sorted structs of ``uses`` and ``word``. A word missing from one side has 0 uses."""
    words = word_sets.selectExpr("set_id", "is_left", "explode(content.words) AS word")
    word_counts = with_group_totals(
        words,
        "set_id",
        ["word"],
        ["least(count_if(is_left), count_if(NOT is_left)) AS uses"],
    )
    return word_counts.groupBy("set_id", "is_left").agg(
        expr("sort_array(collect_list(struct(uses, word))) AS words")
    )


def _build_signatures(
    sorted_sets: DataFrame, threshold: Fraction, common_word_threshold: int
) -> DataFrame:
    """Build each set's signatures as both the larger and the smaller set of a pair, with the suffix length as ``rest``."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap_as_larger = (
        f"({numerator}L * size + {denominator - 1}) DIV {denominator}"
    )
    min_overlap_as_smaller = f"({2 * numerator}L * size + {numerator + denominator - 1}) DIV {numerator + denominator}"
    with_roles = sorted_sets.selectExpr(
        "*", "size(words) AS size", "explode(array(true, false)) AS left_is_larger"
    )
    with_slack = with_roles.selectExpr(
        "*",
        f"int(size - IF(is_left = left_is_larger, {min_overlap_as_larger}, {min_overlap_as_smaller})) AS spare",
    )
    prefix_words = with_slack.selectExpr(
        "*", "posexplode(slice(words, 1, spare + 1)) AS (place, first)"
    ).where("first.uses > 0")
    # If one shared word is enough, the last index is out of bounds and yields null, meaning no second word.
    second_words_sql = f"IF(first.uses > {common_word_threshold}, transform(sequence(place + 1, spare + 1), n -> get(words, n).word), NULL)"
    keyed = prefix_words.selectExpr(
        "set_id",
        "is_left",
        "left_is_larger",
        "size",
        "place",
        "first.word",
        f"explode_outer({second_words_sql}) AS second",
    )
    signature_sql = "xxhash64(left_is_larger, word, second) AS signature"
    return keyed.selectExpr(
        signature_sql,
        "is_left",
        "left_is_larger",
        "set_id",
        "size",
        "size - place AS rest",
    )


def generate_candidate_pairs(
    word_sets: DataFrame,
    threshold: Fraction,
    common_word_threshold: int = COMMON_WORD_THRESHOLD,
) -> DataFrame:
    """Return a ``left_set`` and ``right_set`` pair for every signature match, with a ``promising`` flag.

    ``word_sets`` has ``set_id``, ``is_left`` and ``content``. A pair is promising if both sets have enough
    words remaining, from the matched word onward, to reach the threshold (positional filtering).
    """
    numerator, denominator = threshold.as_integer_ratio()
    signatures = materialize(
        _build_signatures(
            _sort_words_by_frequency(word_sets), threshold, common_word_threshold
        )
    )
    left = signatures.where("is_left").selectExpr(
        "signature", "set_id AS left_set", "size", "rest", "left_is_larger"
    )
    right = signatures.where("NOT is_left").selectExpr(
        "signature", "set_id AS right_set", "struct(size, rest) AS other"
    )
    positional_filter = f"least(rest, other.rest) * {numerator + denominator}L >= {numerator}L * (size + other.size)"
    return grid_join(left, "left_set", right, "right_set", "signature").selectExpr(
        "left_set",
        "right_set",
        f"left_is_larger = (size >= other.size) AND {positional_filter} AS promising",
    )


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    common_word_threshold: int = COMMON_WORD_THRESHOLD,
) -> SimilarSets:
    """Link all rows whose word sets have a Jaccard similarity of at least ``threshold``.

    Both sides have ``id`` and an array of ``words``. The right side may combine several tables, distinguished
    by a non-null string column ``kind``. Null words are ignored, and rows without words never match. The
    threshold is compared using integer arithmetic. ``common_word_threshold`` affects only the query plan.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    numerator, denominator = threshold.as_integer_ratio()
    left, right = run_in_parallel(
        left.sparkSession,
        lambda: _materialize_word_sets(left),
        lambda: _materialize_word_sets(right),
    )
    combined = left.selectExpr("true AS is_left", "content").union(
        right.selectExpr("false", "content")
    )
    word_sets = materialize(
        combined.distinct().withColumn("set_id", monotonically_increasing_id())
    )
    candidates = materialize(
        generate_candidate_pairs(word_sets, threshold, common_word_threshold)
        .where("promising")
        .drop("promising")
        .distinct()
    )
    set_contents = word_sets.select("set_id", "content")
    lookups = {
        f"{side}_set": set_contents.toDF(f"{side}_set", f"{side}_content")
        for side in ("left", "right")
    }
    content_pairs = lookup_join(
        candidates.withColumn("pair", xxhash64("left_set", "right_set")),
        "pair",
        lookups,
    )
    overlaps = content_pairs.selectExpr(
        "left_content",
        "right_content",
        "bigint(size(array_intersect(left_content.words, right_content.words))) AS shared_words",
    )
    links = overlaps.where(
        f"shared_words * {denominator} >= {numerator} * {_UNION_SIZE_SQL}"
    )
    return SimilarSets(
        left,
        right,
        materialize(
            links.selectExpr("*", f"shared_words / {_UNION_SIZE_SQL} AS similarity")
        ),
    )
