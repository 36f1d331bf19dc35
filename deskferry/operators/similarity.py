"""Edit-distance similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from deskferry.scratch import materialize

# Texts are processed in chunks of this many code points, so a long text isn't copied once per code point.
CHUNK_LENGTH = 64
# Prefix length, in code points, for two-edit deletion variants. Longer texts are still found and compared in full.
MAX_VARIED_CHARS = 24


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Per ``id`` and chunk, hash the full text (``gap`` 0) and each variant with one of the chunk's code points deleted."""
    offsets = texts.selectExpr(
        "*", f"explode(sequence(0, length(text), {CHUNK_LENGTH})) AS start"
    )
    # Each chunk has one extra code point, which shifts left when another is deleted.
    chunks = offsets.selectExpr(
        "id",
        "xxhash64(left(text, start)) AS before",
        f"substr(text, start + 1, {CHUNK_LENGTH + 1}) AS piece",
        f"xxhash64(substr(text, start + {CHUNK_LENGTH + 1})) AS after_whole",
        f"xxhash64(substr(text, start + {CHUNK_LENGTH + 2})) AS after_gap",
    )
    deletions = chunks.selectExpr(
        "*", f"explode(sequence(0, least(length(piece), {CHUNK_LENGTH}))) AS gap"
    )
    full_hash = f"xxhash64(before, left(piece, {CHUNK_LENGTH}), after_whole)"
    deletion_hash = "xxhash64(before, overlay(piece, '', gap, 1), after_gap)"
    return deletions.selectExpr(
        f"IF(gap = 0, {full_hash}, {deletion_hash}) AS variant", "id", "gap"
    )


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair of texts that differ by one inserted, deleted or substituted code point, once.

    The input must have unique ``id`` and ``text`` values. The result has ``id`` and ``text`` for
    one side of the pair, and ``other_id`` and ``other_text`` for the other.

    Each text is hashed in full and with each code point deleted. Two texts are one edit apart if and
    only if they match after deleting the same position, or one equals a deletion variant of the other.
    The join therefore has no false negatives, and its only false positives are hash collisions.
    """
    variants = _hash_deletion_variants(texts)
    # Force a sort-merge join: the planner underestimates the exploded size and might otherwise broadcast it.
    joined = variants.alias("one").join(
        variants.alias("other").hint("merge"), "variant"
    )
    candidates = joined.where(
        "(one.gap = other.gap AND one.id < other.id) OR (one.gap = 0 AND other.gap > 0)"
    )
    candidates = candidates.selectExpr("one.id", "other.id AS other_id")
    text_lookup = texts.select("id", "text").distinct()
    pairs = (
        candidates.distinct()
        .join(text_lookup, "id")
        .join(text_lookup.toDF("other_id", "other_text"), "other_id")
    )
    return pairs.where(levenshtein("text", "other_text", 1) == 1)


def find_two_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair (``text``, ``other_text``) of distinct texts at most two ``edits`` apart, once.

    Such texts become equal after deleting at most two code points from each. They also match when truncated
    to ``MAX_VARIED_CHARS`` positions with two of those deleted, so these prefix variants are the join key.
    Nearly all variants belong to a single text and are dropped after one shuffle.
    """
    keyed = texts.selectExpr("text", "xxhash64(text) AS id")
    prefixes = keyed.selectExpr(
        "id",
        f"left(text, {MAX_VARIED_CHARS}) AS head",
        f"least(length(text) + 2, {MAX_VARIED_CHARS}) AS places",
    )
    first_positions = prefixes.selectExpr(
        "*", "explode(sequence(1, places - 1)) AS first"
    )
    single_deletions = first_positions.selectExpr(
        "id", "overlay(head, '', first, 1) AS head", "first", "places"
    )
    second_positions = single_deletions.selectExpr(
        "id", "head", "explode(sequence(first, places - 1)) AS second"
    )
    variants = second_positions.selectExpr(
        "xxhash64(overlay(head, '', second, 1)) AS variant", "id"
    )
    variant_window = "OVER (PARTITION BY variant)"
    compared = variants.selectExpr(
        "*", f"min(id) {variant_window} != max(id) {variant_window} AS shared"
    )
    shared_variants = materialize(
        compared.where("shared").select("variant", "id").distinct()
    )
    joined = shared_variants.join(
        shared_variants.toDF("variant", "other_id").hint("merge"), "variant"
    ).where("id < other_id")
    candidates = joined.select("id", "other_id").distinct().join(keyed, "id")
    compared = candidates.join(keyed.toDF("other_text", "other_id"), "other_id")
    return compared.selectExpr(
        "text", "other_text", "levenshtein(text, other_text, 2) AS edits"
    ).where("edits > 0")
