"""Mix sources to target weights using hash thresholds found with histograms. Uses only built-in functions.

If a source's target is 2.3 times its size, every document is included twice, and those whose hash
is below a threshold are included a third time. To find that threshold, sizes are summed by source
and hash bucket. Only the bucket in which the budget runs out is subdivided, until it holds a single
document. Documents are never sorted or collected by source. Samples are nested: the sample for a
larger target is a superset of the sample for a smaller one.

Edge cases: a null text has size 0, a null source is treated as a separate source, and a source of
size 0 is excluded. Rows with the same ``doc_id``, including null, each count towards the size and are
included or excluded together. Texts are never truncated, and a text is excluded if including it would
miss the target by the same amount. Empty input produces an empty mixture. Other columns are not modified.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import number_rows
from deskferry.scratch import materialize, materialize_with_metrics

HASH_BITS = 60
# Number of additional hash bits resolved by each histogram pass.
BUCKET_BITS = 10

# Takes a DataFrame of distinct ``source`` values and returns it with a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def named_weights(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mixture."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.select("source", coalesce(*cases, lit(0.0)).alias("weight"))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources, [asc_nulls_last("source")], "place", after=-1
        ).rows
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("place") % len(weights)).cast("int"),
        )
        return numbered.select("source", weight.alias("weight"))

    return assign_weights


def _stratum_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("stratum")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS).alias(
        "draw"
    )


def _copy_count() -> Column:
    return expr("epochs + int(draw < threshold)")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many copies of each document to include.

    ``sources`` has one row per source with its ``source_size``, ``weight``, ``target``, the number of
    full ``epochs``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    sources: DataFrame
    seed: int
    _sizes: DataFrame

    def shares(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per document."""
        joined = lookup_join(self._sizes, "draw", {"stratum": self.sources}).withColumn(
            "copies", _copy_count()
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the document rows unchanged, each repeated according to its copy count."""
        keyed = documents.select(
            struct("*").alias("document"), _stratum_key(), _sampling_hash(self.seed)
        )
        joined = lookup_join(
            keyed,
            "draw",
            {"stratum": self.sources.select("stratum", "epochs", "threshold")},
        )
        return joined.select(
            "document", explode(array_repeat(lit(0), _copy_count()))
        ).select("document.*")


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources (water-filling)."""
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn("target", least(col("weight") * scale, cap))
        scale = next_scale


def _narrow_threshold_search(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> tuple[DataFrame, DataFrame]:
    """Narrow each search to the bucket of ``2 ** shift`` hashes in which the cumulative size exceeds ``wanted``.

    Returns the candidate documents for this pass and the narrowed searches. A bucket with a single
    distinct hash ends its search, and is included if that brings the total closer to the target.
    """
    candidates = lookup_join(
        sizes, "draw", {"stratum": searches.select("stratum", "low", "wanted")}
    )
    candidates = candidates.where(f"shiftright(draw - low, {shift + BUCKET_BITS}) = 0")
    bucket = expr(f"shiftleft(shiftright(draw, {shift}), {shift}) AS low")
    histogram = candidates.groupBy("stratum", "wanted", bucket).agg(
        expr("sum(size) AS held"), expr("min(draw) AS first"), expr("max(draw) AS last")
    )
    remaining_sql = (
        "wanted - (sum(held) OVER (PARTITION BY stratum ORDER BY low) - held) AS rest"
    )
    boundary_buckets = histogram.selectExpr("*", remaining_sql).where(
        "rest >= 0 AND rest < held"
    )
    threshold_sql = "IF(first = last, first + int(2 * rest > held), NULL) AS threshold"
    return candidates.select(*sizes.columns), boundary_buckets.selectExpr(
        "stratum", "low", "rest AS wanted", threshold_sql
    )


def _find_sampling_thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each ``stratum`` with a partial epoch, find the hash threshold below which its documents fill that epoch."""
    sizes = sizes.where("size > 0").select("stratum", "draw", "size")
    searches = sources.selectExpr(
        "stratum", "0L AS low", "target - epochs * source_size AS wanted"
    ).where("wanted > 0")
    results = None
    for level, shift in enumerate(range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS)):
        # Materialize from the third pass on, when only about 0.1% of the documents remain as candidates.
        candidates, searches = _narrow_threshold_search(
            materialize(sizes) if level > 1 else sizes, searches, shift
        )
        searches, metrics = materialize_with_metrics(
            materialize, searches, still_open="count_if(threshold IS NULL)"
        )
        results = searches if results is None else results.union(searches)
        if not metrics["still_open"]:
            break
        sizes = candidates if level else sizes
        searches = searches.where("threshold IS NULL")
    return results.where("threshold IS NOT NULL").select("stratum", "threshold")


def plan_mixture(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of documents (``doc_id``, ``source``, ``text``) that is ``share`` times their total size.

    Each source's target is capped at ``max_epochs`` times its size; if all sources reach the cap, the
    mixture is smaller than requested. Each source misses its target by at most half a document.
    ``size`` is the document size expression and defaults to the word count. The texts are scanned once.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    sized = documents.select(
        "doc_id", "source", _stratum_key(), _sampling_hash(seed), size.alias("size")
    )
    sizes, metrics = materialize_with_metrics(
        materialize, sized, total="coalesce(sum(size), 0)"
    )
    totals = materialize(
        sizes.groupBy("stratum", "source").agg(expr("sum(size) AS source_size"))
    )
    weighted = totals.join(
        weight_fn(totals.select("source")).select(_stratum_key(), "weight"),
        "stratum",
        "left",
    )
    sources = _allocate_targets(
        materialize(weighted.fillna({"weight": 0.0})),
        share * metrics["total"],
        max_epochs,
    )
    sources = sources.selectExpr(
        "*", "int(coalesce(try_divide(target, source_size), 0)) AS epochs"
    )
    plan = sources.join(
        _find_sampling_thresholds(sizes, sources), "stratum", "left"
    ).fillna({"threshold": 0})
    return Mixture(materialize(plan), seed, sizes.drop("source"))
