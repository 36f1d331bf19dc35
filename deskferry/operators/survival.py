"""Kaplan-Meier survival curves for right-censored data.

Cases are first counted per duration. Everything else is a cumulative sum along a curve, computed with a
distributed window, so a skewed group with a third of all cases spans many tasks. Fractions are summed in
fixed point, which makes the sums independent of partitioning and keeps each curve non-increasing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, when, xxhash64

from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import (
    DistributedWindow,
    previous_non_null,
    sum_preceding,
)
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

_FIXED_POINT_SCALE = "1e24D"
# A curve within this tolerance of a quantile counts as having reached it.
_ROUNDING_TOLERANCE = 1e-12


def _to_fixed_point_sql(term_sql: str) -> str:
    """Return SQL for a fixed-point term of a cumulative sum. It is 0 where all at-risk cases end, as the curve stops there."""
    return f"CAST(IF(ended < at_risk, {term_sql}, 0) * {_FIXED_POINT_SCALE} AS decimal(27, 0))"


def kaplan_meier(cases: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Estimate a survival curve per group from cases with a ``duration`` and an ``ended`` event indicator.

    The result has one row per group and distinct ``duration``: the cases ``at_risk`` (lasting at least that long),
    those that ``ended`` or were ``censored`` then, the probability of surviving beyond it (``survives``),
    and its ``standard_error`` by Greenwood's formula. Null group keys are kept; cases with a null
    ``duration`` or ``ended`` are skipped.
    """
    grouped = cases.where("duration IS NOT NULL AND ended IS NOT NULL").groupBy(
        *group_by, "duration"
    )
    counts = materialize(
        grouped.agg(
            expr("count_if(ended) AS ended"), expr("count_if(NOT ended) AS censored")
        )
    )
    # A row with a null duration sorts first in each group and initializes the at-risk count to the group's size.
    group_sizes = counts.groupBy(*group_by).agg(expr("sum(ended + censored) AS change"))
    deltas = union_all(
        [counts.selectExpr("*", "-ended - censored AS change"), group_sizes]
    )
    curves = DistributedWindow.of(deltas, group_by, ["duration"]).with_columns(
        at_risk=sum_preceding("change")
    )
    log_survival_term = _to_fixed_point_sql("log1p(-ended / at_risk)")
    greenwood_term = _to_fixed_point_sql("ended / at_risk / (at_risk - ended)")
    cumulative = (
        curves.where("duration IS NOT NULL")
        .with_columns(
            losses=sum_preceding(log_survival_term),
            doubts=sum_preceding(greenwood_term),
        )
        .rows()
    )
    survival_sql = f"IF(ended = at_risk, 0D, exp(double(losses + {log_survival_term}) / {_FIXED_POINT_SCALE}))"
    return cumulative.selectExpr(
        *group_by,
        "duration",
        "at_risk",
        "ended",
        "censored",
        f"{survival_sql} AS survives",
        f"{survival_sql} * sqrt(double(doubts + {greenwood_term}) / {_FIXED_POINT_SCALE}) AS standard_error",
    )


def forecast_survivors(
    curves: DataFrame, group_by: Sequence[str], horizons: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``censored`` count and how many of those cases are expected to survive each named horizon.

    A case that has lasted ``t`` survives another ``h`` with probability ``survives(t + h) / survives(t)``.
    Curves should be materialized, and are assumed to stay constant beyond their longest duration.
    """
    exploded_horizons = posexplode(lit(list(horizons.values()))).alias(
        "horizon", "further"
    )
    censored = curves.where("censored > 0").select("*", exploded_horizons)
    probes = censored.selectExpr(
        *group_by,
        "duration + further AS duration",
        "horizon",
        "censored / survives AS scale",
    )
    points = curves.select(*group_by, "duration", "censored", "survives")
    window = DistributedWindow.of(
        union_all([points, probes]), group_by, ["duration", "horizon"]
    )
    forward_filled = window.with_columns(reached=previous_non_null("survives")).rows()
    forecasts = (
        expr(f"sum(IF(horizon = {i}, scale * reached, 0)) AS `{name}`")
        for i, name in enumerate(horizons)
    )
    return forward_filled.groupBy(*group_by).agg(
        expr("sum(censored) AS censored"), *forecasts
    )


def survival_quantiles(
    curves: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each named quantile of survival time per group, or null if the curve never reaches it."""
    conditions = {
        name: col("survives") <= 1 - quantile + _ROUNDING_TOLERANCE
        for name, quantile in quantiles.items()
    }
    min_durations = (
        F.min(when(is_reached, col("duration"))).alias(name)
        for name, is_reached in conditions.items()
    )
    return curves.groupBy(*group_by).agg(*min_durations)


def log_rank_test(curves: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group of the materialized curves.

    Return each group's ``cases``, observed events (``ended``), events ``expected`` under the null hypothesis,
    and the standardized difference as ``z_score``, which is null if the variance is zero.

    The test sums over every group at every pooled duration. A group's at-risk count changes only at its own
    durations, so looking up the pooled cumulative sums at those durations keeps the work linear in the row count.
    """
    points = curves.selectExpr(
        *group_by, "duration", "at_risk", "ended", "ended + censored AS leaving"
    )
    counts = points.groupBy("duration").agg(
        expr("sum(ended) AS ended"), expr("sum(leaving) AS leaving")
    )
    counts, metrics = materialize_with_metrics(
        materialize, counts, cases="coalesce(sum(leaving), 0)"
    )
    pooled_at_risk = f"({metrics['cases']}L - gone)"
    variance_factor = f"ended / {pooled_at_risk} * ({pooled_at_risk} - ended) / greatest({pooled_at_risk} - 1, 1)"
    terms = {
        "hazard": f"ended / {pooled_at_risk}",
        "linear": variance_factor,
        "square": f"{variance_factor} / {pooled_at_risk}",
    }
    window = DistributedWindow.of(
        counts.selectExpr("*", "0 AS pooled"), ["pooled"], ["duration"]
    )
    preceding_sums = {name: sum_preceding(term) for name, term in terms.items()}
    summed = window.with_columns(gone=sum_preceding("leaving")).with_columns(
        **preceding_sums
    )
    cumulative = summed.rows().selectExpr(
        "duration", *(f"{name} + {term} AS {name}" for name, term in terms.items())
    )
    joined = lookup_join(
        points.withColumn("salt", xxhash64(*group_by)),
        "salt",
        {"duration": materialize(cumulative)},
    )
    group_terms = {
        "cases": "leaving",
        "ended": "ended",
        "expected": "leaving * hazard",
        "linear": "leaving * linear",
        "square": "square * leaving * (2 * at_risk - leaving)",
    }
    group_stats = joined.groupBy(*group_by).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in group_terms.items())
    )
    z_score = f"IF(linear - square > {_ROUNDING_TOLERANCE} * linear, (ended - expected) / sqrt(linear - square), NULL) AS z_score"
    return group_stats.selectExpr(*group_by, "cases", "ended", "expected", z_score)
