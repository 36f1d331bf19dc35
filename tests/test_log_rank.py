"""Tests log-rank statistics and survival quantiles against a reference that evaluates every group at every duration."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from deskferry.mining.lifecycles import closing_speed_by_sweep
from deskferry.operators.survival import kaplan_meier, log_rank_test, survival_quantiles
from deskferry.scratch import materialize
from deskferry.specs import load_spec_sql
from tests.helpers import create_df, run_sql, get_sample_dir, collect_tuples


def compute_reference_log_rank(cases: list[tuple], group: int | None) -> tuple:
    """Return a group's size, observed and expected events, z-score and median from (group, duration, ended) cases."""
    counts = Counter(
        (duration, case_group == group, ended) for case_group, duration, ended in cases
    )
    size = sum(case_group == group for case_group, *_ in cases)
    total_at_risk = len(cases)
    group_at_risk = size
    observed = 0
    expected = 0
    variance = 0
    survival = Fraction(1)
    median = None
    for time in sorted({duration for _, duration, _ in cases}):
        if not group_at_risk:
            break
        group_events = counts[time, True, True]
        risk_share = group_at_risk / total_at_risk
        total_events = group_events + counts[time, False, True]
        observed = observed + group_events
        expected = expected + total_events * risk_share
        variance += (
            total_events
            * risk_share
            * (1 - risk_share)
            * (total_at_risk - total_events)
            / max(total_at_risk - 1, 1)
        )
        survival *= 1 - Fraction(group_events, group_at_risk)
        median = time if median is None and survival <= Fraction(1, 2) else median
        group_at_risk -= group_events + counts[time, True, False]
        total_at_risk -= (
            total_events + counts[time, True, False] + counts[time, False, False]
        )
    return (
        size,
        observed,
        expected,
        (observed - expected) / math.sqrt(variance) if variance else None,
        median,
    )


def assert_matches_reference(actual: list[tuple], cases: list[tuple]) -> None:
    expected = {
        group: compute_reference_log_rank(cases, group)
        for group in {case[0] for case in cases}
    }
    approx_actual = {
        group: tuple(n if n is None else pytest.approx(n, rel=1e-9) for n in stats)
        for group, *stats in actual
    }
    assert len(actual) == len(expected) and approx_actual == expected


@pytest.mark.parametrize(
    "groups",
    [[None, 1, 1, 1, 2, 3], [1]],
    ids=["several groups", "nothing to compare with"],
)
def test_one_vs_rest_log_rank_matches_reference(spark, as_if_large, groups):
    rng = random.Random(0)
    cases = [
        (group, rng.randrange(50 + 40 * (group or 0)), rng.random() < 0.7)
        for group in groups * 150
    ]
    cases += [(4, 5, True), (4, 9, True), (5, 0, False)] * (len(groups) > 1)
    curves_df = materialize(
        kaplan_meier(
            create_df(spark, "kind long, duration long, ended boolean", cases), ["kind"]
        )
    )
    medians = dict(
        collect_tuples(survival_quantiles(curves_df, ["kind"], {"median": 0.5}))
    )
    assert_matches_reference(
        [
            (*row, medians[row[0]])
            for row in collect_tuples(log_rank_test(curves_df, ["kind"]))
        ],
        cases,
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_closing_speed_by_sweep_matches_reference(spark, request, tables):
    input_dir = (
        get_sample_dir("sf0.001")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    cases = collect_tuples(
        run_sql(
            input_dir,
            f"SELECT sweep_id, age_seconds, is_closed FROM ({load_spec_sql('job_ages')})",
        )
    )
    assert_matches_reference(
        collect_tuples(closing_speed_by_sweep(spark, input_dir)), cases
    )
