"""Tests that compare approximate aggregates and samples with exact results."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from deskferry.audits import profiles
from deskferry.sources.schemas import SOURCE_SCHEMAS
from deskferry.specs import load_spec_sql
from tests.helpers import (
    assert_rows_equal,
    run_sql,
    get_sample_dir,
    collect_tuples,
    write_inputs,
)


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def folder(request):
    return (
        get_sample_dir(request.param)
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def index_by_first_column(table) -> dict:
    return {row[0]: row[1:] for row in collect_tuples(table)}


def test_key_cardinalities_approximate_distinct_counts(spark, folder):
    actual = index_by_first_column(profiles.key_cardinalities(spark, folder))
    assert list(actual) == SOURCE_SCHEMAS["job"].names
    for column, (non_null_count, estimate) in actual.items():
        [(expected_count, distinct_count)] = collect_tuples(
            run_sql(
                folder, f"SELECT count({column}), count(DISTINCT {column}) FROM job"
            )
        )
        assert non_null_count == expected_count
        assert estimate == pytest.approx(distinct_count, rel=0.03)


def test_people_per_survey(spark, folder):
    exact_sql = """
        SELECT survey_id, count(DISTINCT job_id), count(DISTINCT person)
        FROM (SELECT id AS job_id, sweep_id, unnest([logger_id, assignee_id]) AS person FROM job)
        LEFT JOIN sweep ON id = sweep_id GROUP BY survey_id"""
    expected = index_by_first_column(run_sql(folder, exact_sql))
    actual = index_by_first_column(profiles.people_per_survey(spark, folder))
    assert actual == {
        survey: (jobs, pytest.approx(people, rel=0.03))
        for survey, (jobs, people) in expected.items()
    }


def test_close_time_quantiles(spark, folder):
    exact_sql = f"""
        SELECT severity_id, list_sort(list(epoch(closed_on)::BIGINT - epoch(created_on)::BIGINT))
        FROM ({load_spec_sql("job_times")}) JOIN job ON id = job_id
        WHERE status_id > 4 AND closed_on >= created_on GROUP BY severity_id"""
    expected = index_by_first_column(run_sql(folder, exact_sql))
    actual = index_by_first_column(profiles.close_time_quantiles(spark, folder))
    assert actual.keys() == expected.keys()
    for severity, (count, *estimates) in actual.items():
        [durations] = expected[severity]
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def test_review_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, tmp_path
):
    jobs = [
        {"id": n, "status_id": n % 40 or None, "query_type_id": None if n < 100 else 1}
        for n in range(8000)
    ]
    strata = defaultdict(list)
    ranks_by_stratum = defaultdict(dict)
    for job in jobs:
        strata[
            f"{job['status_id']}/{job['query_type_id']}".replace("None", "null")
        ].append(job["id"])
    sample = collect_tuples(
        profiles.review_sample(spark, write_inputs(tmp_path / "forward", job=jobs))
    )
    for stratum, rank, size, job_id in sample:
        assert size == len(strata[stratum]) and job_id in strata[stratum]
        ranks_by_stratum[stratum][job_id] = rank
    for stratum, ids in strata.items():
        assert sorted(ranks_by_stratum[stratum].values()) == list(
            range(1, min(len(ids), 20) + 1)
        )
    in_lower_half = [
        job_id <= statistics.median(strata[stratum])
        for stratum, _, size, job_id in sample
        if size > 100
    ]
    assert statistics.mean(in_lower_half) == pytest.approx(0.5, abs=0.06)
    assert_rows_equal(
        profiles.review_sample(
            spark, write_inputs(tmp_path / "backward", job=jobs[::-1])
        ),
        sample,
    )
