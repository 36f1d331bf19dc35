"""Tests for migration audit reports against the output tables and hand-computed expected rows."""

from __future__ import annotations

from collections import Counter

import pytest

from deskferry import Setup
from deskferry.audits import outcomes
from deskferry.plans import steps, threads
from deskferry.plans.run import migrate_all
from deskferry.sources.locations import load_tables
from deskferry.sources.schemas import TARGET_SCHEMAS
from tests.desks import make_edge_case_dataset, preset, make_small_dataset
from tests.helpers import assert_rows_equal, collect_tuples, write_inputs


@pytest.fixture(scope="module")
def written(spark, awkward, tmp_path_factory):
    setup = Setup(awkward, output=str(tmp_path_factory.mktemp("written")))
    migrate_all(spark, setup)
    return load_tables(spark, setup.output, TARGET_SCHEMAS)


def test_every_job_is_either_dropped_or_remapped(spark, awkward, written):
    issue_count_by_job = Counter(
        row.job_id for row in steps.remap_foreign_keys(spark, awkward).collect()
    )
    dropped_ids = {
        row.job_id for row in outcomes.dropped_jobs(spark, awkward).collect()
    }
    assert dropped_ids and issue_count_by_job
    assert sorted([*dropped_ids, *issue_count_by_job]) == sorted(
        job[0] for job in make_edge_case_dataset()["job"]
    )
    assert issue_count_by_job.total() == written["issues"].count()
    fan_out_df = outcomes.multiplied_jobs(spark, awkward).select(
        "job_id", "issue_count"
    )
    assert_rows_equal(
        fan_out_df,
        [(job_id, count) for job_id, count in issue_count_by_job.items() if count > 1],
    )


def test_reconciliation_totals_match_output_tables(spark, awkward, written):
    job_count = len(make_edge_case_dataset()["job"])
    issue_count = written["issues"].count()
    journal_count = written["journals"].count()
    by_survey_df = outcomes.reconcile_by_survey(spark, awkward)
    total_exprs = [
        "sum(source_jobs)",
        "sum(migrated_jobs + dropped_jobs)",
        "sum(issue_count)",
        "sum(journal_count)",
    ]
    assert_rows_equal(
        by_survey_df.selectExpr(*total_exprs),
        [(job_count, job_count, issue_count, journal_count)],
    )
    closed_status_ids = {
        row.id for row in written["issue_statuses"].collect() if row.is_closed == "t"
    }
    closed_count = sum(
        status_id in closed_status_ids
        for (status_id,) in collect_tuples(written["issues"].select("status_id"))
    )
    by_status_df = outcomes.reconcile_statuses(spark, awkward)
    total_exprs = ["sum(source_jobs)", "sum(open_issues)", "sum(closed_issues)"]
    assert_rows_equal(
        by_status_df.selectExpr(*total_exprs),
        [(job_count, issue_count - closed_count, closed_count)],
    )


def test_rollup_counts_issues_within_each_projects_nested_set_bounds(
    spark, awkward, written
):
    projects = written["projects"].collect()
    direct_counts = Counter(row.project_id for row in written["issues"].collect())
    subtree_counts = [
        sum(
            direct_counts[other.id]
            for other in projects
            if project.lft <= other.lft <= project.rgt
        )
        for project in projects
    ]
    rollup_df = outcomes.project_issue_rollup(spark, awkward).select(
        "project_id", "own_issues", "total_issues"
    )
    assert_rows_equal(
        rollup_df,
        [
            (project.id, direct_counts[project.id], total)
            for project, total in zip(projects, subtree_counts)
        ],
    )


def test_no_citation_spans_two_waves(spark, awkward):
    wave_by_job = dict(
        collect_tuples(threads.migration_waves(spark, awkward).select("job_id", "wave"))
    )
    assert sorted(wave_by_job) == sorted(
        job[0] for job in make_edge_case_dataset()["job"]
    )
    citations = collect_tuples(
        steps.resolve_citations(spark, awkward).select("job_id", "cited_id")
    )
    assert citations and all(
        wave_by_job[citing_id] == wave_by_job[cited_id]
        for citing_id, cited_id in citations
    )


def test_threads_migrate_in_one_wave_and_preserve_relations(spark, tmp_path):
    # Jobs 7 and 8 are dropped. Jobs 1 to 6 map to issue IDs 1, 3, 4, 5, 6 and 2.
    citations = {2: 5, 3: 7, 7: 8, 8: 1, 4: 4}
    jobs = [
        (job[0], job[1], f"(see {citations.get(job[0], 99)})", *job[3:])
        for job in make_small_dataset()["job"]
    ]
    source = write_inputs(tmp_path, **make_small_dataset() | {"job": jobs})
    waves_df = threads.migration_waves(spark, source, waves=2).select("job_id", "wave")
    assert_rows_equal(
        waves_df,
        [(job_id, 1 if job_id in (1, 3, 7, 8) else 2) for job_id in range(1, 9)],
    )
    expected_relations = [
        (3, 6, 2, 5, None),
        (4, None, 3, 7, "cited_job_dropped"),
        (None, None, 7, 8, "both_jobs_dropped"),
        (None, 1, 8, 1, "citing_job_dropped"),
    ]
    assert_rows_equal(threads.issue_relations(spark, source), expected_relations)


def test_new_roles_clone_each_template_and_shift_existing_positions(spark, tmp_path):
    roles = [
        (2, "Anonymous", 4, None, "f"),
        (7, "Anonymous", 3, " view\n", "f"),
        (9, "anonymous", None, "all", "t"),
    ]
    source = write_inputs(
        tmp_path, target_base=preset(roles=roles, issue_statuses=[(1, "New", "f", 2)])
    )
    clones = [(10, 2, "Fixer", 4, None), (11, 7, "Fixer", 4, " view\n")]
    clones += [(12, 2, "Client", 5, None), (13, 7, "Client", 5, " view\n")]
    assert_rows_equal(
        steps.cloned_roles(spark, source), [(*clone, "t") for clone in clones]
    )
    role_positions = [
        (2, "Anonymous", 4, 6),
        (7, "Anonymous", 3, 3),
        (9, "anonymous", None, None),
    ]
    role_positions += [(None, "Fixer", None, 4), (None, "Client", None, 5)]
    status_positions = [
        ("issue_statuses", 1, "New", 2, 3),
        ("issue_statuses", None, "Allocated", None, 2),
    ]
    assert_rows_equal(
        steps.list_insertions(spark, source),
        [("roles", *row) for row in role_positions] + status_positions,
    )
