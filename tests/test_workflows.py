"""Tests that pruned workflows retain observed transitions and keep a closed status reachable for every issue."""

from __future__ import annotations

from itertools import permutations

import pytest

from deskferry import Setup
from deskferry.mining.workflows import (
    migrate_observed_workflows,
    annotate_workflow_usage,
)
from deskferry.plans.run import ChangedInputsError, run_migration
from tests.helpers import assert_rows_equal, get_file_mtimes, create_df, collect_tuples

TRANSITION_SCHEMA = "tracker_id long, old_status_id long, new_status_id long"


def test_fallback_transition_is_kept_only_when_no_observed_path_reaches_closed_status(
    spark, either_plan
):
    statuses_df = create_df(
        spark,
        "id long, is_closed string",
        [(1, "f"), (2, "f"), (3, None), (4, "f"), (5, "t")],
    )
    workflow_rows = [
        (tracker_id, *transition, 3, "any")
        for tracker_id in (8, 9)
        for transition in permutations(range(1, 6), 2)
    ]
    # Tracker 8 has a path from status 1 to the closed status. On tracker 9, the path cycles and its exit is below min_jobs.
    observed_transitions = [
        (8, 1, 2, 2),
        (8, 2, 3, 7),
        (8, 3, 5, 2),
        (9, 1, 2, 2),
        (9, 2, 1, 2),
        (9, 2, 5, 1),
        (9, 4, 5, 3),
    ]
    workflows_df = create_df(
        spark, f"{TRANSITION_SCHEMA}, role_id long, type string", workflow_rows
    )
    annotated_df = annotate_workflow_usage(
        workflows_df,
        create_df(spark, f"{TRANSITION_SCHEMA}, jobs long", observed_transitions),
        statuses_df,
        min_jobs=2,
    )
    expected_reasons = {
        transition[:3]: "observed" for transition in observed_transitions
    }
    expected_reasons |= dict.fromkeys(
        [(8, 4, 5), (9, 1, 5), (9, 2, 5), (9, 3, 5)], "way out"
    )
    assert_rows_equal(
        annotated_df.drop("jobs"),
        [(*row, expected_reasons.get(row[:3])) for row in workflow_rows],
    )


def test_rerun_reuses_pruned_target_and_standard_migration_rejects_it(
    spark, small, tmp_path
):
    setup = Setup(small, output=str(tmp_path))
    initial_rows = collect_tuples(migrate_observed_workflows(spark, setup))
    initial_mtimes = get_file_mtimes(tmp_path / "workflows.parquet")
    assert_rows_equal(migrate_observed_workflows(spark, setup), initial_rows)
    assert (
        initial_rows
        and initial_mtimes
        and get_file_mtimes(tmp_path / "workflows.parquet") == initial_mtimes
    )
    with pytest.raises(ChangedInputsError):
        run_migration(spark, setup)
