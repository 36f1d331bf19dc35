"""Tests for incrementally merging change records into stored tables across multiple runs."""

from __future__ import annotations

from datetime import datetime

from deskferry import Setup
from deskferry.changes.jobs import apply_job_changes, upsert_issues
from deskferry.plans.jobs import migrate_issues
from tests.desks import make_small_dataset
from tests.helpers import assert_rows_equal, collect_tuples, write_inputs, write_rows


def make_change(change_id: int, job_id: int, op: str) -> dict:
    return {
        "change_id": change_id,
        "job_id": job_id,
        "changed_at": datetime(2025, 1, change_id),
        "op": op,
    }


def test_apply_job_changes_is_idempotent(spark, awkward, tmp_path):
    setup = Setup(awkward, output=str(tmp_path))
    first_run_rows = collect_tuples(apply_job_changes(spark, setup))
    assert_rows_equal(apply_job_changes(spark, setup), first_run_rows)


def test_late_arriving_change_does_not_overwrite_newer_change(spark, small, tmp_path):
    for run, changes in enumerate(
        [
            [make_change(5, 1, "delete")],
            [make_change(2, 1, "update"), make_change(3, 2, "delete")],
        ]
    ):
        path = tmp_path / f"changes{run}.parquet"
        write_rows(path, "job_change", changes)
        apply_job_changes(
            spark, Setup(small, output=str(tmp_path), paths={"job_change": str(path)})
        )
    current_setup = Setup(
        small, paths={"job": str(tmp_path / "current_jobs/version=2")}
    )
    assert_rows_equal(
        migrate_issues(spark, current_setup).select("job_id"), [(3,), (4,), (5,), (6,)]
    )


def test_issue_ids_are_stable_and_deleted_ids_are_not_reused(spark, tmp_path):
    def upsert(run: int, changes: list[dict]):
        source = write_inputs(
            tmp_path / f"source{run}", **make_small_dataset(), job_change=changes
        )
        issues_df = upsert_issues(spark, Setup(source, output=str(tmp_path / "target")))
        return issues_df.where("job_id >= 7").select("id", "job_id", "outcome")

    changes = [
        make_change(1, 7, "delete"),
        make_change(2, 7, "update"),
        make_change(3, 8, "delete"),
        make_change(4, 50, "insert"),
    ]
    assert_rows_equal(upsert(1, changes), [(7, 7, "updated"), (9, 50, "inserted")])
    changes.append(make_change(5, 50, "delete"))
    assert_rows_equal(upsert(2, changes), [(7, 7, "unchanged")])
    changes += [make_change(6, 20, "insert"), make_change(7, 8, "update")]
    assert_rows_equal(
        upsert(3, changes),
        [(7, 7, "unchanged"), (8, 8, "inserted"), (10, 20, "inserted")],
    )


def test_incremental_upsert_writes_only_changed_issues(spark, tmp_path):
    setup = Setup(str(tmp_path / "source"), output=str(tmp_path / "target"))
    for changes in (
        [make_change(1, 2, "update"), make_change(2, 3, "delete")],
        [make_change(1, 2, "update"), make_change(3, 4, "update")],
    ):
        write_inputs(tmp_path / "source", **make_small_dataset(), job_change=changes)
        assert upsert_issues(spark, setup).count() == 7
    assert_rows_equal(
        spark.read.parquet(f"{setup.output}/current_issues/batch=2").select("job_id"),
        [(4,)],
    )
