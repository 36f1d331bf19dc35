"""Tests for migrating into a target under concurrent writes, and for repairing it beforehand. Issues are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from deskferry import Setup
from deskferry.cli import main
from deskferry.plans import rolling
from deskferry.plans.repair import repair_live_target
from deskferry.plans.rolling import RollingMigration, migrate_jobs
from deskferry.plans.run import ChangedInputsError
from deskferry.sources.folder import HadoopDirectory
from deskferry.sources.schemas import LIVE_TARGET_SCHEMAS
from deskferry.sources.shared import SharedTable
from tests.desks import make_small_dataset
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    shuffled_rows,
    collect_tuples,
    write_inputs,
    write_rows,
)


def insert_issue(setup: Setup, issue_id: int, description: str | None = None) -> None:
    row = {
        "id": issue_id,
        "subject": "filed",
        "description": description,
        "lft": 1,
        "rgt": 2,
    }
    write_rows(
        Path(setup.output, f"issues.parquet/filed-{issue_id}.parquet"),
        "live_issues",
        [row],
    )


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory):
    """Migrate closed jobs, then the rest after two failed runs: one from a concurrent insert, one from a storage error."""
    base_dir = tmp_path_factory.mktemp("changing")
    live_tables = {
        "live_issues": [{"id": 40, "subject": "old", "description": "Same as (job 1)"}]
    }
    setup = Setup(
        write_inputs(base_dir / "inputs", **make_small_dataset(), **live_tables),
        output=str(base_dir / "output"),
    )
    assert (
        main(
            [
                "migrate-jobs",
                "status_id > 4",
                "--source",
                setup.source,
                "--output",
                setup.output,
            ],
            spark,
        )
        == 0
    )
    original_append = SharedTable.append
    original_rename = HadoopDirectory.rename

    def append_with_concurrent_insert(table, *args):
        insert_issue(setup, 44, "Same as (job 4)")
        original_append(table, *args)

    def fail_on_journals_rename(directory, name, new_name):
        if new_name.startswith("journals.parquet/"):
            raise ConnectionError("storage went away")
        original_rename(directory, name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        ChangedInputsError, match="filed during the run"
    ):
        monkeypatch.setattr(SharedTable, "append", append_with_concurrent_insert)
        migrate_jobs(spark, setup)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(ConnectionError):
        monkeypatch.setattr(HadoopDirectory, "rename", fail_on_journals_rename)
        migrate_jobs(spark, setup, "id != 5")
    insert_issue(setup, 50)
    return setup, migrate_jobs(spark, setup)


def test_existing_issue_ids_are_preserved_and_new_ids_continue_from_max(migrated):
    subjects = [
        *enumerate(["old", "t1", "t6", "t2", "filed", "t3", "t4"], 40),
        (50, "filed"),
        (51, "t5"),
    ]
    issues_df = migrated[1]["issues"].select("id", "subject", "lft", "rgt")
    assert_rows_equal(
        issues_df, [(n, subject, 2 * n - 1, 2 * n) for n, subject in subjects]
    )


def test_resolution_journals_are_written_exactly_once(migrated):
    expected = [
        (40, "Fixed"),
        (41, "Fixed"),
        (44, "Asked"),
        (45, "Partial"),
        (46, "Asked"),
    ]
    assert_rows_equal(
        migrated[1]["journals"].select("journalized_id", "notes"), expected
    )


def test_rerun_is_idempotent(spark, migrated):
    setup, _ = migrated
    mtimes_before = get_file_mtimes(setup.output)
    migrate_jobs(spark, setup)
    assert get_file_mtimes(setup.output) == mtimes_before


def test_repair_reconciles_row_counts_and_is_idempotent(spark, awkward, tmp_path):
    def read_table(directory: Path | str, name: str):
        return spark.read.parquet(f"{directory}/{name}.parquet")

    first_dir = tmp_path / "once"
    second_dir = tmp_path / "twice"
    input_mtimes = get_file_mtimes(awkward)
    repair_live_target(spark, Setup(awkward, output=str(first_dir)))
    preset_paths = {"target_base": f"{awkward}/target_base.parquet"}
    repair_live_target(
        spark, Setup(str(first_dir), output=str(second_dir), paths=preset_paths)
    )
    removed_row_tables = {
        "access": ["quarantined_access", "merged_members"],
        "projects": [],
    }
    for name in (table.removeprefix("live_") for table in LIVE_TARGET_SCHEMAS):
        outputs = [
            f"live_{name}",
            *removed_row_tables.get(name, [f"quarantined_{name}"]),
        ]
        assert (
            sum(read_table(first_dir, output).count() for output in outputs)
            == read_table(awkward, f"live_{name}").count()
        )
        assert_rows_equal(
            read_table(second_dir, f"live_{name}"),
            collect_tuples(read_table(first_dir, f"live_{name}")),
        )
    assert set(collect_tuples(read_table(first_dir, "new_roots").select("reason"))) == {
        ("cycle",),
        ("missing_parent",),
    }
    assert (
        read_table(second_dir, "new_roots").isEmpty()
        and get_file_mtimes(awkward) == input_mtimes
    )


def test_run_shuffles_only_descriptions_of_selected_jobs(
    spark, awkward, tmp_path, as_if_large
):
    selected_count = (
        spark.read.parquet(f"{awkward}/job.parquet").where("id % 2 = 0").count()
    )
    migration = RollingMigration(spark, Setup(awkward, output=str(tmp_path)))
    migration.prepare()
    with shuffled_rows(spark, "description") as shuffle_counts:
        migration.move("id % 2 = 0")
    assert 0 < sum(shuffle_counts) <= selected_count


def test_run_without_concurrent_writes_avoids_redundant_reads(
    spark, small, tmp_path, monkeypatch
):
    for name in ("highest_key", "id_filter", "materialize"):
        monkeypatch.setattr(rolling, name, Mock(wraps=getattr(rolling, name)))
    assert (
        migrate_jobs(spark, Setup(small, output=str(tmp_path)))["issues"].count() == 6
    )
    calls = [*rolling.id_filter.call_args_list, *rolling.materialize.call_args_list]
    assert [
        file
        for call in calls
        for file in call.args[0].inputFiles()
        if "/_migration/" in file
    ] == []
    assert rolling.highest_key.call_count == 1


def test_run_detects_concurrent_insert_via_file_overwrite(
    spark, small, tmp_path, monkeypatch
):
    migration = RollingMigration(spark, Setup(small, output=str(tmp_path)))
    original_append = SharedTable.append
    migration.prepare()
    issues_file = tmp_path / "issues.parquet/team.parquet"
    write_rows(issues_file, "live_issues", [{"id": 1, "lft": 1, "rgt": 2}])

    def append_with_concurrent_overwrite(table, *args):
        write_rows(issues_file, "live_issues", [{"id": 2, "lft": 3, "rgt": 4}])
        original_append(table, *args)

    monkeypatch.setattr(SharedTable, "append", append_with_concurrent_overwrite)
    with pytest.raises(ChangedInputsError, match="filed during the run"):
        migration.move("true")
