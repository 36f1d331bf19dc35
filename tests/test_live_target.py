"""Tests for migrating into a live target and removing a trial migration, using hand-computed expected rows."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskferry import Setup
from deskferry.audits.target import verify_target
from deskferry.plans.issues import build_citing_journals
from deskferry.plans.live import migrate_waves
from deskferry.plans.removal import remove_trial_migration
from deskferry.sources.folder import HadoopDirectory
from tests.desks import make_small_dataset
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    get_largest_partition_share,
    shuffled_rows,
    collect_tuples,
    write_inputs,
)

NOON = datetime(2024, 5, 1, 12)


def make_issue(issue_id: int, project_id: int, description: str | None = None) -> dict:
    foreign_keys = dict.fromkeys(
        ["tracker_id", "status_id", "priority_id", "author_id"], 1
    )
    return {
        "id": issue_id,
        "project_id": project_id,
        "subject": "old",
        "description": description,
    } | foreign_keys


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory):
    """Migrate jobs 4 and 5 in a run that fails before committing its journals, then migrate the remaining jobs."""
    base_dir = tmp_path_factory.mktemp("live")
    live_tables = {
        "live_projects": [(10, "Pilot", "pilot", None, None, 1, 2)],
        "live_access": [
            ("members", 20, 1, 10),
            ("member_roles", 30, None, None, 20, 3),
        ],
        "live_issues": [make_issue(39, 10), make_issue(40, 10, "Same as (job 4)")],
        "live_journals": [(40, "Issue", 1, "Earlier note", NOON)] * 2,
    }
    setup = Setup(
        write_inputs(base_dir / "inputs", **make_small_dataset(), **live_tables),
        output=str(base_dir / "output"),
    )
    pq.write_table(
        pa.table({"name": ["theme"], "value": ["dark"]}),
        base_dir / "inputs/live_settings.parquet",
    )
    original_rename = HadoopDirectory.rename

    def fail_before_journals(directory, name, new_name):
        if new_name == "journals.parquet/run=1":
            raise ConnectionError("storage went away")
        original_rename(directory, name, new_name)

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(HadoopDirectory, "rename", fail_before_journals)
        migrate_waves(spark, setup, [4, 6])
    return setup, migrate_waves(spark, setup, range(1, 11))


def test_existing_ids_are_preserved_and_new_ids_are_sequential_across_waves(migrated):
    _, tables = migrated
    subjects = enumerate(["old", "old", "t4", "t5", "t1", "t6", "t2", "t3"], 39)
    assert_rows_equal(
        tables["issues"].select("id", "subject", "lft", "rgt"),
        [(n, s, 2 * n - 1, 2 * n) for n, s in subjects],
    )
    roots_df = (
        tables["projects"].where("parent_id IS NULL").select("id", "name", "lft", "rgt")
    )
    assert_rows_equal(roots_df, [(10, "Pilot", 1, 2), (11, "Tickets", 3, 16)])
    for name, first_id in (("members", 20), ("member_roles", 30)):
        assert_rows_equal(
            tables[name].select("id"),
            [(first_id + n,) for n in range(tables[name].count())],
        )
    assert ("theme", "dark") in collect_tuples(tables["settings"])


def test_existing_project_is_unaffected_by_sweep_with_same_name(migrated):
    _, tables = migrated
    assert_rows_equal(
        tables["issues"].where("project_id = 10").select("id"), [(39,), (40,)]
    )
    assert_rows_equal(tables["members"].where("project_id = 10").select("id"), [(20,)])


def test_journals_reference_correct_issues(migrated):
    expected = [(40, "Earlier note")] * 2 + [
        (40, "Asked"),
        (41, "Asked"),
        (43, "Fixed"),
        (46, "Partial"),
    ]
    assert_rows_equal(
        migrated[1]["journals"].select("journalized_id", "notes"), expected
    )


def test_journals_for_frequently_cited_job_are_built_without_skew(spark, as_if_large):
    description_expr = "'Same as (job ' || IF(id % 10 = 0, id, 4) || ')' AS description"
    issues_df = spark.range(20_000).selectExpr(
        "id", "1L AS author_id", "localtimestamp() AS updated_on", description_expr
    )
    journals_df = build_citing_journals(
        issues_df,
        spark.range(100).selectExpr("id", "IF(id = 0, '', 'Fixed') AS resolution"),
    )
    assert (
        journals_df.count() == 18_009 and get_largest_partition_share(journals_df) < 0.5
    )


def test_target_passes_verification_and_rerun_is_noop(spark, migrated):
    setup, _ = migrated
    mtimes_before = get_file_mtimes(setup.output)
    migrate_waves(spark, setup, [4, 1])
    assert_rows_equal(verify_target(spark, setup).where("NOT passed"), [])
    assert get_file_mtimes(setup.output) == mtimes_before


def test_trial_removal_cascades_to_dependent_rows(spark, tmp_path):
    def make_project(
        project_id: int, name: str, parent_id: int | None, lft: int, rgt: int
    ) -> dict:
        return {
            "id": project_id,
            "name": name,
            "parent_id": parent_id,
            "lft": lft,
            "rgt": rgt,
        }

    def make_grant(grant_id: int, member_id: int, inherited_from: int | None) -> tuple:
        return "member_roles", grant_id, None, None, member_id, 3, inherited_from

    source = write_inputs(
        tmp_path / "inputs",
        live_projects=[
            *(
                make_project(1, "Own", None, 1, 4),
                make_project(2, "Tickets", 1, 2, 3),
                make_project(5, "tickets", None, 9, 10),
            ),
            *(
                make_project(4, "Tickets", None, 5, 8),
                make_project(3, "Alpha", 4, 6, 7),
            ),
        ],
        # Grants 1 and 2 form an inheritance cycle, as do 4 and 5.
        live_access=[
            *(("members", 1, 1, 2), ("members", 2, 1, 3)),
            *(
                make_grant(1, 2, 2),
                make_grant(2, 1, 1),
                make_grant(3, 1, 2),
                make_grant(4, 1, 5),
                make_grant(5, 1, 4),
            ),
        ],
        live_issues=[make_issue(1, 3), make_issue(2, 2), make_issue(3, 99)],
        live_journals=[(1,), (2,), (2,), (None,)],
    )
    expected = [("projects", 1, 1, 4), ("projects", 2, 2, 3), ("projects", 5, 5, 6)]
    remaining_ids = {
        "members": [1],
        "member_roles": [4, 5],
        "issues": [2, 3],
        "journals": [2, 2, None],
    }
    expected += [
        (table, row_id, None, None)
        for table, ids in remaining_ids.items()
        for row_id in ids
    ]
    assert_rows_equal(
        remove_trial_migration(spark, Setup(source, output=str(tmp_path / "once"))),
        expected,
    )
    assert_rows_equal(remove_trial_migration(spark, str(tmp_path / "once")), expected)


def test_run_shuffles_descriptions_only_for_selected_waves(
    spark, awkward, tmp_path, as_if_large
):
    with shuffled_rows(spark, "description") as shuffle_counts:
        migrate_waves(spark, Setup(awkward, output=str(tmp_path)), [1, 2, 3])
    assert (
        0
        < sum(shuffle_counts)
        <= spark.read.parquet(f"{tmp_path}/migration_waves.parquet")
        .where("wave <= 3")
        .count()
    )
