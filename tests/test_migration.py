"""End-to-end migration tests: hand-computed expected output, restarts, custom rules and invalid inputs."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskferry import Rules, Setup
from deskferry.audits.target import validate_target_tables, verify_target
from deskferry.plans.run import ChangedInputsError, migrate_all, run_migration
from deskferry.sources.folder import HadoopDirectory
from deskferry.sources.locations import load_tables
from deskferry.sources.schemas import TARGET_SCHEMAS
from deskferry.sources.tables import SchemaError
from deskferry.workspace import Workspace
from tests.desks import make_small_dataset
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    collect_tuples,
    write_inputs,
    write_rows,
)


def make_date(day: int) -> datetime:
    return datetime(2015, 1, day)


@pytest.fixture(scope="module")
def finished(spark, small, tmp_path_factory) -> Setup:
    setup = Setup(small, output=str(tmp_path_factory.mktemp("target")))
    input_mtimes = get_file_mtimes(small)
    migrate_all(spark, setup)
    assert get_file_mtimes(small) == input_mtimes
    return setup


@pytest.fixture(scope="module")
def target(spark, finished):
    return load_tables(spark, finished.output, TARGET_SCHEMAS)


def test_migrates_configuration(target):
    assert_rows_equal(
        target["trackers"].where("id > 3"), [(4, "Data"), (5, "Documentation")]
    )
    assert_rows_equal(
        target["roles"].where("id > 3").drop("assignable"),
        [
            (4, "Other B", 6, "b"),
            (5, "Other C", 7, "c"),
            (6, "Fixer", 4, "view"),
            (7, "Client", 5, "view"),
        ],
    )
    assert_rows_equal(
        target["issue_statuses"].drop("name"),
        [
            (1, "f", 1),
            (7, "f", 2),
            (2, "f", 3),
            (3, "t", 4),
            (4, "f", 5),
            (5, "t", 6),
            (6, "t", 7),
            (8, "t", 8),
        ],
    )
    assert_rows_equal(
        target["workflows"].groupBy("tracker_id", "role_id").count(),
        [(4, 3, 56), (5, 3, 56)],
    )


def test_migrates_projects(target):
    assert_rows_equal(
        target["projects"]
        .where("identifier = name")
        .select("id", "name", "parent_id", "lft", "rgt"),
        [
            (1, "Tickets", None, 1, 14),
            (2, "Alpha", 1, 2, 7),
            (3, "Beta", 1, 8, 11),
            (4, "Tickets - General", 1, 12, 13),
            (5, "Alpha - General", 2, 3, 4),
            (6, "Wave 1-2", 2, 5, 6),
            (7, "Pilot", 3, 9, 10),
        ],
    )
    assert (target["enabled_modules"].count(), target["projects_trackers"].count()) == (
        35,
        14,
    )


def test_migrates_users_and_groups(target):
    assert_rows_equal(
        target["users"].where("id > 6").select("id", "login", "firstname", "lastname"),
        [
            (7, "ann", "Ann", "Lee"),
            (8, "jp", "J.-P.", "van Dam"),
            (9, "jose", "Jos", "é Ruiz"),
            (10, "kit", "Kit", ""),
            (11, "", "O", "'Neil Pat"),
            (12, "Name not known", "Name", "not known"),
        ],
    )
    assert_rows_equal(
        target["groups_users"], [(2, 11), (2, 12), (3, 10), (4, 9), (5, 8), (6, 7)]
    )


def test_migrates_members_and_role_grants(target):
    assert_rows_equal(
        target["members"],
        [(7 * (user - 4) + n, user, n) for user in range(4, 10) for n in range(1, 8)],
    )
    direct_grants = [(1, 8, 3, None), (2, 15, 3, None), (3, 1, 6, None)]
    assert_rows_equal(
        target["member_roles"].where("id <= 6"),
        [*direct_grants, (4, 22, 3, 2), (5, 29, 3, 1), (6, 36, 6, 3)],
    )
    inherited_from = dict(
        collect_tuples(target["member_roles"].select("id", "inherited_from"))
    )
    assert sorted(inherited_from) == list(range(1, 43))
    assert (inherited_from[42], inherited_from[23], inherited_from[6]) == (23, 6, 3)


def test_migrates_issues_and_journals(target):
    assert_rows_equal(
        target["issues"].drop("subject", "start_date"),
        [
            (
                1,
                4,
                5,
                "Bad rows (Tickets id : 1)",
                3,
                9,
                5,
                7,
                make_date(1),
                make_date(11),
                1,
                2,
            ),
            (2, 4, 6, None, 8, 9, 2, 8, make_date(6), make_date(16), 3, 4),
            (
                3,
                5,
                6,
                "Duplicate (Tickets id : 2)",
                6,
                9,
                1,
                8,
                make_date(2),
                make_date(2),
                5,
                6,
            ),
            (
                4,
                4,
                7,
                "See (12) (Tickets id : 3)",
                2,
                12,
                2,
                7,
                make_date(3),
                make_date(3),
                7,
                8,
            ),
            (
                5,
                5,
                4,
                " (Tickets id : 4)",
                4,
                8,
                4,
                8,
                make_date(4),
                make_date(14),
                9,
                10,
            ),
            (
                6,
                4,
                5,
                "Reopened (Tickets id : 5)",
                1,
                9,
                2,
                7,
                make_date(5),
                make_date(5),
                11,
                12,
            ),
        ],
    )
    expected_journals = [
        (1, "Issue", 7, "Fixed", make_date(11)),
        (4, "Issue", 7, "Partial", make_date(3)),
        (5, "Issue", 8, "Asked", make_date(14)),
    ]
    assert_rows_equal(target["journals"], expected_journals)


def test_resumed_run_matches_uninterrupted_run(spark, target, tmp_path, monkeypatch):
    reversed_rows = {table: rows[::-1] for table, rows in make_small_dataset().items()}
    setup = Setup(
        write_inputs(tmp_path / "source", **reversed_rows),
        output=str(tmp_path / "target"),
    )
    original_rename = HadoopDirectory.rename

    def fail_before_commit(directory, name, new_name):
        if new_name in ("issues.parquet", "member_roles.parquet"):
            raise ConnectionError("storage went away")
        original_rename(directory, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopDirectory, "rename", fail_before_commit)
        run_migration(spark, setup)
    mtimes_after_failure = get_file_mtimes(setup.output)
    assert any("_unfinished" in path.parts for path in mtimes_after_failure)

    resumed_df = run_migration(spark, setup)
    assert_rows_equal(
        resumed_df.where("NOT reused").select("table_name"),
        [("issues",), ("journals",), ("member_roles",)],
    )
    assert mtimes_after_failure.items() <= get_file_mtimes(setup.output).items()
    for name, df in load_tables(spark, setup.output, TARGET_SCHEMAS).items():
        assert_rows_equal(df, collect_tuples(target[name]))


def test_rerun_of_completed_migration_is_a_noop(spark, finished):
    mtimes_before = get_file_mtimes(finished.output)
    assert run_migration(spark, finished).where("reused").count() == len(TARGET_SCHEMAS)
    assert get_file_mtimes(finished.output) == mtimes_before


def test_rerun_rejects_changed_source_or_rules(spark, finished, awkward):
    for changed_setup in (
        replace(finished, source=awkward),
        replace(finished, rules=Rules(root_project="Desk")),
    ):
        with pytest.raises(ChangedInputsError):
            run_migration(spark, changed_setup)


def test_missing_input_fails_before_writing(spark, small, tmp_path):
    with pytest.raises(SchemaError, match="table target_base is missing"):
        migrate_all(
            spark, Setup(small, target=str(tmp_path), output=str(tmp_path / "target"))
        )
    assert not (tmp_path / "target").exists()


def test_supports_custom_target_and_rules(spark, small, tmp_path):
    rows_without_template = [
        row
        for row in make_small_dataset()["target_base"]
        if row.get("name") != "Anonymous"
    ]
    write_rows(tmp_path / "target_base.parquet", "target_base", rows_without_template)
    rules = Rules(
        root_project="O'Desk",
        lineage_label="it's",
        modules=["wiki"],
        dummy_display_names=[],
    )
    setup = Setup(
        small, target=str(tmp_path), output=str(tmp_path / "target"), rules=rules
    )
    row_counts = dict(collect_tuples(migrate_all(spark, setup)))
    # The fixer role is never granted because its template is missing. The demo account is now migrated as an admin.
    assert (
        row_counts["roles"],
        row_counts["member_roles"],
        row_counts["enabled_modules"],
        row_counts["journals"],
    ) == (4, 35, 7, 4)
    output_tables = load_tables(spark, setup.output, TARGET_SCHEMAS)
    assert output_tables["projects"].where("id = 1").first().name == "O'Desk"
    assert (
        output_tables["issues"].where("subject = 't8'").first().description
        == "By demo (it's : 8)"
    )


def test_change_detection_catches_same_size_edit_and_ignores_row_order(
    spark, small, tmp_path
):
    path = tmp_path / "survey.parquet"
    setup = Setup(small, output=str(tmp_path / "target"), paths={"survey": str(path)})
    write_rows(path, "survey", [(1, "Alpha"), (2, "Beta"), (3, "n/a")])
    run_migration(spark, setup, ["settings"])
    original_size = path.stat().st_size
    write_rows(path, "survey", [(1, "Alpha"), (2, "Zeta"), (3, "n/a")])
    assert path.stat().st_size == original_size
    with pytest.raises(ChangedInputsError):
        run_migration(spark, setup, ["settings", "roles"])
    assert not (tmp_path / "target/roles.parquet").exists()
    write_rows(path, "survey", [(3, "n/a"), (2, "Beta"), (1, "Alpha")])
    assert run_migration(spark, setup, ["settings"]).first().reused


def test_migrated_target_passes_validation(spark, finished):
    assert_rows_equal(
        verify_target(spark, finished).groupBy("passed").count(), [(True, 84)]
    )


def test_verification_reports_missing_table_without_writing_it(
    spark, finished, tmp_path
):
    output_dir = shutil.copytree(
        finished.output,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("journals.parquet"),
    )
    failed_df = verify_target(spark, replace(finished, output=str(output_dir))).where(
        "NOT passed"
    )
    assert_rows_equal(failed_df, [("journals is written", 1, False)])
    assert not (output_dir / "journals.parquet").exists()


def test_validation_detects_corruption(spark, finished, target):
    corrupted_tables = dict(target) | {
        "enumerations": Workspace(spark, finished)
        .preset("enumerations")
        .where("name != 'Immediate'"),
        "members": target["members"].union(target["members"].limit(1)),
        "projects": target["projects"].withColumn("rgt", F.expr("IF(id = 7, 12, rgt)")),
        "member_roles": target["member_roles"].withColumn(
            "role_id", F.expr("IF(id = 42, 1, role_id)")
        ),
    }
    expected_failures = [
        *(
            "issues.priority_id exists",
            "members.id is unique",
            "members are unique",
            "project bounds are unique",
        ),
        *("projects lie within their parents", "inherited grants keep their role"),
    ]
    assert_rows_equal(
        validate_target_tables(corrupted_tables).where("NOT passed"),
        [(name, 1, False) for name in expected_failures],
    )


# Check name -> (expected violation count, table, column overrides that violate no other check).
CORRUPTION_CASES = {
    "sibling projects are disjoint": (
        1,
        "projects",
        {"rgt": "IF(id = 5, 5, rgt)", "lft": "IF(id = 6, 4, lft)"},
    ),
    "project bounds run from 1 to 2n": (1, "projects", {"rgt": "IF(id = 1, 15, rgt)"}),
    "issue bounds follow their ids": (6, "issues", {"lft": "7L", "rgt": "0L"}),
    "issues.project_id is set": (6, "issues", {"project_id": "bigint(NULL)"}),
    "grants stem from a direct grant": (
        1,
        "member_roles",
        {"inherited_from": "IF(id = 42, id, inherited_from)"},
    ),
}


@pytest.fixture(scope="module")
def subtle_findings(spark, finished, target) -> dict[str, int]:
    corrupted_tables = dict(target) | {
        "enumerations": Workspace(spark, finished).preset("enumerations")
    }
    for _, table, overrides in CORRUPTION_CASES.values():
        corrupted_tables[table] = corrupted_tables[table].withColumns(
            {column: F.expr(expr) for column, expr in overrides.items()}
        )
    return dict(
        collect_tuples(
            validate_target_tables(corrupted_tables).where("NOT passed").drop("passed")
        )
    )


@pytest.mark.parametrize("check", CORRUPTION_CASES)
def test_each_corruption_fails_its_corresponding_check(subtle_findings, check):
    assert subtle_findings[check] == CORRUPTION_CASES[check][0]
    assert set(subtle_findings) <= set(CORRUPTION_CASES)
