"""Tests for migrating into a live catalog database and rolling the migration back."""

from __future__ import annotations

import uuid

import pytest

from deskferry.cli import main
from deskferry.plans.databases import rollback_migration
from deskferry.plans.live import list_renumbered
from deskferry.plans.live_database import LiveDatabaseMigration, migrate_live_database
from deskferry.plans.run import ChangedInputsError, fingerprint_tables
from deskferry.sources.catalog import Database
from deskferry.sources.schemas import TARGET_SCHEMAS
from deskferry.specs import load_spec_sql
from tests.helpers import assert_equals_sql


def store(spark, source: str, output_dir) -> tuple[str, str]:
    db_names = tuple(f"{prefix}_{uuid.uuid4().hex}" for prefix in ("desk", "tracker"))
    assert (
        main(
            [
                "store-databases",
                *db_names,
                "--in-use",
                "--source",
                source,
                "--output",
                str(output_dir),
            ],
            spark,
        )
        == 0
    )
    return db_names


def inject_rename_failure(patcher: pytest.MonkeyPatch, table_name: str) -> None:
    original_rename = Database.rename

    def failing_rename(database, name, new_name):
        if new_name == table_name:
            raise ConnectionError("catalog went away")
        original_rename(database, name, new_name)

    patcher.setattr(Database, "rename", failing_rename)


def content(spark, target_db: str) -> tuple:
    database = Database(spark, target_db, TARGET_SCHEMAS)
    existing_tables = list(filter(database.exists, TARGET_SCHEMAS))
    return existing_tables, fingerprint_tables(
        {name: database[name] for name in existing_tables}
    )


def test_migration_and_rollback_resume_after_failure_between_renames(
    spark, awkward, tmp_path
):
    source_db, target_db = store(spark, awkward, tmp_path)
    Database(spark, target_db, TARGET_SCHEMAS).rename("workflows", "drafts")
    initial_state = content(spark, target_db)
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(ConnectionError):
        inject_rename_failure(patcher, "members")
        migrate_live_database(spark, source_db, target_db)
    assert main(["migrate-database", source_db, target_db, "--in-use"], spark) == 0
    assert_equals_sql(
        list_renumbered(Database(spark, target_db, TARGET_SCHEMAS)),
        awkward,
        load_spec_sql("live_database_rows"),
    )
    issue_count = spark.table(f"{target_db}.issues").count()
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(ConnectionError):
        inject_rename_failure(patcher, "users")
        rollback_migration(spark, target_db)
    assert main(["undo-database", target_db], spark) == 0
    assert (
        content(spark, target_db) == initial_state
        and rollback_migration(spark, target_db) == []
    )
    assert spark.table(f"{target_db}.issues_undone_1").count() == issue_count


def test_issue_inserted_after_staging_is_not_lost(spark, small, tmp_path):
    source_db, target_db = store(spark, small, tmp_path)
    LiveDatabaseMigration(spark, source_db, target_db).stage()
    spark.sql(f"INSERT INTO {target_db}.issues (id, subject) VALUES (70, 'late')")
    with pytest.raises(ChangedInputsError):
        migrate_live_database(spark, source_db, target_db)
    assert rollback_migration(spark, target_db) == [
        f"{name}_undone_1" for name in TARGET_SCHEMAS
    ]
    issues = (
        migrate_live_database(spark, source_db, target_db)["issues"]
        .orderBy("id")
        .collect()
    )
    assert (issues[0].subject, issues[0].job_id) == ("late", None)
    assert [issue.id for issue in issues] == list(range(70, 77))
