"""Tests for using catalog databases as the migration source and target."""

from __future__ import annotations

import uuid
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from deskferry import Rules, Setup
from deskferry.audits.outcomes import dropped_jobs
from deskferry.cli import main
from deskferry.plans.databases import migrate_database, trace_jobs, rollback_migration
from deskferry.plans.run import ChangedInputsError
from deskferry.sources.catalog import BucketSpec, Database
from deskferry.sources.locations import load_tables
from deskferry.sources.schemas import PRESET_SCHEMAS, SOURCE_SCHEMAS, TARGET_SCHEMAS
from deskferry.sources.store import write_tables
from deskferry.sources.tables import SchemaError
from deskferry.specs import load_spec_sql
from deskferry.trees.bounds import parents_from_bounds
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_equals_sql,
    assert_rows_equal,
    get_executed_plan,
    get_file_mtimes,
    run_sql,
    settings,
    shuffled_rows,
    collect_tuples,
)

SPEC_BY_TABLE = {
    "workflows": "target_workflows",
    "projects": "target_projects",
    "users": "target_users",
    "members": "target_members",
    "member_roles": "target_grants",
    "issues": "target_issues",
    "journals": "target_journals",
}


class StoredDataset(NamedTuple):
    desk: str
    tracker: str
    folder: Path


def store(spark, source: str, output_dir: Path) -> StoredDataset:
    source_name, target_name = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("desk", "tracker")
    )
    command = [
        "store-databases",
        source_name,
        target_name,
        "--source",
        source,
        "--output",
        str(output_dir),
        "--buckets",
        "3",
    ]
    assert main(command, spark) == 0
    return StoredDataset(source_name, target_name, output_dir)


@pytest.fixture(scope="module")
def migrated(spark, awkward, tmp_path_factory) -> StoredDataset:
    """Resume a migration that failed mid-swap, between renaming the old users table and the new one."""
    dataset = store(spark, awkward, tmp_path_factory.mktemp("databases"))
    original_rename = Database.rename
    source_mtimes = get_file_mtimes(dataset.folder / f"{dataset.desk}.db")

    def fail_on_users_rename(database, name, new_name):
        if new_name == "users":
            raise ConnectionError("catalog went away")
        original_rename(database, name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(ConnectionError):
        monkeypatch.setattr(Database, "rename", fail_on_users_rename)
        migrate_database(spark, dataset.desk, dataset.tracker)
    assert main(["migrate-database", dataset.desk, dataset.tracker], spark) == 0
    assert get_file_mtimes(dataset.folder / f"{dataset.desk}.db") == source_mtimes
    return dataset


def test_store_preserves_values_and_types(spark, awkward, migrated):
    source_db = Database(spark, migrated.desk, SOURCE_SCHEMAS)
    for name in SOURCE_SCHEMAS:
        assert_rows_equal(
            source_db[name], collect_tuples(pq.read_table(f"{awkward}/{name}.parquet"))
        )
    assert (source_db.buckets("job"), source_db.buckets("sweep")) == (
        BucketSpec("id", 3),
        None,
    )


def test_target_matches_directory_based_migration(spark, awkward, migrated):
    target_db = Database(spark, migrated.tracker, PRESET_SCHEMAS | TARGET_SCHEMAS)
    assert_rows_equal(
        run_sql(awkward, load_spec_sql("target_row_counts")),
        [(name, target_db[name].count()) for name in TARGET_SCHEMAS],
    )
    for name, spec in SPEC_BY_TABLE.items():
        assert_equals_sql(
            target_db[name],
            awkward,
            f"SELECT {', '.join(TARGET_SCHEMAS[name].names)} FROM ({load_spec_sql(spec)})",
        )
    preset_sql = (
        "SELECT id, type, name FROM target_base WHERE target_table = 'enumerations'"
    )
    assert_equals_sql(target_db["enumerations"], awkward, preset_sql)


def test_bucketed_join_of_issues_and_jobs_has_no_exchange(spark, migrated, as_if_large):
    from_clause = (
        f"{migrated.desk}.job JOIN {migrated.tracker}.issues ON job.id = job_id"
    )
    plan = get_executed_plan(spark.sql(f"SELECT topic, subject FROM {from_clause}"))
    assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan


def test_rerun_is_idempotent_and_rejects_changed_rules(spark, migrated):
    mtimes_before = get_file_mtimes(migrated.folder)
    migrate_database(spark, migrated.desk, migrated.tracker)
    with pytest.raises(ChangedInputsError):
        migrate_database(
            spark, migrated.desk, migrated.tracker, Rules(in_house_mail="@college")
        )
    assert get_file_mtimes(migrated.folder) == mtimes_before


def test_jobs_accept_catalog_locations(spark, awkward, migrated, tmp_path):
    unmigrated = store(spark, awkward, tmp_path)
    setup = Setup(
        f"catalog:{unmigrated.desk}",
        f"catalog:{unmigrated.tracker}",
        paths={"sweep": f"{awkward}/sweep.parquet"},
    )
    assert_equals_sql(
        dropped_jobs(spark, setup), awkward, load_spec_sql("dropped_jobs")
    )
    parents_df = parents_from_bounds(
        spark, Setup(awkward, f"catalog:{migrated.tracker}")
    )
    assert set(collect_tuples(parents_df.select("agrees", "clash_count"))) == {
        (True, 0)
    }


def test_writes_nothing_if_source_is_incomplete_or_target_is_not_empty(
    spark, small, tmp_path
):
    source_name, target_name, _ = store(spark, small, tmp_path)
    source_db = Database(spark, source_name, SOURCE_SCHEMAS)
    Database(spark, target_name, TARGET_SCHEMAS).write("projects", spark.range(1))
    mtimes_before = get_file_mtimes(tmp_path / f"{target_name}.db")
    with pytest.raises(FileExistsError, match="projects has rows"):
        migrate_database(spark, source_name, target_name)
    with pytest.raises(SchemaError, match="database nowhere is missing"):
        migrate_database(spark, "nowhere", target_name)
    source_db.rename("severity", "urgency")
    source_db.rename("sweep", "wave")
    source_db.write("sweep", spark.table(source_db.qualified("wave")).drop("survey_id"))
    with pytest.raises(
        SchemaError,
        match=r"severity is missing; column \w+\.sweep\.survey_id is missing",
    ):
        migrate_database(spark, source_name, target_name)
    assert get_file_mtimes(tmp_path / f"{target_name}.db") == mtimes_before


def test_tables_round_trip_through_database(spark, awkward, tmp_path):
    schemas = {name: SOURCE_SCHEMAS[name] for name in ("survey", "user_group")}
    source_tables = load_tables(spark, awkward, schemas)
    database = Database(spark, f"copy_{uuid.uuid4().hex}", schemas)
    database.create(str(tmp_path / "copy.db"))
    write_tables(database, source_tables)
    for name, df in load_tables(spark, f"catalog:{database.name}", schemas).items():
        assert_rows_equal(df, collect_tuples(source_tables[name]))
    with pytest.raises(SchemaError, match="job is missing"):
        load_tables(spark, f"catalog:{database.name}", SOURCE_SCHEMAS)


def test_rollback_raises_for_missing_database(spark):
    with pytest.raises(SchemaError, match="database nowhere is missing"):
        rollback_migration(spark, "nowhere")


def test_trace_jobs_shuffles_topics_once_without_broadcast_joins(spark, migrated):
    expected = collect_tuples(trace_jobs(spark, migrated.desk, migrated.tracker))
    with settings(spark, LARGE_DATA_SETTINGS), shuffled_rows(
        spark, "topic"
    ) as shuffle_counts:
        actual = trace_jobs(spark, migrated.desk, migrated.tracker).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert len(shuffle_counts) == 1
