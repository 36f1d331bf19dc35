"""Tests for source loading, table storage and scratch storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from deskferry import scratch
from deskferry.sources.dump import serialize_records, load_dump, write_dump
from deskferry.sources.locations import load_tables
from deskferry.sources.schemas import LONG, SOURCE_SCHEMAS, TEXT, table
from deskferry.sources.store import PartitionedTable, TableStore
from deskferry.sources.tables import SchemaError
from deskferry.workspace import Workspace
from tests.helpers import assert_rows_equal, create_df, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_schema_error_reports_all_violations(spark, store):
    store.write("one", create_df(spark, "id string, extra long", []))
    with pytest.raises(SchemaError) as exc_info:
        load_tables(
            spark,
            store.folder.location,
            dict.fromkeys(["one", "two"], table(id=LONG, name=TEXT)),
        )
    for message in (
        "one.id is string, not bigint",
        "one.name is missing",
        "table two is missing",
    ):
        assert message in str(exc_info.value)


def test_load_tables_selects_declared_columns_in_schema_order(spark, store):
    store.write(
        "one", create_df(spark, "extra long, name string, id long", [(0, "a", 1)])
    )
    assert_rows_equal(
        load_tables(spark, store.folder.location, {"one": table(id=LONG, name=TEXT)})[
            "one"
        ],
        [(1, "a")],
    )


def test_sql_can_join_source_and_target_views(spark, small):
    Workspace(spark, small).create_views()
    common_statuses_df = spark.sql(
        "SELECT name FROM source_job_status JOIN target_issue_statuses USING (name)"
    )
    assert_rows_equal(common_statuses_df, [("In Progress",), ("Resolved",)])


def test_table_writes_are_atomic_and_never_overwrite(spark, store):
    store.stage("numbers", spark.range(1))
    assert not store.has("numbers")
    store.write("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        store.write("numbers", spark.range(3))
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])


def test_table_with_missing_part_file_raises_incomplete_error(spark, store):
    store.write("whole", spark.range(0, 10, 1, 2))
    store_dir = Path(store.folder.location)
    shutil.copytree(
        store_dir / "whole.parquet",
        store_dir / "half.parquet",
        ignore=shutil.ignore_patterns("*-00001-*"),
    )
    assert store.has("whole")
    with pytest.raises(FileExistsError, match="incomplete"):
        store.has("half")


def test_partitions_are_written_only_once(spark, store):
    partitioned_table = PartitionedTable(store, "log", "batch", table(id=LONG))
    assert_rows_equal(partitioned_table.read(), [])
    for batch_id, value in [(10, 1), (9, 2), (10, 3)]:
        partitioned_table.put(batch_id, spark.range(value, value + 1))
    assert partitioned_table.numbers() == [9, 10]
    assert_rows_equal(partitioned_table.read(), [(1,), (2,)])
    assert_rows_equal(partitioned_table.read_before(10), [(2,)])


def test_dump_round_trips_valid_records_and_quarantines_invalid_records(
    spark, awkward, store, tmp_path
):
    jobs_df = Workspace(spark, awkward).source["job"]
    long_text = "\ufeff\0\x85\u2028 long " * 20_000
    jobs_df = jobs_df.unionByName(
        create_df(spark, "id long, topic string", [(9000, long_text)]),
        allowMissingColumns=True,
    )
    # These synthetic records are intentionally invalid.
    malformed_records = [
        '{"id":"x7"}',
        '{"id":7.5}',
        '{"id":7,"to',
        '{"id":7,"sweep_id":"x"}',
    ]
    reason_by_record = dict.fromkeys(malformed_records, "malformed") | dict.fromkeys(
        ["{}", ""], "no_key"
    )
    dump_path = str(tmp_path / "dump")
    write_dump(
        serialize_records(jobs_df).union(
            create_df(
                spark, "record string", [(record,) for record in reason_by_record]
            )
        ),
        dump_path,
    )
    result = load_dump(dump_path, SOURCE_SCHEMAS["job"], store, "job")
    assert_rows_equal(result.accepted, collect_tuples(jobs_df))
    assert_rows_equal(
        result.quarantined.select("record", "reason"), list(reason_by_record.items())
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir())
    assert files and all(Path(file).is_relative_to(checkpoint_dir) for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}))
