"""Tests for the CLI, run in-process with the shared SparkSession."""

from __future__ import annotations

from datetime import datetime

from deskferry.cli import STREAMS, discover_batch_jobs, main
from tests.helpers import assert_rows_equal, write_rows


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in lines] == [*discover_batch_jobs(), *STREAMS]


def test_run_applies_custom_rules_and_writes_report(spark, small, tmp_path):
    (tmp_path / "rules.json").write_text('{"in_house_mail": "@example.org"}')
    command = [
        "run",
        "in_house_accounts",
        "--source",
        small,
        "--report",
        str(tmp_path / "report"),
    ]
    assert main([*command, "--rules", str(tmp_path / "rules.json")], spark) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")).select("user_id"), [(5,)]
    )
    assert main(command, spark) == 2


def test_run_does_not_overwrite_existing_table(spark, small, tmp_path):
    command = ["run", "migrate_people", "--source", small, "--output", str(tmp_path)]
    assert [main(command, spark), main(command, spark)] == [0, 2]


def test_exit_code_distinguishes_failed_checks_from_invalid_inputs(
    spark, small, awkward, tmp_path, capsys
):
    for source, exit_code in ((small, 0), (awkward, 1), (str(tmp_path), 2)):
        assert main(["run", "preflight_checks", "--source", source], spark) == exit_code
    assert "is missing" in capsys.readouterr().err


def test_table_option_overrides_input_path(spark, small, tmp_path, capsys):
    write_rows(
        tmp_path / "other.parquet", "job", [{"id": 1, "resolution": "From elsewhere"}]
    )
    command = ["run", "resolutions", "--source", small, "--table"]
    assert main([*command, "job", str(tmp_path / "other.parquet")], spark) == 0
    assert "From elsewhere" in capsys.readouterr().out
    assert main([*command, "jobs", str(tmp_path / "other.parquet")], spark) == 2


def test_stream_processes_available_feed_records(spark, small, tmp_path, capsys):
    write_rows(
        tmp_path / "feed/1.parquet",
        "job_change",
        [(1, 1, datetime(2025, 1, 1), "update", "Changed topic")],
    )
    path_args = [
        "--source",
        small,
        "--feed",
        str(tmp_path / "feed"),
        "--output",
        str(tmp_path / "output"),
    ]
    assert main(["stream", "job_mirror", *path_args], spark) == 0
    assert "Changed topic" in capsys.readouterr().out


def test_load_dump_ingests_valid_records_and_quarantines_malformed(
    spark, tmp_path, capsys
):
    # The second record is synthetic and intentionally malformed.
    dump_path = tmp_path / "surveys.jsonl"
    dump_path.write_text('{"id": 1, "name": "Alpha"}\n{"id": "two"}\n')
    assert (
        main(
            [
                "load-dump",
                "survey",
                "--dump",
                str(dump_path),
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert "1 records accepted, 1 quarantined" in capsys.readouterr().out
