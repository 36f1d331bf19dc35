"""Command-line interface, run with ``python -m deskferry`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskferry.audits import inputs, outcomes, people, profiles, target
from deskferry.changes import jobs as change_jobs
from deskferry.identity import duplicates, linkage, merging, names, pairing, renamed
from deskferry.learning import jobs as learning_jobs
from deskferry.mining import lifecycles, structure, workflows
from deskferry.plans import (
    databases,
    live,
    live_database,
    removal,
    repair,
    steps,
    threads,
)
from deskferry.plans import jobs as stage_jobs
from deskferry.plans.rolling import migrate_jobs
from deskferry.plans.run import ChangedInputsError, count_rows, run_migration
from deskferry.rules import Rules
from deskferry.scratch import cleanup_scratch, materialize
from deskferry.session import get_session
from deskferry.sources.dump import load_dump
from deskferry.sources.folder import HadoopDirectory
from deskferry.sources.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS
from deskferry.sources.store import TableStore
from deskferry.sources.tables import SchemaError
from deskferry.streaming.capture import ChangeValidation, JobMirror, NewNotes
from deskferry.streaming.issues import IssueMigration
from deskferry.streaming.monitors import ChangeRates, StatusTransitions
from deskferry.trees import bounds
from deskferry.trees import jobs as tree_jobs
from deskferry.workspace import Setup, Workspace

JOB_MODULES = (
    *(stage_jobs, steps, threads, databases, live, live_database, removal, repair),
    *(inputs, outcomes, people, profiles, target),
    *(
        change_jobs,
        tree_jobs,
        bounds,
        duplicates,
        linkage,
        merging,
        names,
        pairing,
        renamed,
    ),
    *(structure, lifecycles, workflows, learning_jobs),
)
STREAMS = {
    job.name: job
    for job in (
        IssueMigration,
        JobMirror,
        NewNotes,
        ChangeValidation,
        ChangeRates,
        StatusTransitions,
    )
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take ``(spark, where)``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "where"]
    }


def _read_rules(path: str) -> Rules:
    try:
        return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _build_setup(options: argparse.Namespace) -> Setup:
    return Setup(
        options.source,
        options.target,
        options.output,
        options.rules,
        dict(options.table),
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    run_migration(spark, _build_setup(options)).show(truncate=False)
    return 0


def _migrate_waves(spark: SparkSession, options: argparse.Namespace) -> int:
    count_rows(live.migrate_waves(spark, _build_setup(options), options.waves)).show(
        truncate=False
    )
    return 0


def _migrate_jobs(spark: SparkSession, options: argparse.Namespace) -> int:
    count_rows(migrate_jobs(spark, _build_setup(options), options.condition)).show(
        truncate=False
    )
    return 0


def _store_databases(spark: SparkSession, options: argparse.Namespace) -> int:
    store_fn = (
        live_database.store_live_databases
        if options.in_use
        else databases.store_databases
    )
    store_fn(
        Workspace(spark, _build_setup(options)),
        options.desk,
        options.tracker,
        options.buckets,
    )
    return 0


def _migrate_database(spark: SparkSession, options: argparse.Namespace) -> int:
    migrate_fn = (
        live_database.migrate_live_database
        if options.in_use
        else databases.migrate_database
    )
    target_tables = migrate_fn(spark, options.desk, options.tracker, options.rules)
    count_rows({name: target_tables[name] for name in TARGET_SCHEMAS}).show(
        truncate=False
    )
    return 0


def _undo_database(spark: SparkSession, options: argparse.Namespace) -> int:
    print(
        f"Set aside: {', '.join(databases.rollback_migration(spark, options.tracker)) or 'nothing'}"
    )
    return 0


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.report and HadoopDirectory(spark, options.report).exists():
        raise FileExistsError(
            f"{options.report} exists already; choose another folder for the report"
        )
    result = discover_batch_jobs()[options.job](spark, _build_setup(options))
    if options.report:
        result.write.parquet(options.report)
        result = spark.read.parquet(options.report)
    if "passed" not in result.columns:
        result.show(options.rows, truncate=60)
        return 0
    checks = materialize(result)
    checks.orderBy("passed", "check_name").show(options.rows, truncate=False)
    return 0 if checks.where("NOT passed").isEmpty() else 1


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    job = STREAMS[options.job](spark, _build_setup(options))
    job.start(job.read_feed(options.feed), options.every).awaitTermination()
    job.result().show(truncate=60)
    return 0


def _load_dump(spark: SparkSession, options: argparse.Namespace) -> int:
    result = load_dump(
        options.dump,
        SOURCE_SCHEMAS[options.table],
        TableStore(spark, options.output),
        options.table,
    )
    print(
        f"{result.accepted.count()} records accepted, {result.quarantined.count()} quarantined"
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskferry", description="Move a help desk into an issue tracker."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder, or catalog:NAME, with the help desk's tables",
        )
        subparser.add_argument(
            "--target",
            help="folder, or catalog:NAME, with the target's tables (default: the source)",
        )
        subparser.add_argument(
            "--output", required=needs_output, help="folder for the written tables"
        )
        subparser.add_argument(
            "--rules",
            type=_read_rules,
            default=Rules(),
            help="JSON file with rules to override",
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read a table from PATH",
        )
        subparser.set_defaults(action=action)
        return subparser

    subparsers.add_parser("list", help="name all jobs and streams")
    add_command(
        "migrate",
        _migrate,
        "write the 14 target tables, or those that a stopped run left out",
    )

    waves_parser = add_command(
        "migrate-waves",
        _migrate_waves,
        "add some waves of the jobs to a target that is in use",
    )
    waves_parser.add_argument(
        "waves",
        nargs="+",
        type=int,
        choices=range(1, threads.DEFAULT_NUM_WAVES + 1),
        metavar="WAVE",
    )

    jobs_parser = add_command(
        "migrate-jobs",
        _migrate_jobs,
        "add some jobs to a target whose team works on between the runs",
    )
    jobs_parser.add_argument(
        "condition",
        nargs="?",
        default="true",
        help="SQL that chooses jobs (default: all)",
    )

    store_db_parser = add_command(
        "store-databases",
        _store_databases,
        "copy the source and the preset target into the catalog",
    )
    store_db_parser.add_argument(
        "--buckets",
        type=int,
        help="buckets of the jobs (default: one per shuffle partition)",
    )
    migrate_db_parser = subparsers.add_parser(
        "migrate-database", help="migrate one database of the catalog into another"
    )
    migrate_db_parser.add_argument(
        "--rules",
        type=_read_rules,
        default=Rules(),
        help="JSON file with rules to override",
    )
    migrate_db_parser.set_defaults(action=_migrate_database)
    for db_parser in (store_db_parser, migrate_db_parser):
        db_parser.add_argument("desk", help="name of the source database")
        db_parser.add_argument("tracker", help="name of the target database")
        db_parser.add_argument(
            "--in-use", action="store_true", help="the target has projects and issues"
        )
    undo_parser = subparsers.add_parser(
        "undo-database",
        help="give a database back the tables that it had before a migration",
    )
    undo_parser.add_argument("tracker", help="name of the target database")
    undo_parser.set_defaults(action=_undo_database)

    run_parser = add_command(
        "run",
        _run_batch_job,
        "run one job and print the start of its result",
        needs_output=False,
    )
    run_parser.add_argument("job", choices=discover_batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--report", help="new folder in which to store the whole result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )

    stream_parser = add_command("stream", _run_stream, "follow arriving export files")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which the Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    dump_parser = subparsers.add_parser(
        "load-dump", help="turn a JSON Lines dump into a source table"
    )
    dump_parser.add_argument("table", choices=SOURCE_SCHEMAS)
    dump_parser.add_argument(
        "--dump", required=True, help="file or folder with one JSON object per line"
    )
    dump_parser.add_argument(
        "--output", required=True, help="folder for the table and its quarantine"
    )
    dump_parser.set_defaults(action=_load_dump)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a check failed, 2 if the inputs or output are invalid."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in (discover_batch_jobs() | STREAMS).items():
            print(
                f"{'stream' if name in STREAMS else 'run':7}{name:30} {inspect.getdoc(job).splitlines()[0]}"
            )
        return 0
    session = spark or get_session()
    try:
        return options.action(session, options)
    except (SchemaError, ChangedInputsError, FileExistsError) as error:
        print(f"deskferry: {error}", file=sys.stderr)
        return 2
    finally:
        if spark is None:
            cleanup_scratch(session)
            session.stop()
