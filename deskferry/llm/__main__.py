"""Command-line entry point for the corpus jobs: ``python -m deskferry.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deskferry.llm import jobs
from deskferry.scratch import cleanup_scratch
from deskferry.session import get_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="deskferry.llm",
        description="Run one corpus job and write its result as Parquet.",
        epilog="\n".join(
            f"{name:25}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--source", required=True, help="folder with the tables that the job reads"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    session = spark or get_session()
    try:
        JOBS[args.job](session, args.source).write.parquet(args.output)
    finally:
        if spark is None:
            cleanup_scratch(session)
            session.stop()


if __name__ == "__main__":
    main()
