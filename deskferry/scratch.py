"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from deskferry.sources.folder import HadoopDirectory

# Parquet options for tables that may be broadcast based on file size. Snappy alone compresses by at most
# about 20x, whereas dictionary encoding can reduce a billion repetitive rows to a few megabytes.
_SIZE_ESTIMATION_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
}
# No _SUCCESS marker is needed: a scratch table is read only by the process that just wrote it.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_RUN_DIR_NAME = f"scratch-{uuid.uuid4().hex}"
_CHECKPOINT_DIR_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temp directory used instead of shared storage in local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="deskferry-", ignore_cleanup_errors=True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if checkpoint_dir := sc.getCheckpointDir():
            return checkpoint_dir
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path on the shared scratch storage."""
    return f"{_get_checkpoint_dir(spark)}/{_RUN_DIR_NAME}/{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read them."""
    HadoopDirectory(spark, _get_checkpoint_dir(spark)).delete(_RUN_DIR_NAME)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint so that the rows cannot change through recomputation."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics. A join then broadcasts it
    if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession))


def stash(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but highly compressed, for large tables whose file size need not reflect in-memory size."""
    path = f"{new_scratch_path(rows.sparkSession)}/packed"
    rows.write.options(compression="zstd", **_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(
        **_SIZE_ESTIMATION_WRITE_OPTIONS, **_NO_SUCCESS_MARKER_OPTIONS
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_materialized_size(df: DataFrame) -> int | None:
    """Return the size in bytes of the ``materialize`` tables ``df`` reads; None if it reads no files or other files."""
    input_dirs = {file.rpartition("/")[0] for file in df.inputFiles()}
    if not input_dirs or any(
        input_dir.split("/")[-2] != _RUN_DIR_NAME for input_dir in input_dirs
    ):
        return None
    return sum(
        HadoopDirectory(df.sparkSession, input_dir).size() for input_dir in input_dirs
    )


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a replacement for ``materialize`` whose tables are deleted when the context exits.

    Within the context, the session also deletes each query's shuffle files as soon as the query ends.
    A long chain of large steps therefore needs disk space for its largest step, not for all steps combined.
    """
    run_dir = HadoopDirectory(spark, f"{_get_checkpoint_dir(spark)}/{_RUN_DIR_NAME}")
    subdir = uuid.uuid4().hex
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield lambda rows: _write_and_read(
            rows, run_dir.path(f"{subdir}/{uuid.uuid4().hex}")
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        run_dir.delete(subdir)


def materialize_with_metrics(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame with ``keep`` and collect SQL aggregate metrics in the same pass."""
    observation = Observation()
    agg_exprs = [expr(f"{agg_sql} AS `{name}`") for name, agg_sql in metrics.items()]
    return keep(rows.observe(observation, *agg_exprs)), observation.get
