"""Base class for streaming jobs, covering the input feed, checkpointing and output tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from deskferry.functions.digests import row_sha256
from deskferry.plans.migration import Migration
from deskferry.sources.keyed import KeyedTable, id_range_expr
from deskferry.sources.schemas import LONG, SIDE_INPUT_SCHEMAS, SOURCE_SCHEMAS, table
from deskferry.sources.store import PartitionedTable
from deskferry.workspace import SetupLike


class StreamJob(ABC):
    """A streaming job that processes its feed in micro-batches.

    All state is persisted at the output location, so a new instance with the same output
    resumes where the previous one stopped.
    """

    name: ClassVar[str]
    feed_table: ClassVar[str] = "job_change"

    def __init__(self, spark: SparkSession, setup: SetupLike) -> None:
        self.spark = spark
        self.workspace = Migration(spark, setup)
        self._table_names: list[str] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def read_feed(
        self, input_dir: str, max_bytes_per_trigger: int = 64 * 2**30
    ) -> DataFrame:
        """Stream the Parquet files that arrive anywhere under ``input_dir`` in size-limited micro-batches."""
        reader = self.spark.readStream.schema(
            (SOURCE_SCHEMAS | SIDE_INPUT_SCHEMAS)[self.feed_table]
        )
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_trigger
        ).parquet(input_dir)

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as '5 minutes'."""
        folder = self.workspace.output.folder
        checkpoint_dir = f"_progress/{self.name}"
        # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped as already committed.
        if not folder.exists(checkpoint_dir) and any(
            map(folder.exists, self._table_names)
        ):
            raise FileExistsError(
                f"{folder.location} holds tables of {self.name} but not its progress"
            )
        writer = feed_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", folder.path(checkpoint_dir)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def _log(self, name: str, schema: StructType) -> PartitionedTable:
        self._table_names.append(name)
        return PartitionedTable(self.workspace.output, name, "batch", schema)

    def _keyed(
        self, name: str, schema: StructType, *keys: str, range_of: str = "0"
    ) -> KeyedTable:
        self._table_names.append(name)
        return KeyedTable(self.workspace.output, name, schema, keys, range_of)

    def _in_snapshot(self, changes_df: DataFrame) -> DataFrame:
        """Look up the ``job_id``, ``status_id`` and resolution ``digest`` of the changed jobs in the snapshot.

        The first call writes these columns partitioned by range, so that no batch has to rescan the jobs table.
        """
        schema = table(job_id=LONG, status_id=LONG, digest=BinaryType())
        snapshot = KeyedTable(
            self.workspace.output,
            f"{self.name}/snapshot",
            schema,
            ["job_id"],
            id_range_expr("job_id"),
        )
        if not snapshot.next_batch():
            jobs_df = self.workspace.jobs.select(
                "id", "status_id", row_sha256(["resolution"])
            )
            snapshot.upsert(0, jobs_df.toDF(*schema.names))
        return snapshot.look_up(1, changes_df)
