"""Change data capture (CDC) jobs that track the latest job state, new notes and invalid changes."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from deskferry.changes.feed import CHANGE_ORDER, IS_DELETE
from deskferry.concurrency import run_in_parallel
from deskferry.functions.digests import row_sha256
from deskferry.operators.joins import lookup_join
from deskferry.plans.issues import filter_jobs_with_resolution
from deskferry.scratch import checkpoint, materialize
from deskferry.sources.keyed import id_range_expr
from deskferry.sources.schemas import (
    FOREIGN_KEYS,
    JOB_FIELDS,
    LONG,
    SIDE_INPUT_SCHEMAS,
    TEXT,
    TIME,
    get_key_column,
    table,
)
from deskferry.streaming.base import StreamJob
from deskferry.workspace import SetupLike


class JobMirror(StreamJob):
    """Maintain the latest state of every changed job.

    A deleted job is kept as a tombstone, so that a late-arriving older change cannot restore it.
    """

    name = "job_mirror"

    def __init__(self, spark: SparkSession, setup: SetupLike) -> None:
        super().__init__(spark, setup)
        schema = table(
            job_id=LONG,
            change_id=LONG,
            changed_at=TIME,
            deleted=BooleanType(),
            **JOB_FIELDS,
        )
        self.mirror = self._keyed(
            "job_mirror", schema, "job_id", range_of=id_range_expr("job_id")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        field_exprs = [
            f"IF({IS_DELETE}, NULL, {name}) AS {name}" for name in JOB_FIELDS
        ]
        states_df = batch_df.selectExpr(
            "job_id", *CHANGE_ORDER, f"{IS_DELETE} AS deleted", *field_exprs
        )
        self.mirror.upsert(
            batch_id, self.mirror.winners(batch_id, states_df, CHANGE_ORDER)
        )

    def result(self) -> DataFrame:
        return self.mirror.read()


class NewNotes(StreamJob):
    """Record each resolution that is not in the snapshot as a note, attributed to the earliest change containing it."""

    name = "new_notes"

    def __init__(self, spark: SparkSession, setup: SetupLike) -> None:
        super().__init__(spark, setup)
        schema = table(
            change_id=LONG,
            job_id=LONG,
            logger_id=LONG,
            notes=TEXT,
            noted_at=TIME,
            digest=BinaryType(),
        )
        # Key notes by digest so that lookups never have to read the stored text.
        self.notes = self._keyed(
            "new_notes", schema, "job_id", "digest", range_of=id_range_expr("job_id")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        resolutions_df = filter_jobs_with_resolution(
            batch_df.where(f"NOT {IS_DELETE}")
        ).withColumn("digest", row_sha256(["resolution"]))
        new_resolutions_df = resolutions_df.join(
            self._in_snapshot(resolutions_df), ["job_id", "digest"], "left_anti"
        )
        notes_df = new_resolutions_df.withColumnsRenamed(
            {"resolution": "notes", "changed_at": "noted_at"}
        )
        notes_df = checkpoint(notes_df.select(*self.notes.schema.names))
        self.notes.upsert(
            batch_id,
            self.notes.winners(
                batch_id, notes_df, ["noted_at", "change_id"], last=False
            ),
        )

    def result(self) -> DataFrame:
        return self.notes.read().drop("digest")


class ChangeValidation(StreamJob):
    """Deduplicate changes and emit the valid ones, quarantining any with a null or unknown foreign key."""

    name = "change_validation"

    def __init__(self, spark: SparkSession, setup: SetupLike) -> None:
        super().__init__(spark, setup)
        change_schema = SIDE_INPUT_SCHEMAS["job_change"]
        self.passed = self._log("passed_changes", change_schema)
        self.quarantine = self._log(
            "quarantined_changes",
            StructType([*change_schema, StructField("reasons", TEXT)]),
        )
        self._seen = self._keyed(
            "judged_changes",
            table(change_id=LONG),
            "change_id",
            range_of=id_range_expr("change_id"),
        )

    @cached_property
    def _known_keys(self) -> dict[str, DataFrame]:
        """Materialized lookup tables of valid ids, one for each foreign key of a job."""

        def load_valid_ids(column: str, parent_table: str) -> DataFrame:
            ids_df = materialize(
                self.workspace.source[parent_table].selectExpr(
                    f"{get_key_column(parent_table)} AS {column}"
                )
            )
            return ids_df.selectExpr(column, f"true AS {column}_known")

        foreign_keys = FOREIGN_KEYS["job"]
        return dict(
            zip(
                foreign_keys,
                run_in_parallel(
                    self.spark,
                    *(
                        partial(load_valid_ids, *foreign_key)
                        for foreign_key in foreign_keys.items()
                    ),
                ),
            )
        )

    def _failures(self, changes_df: DataFrame) -> DataFrame:
        """Return ``change_id`` and ``reasons`` for each invalid change. Only key columns go through the joins."""
        foreign_keys = FOREIGN_KEYS["job"]
        keys_df = (
            changes_df.where(f"NOT {IS_DELETE}")
            .selectExpr("change_id", *foreign_keys)
            .distinct()
        )
        reason_exprs = ", ".join(
            f"'{column}:' || CASE WHEN {column} IS NULL THEN 'null' WHEN {column}_known IS NULL THEN 'unknown' END"
            for column in foreign_keys
        )
        joined_df = lookup_join(keys_df, "change_id", self._known_keys, "left")
        return joined_df.selectExpr(
            "change_id", f"concat_ws(',', {reason_exprs}) AS reasons"
        ).where("reasons != ''")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = batch_df.distinct().join(
            self._seen.insert_new(batch_id, batch_df), "change_id", "left_semi"
        )
        validated_df = checkpoint(
            new_changes_df.join(self._failures(batch_df), "change_id", "left")
        )
        run_in_parallel(
            self.spark,
            lambda: self.passed.put(batch_id, validated_df.where("reasons IS NULL")),
            lambda: self.quarantine.put(
                batch_id, validated_df.where("reasons IS NOT NULL")
            ),
        )

    def result(self) -> DataFrame:
        return self.quarantine.read().selectExpr("change_id", "job_id", "reasons")
