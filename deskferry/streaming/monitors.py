"""Streaming jobs that maintain aggregate metrics over the source change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskferry.changes.feed import CHANGE_ORDER, IS_DELETE
from deskferry.concurrency import run_in_parallel
from deskferry.operators.ordering import DistributedWindow, previous_non_null
from deskferry.sources.keyed import day_range_expr, id_range_expr
from deskferry.sources.schemas import LONG, TEXT, TIME, table
from deskferry.streaming.base import StreamJob
from deskferry.workspace import SetupLike


class ChangeRates(StreamJob):
    """Count changes and distinct changed jobs per hour, to find a low-traffic window for the cutover."""

    name = "change_rates"
    _OPS = {"inserts": "insert", "updates": "update", "deletes": "delete"}

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        super().__init__(spark, where)
        change_schema = table(change_id=LONG, hour_start=TIME, op=TEXT)
        job_schema = table(hour_start=TIME, job_id=LONG)
        count_columns = dict.fromkeys(["change_count", *self._OPS, "job_count"], LONG)
        by_day = day_range_expr("hour_start")
        self._changes = self._keyed(
            "change_rates/seen_changes",
            change_schema,
            "change_id",
            range_of=id_range_expr("change_id"),
        )
        self._jobs = self._keyed(
            "change_rates/seen_jobs",
            job_schema,
            "hour_start",
            "job_id",
            range_of=by_day,
        )
        self.rates = self._keyed(
            "change_rates", table(hour_start=TIME, **count_columns), "hour_start"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Avoid date_trunc, which depends on the session time zone.
        hour_start_expr = "CAST(date(changed_at) AS timestamp_ntz) + hour(changed_at) * INTERVAL '1' HOUR AS hour_start"
        batch = batch.selectExpr("*", hour_start_expr)
        new_changes, new_jobs = run_in_parallel(
            self.spark,
            lambda: self._changes.insert_new(batch_id, batch),
            lambda: self._jobs.insert_new(batch_id, batch),
        )
        op_count_exprs = [
            f"bigint(op = '{op}') AS {name}" for name, op in self._OPS.items()
        ]
        change_deltas = new_changes.selectExpr(
            "hour_start", "1L AS change_count", *op_count_exprs, "0L AS job_count"
        )
        job_deltas = new_jobs.selectExpr(
            "hour_start", "0L", *["0L"] * len(op_count_exprs), "1L"
        )
        self.rates.add(batch_id, change_deltas.union(job_deltas))

    def result(self) -> DataFrame:
        return self.rates.read()


class StatusTransitions(StreamJob):
    """Count the observed status transitions, for comparison with the target's workflow.

    A late-arriving change can split a transition that was already counted. Transitions for the jobs in
    a batch are therefore computed with and without the batch's changes, and the delta is added to the counts.
    """

    name = "status_transitions"

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        super().__init__(spark, where)
        status_schema = table(
            job_id=LONG, changed_at=TIME, change_id=LONG, status_id=LONG
        )
        self._statuses = self._keyed(
            "status_transitions/statuses",
            status_schema,
            "job_id",
            "change_id",
            range_of=id_range_expr("job_id"),
        )
        count_schema = table(
            old_status_id=LONG, new_status_id=LONG, transitions=LONG, job_count=LONG
        )
        self.counts = self._keyed(
            "status_transitions", count_schema, "old_status_id", "new_status_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with_status = batch.where(f"NOT {IS_DELETE} AND status_id IS NOT NULL")
        new_statuses = self._statuses.insert_new(batch_id, with_status)
        stored, snapshot = run_in_parallel(
            self.spark,
            lambda: self._statuses.look_up(batch_id, new_statuses, ["job_id"]),
            lambda: self._in_snapshot(new_statuses),
        )
        known = stored.union(
            snapshot.where("status_id IS NOT NULL").selectExpr(
                "job_id", "NULL", "NULL", "status_id"
            )
        )
        history = known.selectExpr("*", "status_id AS known_status_id").union(
            new_statuses.selectExpr("*", "NULL")
        )
        with_previous = DistributedWindow.of(
            history, ["job_id"], CHANGE_ORDER
        ).with_columns(
            status_before=previous_non_null("status_id"),
            known_status_before=previous_non_null("known_status_id"),
        )
        transitions = with_previous.rows().selectExpr(
            "job_id",
            "stack(2, status_before, status_id, 1, 0, known_status_before, known_status_id, 0, 1)"
            " AS (old_status_id, new_status_id, now, earlier)",
        )
        per_job = transitions.where("old_status_id != new_status_id").groupBy(
            "job_id", "old_status_id", "new_status_id"
        )
        deltas = per_job.agg(
            expr("sum(now - earlier) AS transitions"),
            expr("bigint(max(now) - max(earlier)) AS job_count"),
        )
        self.counts.add(batch_id, deltas.drop("job_id"))

    def result(self) -> DataFrame:
        return self.counts.read().where("transitions > 0")
