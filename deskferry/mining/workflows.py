"""Restrict workflows to the status transitions that the help desk actually uses.

A transition is *observed* on a tracker if it occurs in enough jobs whose final query type maps to that
tracker. Observed transitions alone could leave an issue stuck in a dead-end status or a cycle. Any status
with no observed path to a closed status therefore gets a fallback transition (reason 'way out') directly
to each closed status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from deskferry.concurrency import run_in_parallel, shared
from deskferry.mining.lifecycles import build_status_histories
from deskferry.operators.joins import lookup_join
from deskferry.operators.reachability import propagate_min_labels
from deskferry.plans.config import build_workflows
from deskferry.plans.migration import Migration
from deskferry.plans.run import write_missing_tables
from deskferry.scratch import materialize
from deskferry.sources.schemas import TARGET_SCHEMAS
from deskferry.workspace import SetupLike

# Minimum number of jobs that must use a transition for it to count as observed.
MIN_JOBS = 5

_TRANSITION_COLUMNS = ["tracker_id", "old_status_id", "new_status_id"]


def annotate_workflow_usage(
    workflows: DataFrame,
    transition_counts: DataFrame,
    statuses: DataFrame,
    min_jobs: int,
) -> DataFrame:
    """Add to each workflow transition its ``jobs`` count and the ``reason`` to keep it (null if unneeded)."""
    closed_statuses = materialize(
        statuses.where("is_closed = 't'").selectExpr(
            "id AS new_status_id", "true AS closes"
        )
    )
    usage = (
        workflows.join(transition_counts, _TRANSITION_COLUMNS, "left")
        .fillna({"jobs": 0})
        .withColumn("salt", xxhash64(*_TRANSITION_COLUMNS))
    )
    # Edges are reversed: they point from the new status to the old status.
    endpoints = (
        f"struct(tracker_id, {side}_status_id AS id) AS {alias}"
        for side, alias in (("new", "src"), ("old", "dst"))
    )
    transitions = materialize(
        lookup_join(
            usage, "salt", {"new_status_id": closed_statuses}, "left"
        ).selectExpr("*", *endpoints)
    )
    is_observed = f"jobs >= {min_jobs:d}"
    can_close = propagate_min_labels(
        transitions.where(is_observed),
        transitions.selectExpr("src AS node", "closes AS label"),
    )
    annotated = lookup_join(
        transitions, "salt", {"dst": can_close.toDF("dst", "can_close")}, "left"
    )
    reason_sql = f"CASE WHEN {is_observed} THEN 'observed' WHEN closes AND can_close IS NULL THEN 'way out' END AS reason"
    return annotated.selectExpr(*TARGET_SCHEMAS["workflows"].names, "jobs", reason_sql)


class ObservedWorkflowMigration(Migration):
    """A migration whose ``workflows`` contain only observed and fallback transitions."""

    def __init__(
        self, spark: SparkSession, where: SetupLike, min_jobs: int = MIN_JOBS
    ) -> None:
        super().__init__(spark, where)
        self.min_jobs = min_jobs

    @shared
    def moves_made(self) -> DataFrame:
        """Count the distinct ``jobs`` per tracker and direct transition between target statuses."""
        histories, trackers, statuses = run_in_parallel(
            self.spark,
            lambda: materialize(
                build_status_histories(*self.source.open("job", "job_change")).where(
                    "before IS NOT NULL"
                )
            ),
            lambda: materialize(self.tracker_crosswalk.pairs()),
            lambda: materialize(self.status_crosswalk.pairs()),
        )
        crosswalks = zip(
            ("query_type_id", "before", "status_id"),
            _TRANSITION_COLUMNS,
            (trackers, statuses, statuses),
        )
        lookups = {
            old: pairs.selectExpr(f"old_id AS {old}", f"new_id AS {new}")
            for old, new, pairs in crosswalks
        }
        transitions = (
            lookup_join(histories, "change_id", lookups)
            .select(*_TRANSITION_COLUMNS, "job_id")
            .distinct()
        )
        return materialize(
            transitions.groupBy(*_TRANSITION_COLUMNS).agg(expr("count(1) AS jobs"))
        )

    @shared
    def judged_workflows(self) -> DataFrame:
        transition_counts, trackers, statuses = self.together(
            "moves_made", "trackers", "issue_statuses"
        )
        all_transitions = build_workflows(
            trackers, statuses, self.preset("roles"), self.rules
        )
        return materialize(
            annotate_workflow_usage(
                all_transitions, transition_counts, statuses, self.min_jobs
            )
        )

    @shared
    def workflows(self) -> DataFrame:
        if "workflows" in self.finished:
            return self.output.read("workflows", TARGET_SCHEMAS["workflows"])
        return self.judged_workflows.where("reason IS NOT NULL").select(
            *TARGET_SCHEMAS["workflows"].names
        )

    def inputs(self) -> dict[str, DataFrame]:
        """Include the transition reasons as an input, so the migration never resumes with different workflows."""
        return super().inputs() | {
            "judged_workflows": self.judged_workflows.drop("jobs")
        }


def observed_workflows(
    spark: SparkSession, where: SetupLike, min_jobs: int = MIN_JOBS
) -> DataFrame:
    """Report how many jobs used each transition that the migration allows, and whether it is needed.

    ``reason`` is 'observed', 'way out', or null for a transition that can be dropped.
    """
    return ObservedWorkflowMigration(spark, where, min_jobs).judged_workflows


def migrate_observed_workflows(
    spark: SparkSession, where: SetupLike, min_jobs: int = MIN_JOBS
) -> DataFrame:
    """Run the full migration with only observed and fallback transitions, and return the written workflows."""
    return write_missing_tables(ObservedWorkflowMigration(spark, where, min_jobs))[
        "workflows"
    ]
