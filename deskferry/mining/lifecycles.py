"""Analyze job status transitions and time to close."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, when

from deskferry.changes.feed import CHANGE_ORDER, IS_DELETE
from deskferry.functions.times import seconds_between
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.cleaning import normalize_timestamps
from deskferry.operators.ordering import DistributedWindow, previous_non_null
from deskferry.operators.patterns import mine_frequent_sequences
from deskferry.operators.rows import union_all
from deskferry.operators.survival import (
    forecast_survivors,
    kaplan_meier,
    log_rank_test,
    survival_quantiles,
)
from deskferry.plans.issues import is_closed
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

# The time at which the jobs were exported.
SNAPSHOT_TIME = datetime(2025, 1, 1)
# Backlog forecast horizons, in days after the snapshot.
FORECAST_DAYS = (7, 30, 365)


def build_status_histories(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed job's status transitions, with the previous status (``before``) and latest ``query_type_id``.

    The snapshot state has no timestamp, so it sorts first. Deletes are skipped.
    """
    columns = ["job_id", "status_id", "query_type_id"]
    snapshot = jobs.withColumnRenamed("id", "job_id").join(
        changes.select("job_id").distinct(), "job_id", "left_semi"
    )
    upserts = changes.where(f"NOT {IS_DELETE}").select(*columns, *CHANGE_ORDER)
    last_type_expr = f"max(struct({', '.join(CHANGE_ORDER)}, query_type_id)).query_type_id AS last_type"
    states = materialize(union_all([upserts, snapshot.select(*columns)]))
    with_last_type = with_group_totals(
        states, "change_id", ["job_id"], [last_type_expr]
    )
    window = DistributedWindow.of(
        with_last_type.where("status_id IS NOT NULL"), ["job_id"], CHANGE_ORDER
    )
    # A duplicate row sorts right after its original, so it is dropped like any other unchanged status.
    transitions = (
        window.with_columns(before=previous_non_null("status_id"))
        .rows()
        .where("NOT before <=> status_id")
    )
    return transitions.selectExpr(
        "job_id", *CHANGE_ORDER, "before", "status_id", "last_type AS query_type_id"
    )


def frequent_status_paths(
    spark: SparkSession,
    where: SetupLike,
    min_jobs: int = 5,
    min_share: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Mine frequent status sequences among the changed jobs of each query type, as a basis for workflows.

    A job matches a ``path`` such as '1>3>6' if it enters these statuses in that order, not necessarily
    consecutively. ``support`` counts the matching jobs among the ``group_jobs`` with that final query type.
    """
    histories = build_status_histories(
        *Workspace(spark, where).source.open("job", "job_change")
    )
    events = histories.selectExpr(
        "job_id AS sequence",
        "query_type_id AS group",
        "status_id AS item",
        *CHANGE_ORDER,
    )
    paths = mine_frequent_sequences(
        materialize(events), CHANGE_ORDER, min_jobs, min_share
    ).where("size(pattern) > 1")
    return paths.selectExpr(
        "group AS query_type_id",
        "array_join(CAST(pattern AS array<string>), '>') AS path",
        "bigint(size(pattern)) AS status_count",
        "support",
        "group_size AS group_jobs",
    )


def _build_survival_curves(
    workspace: Workspace, snapshot: datetime, group_col: str = "severity_id"
) -> DataFrame:
    """Build a Kaplan-Meier curve per ``group_col`` value from the jobs that have a status and a valid age."""
    jobs = normalize_timestamps(
        workspace.source["job"], {"created": "opened_at", "closed": "closed_at"}
    )
    snapshot_ts = expr(f"TIMESTAMP_NTZ '{snapshot.isoformat()}'")
    closed = expr(is_closed(workspace.rules))
    age = seconds_between(
        "opened_at", when(closed, col("closed_at")).otherwise(snapshot_ts)
    )
    valid_age = when((col("opened_at") <= snapshot_ts) & (age >= 0), age)
    # The explode blocks pushdown of the downstream null filter, which would make Spark parse every date twice.
    observations = jobs.select(
        group_col, explode(array(valid_age)).alias("duration"), closed.alias("ended")
    )
    return kaplan_meier(observations, [group_col])


def closing_curves(
    spark: SparkSession, where: SetupLike, snapshot: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate the share of jobs still open at each age, per severity, treating open jobs as right-censored.

    Age is measured up to the snapshot for open jobs and up to the closing date for closed jobs. Jobs are excluded
    if they have no status or an unparseable date, were created after the snapshot, or closed before their creation.
    """
    return _build_survival_curves(Workspace(spark, where), snapshot).selectExpr(
        "severity_id",
        "duration AS age_seconds",
        "at_risk",
        "ended AS closed_jobs",
        "censored AS open_jobs",
        "survives AS open_share",
    )


def backlog_forecast(
    spark: SparkSession, where: SetupLike, snapshot: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast how many open jobs will still be open after a week, a month and a year, per severity.

    Each open job is assumed to follow the survival curve, conditional on its current age.
    """
    horizons = {f"open_after_{days}_days": days * 86_400 for days in FORECAST_DAYS}
    curves = materialize(_build_survival_curves(Workspace(spark, where), snapshot))
    return forecast_survivors(curves, ["severity_id"], horizons).withColumnRenamed(
        "censored", "open_jobs"
    )


def closing_speed_by_sweep(
    spark: SparkSession, where: SetupLike, snapshot: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a log-rank test per sweep to find projects whose jobs close more slowly than the rest and build a backlog.

    ``expected_closed`` is how many of the sweep's ``jobs`` would have closed at the pooled rate for jobs of the
    same age. A ``z_score`` below -3 is unlikely to be due to chance. ``median_age_seconds`` is the median
    time to close, or null if the median has not been reached.
    """
    curves = _build_survival_curves(Workspace(spark, where), snapshot, "sweep_id")
    # Wrap the join key in a struct so that the join is null-safe.
    curves = materialize(curves.selectExpr("*", "struct(sweep_id) AS own"))
    medians = survival_quantiles(curves, ["own"], {"median_age_seconds": 0.5})
    count_columns = [
        "cases AS jobs",
        "ended AS closed_jobs",
        "expected AS expected_closed",
    ]
    test_results = log_rank_test(curves, ["own"]).join(medians, "own")
    return test_results.selectExpr(
        "own.sweep_id", *count_columns, "z_score", "median_age_seconds"
    )
