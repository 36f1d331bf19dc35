"""Change feed semantics. Events can arrive out of order and may be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskferry.operators.aggregates import deduplicate_by_key
from deskferry.sources.schemas import JOB_FIELDS

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]
IS_DELETE = "(op = 'delete')"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each job. Each change contains the full row, so earlier ones can be ignored."""
    return deduplicate_by_key(changes, ["job_id"], CHANGE_ORDER)


def get_non_deleted_jobs(latest_changes: DataFrame) -> DataFrame:
    """Return each job's state after its latest change, with ``last_change_id``, excluding deleted jobs."""
    return latest_changes.where(f"NOT {IS_DELETE}").selectExpr(
        "job_id AS id", *JOB_FIELDS, "change_id AS last_change_id"
    )
