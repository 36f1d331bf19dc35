"""Merge source accounts to one per person, so that a shared email address no longer duplicates issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct

from deskferry.concurrency import run_in_parallel
from deskferry.identity.duplicates import find_account_components
from deskferry.operators.joins import broadcast_if_small, lookup_join
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace


def _remap_to_person_ids(
    rows: DataFrame, row_id: str, person_map: DataFrame, *columns: str
) -> DataFrame:
    """Replace each id in ``columns`` with its ``person_id``, keeping ids that are not in ``person_map``."""
    joined = lookup_join(
        rows,
        row_id,
        {column: person_map.toDF(column, f"new_{column}") for column in columns},
        "left",
    )
    return joined.withColumns(
        {column: coalesce(f"new_{column}", column) for column in columns}
    )


def _first_valid_value(column: str, invalid_values: list[str]) -> Column:
    is_invalid = coalesce(col(column).isin(invalid_values), lit(True))
    return min_by(column, struct(is_invalid, "user_id")).alias(column)


def build_merged_accounts(
    accounts: DataFrame, person_map: DataFrame, rules: Rules
) -> DataFrame:
    """Return one account per person, taking each field from the lowest-id account with a valid value."""
    invalid_values = {
        "user_name": [""],
        "display_name": ["", *rules.dummy_display_names],
        "email_address": [""],
    }
    joined = accounts.join(broadcast_if_small(person_map), "user_id", "left")
    agg_exprs = (
        _first_valid_value(column, values) for column, values in invalid_values.items()
    )
    return (
        joined.groupBy(coalesce("person_id", "user_id"))
        .agg(*agg_exprs)
        .toDF("user_id", *invalid_values)
    )


def build_merged_links(links: DataFrame, person_map: DataFrame) -> DataFrame:
    return (
        _remap_to_person_ids(links.distinct(), "group_id", person_map, "user_id")
        .select(*links.columns)
        .distinct()
    )


def build_merged_jobs(jobs: DataFrame, person_map: DataFrame) -> DataFrame:
    """Remap each job's logger and assignee to their person ids.

    The lookups run on the id columns alone, and only changed jobs are joined back to the full rows.
    """
    user_columns = ["logger_id", "assignee_id"]
    remapped = _remap_to_person_ids(
        jobs.select("id", *user_columns), "id", person_map, *user_columns
    )
    changed = remapped.where("coalesce(new_logger_id, new_assignee_id) IS NOT NULL")
    changed = materialize(changed.select("id", struct(*user_columns).alias("merged")))
    joined = jobs.join(broadcast_if_small(changed), "id", "left")
    return joined.withColumns(
        {column: coalesce(f"merged.{column}", column) for column in user_columns}
    ).drop("merged")


def merge_accounts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Merge each person's accounts and write the updated account, group link and job tables.

    A person is a cluster from ``identity_clusters``, identified by its lowest account id. The three
    output tables are drop-in replacements for the source tables. Returns the merged accounts with
    their link and job counts, computed from the output tables.
    """
    workspace = Workspace(spark, where)
    accounts, links, jobs = workspace.source.open("tg_user", "user_group", "job")
    person_map = materialize(
        find_account_components(accounts)
        .where("id != component")
        .toDF("user_id", "person_id")
    )
    accounts, links, jobs = run_in_parallel(
        spark,
        lambda: workspace.output.write(
            "tg_user", build_merged_accounts(accounts, person_map, workspace.rules)
        ),
        lambda: workspace.output.write(
            "user_group", build_merged_links(links, person_map)
        ),
        lambda: workspace.output.write("job", build_merged_jobs(jobs, person_map)),
    )
    job_references = jobs.selectExpr(
        "stack(2, logger_id, 'jobs_logged', assignee_id, 'jobs_assigned') AS (user_id, use)"
    )
    count_columns = ["link_count", "jobs_logged", "jobs_assigned"]
    count_exprs = [
        expr(f"count_if(use = '{column}') AS {column}") for column in count_columns
    ]
    reference_counts = (
        job_references.union(links.selectExpr("user_id", "'link_count'"))
        .groupBy("user_id")
        .agg(*count_exprs)
    )
    return accounts.join(reference_counts, "user_id", "left").fillna(0, count_columns)
