"""Group jobs that cite each other into threads, migrate them in the same wave and preserve their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskferry.operators.aggregates import with_total_count
from deskferry.operators.ancestry import trace_ancestry
from deskferry.operators.components import with_component_stats
from deskferry.operators.joins import lookup_join, salted_join
from deskferry.operators.lineage import join_on_lineage
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.plans.migration import Migration
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

DEFAULT_NUM_WAVES = 10


def _extract_citations(jobs: DataFrame) -> DataFrame:
    """Return ``id`` and ``cited_id`` for each job whose description ends in another job's id."""
    citing_df = jobs.select("id", "description")
    job_ids_df = jobs.selectExpr("id AS cited_id")
    return join_on_lineage(
        citing_df, "id", job_ids_df, "description", "cited_id"
    ).where("id != cited_id")


def find_threads(jobs: DataFrame) -> DataFrame:
    """Return ``job_id``, ``thread_id`` and ``job_count`` for every citing or cited job.

    A job cites at most one other job, so a citation can be treated as a parent link. A thread is a
    connected component: all jobs whose links lead to the same root or into the same cycle.
    """
    nodes_df = _extract_citations(jobs).selectExpr(
        "stack(2, id, cited_id, cited_id, NULL) AS (id, parent_id)"
    )
    ancestry = trace_ancestry(
        materialize(nodes_df.groupBy("id").agg(expr("max(parent_id) AS parent_id"))),
        around_cycles=True,
    )
    components_df = (
        ancestry.rooted()
        .selectExpr("id", "top AS component")
        .union(ancestry.cycles().select("id", "cycle_id"))
    )
    return with_component_stats(components_df).selectExpr(
        "id AS job_id", "lowest AS thread_id", "size AS job_count"
    )


def build_lineage_threads(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Group jobs connected by citations into threads, each identified by its minimum job id."""
    return find_threads(Workspace(spark, where).source["job"])


def assign_waves(jobs: DataFrame, waves: int = DEFAULT_NUM_WAVES) -> DataFrame:
    """Return ``job_id``, ``thread_id`` and the 1-based ``wave`` for every job."""
    threads_df = materialize(find_threads(jobs))
    # Represent each thread by its first job, weighted by the thread's job count.
    first_jobs_df = (
        jobs.selectExpr("id AS job_id")
        .join(threads_df, "job_id", "left")
        .where("coalesce(thread_id = job_id, true)")
    )
    sizes_df = first_jobs_df.selectExpr(
        "job_id AS thread_id", "coalesce(job_count, 1) AS size", "1 AS queue"
    )
    offsets_df = (
        DistributedWindow.of(sizes_df, ["queue"], ["thread_id"])
        .with_columns(jobs_before=sum_preceding("size"))
        .rows()
    )
    wave_expr = f"jobs_before * {waves:d} DIV total + 1 AS wave"
    waves_df = materialize(
        with_total_count(offsets_df, "total", counted=jobs).selectExpr(
            "thread_id", "size", wave_expr
        )
    )
    threaded_df = lookup_join(
        threads_df, "job_id", {"thread_id": waves_df.where("size > 1")}
    )
    standalone_df = waves_df.where("size = 1").selectExpr(
        "thread_id AS job_id", "thread_id", "wave"
    )
    return standalone_df.union(threaded_df.select(*standalone_df.columns))


def migration_waves(
    spark: SparkSession, where: SetupLike, waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Divide jobs into waves of roughly equal size, lowest ids first, without splitting any thread."""
    return assign_waves(Workspace(spark, where).source["job"], waves)


def issue_relations(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Write citations as issue relations, since the source job ids in descriptions do not resolve in the target.

    Every issue of a citing job is linked to the first issue of the cited job. If either job has no
    issue, the citation is still included, with a null issue id on that side and the reason in ``problem``.
    """
    migration = Migration(spark, where)
    issues_df = migration.numbered_issues.selectExpr("job_id", "id AS issue_id")
    citing_df = materialize(
        _extract_citations(migration.jobs)
        .withColumnRenamed("id", "job_id")
        .join(issues_df, "job_id", "left")
    )
    first_issues_df = (
        issues_df.groupBy("job_id")
        .agg(F.min("issue_id"))
        .toDF("cited_id", "cited_issue_id")
    )
    problem_expr = """CASE
        WHEN issue_id IS NULL AND cited_issue_id IS NULL THEN 'both_jobs_dropped'
        WHEN issue_id IS NULL THEN 'citing_job_dropped'
        WHEN cited_issue_id IS NULL THEN 'cited_job_dropped'
    END AS problem"""
    joined_df = salted_join(citing_df, "job_id", first_issues_df, "cited_id", "left")
    relations_df = joined_df.selectExpr(
        "issue_id", "cited_issue_id", "job_id", "cited_id", problem_expr
    )
    return migration.output.write("issue_relations", relations_df)
