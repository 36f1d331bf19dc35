"""Low-cost profiles of the job table, for sizing the migration and comparing copies of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskferry.functions.digests import row_checksum
from deskferry.functions.times import seconds_between
from deskferry.operators.aggregates import count_values, with_total_count
from deskferry.operators.cleaning import normalize_timestamps
from deskferry.plans.issues import is_closed
from deskferry.rules import Rules
from deskferry.workspace import SetupLike, Workspace

# HyperLogLog sketches have 2 ** HLL_LG_CONFIG_K registers, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Each scan task produces a sketch. Merge them per bucket first, so that no single task has to merge them all.
PARTITION_BUCKET_EXPR = "pmod(spark_partition_id(), 512) AS lot"
# Number of evenly spaced quantiles used to summarize each bucket's distribution.
QUANTILE_POINTS = 2000


def key_cardinalities(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Estimate the cardinality of every job column in one pass, to size crosswalks and find candidate keys."""
    jobs = Workspace(spark, where).source["job"]

    def build_partial_agg(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"
        return expr(
            f"struct(count({column}) AS filled, {sketch} AS sketch) AS {column}"
        )

    def build_final_agg(column: str) -> str:
        non_null_count = f"coalesce(sum({column}.filled), 0)"
        estimate = f"least(hll_sketch_estimate(hll_union_agg({column}.sketch)), {non_null_count})"
        return f"struct('{column}' AS column_name, {non_null_count} AS filled, {estimate} AS distinct_estimate)"

    per_bucket = (
        jobs.selectExpr("*", PARTITION_BUCKET_EXPR)
        .groupBy("lot")
        .agg(*map(build_partial_agg, jobs.columns))
    )
    return per_bucket.selectExpr(
        f"array({', '.join(map(build_final_agg, jobs.columns))}) AS facts"
    ).selectExpr("inline(facts)")


def people_per_survey(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Estimate the number of distinct users who log or are assigned each survey's jobs.

    Jobs are pre-aggregated into one sketch per sweep, so only the sketches are joined to the sweeps table.
    """
    jobs, sweeps = Workspace(spark, where).source.open("job", "sweep")
    sketches = ", ".join(
        f"hll_sketch_agg({column}, {HLL_LG_CONFIG_K})"
        for column in ("logger_id", "assignee_id")
    )
    per_sweep = jobs.groupBy("sweep_id").agg(
        expr("count(1) AS jobs"), expr(f"hll_union({sketches}) AS people")
    )
    with_survey = per_sweep.join(
        sweeps.selectExpr("id AS sweep_id", "survey_id"), "sweep_id", "left"
    )
    estimate = expr("hll_sketch_estimate(hll_union_agg(people)) AS people_estimate")
    return with_survey.groupBy("survey_id").agg(
        expr("sum(jobs) AS job_count"), estimate
    )


def with_seconds_to_close(jobs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``seconds_to_close``; null unless the job is closed, both timestamps parse and the duration is non-negative."""
    with_timestamps = normalize_timestamps(
        jobs, {"created": "_created_on", "closed": "_closed_on"}
    )
    with_duration = with_timestamps.withColumn(
        "_seconds", seconds_between("_created_on", "_closed_on")
    )
    is_valid_duration = f"{is_closed(rules)} AND _seconds >= 0"
    return with_duration.selectExpr(
        *jobs.columns, f"IF({is_valid_duration}, _seconds, NULL) AS seconds_to_close"
    )


def close_time_quantiles(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Estimate the p50, p90 and p99 time to close per severity, within 0.05% rank error."""
    workspace = Workspace(spark, where)
    closed_jobs = workspace.source["job"].where(is_closed(workspace.rules))
    durations = with_seconds_to_close(closed_jobs, workspace.rules).selectExpr(
        "severity_id", "seconds_to_close", PARTITION_BUCKET_EXPR
    )
    probabilities = ", ".join(
        f"{(i + 0.5) / QUANTILE_POINTS}D" for i in range(QUANTILE_POINTS)
    )
    quantiles = expr(
        f"percentile_approx(seconds_to_close, array({probabilities}), {2 * QUANTILE_POINTS}) AS points"
    )
    per_bucket = durations.groupBy("severity_id", "lot").agg(
        expr("count(seconds_to_close) AS jobs"), quantiles
    )
    # Weight each quantile point by its bucket's job count.
    weighted_points = per_bucket.selectExpr(
        "severity_id", "jobs", "explode(points) AS seconds"
    ).selectExpr(
        "*",
        "sum(jobs) OVER (PARTITION BY severity_id ORDER BY seconds) AS reached",
        "sum(jobs) OVER (PARTITION BY severity_id) AS total",
    )
    percentile_exprs = [
        expr(f"min(IF(100 * reached >= {n} * total, seconds, NULL)) AS p{n}_seconds")
        for n in (50, 90, 99)
    ]
    return weighted_points.groupBy("severity_id").agg(
        expr(f"sum(jobs) DIV {QUANTILE_POINTS} AS job_count"), *percentile_exprs
    )


def hot_foreign_keys(
    spark: SparkSession, where: SetupLike, percent: int = 1
) -> DataFrame:
    """Find the sweeps and users referenced by at least ``percent``% of jobs, where a wrong match has the most impact."""
    jobs = Workspace(spark, where).source["job"]
    key_counts = count_values(jobs, ["sweep_id", "logger_id", "assignee_id"]).where(
        "value IS NOT NULL"
    )
    hot_keys = with_total_count(key_counts, "jobs", counted=jobs).where(
        f"100 * count >= {percent:d} * jobs"
    )
    return hot_keys.selectExpr(
        "column_name", "value AS key_value", "count AS count_estimate"
    )


def review_sample(
    spark: SparkSession, where: SetupLike, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic random sample of jobs, stratified by status and query type.

    The ``size`` jobs with the lowest hashes are selected from each stratum. Spark applies this limit
    in each map task, so a large stratum is never shuffled in full.
    """
    stratum_expr = "concat(coalesce(string(status_id), 'null'), '/', coalesce(string(query_type_id), 'null')) AS stratum"
    jobs = (
        Workspace(spark, where).source["job"].selectExpr(stratum_expr, "id AS job_id")
    )
    rank_expr = f"row_number() OVER (PARTITION BY stratum ORDER BY xxhash64(job_id, {seed:d}L), job_id) AS draw"
    sample = jobs.selectExpr("*", rank_expr).where(f"draw <= {size:d}")
    with_stratum_size = sample.join(jobs.groupBy("stratum").count(), "stratum")
    return with_stratum_size.selectExpr(
        "stratum", "bigint(draw) AS draw", "count AS stratum_size", "job_id"
    )


def job_block_checksums(
    spark: SparkSession, where: SetupLike, block_size: int = 1000
) -> DataFrame:
    """Compute a checksum per block of job ids, so that two copies can be compared without transferring rows."""
    jobs = Workspace(spark, where).source["job"]
    # Integer floor division: DIV truncates towards zero, and floating-point division loses precision on very large ids.
    block = expr(f"id DIV {block_size:d} - IF(id % {block_size:d} < 0, 1, 0) AS block")
    agg_exprs = ["count(1) AS row_count", "min(id) AS min_id", "max(id) AS max_id"]
    return jobs.groupBy(block).agg(
        *map(expr, agg_exprs), F.sum(row_checksum(jobs.columns)).alias("checksum")
    )
