"""Transform jobs into issues and their resolutions into journal notes.

Text columns account for most of a job's size. The crosswalk joins and the sort that assigns new ids
therefore use only the key columns. The text is joined back at the end, so it is shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deskferry.functions.times import parse_time
from deskferry.operators.cleaning import fill_defaults
from deskferry.operators.crosswalks import remap_foreign_keys, resolve_foreign_keys
from deskferry.operators.hierarchy import flat_nested_set
from deskferry.operators.joins import fits_broadcast
from deskferry.operators.lineage import embed_lineage, extract_lineage, join_on_lineage
from deskferry.operators.ordering import number_rows
from deskferry.operators.rows import filter_missing, first_matching_branch, project_rows
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.sources.schemas import ISSUE_FIELDS

# Job foreign key -> issue foreign key, in the tie-breaking order used to assign issue ids.
FOREIGN_KEY_MAPPING = {
    "query_type_id": "tracker_id",
    "sweep_id": "project_id",
    "status_id": "status_id",
    "severity_id": "priority_id",
    "logger_id": "author_id",
    "assignee_id": "assigned_to_id",
}

TRACED_ISSUE_COLUMNS = ["id", "job_id", *ISSUE_FIELDS, "lft", "rgt"]
LOSSLESS_ISSUE_COLUMNS = ["id", "job_id", *ISSUE_FIELDS, "needs_review"]


def is_closed(rules: Rules) -> str:
    """Return a SQL predicate that is true if a job's source status is closed, and null if it has no status."""
    return f"(status_id > {rules.last_open_status:d})"


def build_state_branches(rules: Rules) -> list[tuple[Column, str]]:
    """Return a (condition, date column) pair for each of the five job states, in issue id order.

    The close date is used only if the job has a closed status or a resolution. Every job with a
    status matches exactly one state.
    """
    closed = is_closed(rules)
    has_close_date = "(closed IS NOT NULL)"
    has_resolution = "(coalesce(resolution, '') != '')"
    return [
        (expr(f"{closed} AND {has_close_date}"), "closed"),
        (expr(f"{closed} AND NOT {has_close_date}"), "created"),
        (
            expr(f"NOT {closed} AND {has_resolution} AND NOT {has_close_date}"),
            "created",
        ),
        (expr(f"NOT {closed} AND {has_resolution} AND {has_close_date}"), "closed"),
        (expr(f"NOT {closed} AND NOT {has_resolution}"), "created"),
    ]


def with_branch(jobs: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``branch`` column with the index of each job's state, or null if the job has no status."""
    return jobs.withColumn(
        "branch",
        first_matching_branch(
            [condition for condition, _ in build_state_branches(rules)]
        ),
    )


def with_updated_text(jobs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``updated_text``, the close or creation date depending on job state. A null status is treated as open."""
    use_close_date = f"closed IS NOT NULL AND ({is_closed(rules)} OR resolution != '')"
    return jobs.selectExpr(
        "*", f"IF({use_close_date}, closed, created) AS updated_text"
    )


def build_issue_content(jobs: DataFrame, rules: Rules) -> DataFrame:
    """Build the issue columns that need no crosswalk, keyed by ``job_id``."""
    marked_jobs = embed_lineage(
        with_updated_text(jobs, rules), "description", "id", rules.lineage_label
    )
    return project_rows(
        marked_jobs,
        {
            "job_id": "id",
            "subject": "topic",
            "description": "description",
            "created_on": parse_time("created"),
            "updated_on": parse_time("updated_text"),
            "start_date": "created",
        },
    )


def map_issue_keys(
    jobs: DataFrame, key_pairs: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Return ``job_id``, the six remapped foreign keys and ``extra_cols``, with one row per combination of matches."""
    remapped_df = remap_foreign_keys(
        jobs.selectExpr("id AS job_id", *FOREIGN_KEY_MAPPING, *extra_cols),
        "job_id",
        key_pairs,
    )
    return remapped_df.selectExpr(
        "job_id",
        *(f"{old} AS {new}" for old, new in FOREIGN_KEY_MAPPING.items()),
        *extra_cols,
    )


def number_issues(
    jobs: DataFrame,
    key_pairs: Mapping[str, DataFrame],
    rules: Rules,
    after: int = 0,
    existing_issues: DataFrame | None = None,
) -> DataFrame:
    """Return each issue's ``id``, ``job_id`` and six foreign keys, with ids starting at ``after + 1``.

    A job with an unmatched key produces no issue, and one with an ambiguous key produces several.
    Rows that match ``existing_issues`` on ``job_id`` and all foreign keys are excluded.
    """
    issue_keys = map_issue_keys(with_branch(jobs, rules), key_pairs, "branch")
    if existing_issues is not None:
        issue_keys = issue_keys.join(
            existing_issues, ["job_id", *FOREIGN_KEY_MAPPING.values()], "left_anti"
        )
    if not all(map(fits_broadcast, key_pairs.values())):
        # Materialize first: the sort samples its input, which would otherwise run the last shuffle join twice.
        issue_keys = materialize(issue_keys)
    return number_rows(
        issue_keys, ["branch", "job_id", *FOREIGN_KEY_MAPPING.values()], "id", after
    ).rows


def build_issues(
    numbered_issues: DataFrame, jobs: DataFrame, rules: Rules
) -> DataFrame:
    """Add text, timestamps and nested-set bounds to the numbered issues, retaining ``job_id``."""
    return flat_nested_set(
        numbered_issues.join(build_issue_content(jobs, rules), "job_id")
    ).selectExpr(*TRACED_ISSUE_COLUMNS)


def attach_job_ids(
    stored_issues: DataFrame, numbered_issues: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``job_id`` to stored issues, joining only those without a lineage marker to avoid shuffling descriptions."""
    marked_issues = extract_lineage(
        stored_issues.where("description IS NOT NULL"),
        "description",
        "job_id",
        rules.lineage_label,
    )
    unmarked_issues = stored_issues.where("description IS NULL").join(
        numbered_issues.selectExpr("id", "job_id"), "id"
    )
    return marked_issues.unionByName(unmarked_issues).selectExpr(*TRACED_ISSUE_COLUMNS)


def resolve_job_matches(
    jobs: DataFrame, key_summaries: Mapping[str, DataFrame], *extra_cols: Column | str
) -> DataFrame:
    """Return each job's source foreign keys, their match summaries and the resulting ``issue_count``."""
    resolved_df = resolve_foreign_keys(
        jobs.select(expr("id AS job_id"), *FOREIGN_KEY_MAPPING, *extra_cols),
        "job_id",
        key_summaries,
    )
    issue_count_expr = " * ".join(f"{old}_matches" for old in FOREIGN_KEY_MAPPING)
    return resolved_df.selectExpr(
        "*", f"coalesce({issue_count_expr}, 0) AS issue_count"
    )


def resolve_lossless_keys(
    jobs: DataFrame, key_summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve each foreign key to its lowest matching id, setting ``needs_review`` if any is unmatched or ambiguous."""
    lowest_match_exprs = [
        f"{old}_lowest AS {new}" for old, new in FOREIGN_KEY_MAPPING.items()
    ]
    all_unique = " AND ".join(f"{old}_matches <=> 1" for old in FOREIGN_KEY_MAPPING)
    return resolve_job_matches(jobs, key_summaries).selectExpr(
        "job_id", *lowest_match_exprs, f"NOT ({all_unique}) AS needs_review"
    )


def build_lossless_content(jobs: DataFrame, rules: Rules) -> DataFrame:
    """Like ``build_issue_content``, but jobs with a null description also get a lineage marker."""
    return build_issue_content(fill_defaults(jobs, {"description": ""}), rules)


def build_lossless_issues(
    jobs: DataFrame, key_summaries: Mapping[str, DataFrame], rules: Rules
) -> DataFrame:
    """Build exactly one issue per job, assigning ids in job id order."""
    numbered_issues = number_rows(
        resolve_lossless_keys(jobs, key_summaries), ["job_id"], "id"
    ).rows
    return numbered_issues.join(
        build_lossless_content(jobs, rules), "job_id"
    ).selectExpr(*LOSSLESS_ISSUE_COLUMNS)


def filter_jobs_with_resolution(jobs: DataFrame) -> DataFrame:
    """Return the jobs that have a non-empty resolution."""
    return filter_missing(jobs, "resolution", empty_is_missing=True, negate=True)


def extract_job_markers(issues: DataFrame, rules: Rules) -> DataFrame:
    """Replace ``description`` with the ``marked_job_id`` parsed from its trailing lineage marker."""
    return extract_lineage(
        issues, "description", "marked_job_id", rules.lineage_label
    ).drop("description")


def build_journals(marked_issues: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build a journal note for each issue whose lineage marker references a job with a resolution."""
    # The explode blocks pushdown of the join's null check, which would make Spark parse every marker twice.
    exploded_df = marked_issues.withColumn(
        "marked_job_id", expr("explode(array(marked_job_id))")
    )
    return build_journals_by_job_id(exploded_df, "marked_job_id", jobs)


def build_journals_by_job_id(
    issues: DataFrame, job_id_col: str, jobs: DataFrame
) -> DataFrame:
    """Build journal notes by joining issues to job resolutions on ``job_id_col``, preserving its bucketing."""
    return to_journals(
        issues.join(
            filter_jobs_with_resolution(jobs).selectExpr(
                f"id AS {job_id_col}", "resolution"
            ),
            job_id_col,
        )
    )


def build_citing_journals(issues: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build journal notes for issues whose description ends with a job id. The cited ids may be heavily skewed."""
    citing_issues = issues.select("id", "author_id", "updated_on", "description")
    resolutions = filter_jobs_with_resolution(jobs).selectExpr(
        "id AS cited_job_id", "resolution"
    )
    return to_journals(
        join_on_lineage(citing_issues, "id", resolutions, "description", "cited_job_id")
    )


def to_journals(resolved_issues: DataFrame) -> DataFrame:
    """Convert each issue's ``resolution`` to a journal note with the issue's author and last update time."""
    return resolved_issues.selectExpr(
        "id AS journalized_id",
        "'Issue' AS journalized_type",
        "author_id AS user_id",
        "resolution AS notes",
        "updated_on AS created_on",
    )
