"""Fuzzy-match sweeps to projects that already exist in a live target under a slightly different name."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from deskferry.concurrency import shared
from deskferry.functions.text import tokenize_words
from deskferry.operators.crosswalks import Crosswalk, crosswalk_by_rules
from deskferry.operators.expansion import cross_join_options
from deskferry.operators.matching import match_in_hubs
from deskferry.operators.ordering import highest_key
from deskferry.operators.overlap import SimilarSets, jaccard_similarity_join
from deskferry.operators.rows import union_all
from deskferry.plans.config import get_added_trackers
from deskferry.plans.live import LiveMigration
from deskferry.plans.threads import DEFAULT_NUM_WAVES
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

# Jaccard thresholds. The first is the minimum for a match; a pair's weight is the number of thresholds it meets.
SIMILARITY_THRESHOLDS = (Fraction(3, 5), Fraction(4, 5), Fraction(1))


def _find_similar_names(workspace: Workspace, threshold: Fraction) -> SimilarSets:
    tables = workspace.source["sweep"], workspace.target["live_projects"]
    return jaccard_similarity_join(
        *(df.select("id", tokenize_words("name").alias("words")) for df in tables),
        threshold,
    )


def nearest_projects(
    spark: SparkSession,
    where: SetupLike,
    threshold: Fraction = SIMILARITY_THRESHOLDS[0],
) -> DataFrame:
    """Return the live project with the most similar name for each sweep, with tie and candidate counts.

    ``candidates`` counts the projects that meet the threshold, ``ties`` counts those with the top ``similarity``,
    and ``project_id`` is the lowest tied id. Returns one row per sweep, even if either side has duplicate names.
    """
    workspace = Workspace(spark, where)
    nearest = _find_similar_names(workspace, threshold).nearest().drop("kind")
    matches = nearest.withColumnsRenamed(
        {"left_id": "sweep_id", "right_id": "project_id"}
    )
    sweeps = workspace.source["sweep"].selectExpr("id AS sweep_id")
    return sweeps.join(matches, "sweep_id", "left").fillna(0, ["ties", "candidates"])


def pair_sweeps_with_projects(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Compute a maximum-weight one-to-one matching between sweeps and live projects with similar names.

    A sweep's nearest project may go to a sweep with no other candidate if that increases the total ``weight``.
    """
    workspace = Workspace(spark, where)
    pairs = match_in_hubs(
        _find_similar_names(workspace, SIMILARITY_THRESHOLDS[0]).hubs(
            SIMILARITY_THRESHOLDS
        )
    ).toDF("sweep_id", "project_id", "weight")
    return (
        workspace.source["sweep"]
        .selectExpr("id AS sweep_id")
        .join(pairs, "sweep_id", "left")
    )


class SimilarProjectMigration(LiveMigration):
    """A migration into a live target that assigns each sweep's jobs to an existing project with a similar name.

    A sweep is mapped ("adopted") only if it has a unique best match. The new trackers are enabled for
    that project and its members are unchanged. Jobs from all other sweeps go to new projects.
    """

    def __init__(
        self,
        spark: SparkSession,
        where: SetupLike,
        threshold: Fraction = SIMILARITY_THRESHOLDS[0],
    ) -> None:
        super().__init__(spark, where)
        self.threshold = threshold

    @shared
    def adoptions(self) -> DataFrame:
        unique_matches = (
            _find_similar_names(self, self.threshold).nearest().where("ties = 1")
        )
        return materialize(
            unique_matches.selectExpr("left_id AS sweep_id", "right_id AS project_id")
        )

    @shared
    def project_crosswalk(self) -> Crosswalk:
        """Sweep-to-project crosswalk. Ids are already offset, because it covers both existing and new projects."""
        sweeps = self.source["sweep"].join(
            self.adoptions.toDF("id", "home"), "id", "left"
        )
        new_projects = self.numbered_projects.rows.selectExpr(
            f"id + {self.offsets['projects']}L AS id", "name"
        )
        existing_projects = self.target["live_projects"].selectExpr("id", "id AS home")
        match_rules = [("home", "home"), (when(isnull("home"), col("name")), "name")]
        return crosswalk_by_rules(
            sweeps, union_all([new_projects, existing_projects]), match_rules
        )

    def _raised(self, name: str, rows: DataFrame) -> DataFrame:
        offset_rows = rows if name == "issues" else super()._raised(name, rows)
        if name != "projects_trackers":
            return offset_rows
        tracker_links = cross_join_options(
            self.adoptions.select("project_id").distinct(),
            get_added_trackers(self.trackers, self.rules),
        )
        return offset_rows.unionByName(
            tracker_links.join(self.existing(name), tracker_links.columns, "left_anti")
        )

    def inputs(self) -> dict[str, DataFrame]:
        """Include ``adoptions`` in the inputs, so that all waves written to one output use the same mapping."""
        return super().inputs() | {"adoptions": self.adoptions}


def migrate_into_similar_projects(
    spark: SparkSession,
    where: SetupLike,
    threshold: Fraction = SIMILARITY_THRESHOLDS[0],
) -> DataFrame:
    """Migrate into a live target, assigning jobs to the existing project that is their sweep's unique best name match.

    Returns the new issues, flagged as ``adopted`` if their project already existed. Also writes the
    ``adoptions`` table. Remove any trial migration first, or sweeps will match the projects it created.
    """
    migration = SimilarProjectMigration(spark, where, threshold)
    issues = migration.move(range(1, DEFAULT_NUM_WAVES + 1))["issues"]
    if not migration.output.has("adoptions"):
        migration.output.write("adoptions", migration.adoptions)
    is_adopted = (col("project_id") <= migration.offsets["projects"]).alias("adopted")
    new_issues = issues.where(col("id") > highest_key(migration.existing("issues")))
    return new_issues.select("id", "tracker_id", "project_id", "subject", is_adopted)
