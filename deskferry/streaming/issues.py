"""Incrementally migrate jobs while the export is still running."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskferry.operators.ordering import highest_key
from deskferry.plans.issues import (
    build_issues,
    build_journals,
    number_issues,
    extract_job_markers,
)
from deskferry.sources.schemas import ISSUE_FIELDS, LONG, TARGET_SCHEMAS, table
from deskferry.streaming.base import StreamJob
from deskferry.workspace import SetupLike

TRACED_ISSUES_SCHEMA = table(id=LONG, job_id=LONG, **ISSUE_FIELDS, lft=LONG, rgt=LONG)


class IssueMigration(StreamJob):
    """Convert incoming jobs to issues and journals, assigning sequential ids across batches.

    The feed is a chunked export of the jobs table, so each job appears exactly once.
    """

    name = "issue_migration"
    feed_table = "job"

    def __init__(self, spark: SparkSession, setup: SetupLike) -> None:
        super().__init__(spark, setup)
        self.issues = self._log("issues", TRACED_ISSUES_SCHEMA)
        self.journals = self._log("journals", TARGET_SCHEMAS["journals"])

    @cached_property
    def _key_pairs(self) -> dict[str, DataFrame]:
        """The id crosswalks, persisted with the output so that every batch uses the same mappings."""
        return self.workspace.key_pairs_kept_in(self.workspace.output)

    def _last_id_before(self, batch_id: int) -> int:
        """Return the highest earlier issue id, or 0. Ids increase across batches, so it is in the last non-empty one."""
        for previous_batch_id in reversed(self.issues.numbers(before=batch_id)):
            if max_id := highest_key(self.issues.read([previous_batch_id])):
                return max_id
        return 0

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rules = self.workspace.rules
        if not self.issues.has(batch_id):
            numbered_df = number_issues(
                batch_df, self._key_pairs, rules, after=self._last_id_before(batch_id)
            )
            self.issues.put(batch_id, build_issues(numbered_df, batch_df, rules))
        self.journals.put(
            batch_id,
            build_journals(
                extract_job_markers(self.issues.read([batch_id]), rules), batch_df
            ),
        )

    def result(self) -> DataFrame:
        return self.issues.read()
