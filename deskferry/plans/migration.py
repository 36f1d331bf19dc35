"""Dependency graph of the migration stages."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from deskferry.concurrency import run_in_parallel, shared
from deskferry.operators.crosswalks import (
    Crosswalk,
    crosswalk_by_key,
    crosswalk_by_labels,
)
from deskferry.operators.expansion import cross_join_options, repeat_rows
from deskferry.operators.ordering import Numbered, highest_key
from deskferry.plans import access, config, issues, people, projects
from deskferry.scratch import materialize
from deskferry.sources.schemas import LONG, TARGET_SCHEMAS, table
from deskferry.sources.store import TableStore
from deskferry.workspace import SetupLike, Workspace

# Job foreign key -> crosswalk property. Small lookup tables come first, since joining them needs no shuffle.
_CROSSWALKS = {
    "query_type_id": "tracker_crosswalk",
    "status_id": "status_crosswalk",
    "severity_id": "priority_crosswalk",
    "sweep_id": "project_crosswalk",
    "logger_id": "people_crosswalk",
    "assignee_id": "people_crosswalk",
}
_ID_PAIR_SCHEMA = table(old_id=LONG, new_id=LONG)


def _target_table(build: Callable[[Migration], DataFrame]) -> property:
    """Define a cached property that reads a target table if completed, or builds it and selects its schema's columns."""
    name = build.__name__

    @wraps(build)
    def read_or_build(self: Migration) -> DataFrame:
        if name in self.finished:
            return self.output.read(name, TARGET_SCHEMAS[name])
        return build(self).selectExpr(*TARGET_SCHEMAS[name].names)

    return shared(read_or_build)


class Migration(Workspace):
    """Exposes every target table and intermediate result as a lazily computed, cached property.

    A Spark job computes only the properties it depends on. No property writes to the output.
    ``finished`` lists the tables that a previous run has already written there.
    """

    def __init__(self, spark: SparkSession, where: SetupLike) -> None:
        super().__init__(spark, where)
        self.finished: Collection[str] = ()

    def together(self, *property_names: str) -> list:
        """Evaluate the named properties in parallel and return their values."""
        return run_in_parallel(
            self.spark, *(partial(getattr, self, name) for name in property_names)
        )

    # Configuration

    @_target_table
    def settings(self) -> DataFrame:
        return config.build_settings(self.spark, self.rules)

    @_target_table
    def trackers(self) -> DataFrame:
        return config.build_trackers(self.preset("trackers"), self.source["query_type"])

    @_target_table
    def roles(self) -> DataFrame:
        return config.build_roles(self.preset("roles"), self.rules)

    @_target_table
    def issue_statuses(self) -> DataFrame:
        return config.build_statuses(self.preset("issue_statuses"), self.rules)

    @_target_table
    def workflows(self) -> DataFrame:
        trackers, statuses = self.together("trackers", "issue_statuses")
        return config.build_workflows(
            trackers, statuses, self.preset("roles"), self.rules
        )

    # Projects

    @shared
    def numbered_projects(self) -> Numbered:
        return projects.number_projects(
            *self.source.open("survey", "sweep"), self.rules
        )

    @shared
    def project_ids(self) -> DataFrame:
        return self.numbered_projects.rows.selectExpr("id AS project_id")

    @shared
    def arranged_projects(self) -> DataFrame:
        return projects.build_project_tree(self.numbered_projects, self.rules)

    @_target_table
    def projects(self) -> DataFrame:
        return projects.build_projects(self.arranged_projects)

    @_target_table
    def enabled_modules(self) -> DataFrame:
        return projects.build_enabled_modules(self.project_ids, self.rules)

    @_target_table
    def projects_trackers(self) -> DataFrame:
        project_ids, trackers = self.together("project_ids", "trackers")
        return cross_join_options(
            project_ids, config.get_added_trackers(trackers, self.rules)
        )

    # People

    @shared
    def group_ids(self) -> dict[str, int]:
        first_id = highest_key(self.preset("users")) + 1
        return {
            name: group_id for group_id, name in enumerate(self.rules.groups, first_id)
        }

    @shared
    def new_people(self) -> DataFrame:
        return people.number_people(
            self.source["tg_user"], max(self.group_ids.values()), self.rules
        )

    @shared
    def account_labels(self) -> DataFrame:
        return people.account_labels(
            *self.source.open("tg_user", "user_group", "tg_group")
        )

    @shared
    def groups_by_mail(self) -> DataFrame:
        return people.groups_by_mail(
            *self.together("account_labels", "group_ids"), self.rules
        )

    @_target_table
    def users(self) -> DataFrame:
        new_people, group_ids = self.together("new_people", "group_ids")
        return people.add_people(
            people.add_groups(self.preset("users"), group_ids), new_people
        )

    @shared
    def group_links(self) -> DataFrame:
        """The distinct rows of ``groups_users``, with each row's occurrence count in ``links``."""
        if "groups_users" in self.finished:
            return self.groups_users.groupBy("user_id", "group_id").agg(
                expr("count(1) AS links")
            )
        return people.classify_members(
            *self.together("users", "groups_by_mail"), self.group_ids, self.rules
        )

    @_target_table
    def groups_users(self) -> DataFrame:
        return repeat_rows(self.group_links, "links")

    # Access

    @shared
    def principals(self) -> Numbered:
        return access.number_principals(
            *self.together("users", "group_links"), self.group_ids, self.rules
        )

    @shared
    def root_members(self) -> DataFrame:
        principals, numbered_projects = self.together("principals", "numbered_projects")
        return access.root_members(principals, numbered_projects.total)

    @shared
    def direct_grants(self) -> Numbered:
        role_by_group_id = {
            self.group_ids[group]: role
            for group, role in self.rules.group_roles.items()
        }
        return access.grant_root_roles(
            *self.together("root_members", "roles"), role_by_group_id
        )

    @shared
    def grants_from_groups(self) -> Numbered:
        return access.inherit_from_groups(
            *self.together("root_members", "direct_grants")
        )

    @shared
    def grants(self) -> DataFrame:
        """The rows of ``member_roles``, with each member's ``user_id`` and ``project_id``."""
        inherited_grants, level_positions = run_in_parallel(
            self.spark,
            lambda: self.grants_from_groups,
            lambda: access.compute_level_positions(self.arranged_projects),
        )
        return access.propagate_grants_to_subprojects(
            self.direct_grants.rows.unionByName(inherited_grants.rows), level_positions
        )

    @_target_table
    def members(self) -> DataFrame:
        return access.expand_memberships(
            *self.together("principals", "project_ids"), self.numbered_projects.total
        )

    @_target_table
    def member_roles(self) -> DataFrame:
        return self.grants

    # Crosswalks

    @shared
    def tracker_crosswalk(self) -> Crosswalk:
        return crosswalk_by_labels(self.source["query_type"], self.trackers)

    @shared
    def status_crosswalk(self) -> Crosswalk:
        return crosswalk_by_labels(
            self.source["job_status"], self.issue_statuses, self.rules.status_labels
        )

    @shared
    def open_status_summary(self) -> DataFrame:
        """The number of open target statuses that each source status matches."""
        open_statuses = config.filter_open_statuses(self.issue_statuses)
        crosswalk = crosswalk_by_labels(
            self.source["job_status"], open_statuses, self.rules.status_labels
        )
        return materialize(crosswalk.summary())

    @shared
    def priority_crosswalk(self) -> Crosswalk:
        priorities = self.preset("enumerations").where(
            col("type") == self.rules.priority_type
        )
        return crosswalk_by_labels(
            self.source["severity"], priorities, self.rules.priority_labels
        )

    @shared
    def project_crosswalk(self) -> Crosswalk:
        """The sweep-to-project crosswalk, joined on names before any rewrites so that catch-all sweeps still match."""
        source_named_projects = self.numbered_projects.rows
        return crosswalk_by_key(
            self.source["sweep"], source_named_projects, "name", "name"
        )

    @shared
    def people_crosswalk(self) -> Crosswalk:
        return people.match_people(self.users, self.source["tg_user"], self.rules)

    def _per_foreign_key(
        self, build_table: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build one table per crosswalk in parallel, and map each foreign key to its table."""
        crosswalk_names = list(dict.fromkeys(_CROSSWALKS.values()))
        tables = dict(
            zip(
                crosswalk_names,
                run_in_parallel(
                    self.spark,
                    *(partial(build_table, name) for name in crosswalk_names),
                ),
            )
        )
        return {column: tables[name] for column, name in _CROSSWALKS.items()}

    @shared
    def key_pairs(self) -> dict[str, DataFrame]:
        """All (old id, new id) pairs for each job foreign key, materialized so their size is known when planning joins."""
        return self._per_foreign_key(
            lambda name: materialize(getattr(self, name).pairs())
        )

    @shared
    def key_summaries(self) -> dict[str, DataFrame]:
        """The match count and lowest matching id per old id, for each job foreign key."""
        return self._per_foreign_key(
            lambda name: materialize(getattr(self, name).summary())
        )

    def key_pairs_kept_in(self, store: TableStore) -> dict[str, DataFrame]:
        """Like ``key_pairs``, but persisted in ``store`` and reused across runs."""

        def load_or_build_pairs(name: str) -> DataFrame:
            if not store.has(name):
                store.write(name, getattr(self, name).pairs())
            return materialize(store.read(name, _ID_PAIR_SCHEMA))

        return self._per_foreign_key(load_or_build_pairs)

    # Issues

    @shared
    def jobs(self) -> DataFrame:
        return self.source["job"]

    @shared
    def numbered_issues(self) -> DataFrame:
        return issues.number_issues(*self.together("jobs", "key_pairs"), self.rules)

    @_target_table
    def issues(self) -> DataFrame:
        return issues.build_issues(self.numbered_issues, self.jobs, self.rules)

    @_target_table
    def journals(self) -> DataFrame:
        # Extract the lineage markers before joining to the issues to avoid shuffling the descriptions.
        job_markers = issues.extract_job_markers(
            issues.build_issue_content(self.jobs, self.rules), self.rules
        )
        return issues.build_journals(
            self.numbered_issues.join(job_markers, "job_id"), self.jobs
        )
