"""Individual migration steps exposed as standalone jobs, for inspection before the target is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskferry.functions.lineage import has_label_before_id
from deskferry.functions.names import (
    UNICODE_NAME_CHARACTERS,
    after_first_name,
    first_name,
    strip_whitespace,
)
from deskferry.operators import cleaning, lineage, rows
from deskferry.operators.aggregates import group_concat_having
from deskferry.operators.expansion import cross_join_options, attach_lookup
from deskferry.operators.hierarchy import flat_nested_set
from deskferry.operators.ordering import assign_surrogate_keys
from deskferry.plans import access, config, issues, people, projects
from deskferry.plans.migration import Migration
from deskferry.plans.run import count_rows
from deskferry.sources.store import write_tables
from deskferry.workspace import SetupLike, Workspace

# Inputs


def freeze_inputs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Snapshot the validated inputs to the output location so that all trial runs use the same data."""
    workspace = Workspace(spark, where)
    workspace.check_inputs()
    return count_rows(write_tables(workspace.output, workspace.inputs()))


# Configuration


def cloned_roles(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the roles cloned from the template role, each with its template id."""
    workspace = Workspace(spark, where)
    roles_df = config.clone_roles(workspace.preset("roles"), workspace.rules)
    return roles_df.selectExpr(
        "id",
        "template_id",
        "name",
        "bigint(position) AS position",
        "permissions",
        "assignable",
    )


def list_insertions(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the old and new position of every role and status after inserting the new entries."""
    workspace = Workspace(spark, where)
    rules = workspace.rules
    gap_statuses = [
        name
        for name, _, position in rules.new_statuses
        if position == rules.status_gap_after + 1
    ]
    insertions = {
        "roles": (rules.new_roles_after, [rules.fixer_role, rules.client_role]),
        "issue_statuses": (rules.status_gap_after, gap_statuses),
    }
    dfs = []
    for table, (after, names) in insertions.items():
        preset_df = workspace.preset(table).selectExpr(
            "id", "name", "position AS old_position", "position"
        )
        entries = [
            {"name": name, "position": position}
            for position, name in enumerate(names, after + 1)
        ]
        df = rows.insert_at_position(
            preset_df,
            rows.append_literals(preset_df.limit(0), entries),
            after,
            len(names),
        )
        dfs.append(df.selectExpr(f"'{table}' AS target_table", "*"))
    return rows.union_all(dfs)


# Projects


def project_hierarchy(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the project hierarchy with source names, before any name rewrites."""
    return Migration(spark, where).arranged_projects.selectExpr(
        "id", "source_name AS name", "parent_id", "depth"
    )


def rewritten_names(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the survey and sweep names that the migration rewrites, with the rules applied to each."""
    workspace = Workspace(spark, where)
    tables = ("survey", "sweep")
    names_df = rows.union_all(
        df.selectExpr(
            f"'{table}' AS source_table", "id", "name AS old_name", "name AS new_name"
        )
        for table, df in zip(tables, workspace.source.open(*tables))
    )
    rewrite_rules = projects.build_name_rewrite_rules(workspace.rules)
    return cleaning.rewrite_labels(
        names_df, "new_name", rewrite_rules, fired="rules"
    ).where("rules IS NOT NULL")


def sweep_identifiers(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the target name and identifier of each sweep."""
    workspace = Workspace(spark, where)
    sweeps_df = workspace.source["sweep"].selectExpr(
        "id AS sweep_id", "name", "name AS identifier"
    )
    name_col = col("name")
    for rule in projects.build_name_rewrite_rules(workspace.rules):
        new_name = rule.result(name_col)
        sweeps_df = rows.update_where(
            sweeps_df,
            rule.applies(name_col),
            {"name": new_name, "identifier": new_name},
        )
    return sweeps_df


# People


def real_accounts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the accounts to migrate as users, excluding dummy accounts and those without a display name."""
    workspace = Workspace(spark, where)
    return people.filter_real_accounts(workspace.source["tg_user"], workspace.rules)


def in_house_accounts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the accounts with an in-house email address, the only ones eligible for access."""
    workspace = Workspace(spark, where)
    return rows.filter_like(
        workspace.source["tg_user"],
        "email_address",
        f"%{workspace.rules.in_house_mail}%",
    )


def completed_accounts(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the accounts with null logins and email addresses replaced by '', as the target requires."""
    return people.fill_required_fields(Workspace(spark, where).source["tg_user"])


def split_names(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Split each display name after its first ASCII word, as the migration does."""
    accounts_df = Workspace(spark, where).source["tg_user"]
    return cleaning.split_names(
        accounts_df.select("user_id", "display_name"), "display_name"
    )


def split_names_unicode(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Split display names without breaking words at accents, apostrophes or non-Latin characters."""
    df = Workspace(spark, where).source["tg_user"].where("display_name IS NOT NULL")
    trimmed_name = strip_whitespace("display_name")
    projection = {
        "user_id": "user_id",
        "firstname": first_name(trimmed_name, UNICODE_NAME_CHARACTERS),
        "lastname": strip_whitespace(
            after_first_name(trimmed_name, UNICODE_NAME_CHARACTERS)
        ),
        "by_default": first_name("display_name"),
    }
    return rows.project_rows(df, projection).selectExpr(
        "* EXCEPT (by_default)", "firstname != by_default AS differs"
    )


def added_users(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the rows the migration adds to the users table: the migrated users and the five groups."""
    migration = Migration(spark, where)
    return people.add_groups(migration.new_people.drop("old_id"), migration.group_ids)


def all_people(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the target's existing users followed by the migrated users, excluding the new groups."""
    migration = Migration(spark, where)
    return people.add_people(migration.preset("users"), migration.new_people)


def account_labels(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each account's labels, with the link row count per label."""
    labels_df = Migration(spark, where).account_labels
    return labels_df.selectExpr(
        "user_id", "email_address", "group_id", "group_name", "links"
    )


def _aggregate_account_labels(
    spark: SparkSession, where: SetupLike, plain_clients: bool
) -> DataFrame:
    migration = Migration(spark, where)
    is_client_only = col("labels") == migration.rules.client_label
    having = is_client_only if plain_clients else ~is_client_only
    return group_concat_having(
        migration.account_labels, ["user_id"], "group_name", having, weight="links"
    )


def plain_clients(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the accounts whose only label is the client label."""
    return _aggregate_account_labels(spark, where, plain_clients=True)


def person_labels(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the concatenated labels of each account, excluding client-only accounts."""
    return _aggregate_account_labels(spark, where, plain_clients=False)


def exclusive_groups(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Assign each user to a single group: the most privileged one they qualify for under the rules."""
    migration = Migration(spark, where)
    users_df, groups_df = migration.together("users", "groups_by_mail")
    members_df = people.classify_members(
        users_df, groups_df, migration.group_ids, migration.rules, exclusive=True
    )
    return members_df.drop("links").withColumn(
        "group_name", people.group_name_for_id("group_id", migration.group_ids)
    )


# Access


def staff_links(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the user-group links that grant project access."""
    migration = Migration(spark, where)
    return access.filter_staff_links(
        migration.groups_users, migration.group_ids, migration.rules
    )


def group_memberships(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Cross join the projects with the privileged groups that become their members."""
    migration = Migration(spark, where)
    project_ids_df, group_ids = migration.together("project_ids", "group_ids")
    groups = [
        {"group_id": group_ids[name], "group_name": name}
        for name in migration.rules.group_roles
    ]
    groups_df = rows.create_literal_df(spark, groups).selectExpr(
        "bigint(group_id) AS group_id", "group_name"
    )
    return cross_join_options(project_ids_df, groups_df, len(groups))


def project_manager_roles(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Add the manager role id to every project. The result is empty if the target has no such role."""
    migration = Migration(spark, where)
    is_manager = col("name") == migration.rules.manager_role
    return attach_lookup(
        migration.project_ids, migration.preset("roles"), is_manager, "role_id"
    )


def get_membership_context(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each membership with its group and its project's position in the hierarchy."""
    migration = Migration(spark, where)
    principals_df, hierarchy_df = migration.together("principals", "arranged_projects")
    return access.build_membership_context(
        principals_df, hierarchy_df, migration.numbered_projects.total
    )


def _select_grant_columns(grants_df: DataFrame) -> DataFrame:
    return grants_df.selectExpr(
        "id", "member_id", "role_id", "inherited_from", "user_id"
    )


def direct_grants(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the roles granted to the privileged groups on the root project."""
    return _select_grant_columns(Migration(spark, where).direct_grants.rows)


def grants_from_groups(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the roles that users inherit from their groups on the root project."""
    return _select_grant_columns(Migration(spark, where).grants_from_groups.rows)


# Crosswalks


def build_code_crosswalks(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Map source statuses, severities and query types to target ids by name."""
    kinds = ("status", "priority", "tracker")
    crosswalks = Migration(spark, where).together(
        *(f"{kind}_crosswalk" for kind in kinds)
    )
    return rows.union_all(
        crosswalk.pairs().selectExpr(f"'{kind}' AS kind", "*")
        for kind, crosswalk in zip(kinds, crosswalks)
    )


def project_crosswalk(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Map each sweep to all projects with a matching name."""
    return Migration(spark, where).project_crosswalk.pairs()


def people_crosswalk(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Map each account to all users with a matching email address. The unnamed caller is matched by name."""
    return Migration(spark, where).people_crosswalk.pairs()


# Jobs


def remap_foreign_keys(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Remap each job's six foreign keys to target ids, producing one row per combination of matches."""
    return issues.map_issue_keys(*Migration(spark, where).together("jobs", "key_pairs"))


def renumber_jobs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Assign consecutive job ids above the maximum existing id, ordered by the raw ``created`` string."""
    jobs_df = Workspace(spark, where).source["job"]
    renumbered_df = assign_surrogate_keys(
        jobs_df.selectExpr("id AS old_id", "created"), jobs_df, ["created", "old_id"]
    )
    return renumbered_df.selectExpr("old_id", "id AS new_id")


def classify_job_states(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Classify jobs into the five states that determine an issue's update timestamp and id."""
    workspace = Workspace(spark, where)
    jobs_df = workspace.source["job"].where("status_id IS NOT NULL")
    classified_df = issues.with_updated_text(
        issues.with_branch(jobs_df, workspace.rules), workspace.rules
    )
    return classified_df.selectExpr("id AS job_id", "branch", "updated_text")


def derive_update_times(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the update timestamp of each job's issue and the source column it is derived from."""
    workspace = Workspace(spark, where)
    branches = [
        (condition, {"dated_by": column, "updated_text": col(column)})
        for condition, column in issues.build_state_branches(workspace.rules)
    ]
    routed_df = rows.route_and_union(workspace.source["job"], branches)
    parsed_df = cleaning.normalize_timestamps(routed_df, {"updated_text": "updated_on"})
    return parsed_df.selectExpr("id AS job_id", "dated_by", "updated_on")


def get_open_assigned_jobs(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the open, assigned jobs, which must be migrated intact at cutover."""
    workspace = Workspace(spark, where)
    return rows.filter_all_conditions(
        workspace.source["job"],
        f"NOT {issues.is_closed(workspace.rules)}",
        "assignee_id IS NOT NULL",
    ).selectExpr("id AS job_id", "status_id", "assignee_id", "topic")


def resolutions(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return the resolutions to migrate as journal notes."""
    return issues.filter_jobs_with_resolution(
        Workspace(spark, where).source["job"]
    ).selectExpr("id AS job_id", "resolution")


def job_times(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Parse each job's two date strings as timestamps and count the non-null values that fail to parse."""
    jobs_df = Workspace(spark, where).source["job"]
    column_map = {"created": "created_on", "closed": "closed_on"}
    error_count_expr = " + ".join(
        f"bigint({raw} IS NOT NULL AND {parsed} IS NULL)"
        for raw, parsed in column_map.items()
    )
    parsed_df = cleaning.normalize_timestamps(jobs_df, column_map)
    return parsed_df.selectExpr(
        "id AS job_id", *column_map.values(), f"{error_count_expr} AS unreadable"
    )


def build_issue_text_fields(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each job's text and date fields with the column names and formats of the target issue."""
    workspace = Workspace(spark, where)
    return issues.build_issue_content(workspace.source["job"], workspace.rules)


def compute_issue_intervals(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each issue's id, job id and nested-set bounds without processing the text fields."""
    return flat_nested_set(
        Migration(spark, where).numbered_issues.select("id", "job_id")
    )


def _get_jobs_with_lineage(workspace: Workspace) -> DataFrame:
    jobs_df = workspace.source["job"].selectExpr(
        "id AS job_id", "description AS marked", "description"
    )
    return lineage.embed_lineage(
        jobs_df, "marked", "job_id", workspace.rules.lineage_label
    )


def add_lineage_markers(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Return each description with its job's lineage marker appended."""
    return _get_jobs_with_lineage(Workspace(spark, where)).drop("description")


def recover_job_ids(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Round-trip each job id through its lineage marker and report false matches in the original descriptions."""
    recovered_df = lineage.extract_lineage(
        _get_jobs_with_lineage(Workspace(spark, where)), "marked", "recovered_id"
    )
    return lineage.extract_lineage(recovered_df, "description", "stray_id").drop(
        "description"
    )


def resolve_citations(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Join each description that ends in a job id to the cited job's topic and resolution."""
    workspace = Workspace(spark, where)
    jobs_df = workspace.source["job"]
    citing_df = jobs_df.selectExpr("id AS job_id", "description")
    citing_df = citing_df.withColumn(
        "full_marker", has_label_before_id("description", workspace.rules.lineage_label)
    )
    cited_df = jobs_df.selectExpr(
        "id AS cited_id", "topic AS cited_topic", "resolution AS cited_resolution"
    )
    joined_df = lineage.join_on_lineage(
        citing_df, "job_id", cited_df, "description", "cited_id"
    )
    return joined_df.selectExpr("job_id", *cited_df.columns, "full_marker")
