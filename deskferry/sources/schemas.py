"""Schema definitions for all input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All job columns except the id.
JOB_FIELDS = {
    "topic": TEXT,
    "description": TEXT,
    "query_type_id": LONG,
    "sweep_id": LONG,
    "status_id": LONG,
    "severity_id": LONG,
    "logger_id": LONG,
    "assignee_id": LONG,
    "created": TEXT,
    "closed": TEXT,
    "resolution": TEXT,
}

# Help desk source tables. The first column is the primary key, except in user_group.
SOURCE_SCHEMAS = {
    "job": table(id=LONG, **JOB_FIELDS),
    "query_type": table(id=LONG, name=TEXT),
    "job_status": table(id=LONG, name=TEXT),
    "severity": table(id=LONG, name=TEXT),
    "survey": table(id=LONG, name=TEXT),
    "sweep": table(id=LONG, name=TEXT, survey_id=LONG),
    "tg_user": table(
        user_id=LONG, user_name=TEXT, display_name=TEXT, email_address=TEXT
    ),
    "tg_group": table(group_id=LONG, group_name=TEXT),
    "user_group": table(user_id=LONG, group_id=LONG),
}

# Source table -> foreign key column -> referenced table.
FOREIGN_KEYS = {
    "job": {
        "query_type_id": "query_type",
        "sweep_id": "sweep",
        "status_id": "job_status",
        "severity_id": "severity",
        "logger_id": "tg_user",
        "assignee_id": "tg_user",
    },
    "user_group": {"user_id": "tg_user", "group_id": "tg_group"},
    "sweep": {"survey_id": "survey"},
}

# Side inputs that accompany the source but are not required by the migration itself.
SIDE_INPUT_SCHEMAS = {
    "job_change": table(
        change_id=LONG, job_id=LONG, changed_at=TIME, op=TEXT, **JOB_FIELDS
    ),
    "project_tree": table(
        id=LONG,
        name=TEXT,
        parent_id=LONG,
        inherit_members=TEXT,
        direct_grants=ArrayType(table(user_id=LONG, role_id=LONG)),
    ),
}

# Issue columns derived from the source job.
ISSUE_FIELDS = {
    "tracker_id": LONG,
    "project_id": LONG,
    "subject": TEXT,
    "description": TEXT,
    "status_id": LONG,
    "assigned_to_id": LONG,
    "priority_id": LONG,
    "author_id": LONG,
    "created_on": TIME,
    "updated_on": TIME,
    "start_date": TEXT,
}

# Issue tracker tables written by the migration.
TARGET_SCHEMAS = {
    "settings": table(name=TEXT, value=TEXT),
    "trackers": table(id=LONG, name=TEXT),
    "roles": table(
        id=LONG, name=TEXT, position=LONG, permissions=TEXT, assignable=TEXT
    ),
    "issue_statuses": table(id=LONG, name=TEXT, is_closed=TEXT, position=LONG),
    "workflows": table(
        tracker_id=LONG, old_status_id=LONG, new_status_id=LONG, role_id=LONG, type=TEXT
    ),
    "projects": table(
        id=LONG,
        name=TEXT,
        identifier=TEXT,
        parent_id=LONG,
        inherit_members=TEXT,
        lft=LONG,
        rgt=LONG,
    ),
    "enabled_modules": table(project_id=LONG, name=TEXT),
    "projects_trackers": table(project_id=LONG, tracker_id=LONG),
    "users": table(
        id=LONG, login=TEXT, firstname=TEXT, lastname=TEXT, mail=TEXT, type=TEXT
    ),
    "groups_users": table(group_id=LONG, user_id=LONG),
    "members": table(id=LONG, user_id=LONG, project_id=LONG),
    "member_roles": table(id=LONG, member_id=LONG, role_id=LONG, inherited_from=LONG),
    "issues": table(id=LONG, **ISSUE_FIELDS, lft=LONG, rgt=LONG),
    "journals": table(
        journalized_id=LONG,
        journalized_type=TEXT,
        user_id=LONG,
        notes=TEXT,
        created_on=TIME,
    ),
}

# Target table -> foreign key column -> referenced table.
TARGET_FOREIGN_KEYS = {
    "workflows": {
        "tracker_id": "trackers",
        "old_status_id": "issue_statuses",
        "new_status_id": "issue_statuses",
        "role_id": "roles",
    },
    "projects": {"parent_id": "projects"},
    "enabled_modules": {"project_id": "projects"},
    "projects_trackers": {"project_id": "projects", "tracker_id": "trackers"},
    "groups_users": {"group_id": "users", "user_id": "users"},
    "members": {"user_id": "users", "project_id": "projects"},
    "member_roles": {
        "member_id": "members",
        "role_id": "roles",
        "inherited_from": "member_roles",
    },
    "issues": {
        "tracker_id": "trackers",
        "project_id": "projects",
        "status_id": "issue_statuses",
        "assigned_to_id": "users",
        "priority_id": "enumerations",
        "author_id": "users",
    },
    "journals": {"journalized_id": "issues", "user_id": "users"},
}
NULLABLE_FOREIGN_KEYS = (
    "projects.parent_id",
    "member_roles.inherited_from",
    "issues.assigned_to_id",
)

# Target tables that are populated before the migration, and the single input table that supplies their rows.
PRESET_SCHEMAS = {
    "trackers": TARGET_SCHEMAS["trackers"],
    "roles": TARGET_SCHEMAS["roles"],
    "issue_statuses": TARGET_SCHEMAS["issue_statuses"],
    "enumerations": table(id=LONG, type=TEXT, name=TEXT),
    "users": TARGET_SCHEMAS["users"],
}
TARGET_BASE_SCHEMAS = {
    "target_base": table(
        target_table=TEXT,
        id=LONG,
        name=TEXT,
        position=LONG,
        permissions=TEXT,
        assignable=TEXT,
        is_closed=TEXT,
        type=TEXT,
        login=TEXT,
        firstname=TEXT,
        lastname=TEXT,
        mail=TEXT,
    )
}

# Additional tables of a live target. Members and their role grants share one input table.
LIVE_TARGET_SCHEMAS = {
    "live_projects": TARGET_SCHEMAS["projects"],
    "live_access": table(
        target_table=TEXT,
        id=LONG,
        user_id=LONG,
        project_id=LONG,
        member_id=LONG,
        role_id=LONG,
        inherited_from=LONG,
    ),
    "live_issues": TARGET_SCHEMAS["issues"],
    "live_journals": TARGET_SCHEMAS["journals"],
}
# Required only if the live target has rows in these tables.
OPTIONAL_LIVE_TARGET_SCHEMAS = {
    f"live_{name}": TARGET_SCHEMAS[name]
    for name in (
        "settings",
        "workflows",
        "enabled_modules",
        "projects_trackers",
        "groups_users",
    )
}


def get_key_column(source_table: str) -> str:
    """Return the primary key column of a source table."""
    return SOURCE_SCHEMAS[source_table].names[0]
