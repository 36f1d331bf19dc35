"""Site-specific migration configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


def _dict_field(defaults: dict):
    return field(default_factory=defaults.copy)


@dataclass(frozen=True)
class Rules:
    """Names, label mappings and thresholds used to build the target tables.

    All values are plain JSON types, so a site can override any of them from a file.
    """

    # Settings added to the target.
    settings: Mapping[str, str] = _dict_field(
        {
            "default_language": "en-GB",
            "force_default_language_for_anonymous": "1",
            "force_default_language_for_loggedin": "1",
        }
    )

    # Trackers up to this id are the target's defaults; they are not assigned workflows or projects.
    last_default_tracker: int = 3

    # New roles copy the template role's permissions and are inserted after the given position.
    template_role: str = "Anonymous"
    manager_role: str = "Manager"
    fixer_role: str = "Fixer"
    client_role: str = "Client"
    new_roles_after: int = 3

    # New statuses as (name, is_closed, position); existing statuses after the given position shift by one.
    new_statuses: Sequence[tuple[str, str, int]] = (
        ("Allocated", "f", 2),
        ("Unresolved", "t", 8),
    )
    status_gap_after: int = 1
    statuses_to_close: Sequence[str] = ("Resolved",)
    workflow_type: str = "WorkflowTransition"

    # Source statuses with a higher id are closed and are expected to have the names listed here.
    last_open_status: int = 4
    closed_source_statuses: Sequence[str] = ("Cancelled", "Resolved", "Unresolved")

    # Maps source status names to target status names.
    status_labels: Mapping[str, str] = _dict_field(
        {
            "Logged": "New",
            "Allocated": "Allocated",
            "In Progress": "In Progress",
            "Awaiting Info": "Feedback",
            "Cancelled": "Rejected",
            "Resolved": "Resolved",
            "Unresolved": "Unresolved",
        }
    )

    # Maps source severity names to target priority names, looked up in enumerations of this type.
    priority_type: str = "IssuePriority"
    priority_labels: Mapping[str, str] = _dict_field(
        {"Critical": "Immediate", "Urgent": "Urgent", "Normal": "Normal", "Low": "Low"}
    )

    # Project names: the root, the source's catch-all, and the prefix and suffix used by the rewrite rules.
    root_project: str = "Tickets"
    catch_all_name: str = "n/a"
    catch_all_project: str = "Tickets - General"
    general_prefix: str = "General,"
    general_suffix: str = " - General"

    # Modules enabled in every project.
    modules: Sequence[str] = (
        "issue_tracking",
        "time_tracking",
        "wiki",
        "calendar",
        "gantt",
    )

    # Access groups, in id assignment order.
    external_clients_group: str = "Tickets-clients-ext"
    in_house_clients_group: str = "Tickets-clients-ioe"
    fixers_group: str = "Tickets-fixers"
    managers_group: str = "Tickets-managers"
    admin_group: str = "Tickets-admin"

    # Source labels that determine group membership, and the substring that identifies in-house email addresses.
    client_label: str = "client"
    assignee_label: str = "assignee"
    logger_label: str = "logger"
    admin_label: str = "admin"
    in_house_mail: str = "@ioe"

    # Special-case accounts: the target's administrator, dummy accounts and the unnamed caller.
    administrator_id: int = 1
    dummy_display_names: Sequence[str] = ("demo", "xxxxxxxx")
    unnamed_login_prefix: str = "Name not"
    unnamed_firstname: str = "Name"

    # Label of the lineage marker that records the source job id in an issue's description.
    lineage_label: str = "Tickets id"

    @property
    def groups(self) -> list[str]:
        """The access groups in id order, which is also least to most privileged."""
        return [
            self.external_clients_group,
            self.in_house_clients_group,
            self.fixers_group,
            self.managers_group,
            self.admin_group,
        ]

    @property
    def group_roles(self) -> dict[str, str]:
        """The role of each privileged group, in grant order."""
        return {
            self.managers_group: self.manager_role,
            self.admin_group: self.manager_role,
            self.fixers_group: self.fixer_role,
        }
