"""Migrate a help desk database to an issue tracker with PySpark, and audit the migration."""

from deskferry.rules import Rules
from deskferry.workspace import Setup

__all__ = ["Rules", "Setup"]
