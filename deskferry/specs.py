"""Reference SQL queries that specify each job's expected output, for verification with DuckDB.

Each ``sql/NAME.sql`` next to a job's code contains one query over the input tables. A
``-- uses: a, b`` line makes the queries in other files available to it as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_spec_sql(name: str, *extra_dirs: Path) -> str:
    """Return the named query, preceded by its transitive dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        if query_name not in queries:
            sql = sql_files[query_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_query(dependency.strip())
            queries[query_name] = sql

    add_query(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
