"""Parsing of timestamps that the source stores as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_subtract

# An ISO 8601 date with an optional time and zone offset, anchored to match the whole string.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]+)?)?"
_ZONE = "Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9]"
TIMESTAMP_PATTERN = rf"\A{_DATE}(?:[ T]{_TIME}(?:{_ZONE})?)?\z"


def parse_time(column: str) -> Column:
    """Parse a string column into ``timestamp_ntz`` with second precision. Invalid values become null.

    Fractional seconds are truncated and offsets are converted to UTC, regardless of the session time zone.
    """
    quoted_column = f"`{column}`"
    # Cast only the prefix up to the minutes or whole seconds. The cast also rejects invalid calendar dates.
    local_timestamp = f"try_cast(left({quoted_column}, IF(substr({quoted_column}, 17, 1) = ':', 19, 16)) AS timestamp_ntz)"
    return expr(f"""
        CASE
            WHEN {quoted_column} NOT RLIKE r'{TIMESTAMP_PATTERN}' THEN NULL
            WHEN octet_length({quoted_column}) IN (10, 16, 19) THEN try_cast({quoted_column} AS timestamp_ntz)
            WHEN substr({quoted_column}, -6, 1) NOT IN ('+', '-') THEN {local_timestamp}
            ELSE {local_timestamp} - CAST(right({quoted_column}, 6) AS INTERVAL HOUR TO MINUTE)
        END""")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return try_subtract(end, start).cast("interval second").cast("long")
