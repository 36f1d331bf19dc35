"""Lineage markers: a source id appended to a string, as in ``Bad rows (Tickets id : 12)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    endswith,
    lit,
    regexp_extract,
    substring_index,
    when,
)


def _marker_prefix(label: str) -> Column:
    return lit(f" ({label} : ")


def _last_word(text: Column | str) -> Column:
    return substring_index(text, " ", -1)


def _number_in_last_word(text: Column | str, number_pattern: str) -> Column:
    return regexp_extract(_last_word(text), rf"\A({number_pattern})\)\z", 1).try_cast(
        "long"
    )


def append_marker(text: Column | str, source_id: Column | str, label: str) -> Column:
    """Append the lineage marker for ``source_id`` to the text. Nulls are preserved."""
    return concat(text, _marker_prefix(label), source_id, lit(")"))


def extract_trailing_id(text: Column | str) -> Column:
    """Extract the id from a trailing ``" <digits>)"``, or null if it is missing or overflows 64 bits."""
    has_suffix = endswith(text, lit(")")) & contains(text, lit(" "))
    return when(has_suffix, _number_in_last_word(text, "[0-9]+"))


def has_label_before_id(text: Column | str, label: str) -> Column:
    """Check whether the marker prefix immediately precedes the last word of the text."""
    return endswith(text, concat(_marker_prefix(label), _last_word(text)))


def extract_marker_id(text: Column | str, label: str) -> Column:
    """Extract the signed id from a complete trailing marker. This is the exact inverse of ``append_marker``."""
    return when(
        has_label_before_id(text, label), _number_in_last_word(text, "-?[0-9]+")
    )
