"""Expressions for splitting a display name into first and last name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, trim

# Regex character classes for the characters allowed in a first name.
ASCII_NAME_CHARACTERS = r"[A-Za-z.\-]"
UNICODE_NAME_CHARACTERS = r"[\p{L}\p{M}.\-'’]"


def first_name(name: Column | str, char_class: str = ASCII_NAME_CHARACTERS) -> Column:
    """Extract the leading run of name characters, which may be empty."""
    return regexp_extract(name, rf"\A{char_class}*", 0)


def after_first_name(
    name: Column | str, char_class: str = ASCII_NAME_CHARACTERS
) -> Column:
    """Return everything after the leading run of name characters, untrimmed."""
    return regexp_replace(name, rf"\A{char_class}+", "")


def last_name(name: Column | str, char_class: str = ASCII_NAME_CHARACTERS) -> Column:
    """Return the text after the first name, trimmed of spaces (U+0020 only). May be empty."""
    return trim(after_first_name(name, char_class))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return regexp_replace(
        text, rf"\A{whitespace}+|(?<!{whitespace}){whitespace}++\z", ""
    )
