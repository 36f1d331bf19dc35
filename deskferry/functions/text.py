"""String normalization and matching. Case-insensitivity applies to ASCII letters only."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_like,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    # lower() is several times faster than translate(), and equivalent for pure ASCII strings.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_join_key(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Empty results become null, so they never match in a join."""
    return nullif(trim(ascii_lower(text)), lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into tokens of Unicode letters and decimal digits, lowercasing ASCII letters."""
    return regexp_extract_all(ascii_lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def like(text: Column | str, pattern: str) -> Column:
    """Apply SQL ``LIKE``, ignoring ASCII case. Spark's ``ilike`` would also case-fold non-ASCII letters."""
    return F.like(ascii_lower(text), ascii_lower(lit(pattern)))


def contains(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring ASCII case (Java's ``(?i)`` is ASCII-only)."""
    return regexp_like(text, lit(f"(?i){re.escape(substring)}"))


def starts_with(text: Column | str, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring ASCII case."""
    return regexp_like(text, lit(rf"(?i)\A{re.escape(prefix)}"))


def has_text(column: str) -> Column:
    """Check that the column is neither null nor empty. Whitespace counts as text, and the result is never null."""
    return expr(f"`{column}` IS NOT NULL AND `{column}` != ''")
