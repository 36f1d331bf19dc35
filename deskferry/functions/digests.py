"""Row hashes and checksums."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    length,
    md5,
    sha2,
    substring,
    unhex,
    when,
)


def serialize_row(columns: Iterable[str]) -> Column:
    """Serialize the columns into one reversible string, so that distinct rows never collide.

    Each value is encoded as ``<byte length>:<value>`` and each null as '-', joined by '|'.
    """
    encoded_values = [
        f"coalesce(concat(octet_length(string(`{name}`)), ':', `{name}`), '-')"
        for name in columns
    ]
    return expr(f"concat_ws('|', {', '.join(encoded_values)})")


def row_checksum(columns: Iterable[str]) -> Column:
    """Return the first 32 bits of the row's MD5 as a number, which is easy to reproduce and sum in any database."""
    return conv(substring(md5(serialize_row(columns)), 1, 8), 16, 10).cast("long")


def row_sha256(columns: Iterable[str]) -> Column:
    """Return the row's 32-byte SHA-256 digest, which can be shuffled in place of the full row."""
    return unhex(sha2(serialize_row(columns), 256))


def value_identity(column: str) -> Column:
    """Return a key of at most 32 bytes: the value's string bytes, or their SHA-256 if long. Nulls are preserved."""
    value_bytes = col(f"`{column}`").cast("string").cast("binary")
    return when(length(value_bytes) >= 32, unhex(sha2(value_bytes, 256))).otherwise(
        value_bytes
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return a fast 64-bit row hash. Spark's hash skips nulls, so a null flag per column is hashed too."""
    return expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )
