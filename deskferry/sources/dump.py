"""Read and write dumps as JSON Lines, which preserves nulls, empty strings and arbitrary characters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline
from pyspark.sql.types import StringType, StructField, StructType

from deskferry.sources.store import TableStore, write_tables

_CORRUPT_RECORD_COLUMN = "_unparsed"


class LoadedDump(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def serialize_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a single-line JSON string in the ``record`` column."""
    return df.selectExpr("to_json(struct(*)) AS record")


def write_dump(records_df: DataFrame, path: str) -> None:
    """Write the output of ``serialize_records`` as text files to a new directory."""
    records_df.write.text(path)


def load_dump(
    path: str, schema: StructType, store: TableStore, name: str
) -> LoadedDump:
    """Load a dump into the table ``name``, routing invalid records to ``NAME_quarantine``.

    A record is invalid if it doesn't match the schema or its key (the schema's first column) is null.
    Invalid records are stored verbatim with their source file and rejection reason, and never fail the load.
    """
    key_column = schema.names[0]
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    raw_df = store.spark.read.text(path).selectExpr(
        "value AS _record", "_metadata.file_path AS _file"
    )
    parsed_col = from_json(
        "_record", parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    # Wrap from_json in a generator so that each line is parsed once, not once per filter and column.
    parsed_df = raw_df.select("*", inline(array(parsed_col)))
    reason_expr = f"CASE WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'malformed' WHEN `{key_column}` IS NULL THEN 'no_key' END"
    valid_df = parsed_df.where(f"{reason_expr} IS NULL").select(*schema.names)
    invalid_df = parsed_df.where(f"{reason_expr} IS NOT NULL").selectExpr(
        "_record", "_file", reason_expr
    )
    tables = {
        name: valid_df,
        f"{name}_quarantine": invalid_df.toDF("record", "file", "reason"),
    }
    return LoadedDump(*write_tables(store, tables).values())
