"""Validate and parse raw records: semicolon-delimited, quoted with `"`, embedded quotes doubled.

These functions take DataFrames with `path`, `table_name` and `record_text`, one row per record,
read from either files or the delivery log.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_csv

from firmbook.functions.cases import decode
from firmbook.schemas import COLUMNS, FILE_NAME_MARKERS, raw_schema

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}
REJECTED_SCHEMA = "path string, table_name string, reason string, record_text string"

# Paths are relative to the root directory of all drops, which has one subdirectory per month.
MONTH_FROM_PATH_SQL = "substring_index(path, '/', 1)"

_ACTUAL_FIELD_COUNT = (
    """(length(regexp_replace(record_text, '"[^"]*+"?|[^;"]++', '')) + 1)"""
)
_EXPECTED_FIELD_COUNT = decode(
    "table_name", {table: len(columns) for table, columns in COLUMNS.items()}
)


def feeds(table: str) -> str:
    """Return a SQL predicate that checks whether `file_name` is a source file of the table."""
    return f"contains(file_name, '{FILE_NAME_MARKERS[table]}')"


def filter_valid_records(records: DataFrame, table: str) -> DataFrame:
    """Return the table's records that have the expected field count."""
    return records.filter(
        f"table_name = '{table}' AND {_ACTUAL_FIELD_COUNT} = {len(COLUMNS[table])}"
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the records with too few or too many fields. Empty records are ignored."""
    return records.filter(
        f"record_text != '' AND {_ACTUAL_FIELD_COUNT} != {_EXPECTED_FIELD_COUNT}"
    ).selectExpr(
        "path",
        "table_name",
        f"if({_ACTUAL_FIELD_COUNT} < {_EXPECTED_FIELD_COUNT}, 'too_few', 'too_many') AS reason",
        "record_text",
    )


def parse(records: DataFrame, table: str) -> DataFrame:
    """Parse records into `path` and the table's string columns.

    Empty fields become null, and whitespace is not trimmed.
    """
    fields = from_csv("record_text", raw_schema(table), CSV_OPTIONS)
    return records.select("path", fields.alias("fields")).select("path", "fields.*")
