"""A splittable reader for the drop's CP1252 files, whose quoted fields may contain newlines.

Spark's CSV reader only supports such fields with `multiLine`, which reads each file in a single
task. This reader scans files as lines, in normal-sized input splits (blocks). Nearly every line
can be validated in isolation as a complete record and parsed without a shuffle. The remaining
"irregular" lines are assembled into records by counting quotes: first within each block, then
across one summary row per block. Based on Ge et al., "Speculative Distributed CSV Data Parsing
for Big Data Analytics" (2019).
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from firmbook.frames import exprs
from firmbook.functions.cases import matching_condition_names
from firmbook.functions.text import decode_latin1, latin1_to_cp1252, full_match
from firmbook.operators.joins import KeyFilter
from firmbook.schemas import COLUMNS, FILE_NAME_MARKERS, REGISTRY_TABLES
from firmbook.sources import records
from firmbook.storage.files import Folder
from firmbook.storage.workspace import Scratch

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# A very large file may arrive as NAME, NAME.vol00001 and so on, split at record boundaries.
VOLUME_SUFFIX = r"\.vol[0-9]{5,}\z"

# Spark's file listing skips hidden files and directories. Escape them as `shown~NAME~` to read them.
_HIDDEN_NAME = re.compile(r"\A[_.]|\._COPYING_\Z")
_ESCAPED_NAME = r"(?<![^/])shown~([^/]*)~(?![^/])"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^;"]*+)'

# A line that would be malformed as the continuation of a quoted field must start a record.
_STARTS_RECORD = rf"""line RLIKE r'\A{_QUOTED_TEXT}"(?!;|\r?\z)'"""

# Offsets restart in each volume, so quote state is tracked per volume.
_FILE_COLUMNS = ("table_name", "path", "volume")
_FILE = ", ".join(_FILE_COLUMNS)
_BLOCK_LINES_WINDOW = f"PARTITION BY {_FILE}, block ORDER BY line_no"
_FILE_BLOCKS_WINDOW = f"PARTITION BY {_FILE} ORDER BY block"


def escape_hidden_path(path: str) -> str:
    """Escape hidden names in a relative path so Spark lists it. `with_source_file` reverses this."""
    return "/".join(
        (
            f"shown~{name}~"
            if _HIDDEN_NAME.search(name) or re.match(_ESCAPED_NAME, name)
            else name
        )
        for name in path.split("/")
    )


def list_files_by_table(
    spark: SparkSession, folder: str
) -> dict[str, list[tuple[str, int, int]]]:
    """Return the path, size and modification time of data files under `folder`, grouped by table.

    Raises:
        ValueError: If Spark would skip a data file because it or a parent directory is hidden.
    """
    files_by_table = {}
    for path, *metadata in sorted(Folder(spark, folder).files()):
        for table, marker in FILE_NAME_MARKERS.items():
            if marker in path.rpartition("/")[2]:
                if any(map(_HIDDEN_NAME.search, path.split("/"))):
                    raise ValueError(
                        f"Spark cannot list {path} in {folder}; give it another name"
                    )
                files_by_table.setdefault(table, []).append((path, *metadata))
    return files_by_table


def with_source_file(text_df: DataFrame, folder: str) -> DataFrame:
    """Add source file metadata to a batch or streaming text scan, with paths relative to `folder`."""
    full_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    stored_path = (
        f"substr({full_path}, {len(Folder(text_df.sparkSession, folder).url) + 2})"
    )
    relative_path = f"regexp_replace({stored_path}, r'{_ESCAPED_NAME}', '$1')"
    return text_df.selectExpr(
        f"regexp_replace({relative_path}, r'{VOLUME_SUFFIX}', '') AS path",
        f"regexp_extract({relative_path}, r'{VOLUME_SUFFIX}', 0) AS volume",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read undecoded lines from all files under `folder`. Filtering on `file_name` prunes files."""
    return with_source_file(
        spark.read.options(**TEXT_OPTIONS).text(str(folder)), folder
    )


class DelimitedFiles:
    """Parses the lines of delimited files into accepted and rejected records.

    The constructor scans once for lines that must be reassembled or rejected, and materializes
    their records in the workspace until `release` is called. It also stores their hashes, so the
    other lines of a large table can skip a second match against the record regex.
    """

    def __init__(self, lines: DataFrame, tables: Collection[str] = tuple(COLUMNS)):
        self._lines = lines
        self._scratch = Scratch(lines.sparkSession, "irregular-records")
        lines_scratch = Scratch(lines.sparkSession, "irregular-lines")
        irregular_lines = lines_scratch.save(_find_irregular_lines(lines, tables))
        self._irregular = KeyFilter(irregular_lines, "line_hash", self._scratch)
        self._joined = self._scratch.save(_assemble_multiline_records(irregular_lines))
        lines_scratch.keep_only()

    def accepted(self, table: str) -> DataFrame:
        """Return `path` and the table's columns for records with the expected field count."""
        lines = self._lines.filter(records.feeds(table))
        is_complete = _is_complete_record(table)
        if table in REGISTRY_TABLES:
            lines = self._irregular.marked(lines, "xxhash64(line)", "doubtful")
            is_complete = f"if(doubtful, {is_complete}, true)"
        complete_lines = lines.filter(is_complete)
        decoded_df = complete_lines.selectExpr(
            "path", f"{decode_latin1('line')} AS line"
        ).selectExpr("path", f"{latin1_to_cp1252('line')} AS record_text")
        assembled_df = records.filter_valid_records(self._joined, table).drop(
            "table_name"
        )
        return records.parse(decoded_df.unionByName(assembled_df), table)

    def rejected(self) -> DataFrame:
        """Return the records with too few or too many fields, across all tables."""
        return records.rejected(self._joined)

    def release(self) -> None:
        """Delete the scratch data. Call once this object's DataFrames are no longer needed."""
        self._scratch.keep_only()


def _is_complete_record(table: str) -> str:
    has_expected_fields = full_match(
        "line", rf"{_FIELD}(?:;{_FIELD}){{{len(COLUMNS[table]) - 1}}}\r?"
    )
    return f"({_STARTS_RECORD} AND {has_expected_fields})"


def _find_irregular_lines(lines: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return lines that are not provably complete records, numbered in order within each block."""
    predicates = {
        t: f"{records.feeds(t)} AND NOT {_is_complete_record(t)}" for t in tables
    }
    return (
        lines.filter(" OR ".join(map(records.feeds, tables)))
        .withColumn("line_no", monotonically_increasing_id())
        .filter(" OR ".join(predicates.values()))
        .selectExpr(
            f"explode({matching_condition_names(predicates)}) AS table_name",
            "path",
            "volume",
            "block",
            "line_no",
            "xxhash64(line) AS line_hash",
            f"{decode_latin1('line')} AS line",
        )
    )


def _with_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Track quote parity across lines or blocks with a `quotes` count and an `anchor` flag.

    The running count resets at each anchor. `open_after` is 1 where the count is odd. Before the
    first anchor, `certain` is false and the state is only valid if the window began outside quotes.
    """
    return df.selectExpr("*", f"sum(quotes) OVER ({window}) AS so_far").selectExpr(
        "* EXCEPT (so_far)",
        f"bool_or(anchor) OVER ({window}) AS certain",
        f"(so_far - max(if(anchor, so_far - quotes, 0)) OVER ({window})) % 2 AS open_after",
    )


def _assemble_multiline_records(irregular_lines: DataFrame) -> DataFrame:
    """Concatenate irregular lines into records."""
    follows_complete_record = (
        f"(line_no - lag(line_no) OVER ({_BLOCK_LINES_WINDOW}) > 1) IS TRUE"
    )
    quote_counts = irregular_lines.selectExpr(
        "*",
        """length(line) - length(replace(line, '"', '')) AS quotes""",
        f"{_STARTS_RECORD} OR {follows_complete_record} AS anchor",
    )

    # Find where each line's record starts, assuming its block begins outside (0) or inside (1) quotes.
    def record_start_expr(initial_quote_state: int) -> str:
        starts_record = (
            f"(open_after + quotes + if(certain, 0, {initial_quote_state})) % 2 = 0"
        )
        return f"max(if({starts_record}, line_no, NULL)) OVER ({_BLOCK_LINES_WINDOW})"

    lines = _with_quote_state(quote_counts, _BLOCK_LINES_WINDOW).selectExpr(
        "*",
        f"{record_start_expr(0)} AS first_if_closed",
        f"{record_start_expr(1)} AS first_if_open",
    )
    record_start_in_block = "if(begins_open, first_if_open, first_if_closed)"

    block_summaries = lines.groupBy(*_FILE_COLUMNS, "block").agg(
        *exprs(
            "max_by(open_after, line_no) AS quotes",
            "bool_or(anchor) AS anchor",
            "max(first_if_closed) AS first_if_closed",
            "max(first_if_open) AS first_if_open",
        )
    )
    preceding_blocks_window = (
        f"{_FILE_BLOCKS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    block_start_states = (
        _with_quote_state(block_summaries, _FILE_BLOCKS_WINDOW)
        .selectExpr(
            "*",
            f"lag(open_after, 1, 0) OVER ({_FILE_BLOCKS_WINDOW}) = 1 AS begins_open",
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "block",
            "begins_open",
            f"last({record_start_in_block}, true) OVER ({preceding_blocks_window}) AS first_before",
        )
    )

    # Keep lines separate after an unterminated quote, or it would consume the rest of the file.
    is_closed = f"sum(quotes) OVER (PARTITION BY {_FILE}, record_no) % 2 = 0"
    sorted_lines = "sort_array(collect_list(struct(block, line_no, line)))"
    return (
        lines.join(block_start_states, [*_FILE_COLUMNS, "block"])
        .selectExpr(
            "*", f"coalesce({record_start_in_block}, first_before) AS record_no"
        )
        .selectExpr("*", f"if({is_closed}, NULL, line_no) AS stray_line")
        .groupBy(*_FILE_COLUMNS, "record_no", "stray_line")
        .agg(expr(rf"array_join({sorted_lines}.line, '\n') AS text"))
        .selectExpr("path", "table_name", f"{latin1_to_cp1252('text')} AS record_text")
    )
