"""Readers for the delivery log, a table with the raw bytes of every record of every delivered file.

A drop can be analysed directly from the log, or restored to files and re-ingested.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from firmbook.frames import exprs, run_concurrently
from firmbook.functions.cases import literals, matching_condition_names
from firmbook.functions.text import decode_latin1, latin1_to_cp1252
from firmbook.schemas import COLUMNS
from firmbook.sources import records
from firmbook.sources.delimited import escape_hidden_path
from firmbook.sources.records import MONTH_FROM_PATH_SQL
from firmbook.sources.tables import Tables
from firmbook.storage.files import Folder
from firmbook.storage.workspace import make_scratch_path

RECORDS_PER_VOLUME = 500_000

_MATCHING_TABLES_SQL = matching_condition_names(
    {table: records.feeds(table) for table in COLUMNS}
)


def with_file_name(log: DataFrame) -> DataFrame:
    """Add `file_name`, the last segment of the path."""
    return log.selectExpr("*", "substring_index(path, '/', -1) AS file_name")


def filter_by_tables(log: DataFrame, *tables: str) -> DataFrame:
    """Filter the log to files of the given tables (all tables by default) and add `file_name`."""
    return with_file_name(log).filter(
        " OR ".join(map(records.feeds, tables or COLUMNS))
    )


def filter_by_month(log: DataFrame, month: str) -> DataFrame:
    """Filter the log to one month's files."""
    return log.filter(col("path").startswith(f"{month}/"))


def with_record_text(log: DataFrame) -> DataFrame:
    """Add `record_text`, the decoded content."""
    return log.selectExpr("*", f"{decode_latin1('content')} AS decoded").selectExpr(
        "* EXCEPT (decoded)", f"{latin1_to_cp1252('decoded')} AS record_text"
    )


def months(log: DataFrame) -> list[str]:
    """Return the months with delivered data files, in ascending order."""
    return sorted(
        row[0]
        for row in filter_by_tables(log)
        .selectExpr(MONTH_FROM_PATH_SQL)
        .distinct()
        .collect()
    )


def get_accepted_rows(log: DataFrame, table: str) -> DataFrame:
    """Return `mes` and the table's columns for the records that ingestion accepts."""
    decoded_df = with_record_text(filter_by_tables(log, table)).withColumn(
        "table_name", lit(table)
    )
    parsed_df = records.parse(records.filter_valid_records(decoded_df, table), table)
    return parsed_df.selectExpr(f"{MONTH_FROM_PATH_SQL} AS mes", *COLUMNS[table])


def get_rejected_records(log: DataFrame) -> DataFrame:
    """Return the records that ingestion rejects, with their file, table and rejection reason."""
    decoded_df = with_record_text(filter_by_tables(log))
    return records.rejected(
        decoded_df.selectExpr("*", f"explode({_MATCHING_TABLES_SQL}) AS table_name")
    )


def load_month_tables(log: DataFrame, month: str) -> Tables:
    """Load one month's tables from the log, as ingestion would store them."""
    month_log = filter_by_month(log, month)
    return Tables(
        log.sparkSession, lambda table: get_accepted_rows(month_log, table).drop("mes")
    )


def build_file_catalog(log: DataFrame) -> DataFrame:
    """Summarize delivered files by month and table.

    Files that match no table are grouped under `other`. Missing tables get zero counts.
    """
    file_stats = log.groupBy("path").agg(
        *exprs(
            "count(*) AS records",
            "sum(length(content) + 1) AS bytes",
            "max(arrived_at) AS arrived_at",
        )
    )
    matches_table = (
        "if(table_name = 'other', size(tables) = 0, array_contains(tables, table_name))"
    )
    return (
        with_file_name(file_stats)
        .selectExpr(
            "*",
            f"{MONTH_FROM_PATH_SQL} AS mes",
            f"{_MATCHING_TABLES_SQL} AS tables",
            f"explode(array({literals([*COLUMNS, 'other'])})) AS table_name",
        )
        .groupBy("mes", "table_name")
        .agg(
            *exprs(
                f"count_if({matches_table}) AS files",
                f"sum(if({matches_table}, records, 0)) AS records",
                f"sum(if({matches_table}, bytes, 0)) AS bytes",
                f"max(if({matches_table}, arrived_at, NULL)) AS last_arrival",
            )
        )
    )


def restore_files(log: DataFrame, records_per_volume: int = RECORDS_PER_VOLUME) -> str:
    """Restore the logged files byte for byte to a new workspace directory and return its path.

    Large files are split into volumes, each written by its own task. Paths are escaped with
    `escape_hidden_path`. Modification times are set to the arrival times, so a streaming file
    source processes the files in arrival order.
    """
    work_dir = Folder(
        log.sparkSession, make_scratch_path(log.sparkSession, "deliveries")
    )
    return _restore_to_workspace(log, work_dir, records_per_volume)


@contextmanager
def restored_files(log: DataFrame) -> Iterator[str]:
    """Restore files as in `restore_files`, yield their directory, and delete them on exit."""
    work_dir = Folder(
        log.sparkSession, make_scratch_path(log.sparkSession, "deliveries")
    )
    try:
        yield _restore_to_workspace(log, work_dir, RECORDS_PER_VOLUME)
    finally:
        work_dir.remove("drops")


def _restore_to_workspace(
    log: DataFrame, work_dir: Folder, records_per_volume: int
) -> str:
    volume = f"(record_no - 1) DIV {records_per_volume}"
    target_path = f"if({volume} > 0, path || format_string('.vol%05d', {volume}), path)"
    log_with_targets = log.selectExpr(
        "*", f"{target_path} AS target", "md5(target) AS slot"
    )

    sorted_df = log_with_targets.repartition("slot").sortWithinPartitions(
        "slot", "record_no"
    )
    text_df = sorted_df.selectExpr("slot", "CAST(content AS string) AS value")
    text_df.write.partitionBy("slot").text(f"{work_dir.path}/slots")

    def move_to_target(target_file: Row) -> None:
        path, slot, arrived_at = target_file
        if ".." in path.split("/"):
            raise ValueError(f"the logged path {path!r} leads out of the drop folder")
        file_names = Folder(
            work_dir.spark, f"{work_dir.path}/slots/slot={slot}"
        ).names()
        (part_file,) = (file for file in file_names if file.startswith("part-"))
        work_dir.move(
            f"slots/slot={slot}/{part_file}", f"drops/{escape_hidden_path(path)}"
        )
        work_dir.set_modified(f"drops/{escape_hidden_path(path)}", arrived_at)

    Folder(work_dir.spark, f"{work_dir.path}/drops").create()
    target_files = log_with_targets.groupBy("target", "slot").agg(
        expr("unix_millis(max(arrived_at))")
    )
    run_concurrently(work_dir.spark, move_to_target, target_files.collect())
    work_dir.remove("slots")
    return f"{work_dir.path}/drops"
