"""Read JSON Lines files as text, so malformed lines can be reported by file and line number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from firmbook.frames import exprs
from firmbook.sources.delimited import read_lines
from firmbook.storage.workspace import make_scratch_path

LINES_PER_FILE = 100_000


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, a 1-based `line_no` and `line` for all files under `folder`.

    Files are read in blocks. A first pass counts the lines per block to compute each block's
    starting line number.
    """
    lines = read_lines(spark, folder).withColumn(
        "position", monotonically_increasing_id()
    )
    block_keys = ["path", "volume", "block"]
    running_line_count = (
        "sum(size) OVER (PARTITION BY path ORDER BY length(volume), volume, block)"
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(*exprs("min(position) AS first", "count(*) AS size"))
        .selectExpr(*block_keys, f"{running_line_count} - size + 1 - first AS shift")
    )
    return lines.join(block_offsets, block_keys).selectExpr(
        "path", "position + shift AS line_no", "line"
    )


def restore_files(export_log: DataFrame) -> tuple[str, DataFrame]:
    """Restore logged export lines to JSON Lines files in a new workspace directory.

    Returns the directory and an index mapping (`file_no`, `line_no`) to `line_id`. File paths start
    with `file_no=`. Embedded newlines are replaced with tabs, which JSON treats the same way.
    """
    spark = export_log.sparkSession
    num_files = max(
        export_log.count() // LINES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    log_with_file_no = export_log.selectExpr(
        "*", f"pmod(xxhash64(line_id), {num_files}) AS file_no"
    )
    folder = make_scratch_path(spark, "json-lines")
    sorted_df = log_with_file_no.repartition(num_files, "file_no").sortWithinPartitions(
        "file_no", "line_id"
    )
    text_df = sorted_df.selectExpr("file_no", r"replace(line, '\n', '\t') AS value")
    text_df.write.partitionBy("file_no").text(folder)
    return folder, log_with_file_no.selectExpr(
        "file_no",
        "row_number() OVER (PARTITION BY file_no ORDER BY line_id) AS line_no",
        "line_id",
    )


def read_restored(folder: str, index: DataFrame) -> DataFrame:
    """Read `line_id` and `line` from the files written by `restore_files`."""
    lines = read_json_lines(index.sparkSession, folder).selectExpr(
        "bigint(regexp_extract(path, '^file_no=([0-9]+)')) AS file_no",
        "line_no",
        "line",
    )
    return lines.join(index, ["file_no", "line_no"]).select("line_id", "line")
