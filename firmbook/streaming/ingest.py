"""Ingest delivered files as they arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmbook.frames import exprs, run_concurrently, union_all
from firmbook.plans.ingest import QUARANTINE
from firmbook.schemas import COLUMNS, raw_schema
from firmbook.sources import records
from firmbook.sources.delimited import (
    TEXT_OPTIONS,
    DelimitedFiles,
    list_files_by_table,
    with_source_file,
)
from firmbook.storage.appends import AppendTable
from firmbook.storage.workspace import Scratch
from firmbook.streaming.job import StreamJob
from firmbook.streaming.replay import MAX_BATCH_BYTES

logger = logging.getLogger(__name__)


def read_line_stream(
    spark: SparkSession, drops_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving in the monthly directories, oldest file first.

    Each micro-batch contains the files that fit in `batch_bytes`, or a single larger file.

    Raises:
        ValueError: If a table's file has a name that Spark would not read.
    """
    files_by_table = list_files_by_table(spark, drops_dir)
    logger.info(
        "%d files of tables in %s", sum(map(len, files_by_table.values())), drops_dir
    )
    # The default maxFileAge would ignore files more than a week older than the newest one.
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return with_source_file(reader.text(drops_dir), drops_dir)


class FileIngestion(StreamJob):
    """Append records from `read_line_stream` to their tables or the quarantine, by month."""

    def _stored(self, name: str) -> AppendTable:
        is_raw_table = name != QUARANTINE
        schema = (
            f"path string, {raw_schema(name)}"
            if is_raw_table
            else records.REJECTED_SCHEMA
        )
        return AppendTable(
            self.spark, f"{self.folder}/{name}", f"{schema}, mes string", "mes"
        )

    def _hold(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Cache the batch, since writing it out would lose the line order within each block."""
        return batch_df.persist()

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        try:
            presence_df = batch_df.agg(
                *exprs(*(f"bool_or({records.feeds(t)}) AS {t}" for t in COLUMNS))
            )
            if tables := [
                table
                for table, present in presence_df.first().asDict().items()
                if present
            ]:
                self._append(DelimitedFiles(batch_df, tables), tables, label)
        finally:
            batch_df.unpersist()

    def _append(self, files: DelimitedFiles, tables: list[str], label: str) -> None:
        def append_to_table(name: str) -> None:
            records_df = (
                files.rejected() if name == QUARANTINE else files.accepted(name)
            )
            with_month_df = records_df.selectExpr(
                "*", f"{records.MONTH_FROM_PATH_SQL} AS mes"
            )
            self._stored(name).append(with_month_df, label)

        run_concurrently(self.spark, append_to_table, [*tables, QUARANTINE])
        files.release()

    def table(self, name: str) -> DataFrame:
        """Return a table's accepted rows, including `path` and `mes`."""
        return self._stored(name).read()

    def rejected(self) -> DataFrame:
        """Return the quarantined records, including `mes`."""
        return self._stored(QUARANTINE).read()

    def result(self) -> DataFrame:
        """Count accepted records, rejected records and distinct companies per month and table."""
        accepted_dfs = (
            self.table(name).withColumn("table_name", lit(name)) for name in COLUMNS
        )
        return (
            union_all([*accepted_dfs, self.rejected()])
            .groupBy("mes", "table_name")
            .agg(
                *exprs(
                    "count(*) - count(reason) AS accepted",
                    "count(reason) AS rejected",
                    "count(DISTINCT cnpj_basico) AS companies",
                )
            )
        )
