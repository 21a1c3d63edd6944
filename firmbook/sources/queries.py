"""Queries on delivered files. Each reads the `drop_records` delivery log from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.sources import delivery_log, listings
from firmbook.sources.delimited import DelimitedFiles, read_lines
from firmbook.sources.records import MONTH_FROM_PATH_SQL
from firmbook.sources.tables import Tables
from firmbook.storage.versions import VersionedFolder
from firmbook.storage.workspace import make_scratch_path


def _read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir)["drop_records"]


def summarize_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and bytes per month and table, to check drops for completeness."""
    return delivery_log.build_file_catalog(_read_delivery_log(spark, data_dir))


def read_establishment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the establishment files for all months and parse them into their 30 columns."""
    table = "estabelecimento"
    drops_dir = delivery_log.restore_files(
        delivery_log.filter_by_tables(_read_delivery_log(spark, data_dir), table)
    )
    accepted_df = DelimitedFiles(read_lines(spark, drops_dir), [table]).accepted(table)
    return accepted_df.selectExpr(f"{MONTH_FROM_PATH_SQL} AS mes", "* EXCEPT (path)")


def quarantine_malformed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records with the wrong field count, across all months."""
    quarantine = VersionedFolder(
        spark, output_dir or make_scratch_path(spark, "quarantine")
    )
    return quarantine.write(
        delivery_log.get_rejected_records(_read_delivery_log(spark, data_dir))
    )


def archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive links in each month's download listings."""
    return listings.extract_archive_links(_read_delivery_log(spark, data_dir))
