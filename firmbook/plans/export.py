"""Exports for non-Spark consumers: JSON Lines partitioned by key prefix, and sorted CSV reports."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmbook.documents.assembly import documents
from firmbook.documents.json_text import serialize_documents, extract_document_key
from firmbook.frames import create_empty_df, run_concurrently, union_all
from firmbook.functions.keys import extract_key_prefix
from firmbook.models.catalog import Models
from firmbook.models.reports import REPORT_ORDERS, number_report_rows, ranked_prospects
from firmbook.sources.tables import Tables
from firmbook.storage.files import Folder
from firmbook.storage.versions import Version, VersionedFolder, parquet_writer
from firmbook.storage.workspace import Scratch

logger = logging.getLogger(__name__)

# RFC 4180 quoting, without trimming. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip is not splittable, so a large prefix partition is written as several files.
LINES_PER_FILE = 200_000


class JsonExport:
    """An export of all documents as UTF-8 JSON Lines, partitioned by key prefix.

    A full export writes an unlabelled version of the folder. Rebuilding a prefix writes a newer
    version, labelled with that prefix, which supersedes only that partition.

    Every line repeats all field names, so the files are gzipped unless `compression` is `none`.
    Compressed and uncompressed versions are read the same way.
    """

    def __init__(self, spark: SparkSession, export_dir: str, compression: str = "gzip"):
        self.spark = spark
        self.compression = compression
        self.versions = VersionedFolder(spark, export_dir)

    def write(self, tables: Tables) -> None:
        """Overwrite the full export in a single job, which fails if any prefix fails."""
        self._write(tables, label="")

    def rebuild_prefix(self, stored_tables: Tables, prefix: str) -> None:
        """Overwrite one prefix, reading only its partition from each of the four stored tables."""
        if not re.fullmatch("[0-9A-Za-z]{2}", prefix):
            raise ValueError(f"a prefix is two digits or letters, not {prefix!r}")
        self._write(
            stored_tables.narrowed(lambda df: df.filter(f"cnpj_prefix = '{prefix}'")),
            prefix,
        )

    def _write(self, tables: Tables, label: str) -> None:
        lines = serialize_documents(documents(tables)).selectExpr(
            "json", f"{extract_key_prefix('cnpj')} AS cnpj_prefix"
        )
        writer = lines.hint("rebalance", "cnpj_prefix").write.format("text")
        writer.options(compression=self.compression, maxRecordsPerFile=LINES_PER_FILE)
        self.versions.commit(writer.partitionBy("cnpj_prefix"), label)

    def read(self) -> DataFrame:
        """Read `cnpj`, `cnpj_prefix` and `json` from the latest version of each prefix."""
        version_dfs, rebuilt_prefixes = [], []
        for version in self.versions.newest_first():
            if version.label in rebuilt_prefixes:
                continue
            version_dfs.append(
                self._lines_of(version).filter(
                    ~col("cnpj_prefix").isin(rebuilt_prefixes)
                )
            )
            if not version.label:
                break
            rebuilt_prefixes.append(version.label)
        if not version_dfs:
            raise FileNotFoundError(
                f"nothing has been exported to {self.versions.folder.path}"
            )
        return union_all(version_dfs).selectExpr(
            f"{extract_document_key('value')} AS cnpj", "cnpj_prefix", "value AS json"
        )

    def _lines_of(self, version: Version) -> DataFrame:
        schema = "value string, cnpj_prefix string"
        if any("=" in name for name in Folder(self.spark, version.path).names()):
            return self.spark.read.schema(schema).text(version.path)
        return create_empty_df(self.spark, schema)


def export_lookup_results(results: DataFrame, output_dir: str) -> DataFrame:
    """Write key lookup results as Parquet partitioned by `found`, and read them back."""
    spark = results.sparkSession
    writer = parquet_writer(results.sortWithinPartitions("found", "cnpj")).partitionBy(
        "found"
    )
    version = VersionedFolder(spark, output_dir).commit(writer)
    stored_df = (
        spark.read.schema(results.schema).parquet(version.path).select(results.columns)
    )
    if missing_count := stored_df.filter("NOT found").count():
        logger.info(
            "keys not found: %d; see %s/found=false", missing_count, version.path
        )
    return stored_df


def export_csv(sorted_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite a folder's CSV files and read them back. File name order preserves row order."""
    spark = sorted_df.sparkSession
    writer = sorted_df.write.format("csv").options(**CSV_OPTIONS)
    version = VersionedFolder(spark, output_dir).commit(writer)
    # The reader parses quoted empty strings as null unless nullValue is set to an unused sentinel.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.schema(sorted_df.schema).csv(version.path)


def export_ranked_prospects(segmentation: DataFrame, output_dir: str) -> DataFrame:
    """Export the full segmentation as CSV, sorted by sales priority."""
    return export_csv(ranked_prospects(segmentation), output_dir)


def export_market_reports(tables: Tables, output_dir: str) -> dict[str, DataFrame]:
    """Export each market report as CSV to a subfolder named after the report."""
    models = Models(tables)
    scratch = Scratch(tables.spark, "overview")
    models["company_overview"] = scratch.save(models["company_overview"])

    def export_report(name: str) -> tuple[str, DataFrame]:
        return name, export_csv(
            number_report_rows(name, models[name]), f"{output_dir}/{name}"
        )

    exported = dict(run_concurrently(tables.spark, export_report, REPORT_ORDERS))
    scratch.keep_only()
    return exported
