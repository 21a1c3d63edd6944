"""Ingest the delimited files of a data drop into Parquet tables."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmbook.frames import create_empty_df, exprs, run_concurrently, union_all
from firmbook.functions.keys import extract_key_prefix
from firmbook.schemas import COLUMNS, REGISTRY_TABLES, raw_schema
from firmbook.sources import records
from firmbook.sources.delimited import DelimitedFiles, list_files_by_table, read_lines
from firmbook.sources.tables import Tables
from firmbook.storage.files import Folder
from firmbook.storage.versions import VersionedFolder, parquet_writer

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"

# Label of the empty version that replaces a table whose files were removed from the drop.
_WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class IngestedDrop:
    """The result of ingesting a drop. `delivery` is a fingerprint of its source files."""

    delivery: str
    tables: Tables
    rejected: DataFrame


def store_table(df: DataFrame, table: str, store_dir: str, label: str = "") -> None:
    """Write a raw table: registry tables partitioned by key prefix, lookup tables as one file.

    The rebalance hint lets Spark split large prefixes across tasks and coalesce small ones. Each
    file is sorted by key, so a lookup for one company can skip most of it.
    """
    df = df.selectExpr(*COLUMNS[table])
    if table in REGISTRY_TABLES:
        prefixed_df = df.selectExpr(
            "*", f"{extract_key_prefix('cnpj_basico')} AS cnpj_prefix"
        )
        rebalanced_df = prefixed_df.hint("rebalance", "cnpj_prefix")
        sorted_df = rebalanced_df.sortWithinPartitions("cnpj_prefix", "cnpj_basico")
        writer = parquet_writer(sorted_df).partitionBy("cnpj_prefix")
    else:
        writer = parquet_writer(df.coalesce(1))
    VersionedFolder(df.sparkSession, f"{store_dir}/{table}").commit(writer, label)


def store_tables(tables: Tables, names: list[str], store_dir: str) -> Tables:
    """Write tables already loaded as DataFrames, using the same layout as an ingested drop."""
    dfs = {name: tables[name] for name in names}
    run_concurrently(
        tables.spark, lambda name: store_table(dfs[name], name, store_dir), names
    )
    return Tables.from_store(tables.spark, store_dir)


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def _fingerprint_table_files(spark: SparkSession, drop_dir: str) -> dict[str, str]:
    """Hash each delivered table's file names, sizes and timestamps without opening the files."""
    return {
        table: _digest(files)
        for table, files in list_files_by_table(spark, drop_dir).items()
    }


def list_delivered_tables(spark: SparkSession, store_dir: str) -> list[str]:
    """List the tables that had source files in the ingested drop, even if those were empty."""
    latest_versions = {
        table: VersionedFolder(spark, f"{store_dir}/{table}").latest()
        for table in COLUMNS
    }
    return [
        table
        for table, version in latest_versions.items()
        if version and version.label != _WITHDRAWN
    ]


def ingest_drop(spark: SparkSession, drop_dir: str, store_dir: str) -> IngestedDrop:
    """Ingest table files found recursively under `drop_dir`, and quarantine bad records.

    Tables already ingested from the same files are skipped. Tables that were partially written or
    have late-arriving files are rewritten. Tables whose files have since been removed are replaced
    with an empty version.

    Raises:
        FileNotFoundError: If no file belongs to any table.
        ValueError: If a table's file has a name that would prevent Spark from reading it.
    """
    fingerprints = (
        _fingerprint_table_files(spark, drop_dir)
        if Folder(spark, drop_dir).names()
        else {}
    )
    if not fingerprints:
        raise FileNotFoundError(f"no registry files in {drop_dir}")
    delivered_tables = list(fingerprints)
    for table in COLUMNS:
        if table not in delivered_tables:
            logger.warning("no files for table %s in %s; skipped", table, drop_dir)
    for table in list_delivered_tables(spark, store_dir):
        if table not in delivered_tables:
            store_table(
                create_empty_df(spark, raw_schema(table)), table, store_dir, _WITHDRAWN
            )
    fingerprints[QUARANTINE] = _digest(fingerprints)

    quarantine = VersionedFolder(spark, f"{store_dir}/{QUARANTINE}")
    pending = [
        name
        for name, digest in fingerprints.items()
        if not VersionedFolder(spark, f"{store_dir}/{name}").is_at(digest)
    ]
    if pending:
        logger.info("ingesting %s from %s", ", ".join(pending), drop_dir)
        tables_to_scan = delivered_tables if QUARANTINE in pending else pending
        files = DelimitedFiles(read_lines(spark, drop_dir), tables_to_scan)

        def write_output(name: str) -> None:
            if name == QUARANTINE:
                quarantine.commit(parquet_writer(files.rejected()), fingerprints[name])
            else:
                store_table(files.accepted(name), name, store_dir, fingerprints[name])

        run_concurrently(spark, write_output, pending)
        files.release()
    stored_tables = Tables.from_store(spark, store_dir)
    return IngestedDrop(
        fingerprints[QUARANTINE],
        stored_tables,
        quarantine.read(records.REJECTED_SCHEMA),
    )


def partition_summary(stored_tables: Tables) -> DataFrame:
    """Count rows, null fields and characters in each partition of each stored table."""

    def compute_row_metrics(table: str) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in COLUMNS[table]
        )
        return stored_tables[table].selectExpr(
            f"'{table}' AS table_name",
            (
                "cnpj_prefix"
                if table in REGISTRY_TABLES
                else "string(NULL) AS cnpj_prefix"
            ),
            f"{null_count_expr} AS null_fields",
            f"length(concat_ws('', {', '.join(COLUMNS[table])})) AS characters",
        )

    aggregations = exprs(
        "count(*) AS row_count",
        "sum(null_fields) AS null_fields",
        "sum(characters) AS characters",
    )
    return (
        union_all(map(compute_row_metrics, COLUMNS))
        .groupBy("table_name", "cnpj_prefix")
        .agg(*aggregations)
    )
