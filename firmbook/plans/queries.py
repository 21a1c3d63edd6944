"""Batch job entry points. Each reads a directory of Parquet tables and returns what it wrote.

Output is written to `output_dir`, which defaults to a new scratch directory in the workspace.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmbook.documents import assembly, lookup
from firmbook.documents.json_text import serialize_documents
from firmbook.frames import (
    create_empty_df,
    exprs,
    create_local_df,
    run_concurrently,
    union_all,
)
from firmbook.history import snapshots
from firmbook.models.catalog import Models
from firmbook.plans import (
    analytics,
    export,
    ingest,
    integrity,
    merge,
    publish,
    release,
    validate,
)
from firmbook.plans.archive import MANIFEST, Archive
from firmbook.plans.mirror import UPDATE_SCHEMA, Mirror
from firmbook.schemas import REGISTRY_TABLES
from firmbook.settings import DEFAULT_SETTINGS, Settings
from firmbook.sources import delivery_log
from firmbook.sources.delimited import escape_hidden_path
from firmbook.sources.tables import Tables
from firmbook.storage.workspace import Scratch, make_scratch_path

logger = logging.getLogger(__name__)

INGEST_SUMMARY_SCHEMA = (
    "mes string, table_name string, cnpj_prefix string,"
    " row_count bigint, null_fields bigint, characters bigint"
)
ARCHIVE_SUMMARY_SCHEMA = (
    "total bigint, archived bigint, json_bytes bigint,"
    " last_updated string, zip_size bigint, zip_url string, zip_md5checksum string"
)

# The market reports' key and sort columns, plus total share capital.
REPORT_SUMMARY_COLUMNS = (
    "mart",
    "posicao",
    "segmento",
    "geografia",
    "regiao",
    "uf",
    "municipio_nome",
    "is_capital",
    "setor_economico",
    "total_empresas",
    "total_empresas_ativas",
    "empresas_qualificadas",
    "score_oportunidade",
    "capital_social_total",
)


def _read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir)["drop_records"]


def _ingest_logged_drops(
    spark: SparkSession, data_dir: str, stores_dir: str
) -> dict[str, Tables]:
    """Ingest the logged drops concurrently, into one subdirectory per month."""
    log_df = _read_delivery_log(spark, data_dir)
    with delivery_log.restored_files(log_df) as drops_dir:

        def ingest_month(month: str) -> tuple[str, Tables]:
            drop_dir = f"{drops_dir}/{escape_hidden_path(month)}"
            return (
                month,
                ingest.ingest_drop(spark, drop_dir, f"{stores_dir}/{month}").tables,
            )

        return dict(run_concurrently(spark, ingest_month, delivery_log.months(log_df)))


def _prepare_releases(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[release.PreparedMonth]:
    """Prepare a release for each logged drop concurrently and return them in chronological order."""
    log_df = _read_delivery_log(spark, data_dir)
    with delivery_log.restored_files(log_df) as drops_dir:

        def prepare_release(month: str) -> release.PreparedMonth:
            drop_dir = f"{drops_dir}/{escape_hidden_path(month)}"
            return release.prepare_month(spark, month, drop_dir, output_dir)

        return run_concurrently(spark, prepare_release, delivery_log.months(log_df))


def ingest_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every logged drop from its files and return statistics for each stored partition."""
    tables_by_month = _ingest_logged_drops(
        spark, data_dir, output_dir or make_scratch_path(spark, "tables")
    )
    summary_dfs = (
        ingest.partition_summary(tables).withColumn("mes", lit(month))
        for month, tables in tables_by_month.items()
    )
    return union_all([create_empty_df(spark, INGEST_SUMMARY_SCHEMA), *summary_dfs])


def validate_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every logged drop and run all data tests. Tests on a missing table do not pass."""
    output_dir = output_dir or make_scratch_path(spark, "validation")
    _ingest_logged_drops(spark, data_dir, f"{output_dir}/tables")
    return validate.validate_drops(
        spark, f"{output_dir}/tables", f"{output_dir}/failures"
    )


def monthly_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the logged drops sequentially and return each month's metrics."""
    prepared_months = _prepare_releases(
        spark, data_dir, output_dir or make_scratch_path(spark, "releases")
    )
    return create_local_df(
        spark, map(release.release_prepared, prepared_months), release.REPORT_SCHEMA
    )


def mirror_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the logged drops sequentially, sync a mirror after each, and return the sync metrics."""
    output_dir = output_dir or make_scratch_path(spark, "mirrored")
    mirror = Mirror(spark, f"{output_dir}/mirror")
    updates = []
    for prepared in _prepare_releases(spark, data_dir, f"{output_dir}/releases"):
        release.release_prepared(prepared)
        updates.append(
            {"mes": prepared.month} | mirror.update(f"{output_dir}/releases/{MANIFEST}")
        )
    return create_local_df(spark, updates, f"mes string, {UPDATE_SCHEMA}")


def export_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as JSON Lines, partitioned by key prefix."""
    json_export = export.JsonExport(
        spark, output_dir or make_scratch_path(spark, "export")
    )
    json_export.write(Tables.from_parquet(spark, data_dir))
    return json_export.read()


def export_one_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "07",
) -> DataFrame:
    """Write the tables partitioned by prefix, then export one prefix, reading only its partitions."""
    output_dir = output_dir or make_scratch_path(spark, "export")
    table_names = [*REGISTRY_TABLES, "natureza", "municipio", "qualificacao"]
    tables = Tables.from_parquet(spark, data_dir)
    stored_tables = ingest.store_tables(tables, table_names, f"{output_dir}/tables")
    json_export = export.JsonExport(spark, f"{output_dir}/export")
    json_export.rebuild_prefix(stored_tables, prefix)
    return json_export.read().filter(col("cnpj_prefix") == prefix)


def export_ranked_prospects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every segmented company to CSV files, highest-ranked prospect first."""
    segmentation_df = Models.from_parquet(spark, data_dir)["company_segmentation"]
    output_dir = output_dir or make_scratch_path(spark, "ranking")
    return export.export_ranked_prospects(segmentation_df, output_dir)


def export_market_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the two market marts and the dashboard to CSV files, each in its own sort order."""
    tables = Tables.from_parquet(spark, data_dir)
    reports = export.export_market_reports(
        tables, output_dir or make_scratch_path(spark, "reports")
    )
    report_dfs = (df.withColumn("mart", lit(name)) for name, df in reports.items())
    return union_all(report_dfs).select(*REPORT_SUMMARY_COLUMNS)


def lookup_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the documents for all keys in the request log in one batch, flagging keys not found."""
    tables = Tables.from_parquet(spark, data_dir)
    scratch = Scratch(spark, "requested-keys")
    keys_df = scratch.save(lookup.requested_keys(tables["key_lookups"]))
    results_df = lookup.look_up(tables, keys_df, scratch)
    exported_df = export.export_lookup_results(
        results_df, output_dir or make_scratch_path(spark, "answers")
    )
    scratch.keep_only()
    return exported_df


def _publish_monthly_documents(
    tables: Tables, output_dir: str | None
) -> publish.PublishedStore:
    spark = tables.spark
    store = publish.PublishedStore(
        spark, output_dir or make_scratch_path(spark, "published")
    )
    documents_df = snapshots.monthly_documents(tables["estabelecimento_mensal"], tables)
    publish.publish_months(documents_df, store)
    return store


def publish_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly documents incrementally and return those published in each month."""
    return _publish_monthly_documents(
        Tables.from_parquet(spark, data_dir), output_dir
    ).publications()


def fetch_published_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly documents, then look up the requested keys using only the store."""
    tables = Tables.from_parquet(spark, data_dir)
    scratch = Scratch(spark, "fetched")
    keys_df = scratch.save(lookup.requested_keys(tables["key_lookups"]).select("cnpj"))
    results_df, metrics = scratch.save_measured(
        _publish_monthly_documents(tables, output_dir).fetch(keys_df),
        "count_if(NOT found) AS missing",
    )
    scratch.keep_only(results_df)
    logger.info("keys never published: %d", metrics["missing"])
    return results_df


def upsert_hash_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged export runs into the hash state and return the state."""
    state = publish.HashState(
        spark, output_dir or make_scratch_path(spark, "hash-state")
    )
    publish.apply_export_runs(
        Tables.from_parquet(spark, data_dir)["export_lines"], state
    )
    return state.read()


def integrity_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = integrity.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Publish the previous month, then check a sample for staleness against the latest snapshot."""
    tables = Tables.from_parquet(spark, data_dir)
    snapshots_df = tables["estabelecimento_mensal"]
    months = snapshots.list_months(snapshots_df)
    store = publish.PublishedStore(
        spark, output_dir or make_scratch_path(spark, "published")
    )
    for previous_month in months[-2:-1]:
        previous_df = snapshots_df.filter(col("mes") == previous_month)
        store.publish(snapshots.monthly_documents(previous_df, tables), previous_month)
    latest_df = snapshots.get_latest_records(
        snapshots_df.filter(col("mes").isin(months[-1:]))
    )
    current_tables = tables.replacing(estabelecimento=latest_df)
    return integrity.check_sample(current_tables, store, sample_size, seed)


def integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the previous drop's documents, then compare them with the latest drop by key."""
    log_df = _read_delivery_log(spark, data_dir)
    months = delivery_log.months(log_df)

    def build_documents(month: str) -> DataFrame:
        return serialize_documents(
            assembly.documents(delivery_log.load_month_tables(log_df, month))
        )

    store = publish.PublishedStore(
        spark, output_dir or make_scratch_path(spark, "published")
    )
    for previous_month in months[-2:-1]:
        store.publish(build_documents(previous_month), previous_month)
    return integrity.audit(build_documents(max(months, default="")), store)


def archive_with_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bulk download archive and return its manifest with the actual row and byte counts."""
    tables = Tables.from_parquet(spark, data_dir)
    archive = Archive(spark, output_dir or make_scratch_path(spark, "archive"))
    archive.write(
        serialize_documents(assembly.documents(tables)),
        tables["estabelecimento"].count(),
    )
    stats_df = archive.read().agg(
        *exprs(
            "count(*) AS archived", "coalesce(sum(octet_length(json)), 0) AS json_bytes"
        )
    )
    summary = archive.manifest() | stats_df.first().asDict()
    return create_local_df(spark, [summary], ARCHIVE_SUMMARY_SCHEMA)


def merge_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the monthly drops into one table with the latest record for each establishment."""
    snapshots_df = Tables.from_parquet(spark, data_dir)["estabelecimento_mensal"]
    return merge.merge_months(
        snapshots_df, output_dir or make_scratch_path(spark, "establishments")
    )


def build_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    select: Collection[str] | None = None,
) -> DataFrame:
    """Build the selected analytics models (all by default) and return their row counts."""
    tables = Tables.from_parquet(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "models")
    return analytics.build_summary(
        analytics.build_models(tables, output_dir, settings, select)
    )


def drop_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the marts from the latest logged drop's raw files and return the dashboard."""
    output_dir = output_dir or make_scratch_path(spark, "marts")
    log_df = _read_delivery_log(spark, data_dir)
    if months := delivery_log.months(log_df):
        with delivery_log.restored_files(
            delivery_log.filter_by_month(log_df, months[-1])
        ) as drops_dir:
            drop_dir = f"{drops_dir}/{escape_hidden_path(months[-1])}"
            models = analytics.build_from_drop(spark, drop_dir, output_dir)
    else:
        models = analytics.build_models(
            Tables.from_frames(spark), f"{output_dir}/models"
        )
    return models["kpi_dashboard"].drop("data_analise")
