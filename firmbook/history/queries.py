"""Change analysis queries over a directory of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmbook.frames import create_empty_df
from firmbook.history import changes, snapshots
from firmbook.models.catalog import Models
from firmbook.sources import delivery_log
from firmbook.sources.tables import Tables
from firmbook.storage.workspace import Scratch, materialize

logger = logging.getLogger(__name__)


def _read_monthly_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir)["estabelecimento_mensal"]


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each establishment and month, after all corrections."""
    return snapshots.get_latest_records(_read_monthly_establishments(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short hash of each monthly document, the only state change detection needs."""
    tables = Tables.from_parquet(spark, data_dir)
    fingerprints = snapshots.compute_monthly_fingerprints(
        tables["estabelecimento_mensal"], tables
    )
    return changes.with_first_month(fingerprints)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's change in the latest drop and log the count per change type."""
    tables = Tables.from_parquet(spark, data_dir)
    deliveries = tables["estabelecimento_mensal"]
    last_two_months = snapshots.list_months(deliveries)[-2:]
    recent = deliveries.filter(col("mes").isin(last_two_months))
    classified, counts = Scratch(spark, "changes").save_measured(
        changes.classify(
            snapshots.compute_monthly_fingerprints(recent, tables), last_two_months
        ),
        *(f"count_if(change = '{kind}') AS {kind}" for kind in changes.CHANGE_TYPES),
    )
    logger.info("documents by change: %s", counts)
    return classified


def monthly_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and removed documents per drop to show publication volume."""
    tables = Tables.from_parquet(spark, data_dir)
    deliveries = tables["estabelecimento_mensal"]
    fingerprints = snapshots.compute_monthly_fingerprints(deliveries, tables)
    return changes.summarize_changes(fingerprints, snapshots.list_months(deliveries))


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each establishment's status, activity, city and email."""
    return changes.versions(_read_monthly_establishments(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments by month and status transition."""
    return changes.count_status_transitions(
        _read_monthly_establishments(spark, data_dir)
    )


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishment relocations between cities, which affect sales territories."""
    return changes.count_relocations(_read_monthly_establishments(spark, data_dir))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month changes per column, reporting whitespace-only changes separately."""
    return changes.count_field_changes(_read_monthly_establishments(spark, data_dir))


def partner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners who joined or left each company, by month."""
    log = Tables.from_parquet(spark, data_dir)["drop_records"]
    memberships = changes.partner_seats(delivery_log.get_accepted_rows(log, "socio"))
    return changes.detect_partner_changes(materialize(memberships, "partner-seats"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by month and sales segment transition."""
    log = Tables.from_parquet(spark, data_dir)["drop_records"]
    segmentations = {
        month: Models(delivery_log.load_month_tables(log, month))[
            "company_segmentation"
        ]
        for month in delivery_log.months(log)
    }
    if not segmentations:
        schema = "mes string, from_segment string, to_segment string, companies bigint"
        return create_empty_df(spark, schema)
    return changes.count_segment_transitions(segmentations)
