"""Maintain a current-state establishments table by upserting each monthly drop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmbook.history.snapshots import list_months, get_latest_records
from firmbook.schemas import ESTABLISHMENT_COLUMNS, raw_schema
from firmbook.storage.versions import VersionedFolder

CURRENT_SCHEMA = f"cnpj string, first_mes string, last_mes string, gone boolean, {raw_schema('estabelecimento')}"


def upsert_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a monthly snapshot. Keys missing from it are soft-deleted with the `gone` flag."""
    return (
        current.alias("stored")
        .join(snapshot.alias("latest"), "cnpj", "full")
        .selectExpr(
            "cnpj",
            "coalesce(first_mes, mes) AS first_mes",
            "coalesce(mes, last_mes) AS last_mes",
            "mes IS NULL AS gone",
            *(
                f"if(mes IS NULL, stored.{c}, latest.{c}) AS {c}"
                for c in ESTABLISHMENT_COLUMNS
            ),
        )
    )


def merge_months(deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Merge all months after the last merged month, in order, and return the stored table.

    A full drop updates every row, so each month writes a complete new version of the table.
    """
    table = VersionedFolder(deliveries.sparkSession, table_dir)
    if latest := table.latest():
        deliveries = deliveries.filter(col("mes") > latest.label)
    for month in list_months(deliveries):
        snapshot = get_latest_records(deliveries.filter(col("mes") == month))
        table.write(upsert_snapshot(table.read(CURRENT_SCHEMA), snapshot), month)
    return table.read(CURRENT_SCHEMA)
