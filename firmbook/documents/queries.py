"""Queries that build documents and their components from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents import assembly, cards, cleaning, json_text
from firmbook.sources import json_lines
from firmbook.sources.tables import Tables


def establishment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested, public-facing document for each establishment."""
    return assembly.documents(Tables.from_parquet(spark, data_dir))


def partner_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sorted partner list, with codes mapped to labels."""
    return assembly.build_partner_lists(Tables.from_parquet(spark, data_dir))


def phone_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each establishment row's two phone numbers and fax number into one array."""
    return Tables.from_parquet(spark, data_dir)["estabelecimento"].selectExpr(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", f"{assembly.phones_expr()} AS telefones"
    )


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat, display-ready summary of each document."""
    return cards.build_summary_cards(Tables.from_parquet(spark, data_dir))


def _read_exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    export_log = Tables.from_parquet(spark, data_dir)["export_lines"]
    return json_lines.read_restored(*json_lines.restore_files(export_log))


def clean_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported line's validation status, plus its key and canonical JSON if valid."""
    return cleaning.clean_lines(_read_exported_lines(spark, data_dir))


def partners_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the partner lists of the exported documents into one row per partner."""
    partners = json_text.explode_partners(
        cleaning.get_valid_documents(_read_exported_lines(spark, data_dir))
    )
    return partners.selectExpr(
        "line_id", "partner_no", "cnpj", "razao_social", *assembly.PARTNER_FIELDS
    )
