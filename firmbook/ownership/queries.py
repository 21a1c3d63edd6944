"""Ownership queries over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.models.catalog import Models
from firmbook.models.queries import stage_partners
from firmbook.ownership import graph, identities, partners


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners in more than one company, with the total capital of those companies."""
    models = Models.from_parquet(spark, data_dir)
    return partners.build_portfolios(
        models["stage_partners"], models["stage_companies"]
    )


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct partners per market, per state and nationwide."""
    models = Models.from_parquet(spark, data_dir)
    return partners.estimate_partners_per_market(
        models["company_overview"], models["stage_partners"]
    )


def resolve_partner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partner rows to people by best-effort matching on masked ID numbers and names."""
    models = Models.from_parquet(spark, data_dir)
    return identities.resolve_identities(
        models["stage_partners"], models["stage_establishments"]
    )


def ownership_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-to-company ownership links with their start dates."""
    models = Models.from_parquet(spark, data_dir)
    return graph.build_links_with_owner_flag(
        models["stage_partners"], models["stage_companies"]
    )


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of related companies that count as one sales account and one credit risk."""
    return graph.find_economic_groups(stage_partners(spark, data_dir))


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's top-level holding companies, at any depth."""
    return graph.ultimate_owners(stage_partners(spark, data_dir))


def consolidated_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each top-level holding company, including all of its subsidiaries."""
    models = Models.from_parquet(spark, data_dir)
    return graph.consolidate_holdings(
        models["stage_partners"],
        models["stage_companies"],
        models["stage_establishments"],
    )


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ownership cycles, which obscure who controls a company."""
    return graph.rings(stage_partners(spark, data_dir))


def indirect_foreign_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with foreign capital, held directly or through other companies."""
    return graph.trace_foreign_ownership(stage_partners(spark, data_dir))


def owner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's direct and indirect influence over the ownership graph."""
    return graph.compute_influence(stage_partners(spark, data_dir))
