"""Query entry points that build models and reports from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.models import kpis, markets, reports
from firmbook.models.catalog import Models


def stage_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with cleaned names, integer codes and numeric share capital."""
    return Models.from_parquet(spark, data_dir)["stage_companies"]


def stage_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return establishments with full CNPJ, decoded status, parsed dates and cleaned contacts."""
    return Models.from_parquet(spark, data_dir)["stage_establishments"]


def stage_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners with decoded partner type, age band and document type."""
    return Models.from_parquet(spark, data_dir)["stage_partners"]


def stage_tax_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax regime records with typed flags and dates, and the current regime."""
    return Models.from_parquet(spark, data_dir)["stage_tax_regime"]


def stage_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity codes with their economic sector and technology flag."""
    return Models.from_parquet(spark, data_dir)["stage_activities"]


def stage_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities with their state, region and state capital flag."""
    return Models.from_parquet(spark, data_dir)["stage_municipalities"]


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or suspended headquarters enriched with company attributes."""
    return Models.from_parquet(spark, data_dir)["company_overview"]


def ownership_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's partner counts by type and age band."""
    return Models.from_parquet(spark, data_dir)["ownership_structure"]


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension for reporting tools."""
    return Models.from_parquet(spark, data_dir)["company_dimension"]


def company_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active companies with a sales score, segment and recommended action."""
    return Models.from_parquet(spark, data_dir)["company_segmentation"]


def market_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile of each city-sector market that meets the minimum size."""
    return Models.from_parquet(spark, data_dir)["market_distribution"]


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's sector concentration (HHI) and national share of active companies."""
    return markets.market_concentration(company_overview(spark, data_dir))


def sector_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location quotient (actual / expected company count) by city and sector."""
    return markets.sector_specialization(company_overview(spark, data_dir))


def market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market comparison metrics by state and sector."""
    return markets.market_indicators(company_overview(spark, data_dir))


def market_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state markets with an opportunity score, rank and entry strategy."""
    return Models.from_parquet(spark, data_dir)["market_opportunities"]


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier-robust capital percentiles by state and sector. Exact, despite the name."""
    return markets.capital_percentiles(company_overview(spark, data_dir))


def kpi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard aggregates at their finest grain."""
    return kpis.kpi_cells(company_overview(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs at national, regional and sector level."""
    return Models.from_parquet(spark, data_dir)["kpi_dashboard"]


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sales prospects that have an email address."""
    return reports.top_prospects(company_segmentation(spark, data_dir))


def high_potential_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all companies in the high-potential segment, with or without an email address."""
    return reports.high_potential_prospects(company_segmentation(spark, data_dir))


def top_prospects_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sales prospects per city."""
    return reports.top_prospects_per_city(company_segmentation(spark, data_dir))


def best_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist of markets for expansion."""
    return reports.best_markets(market_opportunities(spark, data_dir))


def kpi_national_vs_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national and regional headline KPIs for comparison."""
    return reports.national_vs_regional(kpi_dashboard(spark, data_dir))


def tech_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of technology companies in states that meet the minimum company count."""
    return reports.tech_by_state(company_overview(spark, data_dir))
