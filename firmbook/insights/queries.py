"""Market research queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.insights import activities, contacts, demand, lifecycle, names, shells
from firmbook.models.catalog import Models
from firmbook.sources.tables import Tables


def activity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments and companies per activity, whether primary or secondary."""
    models = Models.from_parquet(spark, data_dir)
    return activities.reach(models["stage_establishments"], models["stage_activities"])


def activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring activities to identify cross-sell prospects."""
    models = Models.from_parquet(spark, data_dir)
    return activities.pairs(models["stage_establishments"], models["stage_activities"])


def branch_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the geographic coverage and main state of each multi-establishment company."""
    return lifecycle.compute_branch_footprint(
        Models.from_parquet(spark, data_dir)["stage_establishments"]
    )


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly openings, closures and the running total of establishments per state."""
    models = Models.from_parquet(spark, data_dir)
    return lifecycle.count_openings_and_closures(models["stage_establishments"])


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company survival rates by founding year and sector."""
    models = Models.from_parquet(spark, data_dir)
    return lifecycle.compute_cohort_survival(
        models["stage_establishments"], models["stage_activities"]
    )


def tax_regime_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly membership in the two simplified tax regimes."""
    return lifecycle.tax_regime_stock(
        Models.from_parquet(spark, data_dir)["stage_tax_regime"]
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared contacts to exclude from campaigns because they belong to intermediaries."""
    establishments = Tables.from_parquet(spark, data_dir)["estabelecimento"]
    return contacts.shared(contacts.contacts(establishments))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names within a city: re-registrations, sister companies or imitators."""
    models = Models.from_parquet(spark, data_dir)
    return names.find_similar_names(
        models["stage_companies"], models["stage_establishments"]
    )


def shell_company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's shell company risk score and the signals behind it."""
    return shells.compute_shell_scores(Models.from_parquet(spark, data_dir))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's key as digits and in the standard mask, with a validity flag."""
    requests = Tables.from_parquet(spark, data_dir)["key_lookups"]
    return demand.normalize_request_keys(
        requests.select("request_id", "key_text").distinct()
    )


def frequent_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys whose documents should stay cached."""
    return demand.find_frequent_keys(
        Tables.from_parquet(spark, data_dir)["key_lookups"]
    )


def suggest_key_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered keys as likely corrections for each mistyped key."""
    tables = Tables.from_parquet(spark, data_dir)
    return demand.suggest_corrections(tables["key_lookups"], tables["estabelecimento"])


def lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail latency by cache status."""
    return demand.compute_latency_percentiles(
        Tables.from_parquet(spark, data_dir)["key_lookups"]
    )
