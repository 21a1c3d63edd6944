"""Query entry points that run the statistical models on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.learning import forecast, outcomes, profiles, sectors
from firmbook.models import reports
from firmbook.models.catalog import Models


def closure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted early-closure risk and actual outcome for held-out companies."""
    return outcomes.predict_closure_risk(Models.from_parquet(spark, data_dir))


def branch_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted branch-opening probability and actual outcome for held-out companies."""
    return outcomes.predict_branch_growth(Models.from_parquet(spark, data_dir))


def openings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's openings in the last full year from the prior years."""
    models = Models.from_parquet(spark, data_dir)
    last_year = models.settings.as_of.year - 1
    return forecast.forecast_openings(models["stage_establishments"], last_year)


def sector_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector of unclassified and held-out companies from their names."""
    return sectors.predict_sector_from_name(Models.from_parquet(spark, data_dir))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active companies into eight clusters, for comparison with the sales segments."""
    models = Models.from_parquet(spark, data_dir)
    return profiles.assign_clusters(
        profiles.standardize_features(models["company_dimension"])
    )


def lookalike_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar companies for each top prospect."""
    models = Models.from_parquet(spark, data_dir)
    points = profiles.standardize_features(models["company_dimension"])
    return profiles.find_lookalikes(
        points, reports.top_prospects(models["company_segmentation"])
    )
