"""Entry points that run the data quality checks on a directory of raw Parquet tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from firmbook.frames import union_all
from firmbook.functions.keys import FULL_KEY
from firmbook.models.catalog import Models
from firmbook.operators.sampling import sample_key_fraction
from firmbook.quality import constraints, losses, profile
from firmbook.schemas import COLUMNS, REGISTRY_TABLES
from firmbook.sources import delivery_log
from firmbook.sources.tables import Tables
from firmbook.storage.workspace import make_scratch_path

AUDIT_FRACTION = Fraction(1, 100)


def data_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the result of each not-null and unique test, writing failures to `output_dir`."""
    tables = Tables.from_parquet(spark, data_dir)
    return constraints.run_tests(
        tables, output_dir or make_scratch_path(spark, "test-failures")
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rows rejected by staging with their reasons, writing the full rows to `output_dir`."""
    tables = Tables.from_parquet(spark, data_dir)
    return losses.quarantine_rejected(
        tables, output_dir or make_scratch_path(spark, "rejected-rows")
    )


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures in each code, amount and date column, with an example value."""
    return losses.unparsable_values(Tables.from_parquet(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced company keys and codes that are missing from their parent tables."""
    return constraints.find_orphan_keys(Tables.from_parquet(spark, data_dir))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys, which would cause double counting in the marts."""
    return constraints.find_key_conflicts(Tables.from_parquet(spark, data_dir))


def headquarters_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with no headquarters, multiple headquarters, or only their branches active."""
    models = Models.from_parquet(spark, data_dir)
    return constraints.audit_headquarters(
        models["stage_establishments"], models["stage_companies"]
    )


def check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of each establishment key."""
    return constraints.validate_check_digits(
        Tables.from_parquet(spark, data_dir)["estabelecimento"]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns of the four registry tables to detect a corrupt drop early."""
    tables = Tables.from_parquet(spark, data_dir)
    return union_all(
        profile.profile_columns(tables[table]).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in REGISTRY_TABLES
    )


def drop_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing tables and drift in row counts and fill rates between consecutive drops."""
    log_df = Tables.from_parquet(spark, data_dir)["drop_records"]
    tables = {table: delivery_log.get_accepted_rows(log_df, table) for table in COLUMNS}
    return profile.detect_drift(
        profile.count_populated_values(tables, delivery_log.months(log_df))
    )


def random_key_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: Fraction = AUDIT_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Sample establishment keys for auditing (1% by default), deterministically for a given seed."""
    keys_df = Tables.from_parquet(spark, data_dir)["estabelecimento"].selectExpr(
        f"{FULL_KEY} AS cnpj"
    )
    return sample_key_fraction(
        keys_df.filter("cnpj IS NOT NULL"), "cnpj", fraction, seed
    )
