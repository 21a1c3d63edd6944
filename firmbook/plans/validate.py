"""Run the declared data tests on ingested drops, validating each month independently."""

import logging

from pyspark.sql import DataFrame, SparkSession

from firmbook.frames import create_local_df, run_concurrently
from firmbook.models.catalog import MODELS
from firmbook.plans.ingest import list_delivered_tables
from firmbook.quality.constraints import DROP_TESTS, run_tests
from firmbook.sources.tables import Tables
from firmbook.storage.files import Folder

logger = logging.getLogger(__name__)

VALIDATION_SCHEMA = (
    "mes string, table_name string, column_name string, test string, failures bigint,"
    " status string"
)


def validate_drops(
    spark: SparkSession, stores_dir: str, failures_dir: str, month: str | None = None
) -> DataFrame:
    """Return `pass`, `fail` or `missing` for each test on the drops in `<stores_dir>/<month>`.

    A test is `missing` if the month had no file for its table or its model's source table. Failing
    records are written to `<failures_dir>/<month>`. A month passes only if all its tests pass.
    """

    def validate_month(drop_month: str) -> list[dict]:
        store_dir = f"{stores_dir}/{drop_month}"
        delivered_tables = list_delivered_tables(spark, store_dir)
        results = []
        test_results_df = run_tests(
            Tables.from_store(spark, store_dir),
            f"{failures_dir}/{drop_month}",
            DROP_TESTS,
        )
        for row in test_results_df.collect():
            table_name = row.table_name
            (source_table,) = (
                MODELS[table_name].inputs if table_name in MODELS else [table_name]
            )
            outcome = {"status": "pass" if row.passed else "fail"}
            if source_table not in delivered_tables:
                outcome = {"status": "missing", "failures": None}
            results.append(row.asDict() | {"mes": drop_month} | outcome)
        all_passed = all(result["status"] == "pass" for result in results)
        logger.info("drop %s: %s", drop_month, "PASS" if all_passed else "FAIL")
        return results

    months = [month] if month else Folder(spark, stores_dir).names()
    monthly_results = run_concurrently(spark, validate_month, months)
    return create_local_df(
        spark, (row for rows in monthly_results for row in rows), VALIDATION_SCHEMA
    )
