"""Key constraint checks: not-null, uniqueness, validity and referential integrity."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, create_local_df, run_concurrently, union_all
from firmbook.functions.cases import case_when, matching_condition_names
from firmbook.functions.keys import (
    FULL_KEY,
    expected_check_digits,
    key_validation_status,
    only_digits,
)
from firmbook.models.catalog import MODELS, Models
from firmbook.operators.joins import KeyFilter
from firmbook.schemas import COLUMNS
from firmbook.sources.tables import Tables
from firmbook.storage.versions import VersionedFolder, parquet_writer

logger = logging.getLogger(__name__)

# Data tests, as (raw table or model, column, test types).
TESTS = (
    ("empresa", "cnpj_basico", ("not_null", "unique")),
    ("estabelecimento", "cnpj_basico", ("not_null",)),
    ("socio", "cnpj_basico", ("not_null",)),
    ("simples", "cnpj_basico", ("not_null",)),
    ("cnae", "codigo", ("not_null", "unique")),
    ("municipio", "codigo", ("not_null", "unique")),
    ("natureza", "codigo", ("not_null", "unique")),
    ("qualificacao", "codigo", ("not_null", "unique")),
    ("stage_companies", "cnpj_basico", ("not_null", "unique")),
    ("stage_establishments", "cnpj_completo", ("not_null",)),
)

# An ingested drop has two additional lookup tables.
DROP_TESTS = (
    *TESTS,
    ("motivo", "codigo", ("not_null", "unique")),
    ("pais", "codigo", ("not_null", "unique")),
)

# Foreign keys, as (table, column, parent table). Each references the parent's first column.
FOREIGN_KEYS = (
    ("estabelecimento", "cnpj_basico", "empresa"),
    ("socio", "cnpj_basico", "empresa"),
    ("simples", "cnpj_basico", "empresa"),
    ("estabelecimento", "cnae_principal", "cnae"),
    ("estabelecimento", "codigo_municipio", "municipio"),
    ("empresa", "natureza_juridica", "natureza"),
    ("empresa", "qualificacao_responsavel", "qualificacao"),
    ("socio", "qualificacao_socio", "qualificacao"),
)

# Join keys that the marts expect to be unique, by table.
JOIN_KEYS = {
    "empresa": "cnpj_basico",
    "estabelecimento": FULL_KEY,
    "simples": "cnpj_basico",
}

_TEST_KEYS = ("table_name", "column_name", "test")
FAILURES_SCHEMA = "column_name string, failing string, row_count bigint, table_name string, test string"
RESULTS_SCHEMA = "table_name string, column_name string, test string, failures bigint, passed boolean"


def _find_failures(df: DataFrame, column: str, test: str) -> DataFrame:
    """Return a test's failures: rows with a null (as JSON) for `not_null`, else duplicate values."""
    if test == "not_null":
        nulls_df = df.filter(f"{column} IS NULL")
        return nulls_df.selectExpr("to_json(struct(*)) AS failing", "1L AS row_count")
    counts_df = df.groupBy(expr(f"{column} AS failing")).agg(
        expr("count(*) AS row_count")
    )
    return counts_df.filter("failing IS NOT NULL AND row_count > 1")


def run_tests(tables: Tables, failures_dir: str, tests: tuple = TESTS) -> DataFrame:
    """Run all tests in one job, write failures partitioned by table and test, and count them."""
    models = Models(tables)
    test_cases = [
        (table, column, test)
        for table, column, test_types in tests
        for test in test_types
    ]
    failures_df = union_all(
        _find_failures(
            models[table] if table in MODELS else tables[table], column, test
        ).selectExpr(
            "*",
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"'{test}' AS test",
        )
        for table, column, test in test_cases
    )
    failures_folder = VersionedFolder(tables.spark, failures_dir)
    failures_folder.commit(
        parquet_writer(failures_df).partitionBy("table_name", "test")
    )
    failed_tests = (
        failures_folder.read(FAILURES_SCHEMA).groupBy(*_TEST_KEYS).count().collect()
    )
    failure_counts = dict.fromkeys(test_cases, 0) | {
        tuple(row[:3]): row["count"] for row in failed_tests
    }
    status = "FAIL" if failed_tests else "PASS"
    logger.info(
        "data tests: %s, %d of %d failed", status, len(failed_tests), len(test_cases)
    )
    results = (
        dict(zip(_TEST_KEYS, test, strict=True), failures=count, passed=count == 0)
        for test, count in failure_counts.items()
    )
    return create_local_df(tables.spark, results, RESULTS_SCHEMA)


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return foreign key values missing from the parent table, with a row count for each."""

    def find_unmatched(table: str, column: str, parent_table: str) -> DataFrame:
        parent_keys_df = (
            tables[parent_table]
            .selectExpr(f"{COLUMNS[parent_table][0]} AS {column}")
            .distinct()
        )
        key_counts_df = tables[table].groupBy(column).agg(expr("count(*) AS row_count"))
        return (
            key_counts_df.filter(f"{column} IS NOT NULL")
            .join(parent_keys_df, column, "left_anti")
            .selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS missing_value",
                "row_count",
            )
        )

    return union_all(find_unmatched(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_key_conflicts(tables: Tables) -> DataFrame:
    """Return duplicate join keys with their total and distinct row counts and conflicting columns."""

    def find_table_conflicts(table: str) -> DataFrame:
        keyed_df = tables[table].selectExpr(
            f"{JOIN_KEYS[table]} AS key_text", *COLUMNS[table]
        )
        duplicate_keys_df = keyed_df.groupBy("key_text").count().filter("count > 1")
        duplicate_key_filter = KeyFilter(duplicate_keys_df, "key_text")
        conflict_conditions = {
            column: f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
            for column in COLUMNS[table]
        }
        return (
            duplicate_key_filter(keyed_df.filter("key_text IS NOT NULL"), "key_text")
            .groupBy(*exprs(*keyed_df.columns))
            .agg(expr("count(*) AS copies"))
            .groupBy(expr(f"'{table}' AS table_name"), "key_text")
            .agg(
                *exprs(
                    "sum(copies) AS row_count",
                    "count(*) AS variants",
                    f"{matching_condition_names(conflict_conditions)} AS conflicts",
                )
            )
            .filter("row_count > 1")
        )

    return union_all(run_concurrently(tables.spark, find_table_conflicts, JOIN_KEYS))


def validate_check_digits(establishments_df: DataFrame) -> DataFrame:
    """Return each distinct establishment key with its expected check digits and validation status."""
    keys_df = (
        establishments_df.selectExpr(f"{FULL_KEY} AS cnpj")
        .filter("cnpj IS NOT NULL")
        .distinct()
    )
    return keys_df.selectExpr("cnpj", f"{only_digits('cnpj')} AS digits").selectExpr(
        "cnpj",
        f"{expected_check_digits('digits')} AS expected_dv",
        f"{key_validation_status('digits')} AS verdict",
    )


def audit_headquarters(
    establishments_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Find companies with zero or multiple headquarters, or active branches but no open headquarters.

    The marts join each company to its open headquarters, so they omit or duplicate these companies.
    The audit covers every company that appears in either staging table.
    """
    finding_rules = {
        "headquarters = 0": "no_headquarters",
        "headquarters > 1": "several_headquarters",
        "open_headquarters = 0 AND active_branches > 0": "only_branches_active",
    }
    is_headquarters = "tipo_estabelecimento = 'MATRIZ'"
    is_open = "situacao_cadastral_desc IN ('ATIVA', 'SUSPENSA')"
    is_active_branch = (
        "tipo_estabelecimento = 'FILIAL' AND situacao_cadastral_desc = 'ATIVA'"
    )
    flag_conditions = {
        "headquarters": is_headquarters,
        "open_headquarters": f"{is_headquarters} AND {is_open}",
        "active_branches": is_active_branch,
    }
    establishment_flags_df = establishments_df.groupBy(
        "cnpj_basico", "cnpj_completo"
    ).agg(
        *exprs(
            *(
                f"bool_or({condition}) AS {flag}"
                for flag, condition in flag_conditions.items()
            )
        )
    )
    return (
        union_all(
            [establishment_flags_df, companies_df.select("cnpj_basico").distinct()]
        )
        .groupBy("cnpj_basico")
        .agg(*exprs(*(f"count_if({flag}) AS {flag}" for flag in flag_conditions)))
        .selectExpr("*", f"{case_when(finding_rules)} AS finding")
        .filter("finding IS NOT NULL")
    )
