"""Check that Spark queries return the same results as their DuckDB reference SQL."""

from importlib import import_module

import pytest

from firmbook.duckdb_sql import SQL_FILES
from firmbook.session import configured
from tests.hostile import write_dirty_copy
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, file in sorted(SQL_FILES.items())
    if (
        query := getattr(
            import_module(f"firmbook.{file.parents[1].name}.queries"), name, None
        )
    )
}

# Together, these queries cover every way the library reads each raw column.
RAW_VALUE_QUERIES = [
    *(name for name in QUERIES if name.startswith("stage_")),
    "company_dimension",
    "market_distribution",
    "kpi_dashboard",
    "establishment_documents",
    "monthly_snapshots",
    "field_change_counts",
    "rejected_rows",
    "unparsable_values",
    "conflicting_keys",
    "check_digit_audit",
    "tax_regime_stock",
]


@pytest.fixture(scope="module")
def hostile_dir(small_dir, tmp_path_factory):
    dirty_dir = str(tmp_path_factory.mktemp("hostile"))
    write_dirty_copy(small_dir, dirty_dir)
    return dirty_dir


@pytest.mark.parametrize(
    "name", ["market_opportunities", "best_markets", "tech_by_state"]
)
def test_queries_with_high_thresholds_match_on_larger_tables(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), name, medium_dir)


@pytest.mark.parametrize("name", RAW_VALUE_QUERIES)
def test_query_matches_on_dirty_data_in_non_utc_time_zone(spark, hostile_dir, name):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(QUERIES[name](spark, hostile_dir), name, hostile_dir)
