"""Compare approximate distinct counts and sample sizes against exact counts."""

import math

import pytest

from firmbook.duckdb_sql import render_statement
from firmbook.ownership.queries import approx_distinct_partners
from firmbook.quality.queries import (
    approx_column_profile,
    check_digit_audit,
    random_key_sample,
)
from tests.support import duckdb_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (approx_column_profile, "exact_column_profile"),
        (approx_distinct_partners, "exact_distinct_partners"),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_match(
    spark, medium_dir, query, exact
):
    exact_rows = (
        tuple(row.values()) for row in duckdb_rows(medium_dir, render_statement(exact))
    )
    expected = {row[:-1]: row[-1] for row in exact_rows}
    actual = {
        row[:-1]: row[-1] for row in collect_sorted_tuples(query(spark, medium_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_audit_sample_contains_one_percent_of_keys(spark, small_dir):
    keys = set(
        collect_sorted_tuples(check_digit_audit(spark, small_dir).select("cnpj"))
    )
    sample = collect_sorted_tuples(random_key_sample(spark, small_dir))
    assert len(sample) == len(keys.intersection(sample)) == math.ceil(len(keys) / 100)
