"""Comparisons between consecutive monthly snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmbook.functions.cases import literals


def distinct_months(df: DataFrame) -> list[str]:
    """Return the distinct `mes` values in ascending order, one per snapshot."""
    return sorted(row.mes for row in df.select("mes").distinct().collect())


def month_index(months: Sequence[str]) -> str:
    """Return a SQL expression for the 1-based index of `mes` in `months`."""
    return f"int(array_position({_months_array_sql(months)}, mes))"


def month_at(index_expr: str, months: Sequence[str]) -> str:
    """Return a SQL expression for the month at a 1-based index, or null past the last month."""
    return f"try_element_at({_months_array_sql(months)}, {index_expr})"


def _months_array_sql(months: Sequence[str]) -> str:
    return f"CAST(array({literals(months)}) AS array<string>)"


def month_over_month(
    df: DataFrame, keys: Sequence[str], value: str, months: Sequence[str]
) -> DataFrame:
    """Pair each key's non-null value in a month with its value in the previous month.

    `df` must have at most one row per key and `mes`, so window partitions are bounded by the number
    of months. The result has the keys, `mes`, `before` and `after` for every month but the first
    and every key present in either month. The value is null for a month that lacks the key.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY drop_no)"
    indexed = df.selectExpr(
        *keys, "mes", f"{value} AS value", f"{month_index(months)} AS drop_no"
    )
    lagged = indexed.selectExpr(
        "*",
        f"if(lag(drop_no) {window} = drop_no - 1, lag(value) {window}, NULL) AS previous",
        f"lead(drop_no) {window} <=> drop_no + 1 AS stays",
    )
    present = "if(drop_no > 1, mes, NULL), previous, value"
    removed = f"if(stays, NULL, {month_at('drop_no + 1', months)}), value, NULL"
    pairs = lagged.selectExpr(
        *keys, f"stack(2, {present}, {removed}) AS (mes, before, after)"
    )
    return pairs.filter("mes IS NOT NULL")
