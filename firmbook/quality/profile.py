"""Column profiling for a drop and drift detection between consecutive drops."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firmbook.frames import exprs, create_local_df, union_all
from firmbook.functions.numbers import hll_sketch


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and approximate distinct counts and the maximum length per string column.

    The table is scanned once, and only one HLL sketch per column and task is shuffled.
    """

    def build_metrics_expr(column: str) -> str:
        # Hash the values first, because the HLL sketch ignores empty strings.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS nulls,
            count_if(trim({column}) = '') AS blanks,
            max(length({column})) AS max_length,
            hll_sketch_estimate({hll_sketch(hash_expr)}) AS distinct_estimate
        )"""

    profiles_df = df.agg(
        *exprs(f"array({', '.join(map(build_metrics_expr, df.columns))}) AS profiles")
    )
    return profiles_df.selectExpr("inline(profiles)")


def count_populated_values(
    tables: Mapping[str, DataFrame], months: Sequence[str]
) -> DataFrame:
    """Count rows and non-null values for each month, table and column, excluding `mes`.

    A table with no rows in a month is reported with zero counts.
    """

    def count_by_month(table: str, df: DataFrame) -> DataFrame:
        count_exprs = (
            f"struct('{column}' AS column_name, count(*) AS row_count, count({column}) AS filled)"
            for column in df.drop("mes").columns
        )
        monthly_df = df.groupBy("mes").agg(
            *exprs(f"array({', '.join(count_exprs)}) AS counts")
        )
        return monthly_df.selectExpr(
            "mes", f"'{table}' AS table_name", "inline(counts)"
        )

    counts_df = union_all(count_by_month(table, df) for table, df in tables.items())
    combinations = (
        {"mes": month, "table_name": table, "column_name": column}
        for table, df in tables.items()
        for column in df.drop("mes").columns
        for month in months
    )
    schema = "mes string, table_name string, column_name string"
    combinations_df = create_local_df(counts_df.sparkSession, combinations, schema)
    return combinations_df.join(counts_df, combinations_df.columns, "left").fillna(0)


def detect_drift(
    counts_df: DataFrame, max_row_change: float = 0.1, max_z_score: int = 4
) -> DataFrame:
    """Compare the `count_populated_values` output for each table with the previous month's.

    A column is flagged as `drifted` if the table is missing, its row count changed by more than
    the fraction `max_row_change`, or the column's fill rate changed by more than both `max_z_score`
    standard errors and one percentage point. That minimum prevents alerts on negligible changes in
    very large tables. Rates with a zero denominator are null.
    """
    window = "OVER (PARTITION BY table_name, column_name ORDER BY mes)"
    pooled_rate = "try_divide(filled + previous_filled, row_count + previous_rows)"
    size_factor = "try_divide(1, row_count) + try_divide(1, previous_rows)"
    tolerance = f"greatest(0.01, {max_z_score} * sqrt({pooled_rate} * (1 - {pooled_rate}) * ({size_factor})))"
    return (
        counts_df.selectExpr(
            "*",
            f"lag(row_count) {window} AS previous_rows",
            f"lag(filled) {window} AS previous_filled",
        )
        .filter("previous_rows IS NOT NULL")
        .selectExpr(
            "mes",
            "table_name",
            "column_name",
            "row_count",
            "try_divide(row_count, previous_rows) - 1 AS row_change",
            "try_divide(filled, row_count) AS fill_rate",
            "fill_rate - try_divide(previous_filled, previous_rows) AS fill_change",
            f"row_count = 0 OR previous_rows = 0 OR abs(row_change) > {max_row_change}"
            f" OR abs(fill_change) > {tolerance} AS drifted",
        )
    )
