"""Row numbering for datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from firmbook.operators.joins import COPIES_PER_RUN
from firmbook.storage.workspace import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort by `order_by` and add a 1-based row number; duplicate rows get consecutive numbers.

    The distinct rows are counted, sorted in parallel and materialised, so each row's file and index
    are stable under recomputation. The row number is the running count within the file plus the
    total count of all preceding files.
    """
    row_counts = df.groupBy(*df.columns).agg(expr("count(*) AS copies"))
    indexed = materialize(row_counts.orderBy(*order_by), "numbering").selectExpr(
        "*", "_metadata.file_name AS file_name", "_metadata.row_index AS row_index"
    )
    file_order = "ORDER BY int(regexp_extract(file_name, 'part-([0-9]+)')), file_name"
    offsets = (
        indexed.groupBy("file_name")
        .agg(expr("sum(copies) AS size"))
        .selectExpr("file_name", f"sum(size) OVER ({file_order}) - size AS rows_before")
    )
    running_count = "sum(copies) OVER (PARTITION BY file_name ORDER BY row_index)"
    row_numbers = (
        f"sequence(run_start, least(run_start + {COPIES_PER_RUN - 1}, last_number))"
    )
    return (
        indexed.join(offsets, "file_name")
        .selectExpr("*", f"rows_before + {running_count} AS last_number")
        .selectExpr(
            *df.columns,
            "last_number",
            f"explode(sequence(last_number - copies + 1, last_number, {COPIES_PER_RUN}L))"
            " AS run_start",
        )
        .orderBy("run_start")
        .selectExpr(f"explode({row_numbers}) AS {output_col}", *df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows per group by a SQL ordering, numbered from 1 in `output_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default, Spark applies
    the limit in every task before the shuffle, so a large group shuffles only a few rows per task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {output_col}").filter(
        f"{output_col} <= {limit}"
    )
