"""Exact quantiles of groups that are too large for one task.

Spark's `median` and `percentile` collect all distinct values of a group in one task's memory. This
module builds a histogram of narrow bands first. The band counts, at most a few thousand per group,
identify the band containing a target rank, and only the values in that band are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.operators.joins import join_null_safe

# Bands are logarithmic: each spans about 1/64 of its values' magnitude.
BANDS_PER_E_FOLD = 64


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    copies: str = "",
) -> DataFrame:
    """Return each group's non-null values at the given ranks in ascending sort order.

    `ranks` maps each output column to a SQL expression for its 1-based rank in terms of `size`, the
    group's value count. If `df` is already aggregated to one row per group and value, `copies`
    names its count column. The result has the keys, `size` and the output columns; groups without
    values are omitted.
    """
    key_sql = ", ".join(keys)
    if not copies:
        df = df.groupBy(*keys, value).count()
        copies = "count"
    value_counts = df.selectExpr(
        *keys,
        value,
        f"if({value} IS NULL, 0, {copies}) AS copies",
        f"floor(asinh(double({value})) * {BANDS_PER_E_FOLD}) AS band",
    )
    target_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(expr("sum(copies) AS in_band"))
        .selectExpr(
            "*",
            f"sum(in_band) OVER (PARTITION BY {key_sql}) AS size",
            f"sum(in_band) OVER (PARTITION BY {key_sql} ORDER BY band) - in_band AS below",
        )
        .filter(
            " OR ".join(
                f"({rank}) - below BETWEEN 1 AND in_band" for rank in ranks.values()
            )
        )
    )
    ranked = join_null_safe(value_counts, target_bands, [*keys, "band"]).selectExpr(
        "*",
        f"below + sum(copies) OVER (PARTITION BY {key_sql}, band ORDER BY {value}) AS reached",
    )
    aggs = (
        f"min(if(reached >= {rank}, {value}, NULL)) AS {name}"
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys).agg(*exprs("max(size) AS size", *aggs))


def medians(
    df: DataFrame, keys: Sequence[str], value: str, copies: str = ""
) -> DataFrame:
    """Return the exact `median` per group as a double, averaging the middle two for even counts."""
    ranks = {"low": "(size + 1) DIV 2", "high": "size DIV 2 + 1"}
    middle_values = values_at_ranks(df, keys, value, ranks, copies)
    return middle_values.selectExpr(*keys, "double((low + high) / 2) AS median")


def percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentages: Sequence[int]
) -> DataFrame:
    """Return exact nearest-rank percentiles per group, in columns such as `p50`."""
    ranks = {
        f"p{pct}": f"greatest(1, (size * {pct} + 99) DIV 100)" for pct in percentages
    }
    return values_at_ranks(df, keys, value, ranks)
