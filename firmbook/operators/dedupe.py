"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from firmbook.operators.joins import KeyFilter


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, comparing `by` and then the remaining columns in order.

    Nulls sort first. Whole rows are compared, so the result never depends on row order. This uses
    an aggregate instead of a window, so each task shuffles one row per key regardless of how many
    duplicates it reads.
    """
    return _keep_one_per_key(df, keys, by, "max")


def keep_min_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key, using the same ordering as `keep_max_per_key`."""
    return _keep_one_per_key(df, keys, by, "min")


def deduplicate_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like `keep_max_per_key`, optimised for wide stored rows with few duplicate keys.

    The keys are counted first, so only rows with duplicate keys are shuffled and sorted.
    """
    key_counts = df.groupBy(xxhash64(key).alias("key_hash")).count()
    dup_filter = KeyFilter(key_counts.filter("count > 1"), "key_hash")
    hash_expr = f"xxhash64({key})"
    deduplicated = keep_max_per_key(dup_filter(df, hash_expr), [key])
    return dup_filter.dropped(df, hash_expr).unionByName(deduplicated)


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_columns = [
        *by,
        *(column for column in df.columns if column not in (*keys, *by)),
    ]
    agg_expr = expr(f"{agg_func}(struct({', '.join(sort_columns)})) AS picked")
    columns = (
        column if column in keys else f"picked.{column}" for column in df.columns
    )
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*columns)
