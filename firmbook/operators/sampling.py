"""Deterministic sampling that uses a seeded hash of each key as its random value."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from firmbook.storage.workspace import Scratch

# Upper bound on the number of keys to sort.
MAX_SORTED_KEYS = 5_000


def draw(key: str, seed: int) -> str:
    """Return a SQL expression for a uniform 64-bit hash of the key and seed."""
    return f"xxhash64({seed}L, {key})"


def sample_key_fraction(
    df: DataFrame, key: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly `fraction` of the distinct keys, rounded up, by taking the lowest hashes.

    The cutoff hash is found by radix selection, one byte (256 buckets) at a time. Keys in buckets
    below the cutoff are included without sorting; only the few in the cutoff bucket are sorted.
    """
    keys, metrics = Scratch(df.sparkSession, "sample").save_measured(
        df.select(key).distinct().selectExpr(key, f"{draw(key, seed)} AS draw"),
        "count(*) AS n",
    )
    remaining = math.ceil(fraction * metrics["n"])
    bucket_size = metrics["n"]
    below_cutoff, at_cutoff = keys.limit(0), keys
    for shift in range(56, -1, -8):
        if bucket_size <= MAX_SORTED_KEYS:
            break
        bucket = shiftright("draw", shift)
        for cutoff, bucket_size in sorted(at_cutoff.groupBy(bucket).count().collect()):
            if bucket_size >= remaining:
                below_cutoff = keys.filter(bucket < cutoff)
                at_cutoff = keys.filter(bucket == cutoff)
                break
            remaining -= bucket_size
    return below_cutoff.unionByName(
        at_cutoff.orderBy("draw", key).limit(remaining)
    ).select(key)
