"""Hash-sharded Parquet tables that support point lookups without a full scan.

Rows are partitioned into shard directories by key hash and sorted by key within each file. A
lookup reads only the shards for its keys. Within those, Parquet Bloom filters identify the files
that contain a key, and page statistics narrow the read to one small page per key in each file.
"""

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from firmbook.functions.cases import literal, literals
from firmbook.operators.joins import KeyFilter
from firmbook.storage.versions import parquet_writer
from firmbook.storage.workspace import Scratch

NUM_SHARDS = 16
ROWS_PER_PAGE = 1000

# Maximum number of keys to push down to the scan. Larger key sets span most of the table anyway.
MAX_PUSHDOWN_KEYS = 250


def _shard_expr(key: str) -> str:
    return f"int(pmod(xxhash64({key}), {NUM_SHARDS})) AS shard"


def sharded_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a Parquet writer that partitions by shard and sorts each file by `key`.

    The input is evaluated once. A global sort would evaluate it twice, first to sample ranges.
    """
    sharded_df = df.selectExpr("*", _shard_expr(key)).hint("rebalance", "shard")
    options = {
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    writer = parquet_writer(sharded_df.sortWithinPartitions("shard", key))
    return writer.options(**options).partitionBy("shard")


def read_sharded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by `sharded_writer`, including its `shard` partition column."""
    return spark.read.schema(f"{schema}, shard int").parquet(path)


def _collect_pushdown_keys(keys_df: DataFrame, key: str) -> set[Row]:
    """Collect distinct keys with their shards: either all, or more than `MAX_PUSHDOWN_KEYS`.

    The first rows are usually enough. A full scan is only needed if they are mostly duplicates.
    """
    keys_with_shards = keys_df.selectExpr(key, _shard_expr(key))
    sample_size = 4 * (MAX_PUSHDOWN_KEYS + 1)
    key_rows = keys_with_shards.take(sample_size)
    if len(key_rows) == sample_size and len(set(key_rows)) <= MAX_PUSHDOWN_KEYS:
        key_rows = keys_with_shards.distinct().take(MAX_PUSHDOWN_KEYS + 1)
    return set(key_rows)


def prune_by_keys(
    sharded_df: DataFrame, keys_df: DataFrame, key: str, scratch: Scratch | None
) -> DataFrame:
    """Prune a `read_sharded` scan to the given keys. A few false positives may remain."""
    lookup_keys = keys_df.select(key).dropna()
    pushdown_keys = sorted(_collect_pushdown_keys(lookup_keys, key))
    if not pushdown_keys:
        return sharded_df.limit(0)
    if len(pushdown_keys) > MAX_PUSHDOWN_KEYS:
        return KeyFilter(lookup_keys, key, scratch)(sharded_df, key)
    # Use OR because Parquet pushdown would reduce a long IN list to a min/max range.
    key_predicate = " OR ".join(f"{key} = {literal(row[key])}" for row in pushdown_keys)
    return sharded_df.filter(
        f"shard IN ({literals({row.shard for row in pushdown_keys})}) AND ({key_predicate})"
    )
