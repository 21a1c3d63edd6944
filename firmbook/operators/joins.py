"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit

from firmbook.storage.workspace import Scratch

# At eight bytes per hashed key, a broadcast of this many stays within a few dozen megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# Duplicate rows are expanded in runs of this length to keep array sizes bounded.
COPIES_PER_RUN = 10_000


def join_aggregates(
    rows: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows` with `agg_df`, which was just aggregated on `key`.

    Spark would run such a join in the aggregation stage, where adaptive query execution (AQE)
    cannot split partitions, so all rows of a hot key would go to one task. Recomputing the join
    key forces a separate shuffle of `agg_df`. AQE can then split skewed partitions of `rows`, or
    broadcast `agg_df` if its runtime size allows.
    """
    join_keys = [key] if isinstance(key, str) else key
    recomputed_keys = {
        column: expr(f"greatest({column}, {column})") for column in join_keys
    }
    return rows.join(agg_df.withColumns(recomputed_keys), join_keys, how)


def shuffle_join_aggregates(
    rows: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Run `join_aggregates` as a sort-merge join, for inputs that both grow with the data.

    Neither side is ever broadcast. Spark estimates size from compressed files and assumes that
    `explode` adds no rows, so a side that looks small enough to broadcast can be far too large to
    fit in memory.
    """
    return join_aggregates(rows, agg_df.hint("merge"), key, how)


def _has_skewed_key(rows: DataFrame, key: str) -> bool:
    """Estimate whether any key has over ten runs of rows. Sampling only affects the query plan."""
    sampled = rows.select(key).sample(min(10 / COPIES_PER_RUN, 1.0), seed=0)
    return not sampled.groupBy(key).count().filter("count > 100").isEmpty()


def left_join_skewed_duplicates(
    rows: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """Left join to a DataFrame that may be skewed by many duplicates of a few distinct rows.

    AQE cannot split the right side of a left join, so each distinct row is shuffled once with its
    count and the duplicates are restored after the join. If a key has too many for one task, their
    runs are first repartitioned across all tasks.
    """
    row_counts = right.groupBy(*right.columns).agg(expr("count(*) AS copies"))
    run_end = f"least(run + {COPIES_PER_RUN - 1}, coalesce(copies, 1))"
    runs = rows.join(row_counts, key, "left").selectExpr(
        "*", f"explode(sequence(1L, coalesce(copies, 1), {COPIES_PER_RUN}L)) AS run"
    )
    if _has_skewed_key(right, key):
        # Each run is one small row, so AQE would coalesce the partitions without an explicit count.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = runs.repartition(num_partitions, *right.columns, "run")
    expanded = runs.selectExpr("*", f"explode(sequence(run, {run_end})) AS copy")
    return expanded.drop("copies", "run", "copy")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"{key}_right" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeyFilter:
    """Scan-time prefilter for rows that a downstream join on the same keys would drop anyway.

    The key hashes are broadcast only if their count is within `MAX_BROADCAST_KEYS`. Otherwise the
    filter passes every row and the downstream shuffle join does the filtering. Rare hash collisions
    cause false positives, so the filter never replaces that join.
    """

    def __init__(self, keys: DataFrame, key: str, scratch: Scratch | None = None):
        hashes, metrics = (
            scratch or Scratch(keys.sparkSession, "key-filter")
        ).save_measured(
            keys.selectExpr(f"xxhash64({key}) AS wanted_hash").distinct(),
            "count(*) AS keys",
        )
        self._hashes = (
            broadcast(hashes) if metrics["keys"] <= MAX_BROADCAST_KEYS else None
        )

    @property
    def passes_all(self) -> bool:
        """Whether filtering is disabled because there are too many keys to broadcast."""
        return self._hashes is None

    def __call__(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` expression may match one of the filter's keys."""
        if self._hashes is None:
            return rows
        return rows.join(
            self._hashes, expr(f"xxhash64({key}) = wanted_hash"), "left_semi"
        )

    def marked(self, rows: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row passes the filter."""
        if self._hashes is None:
            return rows.withColumn(flag_col, lit(True))
        joined = rows.join(self._hashes, expr(f"xxhash64({key}) = wanted_hash"), "left")
        return joined.withColumn(flag_col, isnotnull("wanted_hash")).drop("wanted_hash")

    def dropped(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that the filter rejects."""
        if self._hashes is None:
            return rows.limit(0)
        return rows.join(
            self._hashes, expr(f"xxhash64({key}) = wanted_hash"), "left_anti"
        )
