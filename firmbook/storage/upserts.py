"""A keyed merge-on-read table that writes only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from firmbook.frames import union_all
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.operators.joins import join_aggregates
from firmbook.storage.appends import AppendTable, Part
from firmbook.storage.shards import prune_by_keys, read_sharded, sharded_writer
from firmbook.storage.versions import Version
from firmbook.storage.workspace import Scratch


class UpsertTable(AppendTable):
    """A table that appends changed rows and merges them by key on read and during compaction.

    The cost of an upsert depends on the batch size, not the table size.

    Args:
        schema: The table schema as a DDL string.
        key: The primary key columns.
        precedence: Ordering columns for deduplication. The row with the highest values is kept,
            regardless of write order. If omitted, and on ties, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 12,
    ):
        super().__init__(spark, path, schema, compact_every=compact_every)
        self.key = key
        self.precedence = precedence

    def upsert(self, df: DataFrame, label: str) -> Version:
        """Insert or replace rows, at most one per key. Repeating the last label is a no-op."""
        return self.append(df, label)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current row for each key.

        Args:
            before: Exclude the last upsert if it has this label, so that a step retried after
                a restart reads the same state as its first attempt.
        """
        return self._combined(self._parts(before))

    def _stacked(self, parts: list[Part]) -> DataFrame:
        part_dfs = (self._stored(part.version) for part in parts)
        return union_all(
            df.selectExpr("*", f"{i} AS part") for i, df in enumerate(part_dfs)
        )

    def _winners(self, df: DataFrame, parts: list[Part]) -> DataFrame:
        if len(parts) > 1:
            df = keep_max_per_key(df, self.key, by=[*self.precedence, "part"])
        return df.selectExpr(*self._empty.columns)

    def _combined(self, parts: list[Part]) -> DataFrame:
        return self._winners(self._stacked(parts), parts) if parts else self._empty


class ShardedTable(UpsertTable):
    """An `UpsertTable` sharded by its first key column, so key lookups can avoid a full scan."""

    def read_keys(
        self,
        keys_df: DataFrame,
        scratch: Scratch | None = None,
        before: str | None = None,
        allow_others: bool = False,
    ) -> DataFrame:
        """Like `read`, but filtered to `keys_df`, which must include the first key column.

        Args:
            allow_others: Allow current rows for other keys in the result. This avoids a semi
                join for callers that join the result to their keys anyway.
        """
        if not (parts := self._parts(before)):
            return self._empty
        pruned_df = prune_by_keys(self._stacked(parts), keys_df, self.key[0], scratch)
        # With multiple parts, filter first so that only the requested rows are deduplicated.
        if len(parts) > 1 or not allow_others:
            pruned_df = join_aggregates(
                pruned_df, keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return self._winners(pruned_df, parts)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return sharded_writer(df, self.key[0])

    def _stored(self, version: Version) -> DataFrame:
        return read_sharded(self.spark, version.path, self.schema)
