"""An append-only table with tiered compaction."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from firmbook.frames import create_empty_df, union_all
from firmbook.storage.versions import Version, VersionedFolder, parquet_writer


class Part(NamedTuple):
    """The files holding batches `first` through `last`, after `level` rounds of compaction."""

    level: int
    first: int
    last: int
    version: Version


class AppendTable:
    """An append-only table of batches, each committed once under its label.

    Once a level has `compact_every` parts, they are compacted into one part at the next level.
    Reads therefore open a logarithmic number of parts, and older rows are rewritten less often.

    Args:
        schema: Table schema as a DDL string.
        partition_by: Optional partition column for the files within each part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        compact_every: int = 12,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.compact_every = compact_every
        self.changes = VersionedFolder(spark, f"{path}/changes")
        self.merges = VersionedFolder(spark, f"{path}/merges")
        self._empty = create_empty_df(spark, schema)

    def append(self, df: DataFrame, label: str) -> Version:
        """Append a batch and compact if needed. Repeating the latest label is a no-op."""
        if self.changes.is_at(label):
            return self.changes.latest()
        version = self.changes.commit(
            self._writer(df.selectExpr(*self._empty.columns)), label
        )
        while True:
            parts = self._parts()
            level_parts = [part for part in parts if part.level == parts[-1].level]
            if len(level_parts) < self.compact_every:
                return version
            compacted_df = self._combined(parts[parts.index(level_parts[0]) :]).hint(
                "rebalance"
            )
            compaction_label = (
                f"{level_parts[0].level + 1}-{level_parts[0].first}-{version.number}"
            )
            self.merges.commit(self._writer(compacted_df), compaction_label)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._combined(self._parts())

    def rows_of(self, version: Version) -> DataFrame:
        """Read the rows of a single batch."""
        return self._stored(version).selectExpr(*self._empty.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = parquet_writer(df)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _stored(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version.path)

    def _combined(self, parts: list[Part]) -> DataFrame:
        return union_all([self._empty, *(self.rows_of(part.version) for part in parts)])

    def _parts(self, before_label: str | None = None) -> list[Part]:
        """Return the fewest parts that cover all committed batches, oldest first.

        The latest batch is excluded if its label is `before_label`.
        """
        compactions = sorted(
            (
                Part(*map(int, attempt.label.split("-")), attempt)
                for attempt in self.merges.attempts()
            ),
            key=lambda part: part.first,
        )
        excluded_batch = (
            self.changes.latest()
            if before_label and self.changes.is_at(before_label)
            else None
        )
        parts = []
        for batch in reversed(self.changes.attempts()):
            is_covered = parts and batch.number >= parts[-1].first
            if (
                not is_covered
                and batch != excluded_batch
                and self.changes.is_complete(batch)
            ):
                candidates = (part for part in compactions if part.last == batch.number)
                committed = (
                    part for part in candidates if self.merges.is_complete(part.version)
                )
                parts.append(
                    next(committed, Part(0, batch.number, batch.number, batch))
                )
        return parts[::-1]
