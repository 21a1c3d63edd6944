"""Output directories with immutable versions and atomic commits.

Each write goes to a new numbered subdirectory, which is committed once Spark writes its `_SUCCESS`
marker. Readers use the latest committed version. As a result, an interrupted write leaves the
previous version current, files never disappear during a read, and nothing relies on directory
renames, which are not atomic on object stores.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from firmbook.frames import create_empty_df
from firmbook.storage.files import Folder

_VERSION_NAME = re.compile(r"version=([0-9]{8})-?(.*)")


@dataclass(frozen=True)
class Version:
    """Metadata for one write. The label identifies its contents, such as a month or a batch."""

    number: int
    label: str
    path: str


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ZSTD-compressed Parquet, the format of all stored tables."""
    return df.write.format("parquet").option("compression", "zstd")


class VersionedFolder:
    """A directory containing numbered versions of one dataset."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def attempts(self) -> list[Version]:
        """Return all write attempts, oldest first, using a single directory listing."""
        matches = filter(None, map(_VERSION_NAME.fullmatch, self.folder.names()))
        return [
            Version(int(m[1]), unquote(m[2]), f"{self.folder.path}/{m[0]}")
            for m in matches
        ]

    def is_complete(self, attempt: Version) -> bool:
        """Return whether the write attempt has a `_SUCCESS` marker."""
        return self.folder.has(f"{attempt.path.rpartition('/')[2]}/_SUCCESS")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, checking their markers lazily."""
        return filter(self.is_complete, reversed(self.attempts()))

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has this label, so a restart can skip the write."""
        latest = self.latest()
        return latest is not None and latest.label == label

    def is_unfinished(self) -> bool:
        """Return whether writes were attempted but none was committed."""
        return self.latest() is None and bool(self.attempts())

    def commit(self, writer: DataFrameWriter, label: str = "") -> Version:
        """Write a new version using the configured writer."""
        number = max((attempt.number for attempt in self.attempts()), default=0) + 1
        suffix = f"-{quote(label, safe='')}" if label else ""
        path = f"{self.folder.path}/version={number:08d}{suffix}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return Version(number, label, path)

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write a DataFrame as a new Parquet version and read it back."""
        version = self.commit(parquet_writer(df), label)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the latest commit. Given a schema, return an empty DataFrame if there is none."""
        latest = self.latest()
        if latest is not None:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(latest.path)
        if schema is None:
            raise FileNotFoundError(f"no complete version in {self.folder.path}")
        return create_empty_df(self.spark, schema)
