"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def url(self) -> str:
        """The directory's fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._entry()).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )

    def files(self, prefix: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time.

        Includes the hidden files that Spark skips.
        """
        for status in self._fs.listStatus(self._entry(prefix)):
            path = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.files(f"{path}/")
            else:
                yield path, status.getLen(), status.getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._entry()).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._entry())

    def move(self, source: str, target: str) -> None:
        """Move a file or directory between two relative paths; the target must not exist."""
        destination = self._entry(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._entry(source), destination
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which streaming file sources use to order their input."""
        self._fs.setTimes(self._entry(name), epoch_millis, -1)

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small UTF-8 file. Readers never see a partial write."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}.unfinished")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_path, self._entry(name), options)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete a child path. Only use on paths the caller created in this run."""
        self._fs.delete(self._entry(name), True)
