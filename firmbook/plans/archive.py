"""Bulk download archive: all documents as gzip files, with a manifest."""

import base64
import hashlib
import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents.json_text import extract_document_key
from firmbook.storage.files import Folder
from firmbook.storage.versions import VersionedFolder

MANIFEST = "info.json"
ARCHIVE_FILES = "part-*.gz"

# Keeps each file to a few dozen megabytes, small enough to hash in one task and to re-download.
DOCUMENTS_PER_FILE = 200_000


def compute_size_and_checksum(spark: SparkSession, path: str) -> dict:
    """Compute an archive's `zip_size` and `zip_md5checksum`, hashing each file in a single task."""
    part_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", ARCHIVE_FILES)
        .load(path)
    )
    file_stats = sorted(
        part_files.selectExpr("_metadata.file_name", "length", "md5(content)").collect()
    )
    listing = "".join(f"{digest}  {name}\n" for name, _, digest in file_stats)
    checksum = hashlib.md5(listing.encode(), usedforsecurity=False).digest()
    return {
        "zip_size": sum(size for _, size, _ in file_stats),
        "zip_md5checksum": base64.b64encode(checksum).decode(),
    }


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at `path` as `cnpj` and `json` columns."""
    lines = spark.read.text(path, pathGlobFilter=ARCHIVE_FILES)
    return lines.selectExpr(f"{extract_document_key('value')} AS cnpj", "value AS json")


class Archive:
    """Gzipped JSON Lines files with an `info.json` manifest. Each line starts with its key.

    The manifest's checksum is the MD5 of the files' `md5sum` listing, so consumers can recompute it
    with `LC_ALL=C md5sum part-*.gz | openssl md5 -binary | base64`.
    """

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, archive_dir)

    def write(self, documents: DataFrame, total: int, label: str = "") -> None:
        """Archive the `json` column, then write the manifest.

        Args:
            total: The number of establishment rows that the documents were built from.
            label: Identifies the content. A rerun with the same label skips completed steps.
        """
        if not (label and self.versions.is_at(label)):
            writer = documents.select("json").write.format("text")
            writer.options(compression="gzip", maxRecordsPerFile=DOCUMENTS_PER_FILE)
            self.versions.commit(writer, label)
        folder = self._current()
        if not folder.has(MANIFEST):
            folder.write_text(MANIFEST, json.dumps(self._describe(folder, total)))

    def _current(self) -> Folder:
        if latest := self.versions.latest():
            return Folder(self.spark, latest.path)
        raise FileNotFoundError(f"no complete archive in {self.versions.folder.path}")

    def _describe(self, folder: Folder, total: int) -> dict:
        metadata = {"total": total, "last_updated": datetime.now(UTC).isoformat()}
        return (
            metadata
            | {"zip_url": folder.url}
            | compute_size_and_checksum(self.spark, folder.path)
        )

    def manifest(self) -> dict:
        """Return the manifest of the latest archive."""
        return json.loads(self._current().read_text(MANIFEST))

    def read(self) -> DataFrame:
        """Read the latest archive as `cnpj` and `json` columns."""
        return read_archive(self.spark, self._current().path)
