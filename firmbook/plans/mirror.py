"""A self-hosted mirror of all documents, synced from a manifest at a fixed location."""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents.json_text import fingerprint
from firmbook.frames import exprs
from firmbook.plans.archive import read_archive, compute_size_and_checksum
from firmbook.storage.files import Folder
from firmbook.storage.shards import sharded_writer
from firmbook.storage.versions import VersionedFolder

UPDATE_SCHEMA = (
    "total bigint, documents bigint, json_bytes bigint, added bigint, changed bigint,"
    " removed bigint"
)


class ArchiveVerificationError(ValueError):
    """Raised when an archive's size or checksum does not match its manifest."""


class Mirror:
    """Stores the last loaded archive's documents, sharded by key, along with its manifest.

    Each update writes a new version, so the previous one stays readable until the update succeeds.
    """

    def __init__(self, spark: SparkSession, mirror_dir: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, f"{mirror_dir}/documents")
        self._manifests = Folder(spark, f"{mirror_dir}/manifests")

    def documents(self) -> DataFrame:
        """Return the mirrored documents as `cnpj` and `json`. Empty before the first update."""
        return self.versions.read("cnpj string, json string").select("cnpj", "json")

    def manifest(self) -> dict | None:
        """Return the manifest of the loaded archive, or None before the first update."""
        latest = self.versions.latest()
        return latest and json.loads(self._manifests.read_text(f"{latest.label}.json"))

    def update(self, manifest_path: str) -> dict:
        """Load the archive referenced by the manifest, unless already loaded, and report changes.

        Returns:
            The metrics in `UPDATE_SCHEMA`, computed from the stored mirror.

        Raises:
            ArchiveVerificationError: If the archive's size or checksum does not match the manifest.
        """
        manifest_dir, _, file_name = manifest_path.rpartition("/")
        manifest_json = Folder(self.spark, manifest_dir or ".").read_text(file_name)
        manifest = json.loads(manifest_json)
        before = self.documents()
        if manifest != self.manifest():
            actual = compute_size_and_checksum(self.spark, manifest["zip_url"])
            if mismatched_fields := [
                field for field, value in actual.items() if value != manifest[field]
            ]:
                raise ArchiveVerificationError(
                    f"wrong {' and '.join(mismatched_fields)} for {manifest['zip_url']}"
                )
            label = hashlib.sha256(manifest_json.encode()).hexdigest()[:12]
            self._manifests.write_text(f"{label}.json", manifest_json)
            documents = read_archive(self.spark, manifest["zip_url"])
            self.versions.commit(sharded_writer(documents, "cnpj"), label)
        return {"total": manifest["total"]} | _count_changes(before, self.documents())


def _count_changes(before: DataFrame, after: DataFrame) -> dict[str, int]:
    old_df = before.selectExpr("cnpj", f"{fingerprint('json')} AS old")
    new_df = after.selectExpr(
        "cnpj", f"{fingerprint('json')} AS new", "octet_length(json) AS bytes"
    )
    aggregations = exprs(
        "count(new) AS documents",
        "coalesce(sum(bytes), 0) AS json_bytes",
        "count_if(old IS NULL) AS added",
        "count_if(old != new) AS changed",
        "count_if(new IS NULL) AS removed",
    )
    return old_df.join(new_df, "cnpj", "full").agg(*aggregations).first().asDict()
