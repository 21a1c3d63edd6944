"""Monthly release pipeline: ingest, publish changes, verify them and archive all documents.

Under the output directory, `months/<month>/` holds the month's stored tables, documents, archive
and report, and `published/` holds the store shared by all months. `info.json` is the manifest of
the latest release, so consumers only need that path.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents import assembly
from firmbook.documents.json_text import serialize_documents
from firmbook.frames import count_rows
from firmbook.plans.archive import MANIFEST, Archive
from firmbook.plans.ingest import IngestedDrop, ingest_drop
from firmbook.plans.integrity import check_sample
from firmbook.plans.publish import PublicationError, PublishedStore
from firmbook.storage.files import Folder
from firmbook.storage.versions import VersionedFolder

REPORT_SCHEMA = (
    "mes string, total bigint, rejected bigint, documents bigint, new_keys bigint,"
    " changed_keys bigint, same_keys bigint, gone_keys bigint, sampled bigint, sample_ok bigint,"
    " archived bigint"
)


@dataclass(frozen=True)
class PreparedMonth:
    """A month whose tables and documents are stored under `output_dir`, ready to be released."""

    month: str
    output_dir: str
    drop: IngestedDrop
    documents: DataFrame


def release_month(
    spark: SparkSession, month: str, drops_dir: str, output_dir: str
) -> dict:
    """Release the files in `<drops_dir>/<month>` and return the metrics in `REPORT_SCHEMA`.

    Each step's output is labelled with its set of input files. A restart therefore resumes at the
    first incomplete step, a rerun is a no-op, and a late-arriving or removed file triggers a
    correction.

    Raises:
        PublicationError: If a later month is already published, or a sampled document fails
            verification.
    """
    return release_prepared(
        prepare_month(spark, month, f"{drops_dir}/{month}", output_dir)
    )


def prepare_month(
    spark: SparkSession, month: str, drop_dir: str, output_dir: str
) -> PreparedMonth:
    """Ingest a drop and build its documents. Nothing is published, so months can run concurrently."""
    month_dir = f"{output_dir}/months/{month}"
    drop = ingest_drop(spark, drop_dir, f"{month_dir}/tables")
    documents_folder = VersionedFolder(spark, f"{month_dir}/documents")
    if not documents_folder.is_at(drop.delivery):
        documents_folder.write(
            serialize_documents(assembly.documents(drop.tables)), drop.delivery
        )
    return PreparedMonth(
        month, output_dir, drop, documents_folder.read("cnpj string, json string")
    )


def _verify_published_sample(drop: IngestedDrop, store: PublishedStore) -> int:
    """Verify a sample of the published documents against the drop and return the sample size."""
    sample_rows = check_sample(
        drop.tables, store, seed=int(drop.delivery, 16)
    ).collect()
    if failed_keys := [row.cnpj for row in sample_rows if row.status != "ok"]:
        raise PublicationError(
            f"the published copies of {failed_keys} do not match the tables"
        )
    return len(sample_rows)


def release_prepared(prepared: PreparedMonth) -> dict:
    """Publish, verify and archive a prepared month, then write and return its report."""
    month = prepared.month
    drop = prepared.drop
    documents_df = prepared.documents
    spark = drop.tables.spark
    month_dir = Folder(spark, f"{prepared.output_dir}/months/{month}")
    store = PublishedStore(spark, f"{prepared.output_dir}/published")

    def get_report_filename() -> str:
        return f"report-{store.publication_of(month, drop.delivery).number:08d}.json"

    if store.publication_of(month, drop.delivery) and month_dir.has(
        get_report_filename()
    ):
        return json.loads(month_dir.read_text(get_report_filename()))

    change_counts = store.publish(documents_df, month, revision=drop.delivery)
    verified_count = _verify_published_sample(drop, store)

    establishment_count, rejected_count, document_count, published_key_count = (
        count_rows(
            drop.tables["estabelecimento"],
            drop.rejected,
            documents_df,
            store.state.read(),
        )
    )
    archive = Archive(spark, f"{month_dir.path}/archive")
    archive.write(documents_df, establishment_count, drop.delivery)
    archived_count = archive.read().count()
    Folder(spark, prepared.output_dir).write_text(
        MANIFEST, json.dumps(archive.manifest())
    )

    report = {
        "mes": month,
        "total": establishment_count,
        "rejected": rejected_count,
        "documents": document_count,
        "new_keys": change_counts["new"],
        "changed_keys": change_counts["changed"],
        "same_keys": document_count - change_counts["new"] - change_counts["changed"],
        "gone_keys": published_key_count - document_count,
        "sampled": verified_count,
        "sample_ok": verified_count,
        "archived": archived_count,
    }
    month_dir.write_text(get_report_filename(), json.dumps(report))
    return report
