"""Entry points that run the streaming jobs by replaying logs stored as Parquet tables.

Each returns its stored result once the log is fully processed. Tables and checkpoints are written
to `output_dir`, from which a later call resumes, or to a new workspace directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents import assembly
from firmbook.documents.json_text import serialize_documents
from firmbook.sources import delivery_log
from firmbook.sources.tables import Tables
from firmbook.storage.files import Folder
from firmbook.storage.upserts import ShardedTable
from firmbook.storage.workspace import make_scratch_path
from firmbook.streaming.documents import DocumentPublisher
from firmbook.streaming.ingest import FileIngestion, read_line_stream
from firmbook.streaming.job import StreamJob
from firmbook.streaming.replay import (
    NUM_BATCHES,
    MAX_BATCH_BYTES,
    replay,
    tasks_per_batch,
)
from firmbook.streaming.requests import LookupAnswers, LookupTraffic, RateLimitBreaches
from firmbook.streaming.sessions import ScrapingSessions
from firmbook.streaming.statuses import StatusAlerts, StatusCounts

# The column that defines each log's arrival order.
ARRIVAL_COLUMNS = {
    "export_lines": "line_id",
    "estabelecimento_mensal": "recebido_em",
    "key_lookups": "logged_at",
}


def _run_replay(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    log_df = Tables.from_parquet(job.spark, data_dir)[table]
    return job.catch_up(
        replay(log_df, ARRIVAL_COLUMNS[table], f"{job.folder}/inbox"),
        tasks_per_batch(log_df),
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged files in arrival order and return counts per month and table."""
    log_df = Tables.from_parquet(spark, data_dir)["drop_records"]
    with delivery_log.restored_files(log_df) as drops_dir:
        batch_bytes = min(
            Folder(spark, drops_dir).size() // NUM_BATCHES + 1, MAX_BATCH_BYTES
        )
        lines_df = read_line_stream(spark, drops_dir, batch_bytes)
        return FileIngestion(spark, make_scratch_path(spark, "ingestion")).catch_up(
            lines_df
        )


def stream_publish_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest exported document for each key."""
    job = DocumentPublisher(
        spark, output_dir or make_scratch_path(spark, "publication")
    )
    return _run_replay(job, data_dir, "export_lines")


def stream_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count establishments by state and status, using the latest record for each."""
    job = StatusCounts(spark, output_dir or make_scratch_path(spark, "status-counts"))
    return _run_replay(job, data_dir, "estabelecimento_mensal")


def stream_status_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return establishment deactivation alerts, excluding those retracted by a correction."""
    job = StatusAlerts(spark, output_dir or make_scratch_path(spark, "status-alerts"))
    return _run_replay(job, data_dir, "estabelecimento_mensal")


def stream_answer_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one response per request: the document, `not_found` or `invalid`."""
    output_dir = output_dir or make_scratch_path(spark, "answers")
    documents = ShardedTable(
        spark, f"{output_dir}/documents", "cnpj string, json string", ["cnpj"]
    )
    documents.upsert(
        serialize_documents(assembly.documents(Tables.from_parquet(spark, data_dir))),
        "registry",
    )
    return _run_replay(
        LookupAnswers(spark, output_dir, documents), data_dir, "key_lookups"
    )


def stream_lookup_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly traffic and latency metrics for the lookup service."""
    job = LookupTraffic(spark, output_dir or make_scratch_path(spark, "traffic"))
    return _run_replay(job, data_dir, "key_lookups")


def stream_rate_limit_breaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each client exceeded 50 requests per second, and by how many."""
    job = RateLimitBreaches(spark, output_dir or make_scratch_path(spark, "breaches"))
    return _run_replay(job, data_dir, "key_lookups")


def stream_scraping_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all client sessions, flagging those that scrape the registry."""
    job = ScrapingSessions(spark, output_dir or make_scratch_path(spark, "sessions"))
    return _run_replay(job, data_dir, "key_lookups")
