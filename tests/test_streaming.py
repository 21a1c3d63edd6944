"""Tests for streaming jobs with late data, corrections and crashes. All rows are synthetic."""

import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from firmbook.frames import create_local_df
from firmbook.schemas import LOG_SCHEMAS
from firmbook.storage.upserts import ShardedTable
from firmbook.storage.versions import VersionedFolder
from firmbook.streaming.documents import DocumentPublisher
from firmbook.streaming.ingest import FileIngestion, read_line_stream
from firmbook.streaming.replay import replay
from firmbook.streaming.requests import LookupAnswers, LookupTraffic, RateLimitBreaches
from firmbook.streaming.sessions import ScrapingSessions
from firmbook.streaming.statuses import StatusAlerts, StatusCounts
from tests.support import (
    corrupt_parquet_except,
    make_df,
    get_shard_dir,
    site,
    collect_sorted_tuples,
    write_file,
)

START_TIME = datetime(2025, 12, 1, tzinfo=UTC)
KEY = "11222333000181"
OTHER_KEY = "11222333000262"


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_request(request_id, minutes, **columns):
    return {
        "request_id": request_id,
        "requested_at": at(minutes),
        "client_id": 1,
    } | columns


def delivery(key, month, minutes, status, **columns):
    return site(
        key, situacao_cadastral=status, mes=month, recebido_em=at(minutes), **columns
    )


@pytest.fixture
def catch_up(monkeypatch):
    """Run a job on all available input. With `crash`, fail after the next commit, then restart."""

    def run_job(job, stream_df, crash=False):
        original_commit = VersionedFolder.commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise OSError("stopped on purpose")

        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedFolder, "commit", commit_then_fail)
                job.catch_up(stream_df)
        return sorted(collect_sorted_tuples(job.catch_up(stream_df)), key=str)

    return run_job


@pytest.fixture
def feed(spark, tmp_path, catch_up):
    """Append rows to a source log and restart the job to process them."""

    def append_and_run(job, log_name, *rows, crash=False):
        input_dir = str(tmp_path / "inbox")
        create_local_df(spark, rows, LOG_SCHEMAS[log_name]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        return catch_up(
            job,
            spark.readStream.schema(LOG_SCHEMAS[log_name]).parquet(input_dir),
            crash,
        )

    return append_and_run


@pytest.mark.parametrize(("batch_bytes", "expected_batches"), [(1 << 30, 4), (100, 8)])
def test_replay_emits_all_rows_in_arrival_order(
    spark, tmp_path, monkeypatch, batch_bytes, expected_batches
):
    monkeypatch.setattr("firmbook.streaming.replay.MAX_BATCH_BYTES", batch_bytes)
    batches = []
    stream_df = replay(
        spark.range(300).repartition(7), "id", str(tmp_path / "inbox"), batches=4
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    )
    writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == expected_batches
    assert [row.id for batch in batches for row in batch] == list(range(300))


def test_late_file_is_ingested_into_its_month_exactly_once(spark, tmp_path, catch_up):
    landing_dir = tmp_path / "drops"
    write_file(landing_dir / "2025-11" / "1.CNAECSV", '"1";"a"')
    job = FileIngestion(spark, str(tmp_path / "job"))
    lines_df = read_line_stream(spark, str(landing_dir))
    assert catch_up(job, lines_df) == [("2025-11", "cnae", 1, 0, 0)]

    late_file = landing_dir / "2025-10" / "x" / "1.SIMPLES"
    write_file(late_file, '"1";"a\nb";;;;;', "1;;;;;;", "", "too few")
    os.utime(late_file, (1e9, 1e9))
    assert catch_up(job, lines_df, crash=True) == [
        ("2025-10", "simples", 2, 1, 1),
        ("2025-11", "cnae", 1, 0, 0),
    ]
    assert collect_sorted_tuples(job.table("simples").select("opcao_simples")) == [
        ("a\nb",),
        (None,),
    ]


def test_late_line_does_not_overwrite_newer_document(spark, tmp_path, feed):
    def make_line(line_id, minutes, key):
        return {
            "line_id": line_id,
            "exported_at": at(minutes),
            "line": f'{{"cnpj": "{key}"}}',
        }

    job = DocumentPublisher(spark, str(tmp_path / "job"))
    feed(job, "export_lines", make_line(1, 9, "a"), make_line(2, 9, ""))
    actual = feed(
        job, "export_lines", make_line(3, 0, "a"), make_line(4, 0, "b"), crash=True
    )
    assert actual == [("a", at(9), 1, '{"cnpj":"a"}'), ("b", at(0), 4, '{"cnpj":"b"}')]


def test_status_counts_update_only_for_newer_records(spark, tmp_path, feed):
    job = StatusCounts(spark, str(tmp_path / "job"))
    log_name = "estabelecimento_mensal"
    first_batch = [
        delivery(KEY, "m2", 0, "02", uf="sp"),
        delivery(OTHER_KEY, "m2", 0, "02"),
    ]
    assert feed(job, log_name, *first_batch) == [("SP", "ATIVA", 1), (None, "ATIVA", 1)]
    second_batch = [
        delivery(KEY, "m1", 5, "08"),
        delivery(OTHER_KEY, "m3", 5, "4", uf="RJ"),
    ]
    assert feed(job, log_name, *second_batch, crash=True) == [
        ("RJ", "INAPTA", 1),
        ("SP", "ATIVA", 1),
    ]


def test_status_alerts_are_raised_updated_and_retracted(spark, tmp_path, feed):
    job = StatusAlerts(spark, str(tmp_path / "job"))
    log_name = "estabelecimento_mensal"
    closure_row = delivery(KEY, "m3", 0, "08", motivo_situacao_cadastral="01")
    initial_alerts = feed(job, log_name, delivery(KEY, "m1", 0, "02"), closure_row)
    assert initial_alerts == [(KEY, "m3", "m1", "BAIXADA", "01")]
    updated_alerts = feed(job, log_name, delivery(KEY, "m2", 1, "03"), crash=True)
    assert updated_alerts == [(KEY, "m2", "m1", "SUSPENSA", None)]
    assert (
        feed(job, log_name, delivery(KEY, "m1", 2, "03"), delivery(KEY, "m2", 0, "02"))
        == []
    )


def make_document_store(spark, path, *keys):
    documents = ShardedTable(spark, str(path), "cnpj string, json string", ["cnpj"])
    documents.upsert(
        make_df(spark, documents.schema, *((key, "{}") for key in keys)), "all"
    )
    return documents


def test_single_request_batch_reads_only_matching_shard(spark, tmp_path, feed):
    documents = make_document_store(
        spark, tmp_path / "documents", KEY, *map(str, range(100))
    )
    corrupt_parquet_except(tmp_path / "documents", get_shard_dir(spark, KEY))
    job = LookupAnswers(spark, str(tmp_path / "job"), documents)
    assert feed(job, "key_lookups", make_request(0, 0, key_text=KEY)) == [
        (0, "found", KEY, "{}")
    ]


def test_each_request_is_answered_exactly_once(spark, tmp_path, feed):
    documents = make_document_store(
        spark, tmp_path / "documents", KEY, "11222333000100"
    )
    job = LookupAnswers(spark, str(tmp_path / "job"), documents)
    raw_keys = ["11.222.333/0001-81", OTHER_KEY, "11222333000100", None]
    requests = [
        make_request(n, -9999 * n, key_text=raw_key)
        for n, raw_key in enumerate(raw_keys)
    ]
    feed(job, "key_lookups", requests[0])
    assert feed(job, "key_lookups", *requests, crash=True) == [
        (0, "found", KEY, "{}"),
        (1, "not_found", OTHER_KEY, None),
        (2, "invalid", None, None),
        (3, "invalid", None, None),
    ]


def test_traffic_counts_late_requests_in_their_event_time_window(spark, tmp_path, feed):
    job = LookupTraffic(spark, str(tmp_path / "job"))
    first_request = make_request(1, 0, response_ms=10, cache_hit=True)
    feed(job, "key_lookups", first_request, make_request(2, 60 * 24 * 7))
    actual = feed(
        job,
        "key_lookups",
        first_request,
        make_request(3, 59.9, response_ms=20),
        crash=True,
    )
    assert actual == [(at(0), 2, 1, 15.0, 20), (at(60 * 24 * 7), 1, 0, None, None)]


def test_traffic_drops_requests_exceeding_max_delay(spark, tmp_path, feed):
    job = LookupTraffic(spark, str(tmp_path / "job"), max_delay="1 day")
    feed(job, "key_lookups", make_request(1, 0), make_request(2, 60 * 24 * 7))
    actual = feed(job, "key_lookups", make_request(3, 1), make_request(4, 60 * 24 * 7))
    assert [row[1] for row in actual] == [1, 2]


def test_late_request_can_trigger_rate_limit_breach(spark, tmp_path, feed):
    job = RateLimitBreaches(spark, str(tmp_path / "job"))
    burst = [make_request(n, n / 6000) for n in range(51)]
    assert (
        feed(job, "key_lookups", *burst[:50], burst[0], make_request(99, 1 / 60)) == []
    )
    assert feed(job, "key_lookups", burst[50]) == [(1, at(0), 51, 1)]


def test_late_request_merges_two_sessions(spark, tmp_path, feed):
    job = ScrapingSessions(spark, str(tmp_path / "job"))
    requests = [
        make_request(n, 60 * (n % 2), key_text=f"{n % 99:014}") for n in range(120)
    ]
    isolated_request = make_request(500, 90.001, key_text="incomplete")
    assert [
        row[3:] for row in sorted(feed(job, "key_lookups", *requests, isolated_request))
    ] == [
        (60, 60, False),
        (60, 60, False),
        (1, 0, False),
    ]
    late_requests = [
        make_request(501, 30, key_text=KEY),
        make_request(502, -30),
        requests[0],
    ]
    assert sorted(feed(job, "key_lookups", *late_requests, crash=True)) == [
        (1, at(-30), at(60), 122, 100, True),
        (1, at(90.001), at(90.001), 1, 0, False),
    ]
