"""Streaming jobs for the lookup request log: responses, hourly traffic and rate limit breaches."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from firmbook.frames import exprs
from firmbook.insights.demand import normalize_request_keys
from firmbook.operators.joins import join_aggregates
from firmbook.storage.appends import AppendTable
from firmbook.storage.upserts import ShardedTable, UpsertTable
from firmbook.storage.workspace import Scratch
from firmbook.streaming.job import StreamJob

MAX_REQUESTS_PER_SECOND = 50


class RequestJob(StreamJob):
    """Base class for jobs that deduplicate the request stream.

    Args:
        max_delay: The watermark delay, such as "3 days". State and late rows older than the
            watermark are dropped. By default all requests are processed and state is unbounded.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay: str | None = None):
        super().__init__(spark, folder)
        self.max_delay = max_delay

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self.max_delay:
            stream_df = stream_df.withWatermark("requested_at", self.max_delay)
        return stream_df.dropDuplicates(["request_id", "requested_at"])


class LookupAnswers(RequestJob):
    """Answer each request from stored documents, such as those of a `PublishedStore`.

    Each micro-batch reads the documents as of processing time, pruning the scan by its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: ShardedTable,
        max_delay: str | None = None,
    ):
        super().__init__(spark, folder, max_delay)
        self.documents = documents
        schema = "request_id bigint, outcome string, cnpj string, json string"
        self.answers = AppendTable(spark, f"{folder}/answers", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        normalized_df = normalize_request_keys(super().transform(stream_df))
        return normalized_df.selectExpr(
            "request_id", "if(is_valid, digits, NULL) AS cnpj"
        )

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        docs_df = self.documents.read_keys(
            batch_df.select("cnpj"), scratch, allow_others=True
        )
        answers_df = join_aggregates(
            batch_df, docs_df.select("cnpj", "json"), "cnpj"
        ).selectExpr(
            "request_id",
            "if(cnpj IS NULL, 'invalid', if(json IS NULL, 'not_found', 'found')) AS outcome",
            "cnpj",
            "json",
        )
        self.answers.append(answers_df, label)

    def result(self) -> DataFrame:
        return self.answers.read()


class LookupTraffic(RequestJob):
    """Aggregate request counts, cache hits and response times per hour."""

    output_mode = "update"

    @cached_property
    def hours(self) -> UpsertTable:
        schema = "hour_start timestamp, requests bigint, cache_hits bigint, mean_ms double, max_ms int"
        return UpsertTable(self.spark, f"{self.folder}/hours", schema, ["hour_start"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        metrics = exprs(
            "count(*) AS requests",
            "count_if(cache_hit) AS cache_hits",
            "avg(response_ms) AS mean_ms",
            "max(response_ms) AS max_ms",
        )
        hourly_df = (
            super()
            .transform(stream_df)
            .groupBy(window("requested_at", "1 hour"))
            .agg(*metrics)
        )
        return hourly_df.selectExpr("window.start AS hour_start", "* EXCEPT (window)")

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.hours.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.hours.read()


class RateLimitBreaches(RequestJob):
    """Detect one-second windows in which a client exceeded the rate limit."""

    output_mode = "update"

    @cached_property
    def breaches(self) -> UpsertTable:
        schema = "client_id bigint, second_start timestamp, requests bigint, over_limit bigint"
        key = ["client_id", "second_start"]
        return UpsertTable(self.spark, f"{self.folder}/breaches", schema, key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = super().transform(stream_df)
        return (
            requests_df.groupBy("client_id", window("requested_at", "1 second"))
            .count()
            .filter(f"count > {MAX_REQUESTS_PER_SECOND}")
            .selectExpr(
                "client_id",
                "window.start AS second_start",
                "count AS requests",
                f"count - {MAX_REQUESTS_PER_SECOND} AS over_limit",
            )
        )

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.breaches.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.breaches.read()
