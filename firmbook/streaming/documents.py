"""Incrementally update a document store from exported JSON lines."""

from functools import cached_property

from pyspark.sql import DataFrame

from firmbook.documents.cleaning import get_valid_documents
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.storage.upserts import ShardedTable
from firmbook.storage.workspace import Scratch
from firmbook.streaming.job import StreamJob

_RECENCY_COLUMNS = ("exported_at", "line_id")


class DocumentPublisher(StreamJob):
    """Publish the latest document per key from a stream of `line_id`, `exported_at` and `line`.

    The store ranks each key's versions by export run, so batches are written without reading the
    store and a late-arriving line still cannot replace a newer document.
    """

    @cached_property
    def documents(self) -> ShardedTable:
        schema = "cnpj string, exported_at timestamp, line_id bigint, json string"
        return ShardedTable(
            self.spark, f"{self.folder}/documents", schema, ["cnpj"], _RECENCY_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_documents(stream_df)

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.documents.upsert(
            keep_max_per_key(batch_df, ["cnpj"], _RECENCY_COLUMNS), label
        )

    def result(self) -> DataFrame:
        return self.documents.read()
