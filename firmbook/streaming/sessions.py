"""Sessionize lookup requests by client and flag sessions that scrape the registry.

Spark's session windows would send all of a client's requests to one task, and could not retract
two sessions merged by a late request. Instead, requests are pre-aggregated into time slots the
length of the session gap. A gap cannot fit inside a slot, so sessions consist of whole slots, and
even the busiest client has at most 48 slots per day.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, union_all
from firmbook.functions.dates import time_bucket
from firmbook.functions.keys import typed_key
from firmbook.storage.upserts import ShardedTable
from firmbook.storage.workspace import Scratch
from firmbook.streaming.requests import RequestJob

SESSION_GAP_SECONDS = 30 * 60
MIN_SCRAPING_KEYS = 100

_SESSION_KEY = ["client_id", "first_at"]


def _with_session_start(intervals_df: DataFrame) -> DataFrame:
    """Add `session_start`, shared by a client's intervals that are at most a session gap apart."""
    window_spec = "PARTITION BY client_id ORDER BY first_at, last_at, is_new ROWS"
    previous_end = (
        f"max(last_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    within_gap = f"unix_micros(first_at) - unix_micros({previous_end}) <= {SESSION_GAP_SECONDS * 1_000_000}"
    return intervals_df.selectExpr(
        "*", f"if({within_gap}, NULL, first_at) AS opening"
    ).selectExpr(
        "* EXCEPT (opening)",
        f"max(opening) OVER ({window_spec} UNBOUNDED PRECEDING) AS session_start",
    )


class ScrapingSessions(RequestJob):
    """Maintain one row per session, flagging those with at least 100 distinct keys as scraping.

    Each micro-batch rewrites only the sessions that its requests extend, merge or start.
    """

    @cached_property
    def sessions(self) -> ShardedTable:
        schema = (
            "client_id bigint, first_at timestamp, last_at timestamp, requests bigint,"
            " distinct_keys bigint, absorbed boolean"
        )
        return ShardedTable(self.spark, f"{self.folder}/sessions", schema, _SESSION_KEY)

    @cached_property
    def keys_by_slot(self) -> ShardedTable:
        schema = "client_id bigint, slot bigint, cnpj string"
        # Shard by slot so that a micro-batch reads only the time ranges its sessions cover.
        key = ["slot", "client_id", "cnpj"]
        return ShardedTable(self.spark, f"{self.folder}/keys", schema, key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            super()
            .transform(stream_df)
            .selectExpr(
                "client_id",
                "requested_at",
                f"{time_bucket('requested_at', SESSION_GAP_SECONDS)} AS slot",
                f"{typed_key('key_text')} AS cnpj",
            )
        )

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.keys_by_slot.upsert(
            batch_df.drop("requested_at").dropna().distinct(), label
        )

        slots_df = batch_df.groupBy("client_id", "slot").agg(
            *exprs(
                "min(requested_at) AS first_at",
                "max(requested_at) AS last_at",
                "count(*) AS requests",
                "true AS is_new",
            )
        )
        existing_df = self.sessions.read_keys(
            batch_df.select("client_id"), scratch, before=label
        )
        has_new_requests = (
            "bool_or(is_new) OVER (PARTITION BY client_id, session_start)"
        )
        intervals_df = scratch.save(
            _with_session_start(
                union_all([slots_df, existing_df.filter("NOT absorbed")])
            )
            .selectExpr("*", f"{has_new_requests} AS has_news")
            .filter("has_news")
        )
        merged_df = intervals_df.groupBy(
            *exprs("client_id", "session_start AS first_at")
        ).agg(
            *exprs(
                "max(last_at) AS last_at",
                "sum(requests) AS requests",
                "false AS absorbed",
            )
        )
        tombstones_df = intervals_df.filter(
            "is_new IS NULL AND first_at != session_start"
        ).selectExpr(*_SESSION_KEY, "true AS absorbed")
        updates_df = union_all(
            [self._with_distinct_keys(merged_df, scratch), tombstones_df]
        )
        self.sessions.upsert(updates_df, label)

    def _with_distinct_keys(
        self, sessions_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        first, last = (
            time_bucket(col, SESSION_GAP_SECONDS) for col in ("first_at", "last_at")
        )
        slots_df = sessions_df.selectExpr(
            *_SESSION_KEY, f"explode(sequence({first}, {last})) AS slot"
        )
        counts_df = (
            self.keys_by_slot.read_keys(slots_df.select("client_id", "slot"), scratch)
            .join(slots_df, ["client_id", "slot"])
            .groupBy(*_SESSION_KEY)
            .agg(expr("count(DISTINCT cnpj) AS distinct_keys"))
        )
        return sessions_df.join(counts_df, _SESSION_KEY, "left").fillna(
            0, "distinct_keys"
        )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter("NOT absorbed")
            .selectExpr(
                "* EXCEPT (absorbed)",
                f"distinct_keys >= {MIN_SCRAPING_KEYS} AS is_scraping",
            )
        )
