"""Track registration statuses as monthly records, late records and corrections arrive.

A correction can apply to any month, so state must never expire. It is therefore kept in stored
tables, sharded and sorted by key. Each micro-batch writes only the rows for its affected keys, and
a small one reads only the corresponding subset of the state.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, union_all
from firmbook.history import snapshots
from firmbook.models.staging import status_class
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.schemas import columns_through
from firmbook.storage.upserts import ShardedTable, UpsertTable
from firmbook.storage.workspace import Scratch
from firmbook.streaming.job import StreamJob


def _delivery_schema(last_column: str) -> str:
    raw_ddl = ", ".join(
        f"{col} string" for col in columns_through("estabelecimento", last_column)
    )
    return f"cnpj string, mes string, recebido_em timestamp, {raw_ddl}"


class StatusCounts(StreamJob):
    """Count establishments by state and status, using the latest monthly record for each."""

    _ROW = ("mes", "recebido_em", *columns_through("estabelecimento", "uf"))
    _GROUP = ("uf", "situacao_cadastral_desc")

    @cached_property
    def current_rows(self) -> ShardedTable:
        return ShardedTable(
            self.spark, f"{self.folder}/rows", _delivery_schema("uf"), ["cnpj"]
        )

    @cached_property
    def counts(self) -> UpsertTable:
        schema = "uf string, situacao_cadastral_desc string, establishments bigint"
        return UpsertTable(self.spark, f"{self.folder}/counts", schema, self._GROUP)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return snapshots.select_keyed_rows(stream_df, "uf")

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        existing_df = self.current_rows.read_keys(
            batch_df.select("cnpj"), scratch, before=label
        )
        row_sql = f"struct({', '.join(self._ROW)})"
        changes_df = scratch.save(
            union_all([existing_df.selectExpr("*", "true AS is_stored"), batch_df])
            .groupBy("cnpj")
            .agg(
                *exprs(
                    f"max(if(is_stored, {row_sql}, NULL)) AS old",
                    f"max({row_sql}) AS new",
                )
            )
            .filter("NOT old <=> new")
        )
        self.current_rows.upsert(changes_df.select("cnpj", "new.*"), label)

        deltas_df = (
            changes_df.selectExpr(
                "stack(2, old, -1L, new, 1L) AS (counted, establishments)"
            )
            .filter("counted IS NOT NULL")
            .selectExpr(
                "upper(counted.uf) AS uf",
                f"{status_class('counted.situacao_cadastral')} AS situacao_cadastral_desc",
                "establishments",
            )
        )
        totals_df = (
            deltas_df.unionByName(self.counts.read(before=label))
            .groupBy(*self._GROUP)
            .agg(expr("sum(establishments) AS establishments"))
        )
        self.counts.upsert(totals_df, label)

    def result(self) -> DataFrame:
        return self.counts.read().filter("establishments > 0")


class StatusAlerts(StreamJob):
    """Emit an alert for each month in which an establishment's status changes from active.

    Each micro-batch writes only the alerts that it creates, updates or retracts, so the versions
    of the `alerts` table also serve as a change feed for notifications.
    """

    _LAST_COLUMN = "motivo_situacao_cadastral"
    _DETAILS = ("previous_mes", "new_status", "motivo")

    @cached_property
    def monthly_rows(self) -> ShardedTable:
        return ShardedTable(
            self.spark,
            f"{self.folder}/rows",
            _delivery_schema(self._LAST_COLUMN),
            key=["cnpj", "mes"],
            precedence=[
                "recebido_em",
                *columns_through("estabelecimento", self._LAST_COLUMN),
            ],
        )

    @cached_property
    def alerts(self) -> ShardedTable:
        schema = (
            "cnpj string, mes string, previous_mes string, new_status string, motivo string,"
            " withdrawn boolean"
        )
        return ShardedTable(
            self.spark, f"{self.folder}/alerts", schema, ["cnpj", "mes"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return snapshots.select_keyed_rows(stream_df, self._LAST_COLUMN)

    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        table = self.monthly_rows
        keys_df = batch_df.select("cnpj")
        table.upsert(keep_max_per_key(batch_df, table.key, table.precedence), label)

        window_spec = "OVER (PARTITION BY cnpj ORDER BY mes)"
        details_sql = f"struct({', '.join(self._DETAILS)})"
        recomputed_df = (
            table.read_keys(keys_df, scratch)
            .selectExpr(
                "cnpj",
                "mes",
                f"{status_class('situacao_cadastral')} AS new_status",
                "motivo_situacao_cadastral AS motivo",
            )
            .selectExpr(
                "*",
                f"lag(mes) {window_spec} AS previous_mes",
                f"lag(new_status) {window_spec} AS old_status",
            )
            .filter("old_status = 'ATIVA' AND new_status != 'ATIVA'")
            .selectExpr("cnpj", "mes", f"{details_sql} AS due")
        )
        existing_df = self.alerts.read_keys(keys_df, scratch, before=label).filter(
            "NOT withdrawn"
        )
        updates_df = (
            recomputed_df.join(
                existing_df.selectExpr("cnpj", "mes", f"{details_sql} AS standing"),
                table.key,
                "full",
            )
            .filter("NOT due <=> standing")
            .selectExpr("cnpj", "mes", "due.*", "due IS NULL AS withdrawn")
        )
        self.alerts.upsert(updates_df, label)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("NOT withdrawn").drop("withdrawn")
