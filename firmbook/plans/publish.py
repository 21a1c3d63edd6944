"""Incremental publishing: only new documents and those changed since their last version are written."""

import logging
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, timestamp_micros

from firmbook.documents.cleaning import get_valid_documents
from firmbook.documents.json_text import fingerprint
from firmbook.documents.lookup import parse_keys
from firmbook.frames import create_empty_df, create_local_df, union_all
from firmbook.history.changes import change_type
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.operators.joins import MAX_BROADCAST_KEYS
from firmbook.operators.periods import distinct_months
from firmbook.storage.upserts import ShardedTable, UpsertTable
from firmbook.storage.versions import Version
from firmbook.storage.workspace import Scratch

logger = logging.getLogger(__name__)

STATE_SCHEMA = "cnpj string, hash string, created_at timestamp, writes bigint"
PUBLISHED_SCHEMA = f"{STATE_SCHEMA}, mes string, change string, json string"

_CHANGE_COUNTS = [
    f"count_if(change = '{change}') AS {change}" for change in ("new", "changed")
]


class PublicationError(RuntimeError):
    """Raised to abort a publication that would leave incorrect documents in the store."""


def _format_version_label(month: str, revision: str) -> str:
    return f"{month}~{revision}" if revision else month


def _parse_label_month(label: str) -> str:
    return label.partition("~")[0]


class HashState(UpsertTable):
    """Change detection state: the latest hash, write timestamp and write count for each key."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, STATE_SCHEMA, key=["cnpj"])

    def differing(self, hashes_df: DataFrame) -> DataFrame:
        """Return the rows whose `hash` differs from the stored hash. Expects one row per `cnpj`.

        Adds the columns `change` (`new` or `changed`) and `writes`.
        """
        stored_df = self.read().selectExpr(
            "cnpj", "hash AS stored_hash", "writes AS stored_writes"
        )
        return (
            hashes_df.join(stored_df, "cnpj", "left")
            .filter("NOT hash <=> stored_hash")
            .selectExpr(
                *hashes_df.columns,
                f"{change_type('stored_hash', 'hash')} AS change",
                "coalesce(stored_writes, 0) + 1 AS writes",
            )
        )


class PublishedStore:
    """Published documents keyed by `cnpj`, with the hash state used to detect changes."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.documents = ShardedTable(
            spark, f"{store_dir}/documents", PUBLISHED_SCHEMA, ["cnpj"]
        )
        self.state = HashState(spark, f"{store_dir}/state")

    def labels(self) -> list[str]:
        """Return the labels of all published versions, newest first."""
        return [version.label for version in self.documents.changes.newest_first()]

    def publication_of(self, month: str, revision: str = "") -> Version | None:
        """Return the month's latest published version if it matches `revision`, otherwise None."""
        versions = self.documents.changes.newest_first()
        latest = next(
            (
                version
                for version in versions
                if _parse_label_month(version.label) == month
            ),
            None,
        )
        return (
            latest
            if latest and latest.label == _format_version_label(month, revision)
            else None
        )

    def publish(
        self, documents_df: DataFrame, month: str, revision: str = ""
    ) -> dict[str, int]:
        """Publish new and changed (`cnpj`, `json`) rows and return the counts by change type.

        The hash state is updated only after the documents are committed. If a run fails in between,
        the next run syncs the state first. Republishing a month's latest `revision` writes no
        documents and returns the original counts. Any other revision, even an earlier one, is
        published as a correction.

        Raises:
            PublicationError: If a later month is already published.
        """
        self._update_state()
        if existing_version := self.publication_of(month, revision):
            counts = (
                self.documents.rows_of(existing_version)
                .selectExpr(*_CHANGE_COUNTS)
                .first()
                .asDict()
            )
        elif (latest := self.documents.changes.latest()) and _parse_label_month(
            latest.label
        ) > month:
            raise PublicationError(f"{month} is older than the latest published month")
        else:
            counts = self._send(
                documents_df.select("cnpj", "json"),
                month,
                _format_version_label(month, revision),
            )
            self._update_state()
        logger.info(
            "%s: %d new and %d changed documents",
            month,
            counts["new"],
            counts["changed"],
        )
        return counts

    def _send(self, documents_df: DataFrame, month: str, label: str) -> dict[str, int]:
        """Detect changes using only hashes, then join the JSON back and upsert those documents."""
        scratch = Scratch(self.spark, "publication")
        hashes_df = documents_df.selectExpr("cnpj", f"{fingerprint('json')} AS hash")
        changes_df, counts = scratch.save_measured(
            self.state.differing(hashes_df), *_CHANGE_COUNTS
        )
        if sum(counts.values()) <= MAX_BROADCAST_KEYS:
            changes_df = broadcast(changes_df)
        metadata_columns = {"mes": lit(month), "created_at": lit(datetime.now(UTC))}
        self.documents.upsert(
            documents_df.join(changes_df, "cnpj").withColumns(metadata_columns), label
        )
        scratch.keep_only()
        return counts

    def _update_state(self) -> None:
        if latest := self.documents.changes.latest():
            self.state.upsert(self.documents.rows_of(latest), latest.label)

    def publications(self) -> DataFrame:
        """Return the full publication history as `mes`, `cnpj`, `change` and `json`."""
        version_dfs = map(self.documents.rows_of, self.documents.changes.newest_first())
        history_df = union_all(
            [create_empty_df(self.spark, PUBLISHED_SCHEMA), *version_dfs]
        )
        return history_df.select("mes", "cnpj", "change", "json")

    def copies(self) -> DataFrame:
        """Return the latest published `json` per `cnpj`. Filters on `cnpj` enable page skipping."""
        return self.documents.read().select("cnpj", "json")

    def fetch(self, keys: DataFrame | str | Iterable[str]) -> DataFrame:
        """Look up documents by key, reading only the parts of the store that hold those keys.

        Args:
            keys: One or more keys as entered by a user, or a DataFrame of distinct `cnpj` values.

        Returns:
            A DataFrame with `cnpj`, `found`, `published_mes` and `json`.
        """
        if not isinstance(keys, DataFrame):
            keys = create_local_df(
                self.spark, ({"cnpj": k} for k in parse_keys(keys)), "cnpj string"
            )
        keys = keys.select("cnpj")
        return keys.join(self.documents.read_keys(keys), "cnpj", "left").selectExpr(
            "cnpj", "json IS NOT NULL AS found", "mes AS published_mes", "json"
        )


def publish_months(monthly_documents_df: DataFrame, store: PublishedStore) -> None:
    """Publish (`mes`, `cnpj`, `json`) rows one month at a time, in chronological order."""
    scratch = Scratch(store.spark, "monthly-documents")
    documents_df = scratch.save(monthly_documents_df, partition_by="mes")
    for month in distinct_months(documents_df):
        store.publish(documents_df.filter(col("mes") == month), month)
    scratch.keep_only()


def apply_export_runs(export_log_df: DataFrame, state: HashState) -> None:
    """Upsert export runs newer than the last applied run into the state, in chronological order.

    Each run is deduplicated by keeping the last line for each key.
    """
    if last_applied := state.changes.latest():
        export_log_df = export_log_df.filter(
            f"exported_at > timestamp_micros({last_applied.label})"
        )
    hashes_df = get_valid_documents(export_log_df).selectExpr(
        "unix_micros(exported_at) AS run",
        "cnpj",
        "line_id",
        f"{fingerprint('json')} AS hash",
    )
    scratch = Scratch(state.spark, "export-runs")
    deduplicated_df = scratch.save(
        keep_max_per_key(hashes_df, ["run", "cnpj"]), partition_by="run"
    )
    for (run,) in sorted(deduplicated_df.select("run").distinct().collect()):
        run_df = deduplicated_df.filter(f"run = {run}").withColumn(
            "created_at", timestamp_micros("run")
        )
        state.upsert(state.differing(run_df), str(run))
    scratch.keep_only()
