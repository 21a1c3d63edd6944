"""Read corpus tables, derive document keys and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.session import configured
from firmbook.storage.workspace import Scratch

# Hold out a third of the documents from every model for evaluation.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)"

# The composite document key added by `with_document_key`.
KEY_COLUMNS = ["id", "variant"]
KEY_SCHEMA = "id bigint, variant int"
_KEY_EXPRS = (
    f"coalesce(CAST(doc_id AS bigint), {2**63 - 1}L) AS id",
    "hash(coalesce(text, '')) AS variant",
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the non-null `KEY_COLUMNS`, and `text` with nulls replaced by empty strings.

    Rows with the same id and text are duplicates of one document. Rows that share only the id are
    distinct documents, ordered by a hash of their text. Null ids sort last.
    """
    return docs.selectExpr("doc_id", *_KEY_EXPRS, "coalesce(text, '') AS text")


def filter_documents_by_keys(
    docs: DataFrame, keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the full rows of `docs` whose key is in `keys`, deduplicated by key if `once` is set."""
    matched = docs.selectExpr("struct(*) AS row", *_KEY_EXPRS).join(
        keys, KEY_COLUMNS, "left_semi"
    )
    return (matched.dropDuplicates(KEY_COLUMNS) if once else matched).select("row.*")


class StepMaterializer(Scratch):
    """Materializes intermediate tables and frees their shuffle files as soon as each is written.

    Later steps and their retries read the table, so a job keeps one step's shuffle files at a time.
    """

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().save(df, partition_by)
