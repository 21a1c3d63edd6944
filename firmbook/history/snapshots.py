"""Monthly establishment snapshots, deduplicated to one row and one document per key and month."""

from pyspark.sql import DataFrame

from firmbook.documents import assembly
from firmbook.documents.json_text import serialize_documents, fingerprint
from firmbook.functions.keys import DOCUMENT_KEY, HAS_DOCUMENT_KEY
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.operators.joins import MAX_BROADCAST_KEYS, KeyFilter
from firmbook.operators.periods import distinct_months
from firmbook.schemas import ESTABLISHMENT_COLUMNS, columns_through
from firmbook.sources.tables import Tables


def select_keyed_rows(
    deliveries: DataFrame, last_column: str = ESTABLISHMENT_COLUMNS[-1]
) -> DataFrame:
    """Select `mes`, `cnpj`, `recebido_em` and raw columns through `last_column` from keyed rows."""
    columns = columns_through("estabelecimento", last_column)
    keyed_rows = deliveries.filter(HAS_DOCUMENT_KEY)
    return keyed_rows.selectExpr(
        "mes", f"{DOCUMENT_KEY} AS cnpj", "recebido_em", *columns
    )


def list_months(deliveries: DataFrame) -> list[str]:
    """List the months with at least one keyed row, in ascending order."""
    return distinct_months(deliveries.filter(HAS_DOCUMENT_KEY))


def get_latest_records(
    deliveries: DataFrame, last_column: str = ESTABLISHMENT_COLUMNS[-1]
) -> DataFrame:
    """Return the last received record per key and month, breaking ties by greatest row value."""
    return keep_max_per_key(
        select_keyed_rows(deliveries, last_column), ["mes", "cnpj"], by=["recebido_em"]
    )


def _build_monthly_json(
    deliveries: DataFrame, tables: Tables, partners_expr: str
) -> DataFrame:
    # An approximate count avoids shuffling the keys and lets a full drop skip listing them.
    if (
        deliveries.selectExpr("approx_count_distinct(cnpj_basico)").first()[0]
        < MAX_BROADCAST_KEYS
    ):
        company_filter = KeyFilter(deliveries, "cnpj_basico")
        tables = tables.narrowed(lambda df: company_filter(df, "cnpj_basico"))
    latest_records = get_latest_records(deliveries, assembly.LAST_DOCUMENT_COLUMN)
    return serialize_documents(
        assembly.assemble_documents(latest_records, tables, ["mes"], partners_expr)
    )


def monthly_documents(deliveries: DataFrame, tables: Tables) -> DataFrame:
    """Return `mes`, `cnpj` and `json` for all months, using company data from `tables`."""
    return _build_monthly_json(deliveries, tables, assembly.PARTNER_LIST_EXPR)


def compute_monthly_fingerprints(deliveries: DataFrame, tables: Tables) -> DataFrame:
    """Return `mes`, `cnpj` and `fingerprint` per document, without collecting partner lists."""
    digest_documents = _build_monthly_json(
        deliveries, tables, assembly.PARTNER_DIGEST_EXPR
    )
    return digest_documents.selectExpr(
        "mes", "cnpj", f"{fingerprint('json')} AS fingerprint"
    )
