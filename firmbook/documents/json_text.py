"""JSON serialization and parsing for documents."""

from pyspark.sql import DataFrame

from firmbook.documents.assembly import DOCUMENT_FIELDS, PARTNER_FIELDS

# JSON field names match the document's column names, except for the partner list.
_JSON_FIELD_NAMES = {
    field: "QSA" if field == "qsa" else field for field in DOCUMENT_FIELDS
}

_ARRAY_TYPES = {
    "cnaes_secundarios": "array<string>",
    "telefones": "array<struct<ddd: string, numero: string, is_fax: boolean>>",
    "qsa": f"array<struct<{', '.join(f'{field}: string' for field in PARTNER_FIELDS)}>>",
}

JSON_SCHEMA = ", ".join(
    f"{json_name} {_ARRAY_TYPES.get(field, 'string')}"
    for field, json_name in _JSON_FIELD_NAMES.items()
)


def serialize_documents(documents: DataFrame) -> DataFrame:
    """Serialize documents to compact JSON. Return non-document columns, then `cnpj` and `json`."""
    struct_fields = ", ".join(
        f"{field} AS {json_name}" for field, json_name in _JSON_FIELD_NAMES.items()
    )
    return documents.selectExpr(
        *(column for column in documents.columns if column not in DOCUMENT_FIELDS),
        "cnpj",
        f"to_json(struct({struct_fields}), map('ignoreNullFields', 'false')) AS json",
    )


def parsed(json_expr: str) -> str:
    """Return SQL to parse a JSON document. Missing fields are null; unknown fields are ignored."""
    return f"from_json({json_expr}, '{JSON_SCHEMA}')"


def extract_document_key(json_expr: str) -> str:
    """Return SQL to get the key from `serialize_documents` output, parsing only the first field."""
    first_field_json = (
        f"""substring_index({json_expr}, ',"{DOCUMENT_FIELDS[1]}":', 1) || '}}'"""
    )
    return f"get_json_object({first_field_json}, '$.cnpj')"


def fingerprint(json_expr: str) -> str:
    """Return SQL for a 64-bit hex hash, which suffices as hashes are only compared within a key."""
    return f"format_string('%016x', xxhash64({json_expr}))"


def explode_partners(json_df: DataFrame) -> DataFrame:
    """Explode the `json` column into one row per partner, numbered in document order."""
    passthrough_columns = [column for column in json_df.columns if column != "json"]
    return (
        json_df.selectExpr(*passthrough_columns, f"{parsed('json')} AS document")
        .selectExpr("*", "posexplode_outer(document.QSA) AS (position, partner)")
        .filter("position IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "position + 1 AS partner_no",
            "document.razao_social",
            "partner.*",
        )
    )
