"""Normalize JSON lines with an unknown schema to the canonical document format.

Most lines are already canonical, which a fast path verifies with Spark built-in functions. Only
the remaining lines go to a Python UDF. Spark cannot rewrite them natively because its JSON
functions either require a schema or reorder fields and reformat numbers.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from firmbook.documents.rewriting import WRAPPER_KEY, rewrite
from firmbook.functions.text import has_content, full_match

_RESULT_SCHEMA = "struct<status: string, cnpj: string, json: string>"

_WRAPPER_PREFIX = f'{{"{WRAPPER_KEY}":'

# Allows only single spaces between words in strings, and escapes only for quotes and backslashes.
_WORD_PATTERN = r'(?:[^"\\\p{IsWhite_Space}]++|\\["\\])++'
_CANONICAL_JSON_PATTERN = (
    rf'(?:[^"\\\p{{IsWhite_Space}}]++|"(?:{_WORD_PATTERN}(?: {_WORD_PATTERN})*+)?")*+'
)


def _with_fast_path_results(lines: DataFrame) -> DataFrame:
    """Add a `verdict` column, set only for blank lines and canonical documents with a key."""
    is_wrapped = f"startswith(line, '{_WRAPPER_PREFIX}') AND endswith(line, '}}')"
    body_start = len(_WRAPPER_PREFIX) + 1
    body_expr = f"if({is_wrapped}, substr(line, {body_start}, length(line) - {body_start}), line)"
    # The parser ignores trailing content, so parse the body in an array followed by a tab sentinel.
    # Canonical JSON has no tabs, so the body is exactly one value if the second element is the tab.
    parse_expr = r"""try_parse_json('[' || body || r',"\t"]')"""
    is_canonical = (
        f"is_valid_utf8(body) AND {full_match('body', _CANONICAL_JSON_PATTERN)}"
    )
    key_expr = "variant_get(parsed, '$[0].cnpj')"
    is_document = (
        r"try_variant_get(parsed, '$[1]', 'string') = '\t'"
        f" AND variant_get(parsed, '$[0].{WRAPPER_KEY}') IS NULL"
        f" AND schema_of_variant({key_expr}) = 'STRING' AND string({key_expr}) != ''"
    )
    result_expr = (
        f"CASE WHEN {is_document} THEN CAST(('ok', string({key_expr}), body) AS {_RESULT_SCHEMA})"
        f" WHEN {has_content('line')} IS NOT TRUE THEN CAST(('blank', NULL, NULL) AS {_RESULT_SCHEMA})"
        " END"
    )
    return (
        lines.selectExpr("*", f"{body_expr} AS body")
        .selectExpr("*", f"if({is_canonical}, {parse_expr}, NULL) AS parsed")
        .selectExpr(*lines.columns, f"{result_expr} AS verdict")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with `status`, `cnpj` and `json` in a batch or streaming DataFrame.

    The status is `blank`, `invalid` (not a single JSON object), `no_key` (no non-empty string
    `cnpj`) or `ok`. Only `ok` rows have `cnpj` and `json` set. `json` is the unwrapped, compact
    document with whitespace normalized in every string value. Field names, field order and number
    formatting are preserved.
    """

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        results = [
            None if line is None else rewrite(line) for line in batch.to_pylist()
        ]
        return pa.array(
            results, pa.struct(dict.fromkeys(["status", "cnpj", "json"], pa.string()))
        )

    # Marked nondeterministic so a downstream filter on status does not trigger a second evaluation.
    rewrite_udf = arrow_udf(rewrite_batch, _RESULT_SCHEMA).asNondeterministic()
    slow_path_input = expr("if(verdict IS NULL, binary(line), NULL)")
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return (
        _with_fast_path_results(lines)
        .withColumn("verdict", coalesce("verdict", rewrite_udf(slow_path_input)))
        .select(*passthrough_columns, "verdict.*")
    )


def get_valid_documents(lines: DataFrame) -> DataFrame:
    """Apply `clean_lines` and keep only valid documents that have a key."""
    return clean_lines(lines).filter("status = 'ok'").drop("status")
