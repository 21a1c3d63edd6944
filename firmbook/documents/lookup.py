"""Build documents for the requested keys only."""

import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from firmbook.documents.assembly import assemble_documents, deduplicate_establishments
from firmbook.documents.json_text import serialize_documents
from firmbook.frames import exprs, create_local_df
from firmbook.functions.keys import (
    KEY_LENGTH,
    extract_company_key,
    is_company_key,
    typed_key,
)
from firmbook.functions.text import full_match
from firmbook.operators.joins import KeyFilter
from firmbook.sources.tables import Tables
from firmbook.storage.workspace import Scratch

# A malformed company key, such as a padded one, can still be part of a well-formed document key.
# All such rows map to one sentinel company key, which every lookup includes.
_MALFORMED_KEY = ""
_COMPANY_KEY_EXPR = (
    f"if({is_company_key('cnpj_basico')}, cnpj_basico, '{_MALFORMED_KEY}')"
)

# At two bytes per company, this keeps the suffix arrays within `KeyFilter`'s broadcast size limit.
MAX_LISTED_COMPANIES = 16_000_000


def requested_keys(requests: DataFrame) -> DataFrame:
    """Count the distinct requests for each 14-digit key in a request log."""
    return (
        requests.selectExpr("request_id", f"{typed_key('key_text')} AS cnpj")
        .filter("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(*exprs("count(DISTINCT request_id) AS requests"))
    )


def _join_documents(keys: DataFrame, documents: DataFrame) -> DataFrame:
    joined_df = keys.join(documents, "cnpj", "left")
    return joined_df.selectExpr(*keys.columns, "json IS NOT NULL AS found", "json")


def _build_company_filter(
    keys: DataFrame, scratch: Scratch
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the requested companies during the scan.

    If there are too many companies for a `KeyFilter`, they are grouped into buckets of 1,000, each
    stored as one row of three-digit suffixes. Eight-digit keys give at most 100,000 buckets. Above
    `MAX_LISTED_COMPANIES`, the filter is a no-op.
    """
    companies = keys.selectExpr(
        f"explode(array({extract_company_key('cnpj')}, '{_MALFORMED_KEY}')) AS company"
    )
    company_filter = KeyFilter(companies, "company", scratch)
    if not company_filter.passes_all:
        return lambda df: company_filter(df, _COMPANY_KEY_EXPR)

    def with_company_number(df: DataFrame, key_expr: str) -> DataFrame:
        # The leading zero lets the empty malformed-key sentinel cast to an integer too.
        return df.selectExpr(
            "*", f"try_cast('0' || {key_expr} AS int) AS company_number"
        )

    bucket_expr = "company_number div 1000"
    suffix_expr = "smallint(company_number % 1000)"
    buckets_df, metrics = scratch.save_measured(
        with_company_number(companies, "company")
        .groupBy(*exprs(f"{bucket_expr} AS thousand"))
        .agg(*exprs(f"collect_set({suffix_expr}) AS endings")),
        "sum(size(endings)) AS companies",
    )
    if metrics["companies"] > MAX_LISTED_COMPANIES:
        return lambda df: df
    join_condition = expr(
        f"{bucket_expr} = thousand AND array_contains(endings, {suffix_expr})"
    )
    return lambda df: (
        with_company_number(df, _COMPANY_KEY_EXPR)
        .join(broadcast(buckets_df), join_condition, "left_semi")
        .drop("company_number")
    )


def look_up(
    tables: Tables, keys: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Add `found` and `json` to an arbitrarily large DataFrame of distinct 14-digit `cnpj` keys."""
    filtered_tables = tables.narrowed(
        _build_company_filter(keys, scratch or Scratch(tables.spark, "lookup"))
    )
    establishments = deduplicate_establishments(
        filtered_tables["estabelecimento"]
    ).join(keys, "cnpj", "left_semi")
    return _join_documents(
        keys, serialize_documents(assemble_documents(establishments, filtered_tables))
    )


def get_documents(tables: Tables, keys: Collection[str]) -> DataFrame:
    """Return `cnpj` and `json` for a small set of keys, pruning partitions of stored tables."""
    in_requested_partition = col("cnpj_prefix").isin([key[:2] for key in keys])
    in_malformed_partition = expr(f"NOT {full_match('cnpj_prefix', '[0-9]{2}')}")
    is_requested_company = expr(_COMPANY_KEY_EXPR).isin(
        [_MALFORMED_KEY, *(key[:8] for key in keys)]
    )

    def filter_table(df: DataFrame) -> DataFrame:
        if "cnpj_prefix" in df.columns:
            df = df.filter(in_requested_partition | in_malformed_partition)
        return df.filter(is_requested_company)

    filtered_tables = tables.narrowed(filter_table)
    establishments = deduplicate_establishments(
        filtered_tables["estabelecimento"]
    ).filter(col("cnpj").isin(list(keys)))
    return serialize_documents(assemble_documents(establishments, filtered_tables))


def parse_keys(keys: str | Iterable[str]) -> list[str]:
    """Strip non-digits from one or more keys and return them deduplicated and sorted.

    Raises:
        ValueError: If a key does not have exactly 14 digits.
    """
    digits_by_key = {
        key: re.sub("[^0-9]", "", key)
        for key in ([keys] if isinstance(keys, str) else keys)
    }
    if invalid_keys := [
        key for key in digits_by_key if len(digits_by_key[key]) != KEY_LENGTH
    ]:
        raise ValueError(f"expected keys of {KEY_LENGTH} digits, got {invalid_keys}")
    return sorted(set(digits_by_key.values()))


def look_up_keys(tables: Tables, keys: str | Iterable[str]) -> DataFrame:
    """Return `cnpj`, `found` and `json` for one or more keys, normalized by `parse_keys`."""
    parsed_keys = parse_keys(keys)
    keys_df = create_local_df(
        tables.spark, ({"cnpj": key} for key in parsed_keys), "cnpj string"
    )
    return _join_documents(keys_df, get_documents(tables, parsed_keys))
