"""Request pattern and latency analysis for the lookup service."""

from pyspark.sql import DataFrame

from firmbook.documents.lookup import requested_keys
from firmbook.functions.dates import time_bucket
from firmbook.functions.keys import (
    DOCUMENT_KEY,
    KEY_LENGTH,
    key_validation_status,
    mask_key,
    only_digits,
)
from firmbook.functions.text import full_match
from firmbook.operators.quantiles import percentiles
from firmbook.storage.workspace import Scratch


def normalize_request_keys(requests: DataFrame) -> DataFrame:
    """Return each request's key in digits-only and masked form, with a validity flag."""
    return requests.selectExpr(
        "request_id", f"{only_digits('key_text')} AS digits"
    ).selectExpr(
        "*",
        f"{mask_key('digits')} AS masked",
        f"{key_validation_status('digits')} = 'valid' AS is_valid",
    )


def find_frequent_keys(requests: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return exact counts for keys with at least 1/`share_denominator` of well-formed requests."""
    counts, metrics = Scratch(requests.sparkSession, "key-counts").save_measured(
        requested_keys(requests), "coalesce(sum(requests), 0) AS total"
    )
    frequent_keys = counts.filter(
        f"requests * {share_denominator} >= {metrics['total']}"
    )
    return frequent_keys.withColumnRenamed("requests", "requests_estimate")


def suggest_corrections(
    requests: DataFrame, raw_establishments: DataFrame
) -> DataFrame:
    """Suggest registered keys one typo away from 14-digit requests with invalid check digits.

    A typo is a single-digit substitution or an adjacent transposition, so it falls within one of
    seven overlapping three-digit windows. Each window is replaced with a placeholder in turn to
    form a join key, which at most 1,000 keys can share.
    """
    window_starts = range(1, KEY_LENGTH, 2)

    def explode_join_keys(key: str) -> str:
        variants = ", ".join(
            f"overlay({key}, '___', {start})" for start in window_starts
        )
        return f"explode(array({variants})) AS blanked"

    mistyped = requested_keys(requests).filter(
        f"{key_validation_status('cnpj')} = 'wrong_check'"
    )
    registered = raw_establishments.selectExpr(f"{DOCUMENT_KEY} AS cnpj").distinct()
    is_transposed = "overlay(typed, reverse(substr(typed, i, 2)), i) = cnpj"
    return (
        mistyped.selectExpr("cnpj AS typed", "requests", explode_join_keys("cnpj"))
        .join(
            registered.selectExpr("cnpj", explode_join_keys("cnpj")).hint("merge"),
            "blanked",
        )
        .filter(
            f"levenshtein(typed, cnpj) = 1 OR exists(sequence(1, {KEY_LENGTH}), i -> {is_transposed})"
        )
        .selectExpr("typed", "cnpj", "requests")
        .distinct()
        .filter(
            f"{full_match('cnpj', '[0-9]+')} AND {key_validation_status('cnpj')} = 'valid'"
        )
    )


def compute_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per UTC day and cache status (hit, miss or unknown)."""
    day = f"date_from_unix_date({time_bucket('requested_at', 24 * 60 * 60)})"
    latencies = requests.selectExpr(
        "request_id", f"{day} AS day", "cache_hit", "response_ms"
    )
    stats = percentiles(
        latencies.distinct(), ["day", "cache_hit"], "response_ms", (50, 95, 99)
    )
    return stats.withColumnRenamed("size", "requests")
