"""Check published documents against documents rebuilt from the tables."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from firmbook.documents.assembly import DOCUMENT_FIELDS, deduplicate_establishments
from firmbook.documents.cleaning import clean_lines
from firmbook.documents.json_text import fingerprint, parsed
from firmbook.documents.lookup import get_documents
from firmbook.frames import create_local_df, union_all
from firmbook.functions.cases import case_when, literals, matching_condition_names
from firmbook.functions.keys import DOCUMENT_KEY, HAS_DOCUMENT_KEY
from firmbook.operators.joins import join_aggregates
from firmbook.operators.numbering import top_per_group
from firmbook.operators.sampling import draw
from firmbook.plans.publish import PublishedStore
from firmbook.sources.tables import Tables
from firmbook.storage.workspace import Scratch

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 10
MAX_LOGGED_FAILURES = 20

# Oversample by this many rows to improve the chance of covering every optional section.
EXTRA_SAMPLE_DRAWS = 100

# The optional sections of a document. A sample covers each one so that every join is checked.
_COVERAGE = {"has_simples": "simples", "has_socio": "socio"}
_SAMPLE_SCHEMA = "cnpj string, has_simples boolean, has_socio boolean"


def _first_drawn(tables: Tables, size: int, seed: int) -> list[Row] | None:
    """Return the keys with the lowest `draw` and their coverage flags, or None if insufficient.

    Avoids shuffling any table: each task keeps its lowest N rows, and only those are looked up.
    """
    establishments = tables["estabelecimento"].filter(HAS_DOCUMENT_KEY)
    keys = establishments.selectExpr(f"{DOCUMENT_KEY} AS cnpj", "cnpj_basico")
    keys_with_draw = keys.withColumn("draw", expr(draw("cnpj", seed)))
    candidates = keys_with_draw.orderBy("draw", "cnpj", "cnpj_basico").take(
        size + EXTRA_SAMPLE_DRAWS
    )
    company_keys = literals([None, *(row.cnpj_basico for row in candidates)])
    coverage_df = union_all(
        tables[table]
        .filter(f"cnpj_basico IN ({company_keys})")
        .selectExpr("cnpj_basico", f"'{flag}' AS flag")
        for flag, table in _COVERAGE.items()
    )
    company_flags = set(map(tuple, coverage_df.distinct().collect()))
    flagged_rows = {
        row.cnpj: Row(
            **row.asDict(),
            **{f: (row.cnpj_basico, f) in company_flags for f in _COVERAGE},
        )
        for row in candidates
    }
    is_sufficient = (
        len(flagged_rows) >= size
        and {flag for _, flag in company_flags} == _COVERAGE.keys()
    )
    return (
        list(flagged_rows.values())
        if is_sufficient or len(candidates) < size + EXTRA_SAMPLE_DRAWS
        else None
    )


def _first_of_each_kind(tables: Tables, size: int, seed: int) -> list[Row]:
    """Scan all keys and return those with the lowest `draw` per combination of coverage flags."""
    establishments = deduplicate_establishments(
        tables["estabelecimento"], through="cnpj_dv"
    )
    keys = establishments.selectExpr(
        "cnpj", "cnpj_basico", f"{draw('cnpj', seed)} AS draw"
    )
    for flag, table in _COVERAGE.items():
        coverage_df = (
            tables[table].selectExpr("cnpj_basico", f"true AS {flag}").distinct()
        )
        keys = join_aggregates(keys, coverage_df, "cnpj_basico").fillna(False, flag)
    return top_per_group(
        keys, list(_COVERAGE), "draw, cnpj", size, "position"
    ).collect()


def choose_sample(tables: Tables, size: int, seed: int) -> list[Row]:
    """Randomly sample document keys, including at least one for each optional section.

    Falls back to joining all keys only if a section is too rare to appear in the initial sample.
    """
    candidates = _first_drawn(tables, size, seed)
    if candidates is None:
        candidates = _first_of_each_kind(tables, size, seed)
    candidates.sort(key=lambda row: (row.draw, row.cnpj))
    required_rows = [
        next((row for row in candidates if row[flag]), None) for flag in _COVERAGE
    ]
    return sorted(candidates, key=lambda row: row not in required_rows)[:size]


def _collect_fingerprints(sampled: DataFrame) -> dict[str, str]:
    return dict(sampled.selectExpr("cnpj", fingerprint("json")).collect())


def check_sample(
    tables: Tables, store: PublishedStore, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Rebuild a sample of documents and mark each published copy `ok`, `differs` or `missing`.

    Mismatched copies are normalized and compared again, so whitespace and escaping are ignored.
    """
    sample = choose_sample(tables, size, seed)
    keys = [row.cnpj for row in sample]
    expected = _collect_fingerprints(get_documents(tables, keys))
    published = _collect_fingerprints(store.copies().filter(col("cnpj").isin(keys)))
    if mismatched_keys := [key for key in published if published[key] != expected[key]]:
        lines = (
            store.copies().filter(col("cnpj").isin(mismatched_keys)).toDF("key", "line")
        )
        published |= _collect_fingerprints(
            clean_lines(lines).selectExpr("key AS cnpj", "json")
        )

    def get_status(key: str) -> str:
        if key not in published:
            return "missing"
        return "ok" if published[key] == expected[key] else "differs"

    failures = {key: get_status(key) for key in keys if get_status(key) != "ok"}
    _log_results(len(keys) - len(failures), len(keys), failures)
    results = (row.asDict() | {"status": get_status(row.cnpj)} for row in sample)
    return create_local_df(tables.spark, results, f"{_SAMPLE_SCHEMA}, status string")


def audit(rebuilt: DataFrame, store: PublishedStore) -> DataFrame:
    """Reconcile all rebuilt (`cnpj`, `json`) rows with the store, listing the fields that differ.

    Each key's status is `ok`, `differs`, `missing` (not in the store) or `orphan` (only in the
    store). JSON is parsed only when the raw strings differ.
    """
    joined = store.copies().toDF("cnpj", "stored").join(rebuilt, "cnpj", "full")
    mismatched_fields = matching_condition_names(
        {field: f"NOT old.{field} <=> new.{field}" for field in DOCUMENT_FIELDS}
    )
    statuses = {
        "stored IS NULL": "missing",
        "json IS NULL": "orphan",
        "size(fields) = 0": "ok",
    }
    results, counts = Scratch(store.spark, "audit").save_measured(
        joined.selectExpr(
            "*",
            f"{parsed('if(stored != json, stored, NULL)')} AS old",
            f"{parsed('if(stored != json, json, NULL)')} AS new",
        )
        .selectExpr("*", f"{mismatched_fields} AS fields")
        .selectExpr("cnpj", f"{case_when(statuses, 'differs')} AS status", "fields"),
        "count_if(status = 'ok') AS passed",
        "count(*) AS total",
    )
    sample_failures = (
        results.filter("status != 'ok'")
        .select("cnpj", "status")
        .take(MAX_LOGGED_FAILURES)
    )
    _log_results(counts["passed"], counts["total"], dict(sample_failures))
    return results


def _log_results(passed: int, total: int, failures: dict[str, str]) -> None:
    logger.info("%d of %d documents passed", passed, total)
    if failures:
        logger.warning("%d documents failed, among them %s", total - passed, failures)
