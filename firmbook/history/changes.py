"""Change detection between monthly drops for documents, fields, statuses, partners and segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, union_all
from firmbook.functions.cases import case_when, literal
from firmbook.functions.keys import is_company_key
from firmbook.functions.numbers import integer_code
from firmbook.functions.text import normalize_whitespace_or_empty
from firmbook.history import snapshots
from firmbook.models.companies import segment_for_score
from firmbook.models.staging import status_class
from firmbook.operators.periods import (
    distinct_months,
    month_index,
    month_at,
    month_over_month,
)
from firmbook.schemas import ESTABLISHMENT_COLUMNS

CHANGE_TYPES = ("new", "changed", "same", "gone")

# Columns tracked in the SCD Type 2 history, in table order.
TRACKED_COLUMNS = (
    "situacao_cadastral",
    "cnae_principal",
    "codigo_municipio",
    "correio_eletronico",
)


def change_type(before: str, after: str) -> str:
    """Classify a fingerprint pair as `new`, `gone`, `same` or `changed`. One side may be null."""
    rules = {
        f"{before} IS NULL": "new",
        f"{after} IS NULL": "gone",
        f"{before} = {after}": "same",
    }
    return case_when(rules, "changed")


def with_first_month(fingerprints: DataFrame) -> DataFrame:
    """Add `first_mes`, the earliest month in which the key had the same fingerprint."""
    first_month = "min(mes) OVER (PARTITION BY cnpj, fingerprint)"
    return fingerprints.selectExpr("*", f"{first_month} AS first_mes")


def classify(fingerprints: DataFrame, last_two_months: Sequence[str]) -> DataFrame:
    """Classify each key's change between the last two months. With one month, all keys are new."""
    is_latest = f"mes = {literal(max(last_two_months, default=None))}"
    change = change_type(
        f"max(if({is_latest}, NULL, fingerprint))",
        f"max(if({is_latest}, fingerprint, NULL))",
    )
    return fingerprints.groupBy("cnpj").agg(expr(f"{change} AS change"))


def summarize_changes(fingerprints: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count keys by month and change type, relative to each key's last published document.

    Each month publishes its `new_keys` and `changed_keys`. `gone_keys` were present in the previous
    month but are missing from the current one. `returned_keys` reappear after such a gap and are
    also counted as changed or same.
    """
    key_window = "OVER (PARTITION BY cnpj ORDER BY drop_no)"
    next_month = month_at("drop_no + 1", months)
    key_changes = fingerprints.selectExpr(
        "*", f"{month_index(months)} AS drop_no"
    ).selectExpr(
        "mes",
        f"{change_type(f'lag(fingerprint) {key_window}', 'fingerprint')} AS change",
        f"lag(drop_no) {key_window} < drop_no - 1 AS returned",
        f"if(lead(drop_no) {key_window} = drop_no + 1, NULL, {next_month}) AS gap",
    )

    def count_keys(kind: str) -> str:
        return f"count_if(change = '{kind}') AS {kind}_keys"

    count_exprs = (
        *map(count_keys, CHANGE_TYPES),
        "count_if(returned) AS returned_keys",
    )
    return (
        key_changes.selectExpr(
            "stack(2, mes, change, returned, gap, 'gone', false) AS (mes, change, returned)"
        )
        .filter("mes IS NOT NULL")
        .groupBy("mes")
        .agg(*exprs(*count_exprs))
    )


def versions(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of tracked columns. Absence from a drop also closes a version."""
    months = snapshots.list_months(deliveries)
    key_window = "OVER (PARTITION BY cnpj ORDER BY drop_no)"
    is_same_version = f"lag(drop_no) {key_window} = drop_no - 1 AND lag(tracked) {key_window} = tracked"
    return (
        snapshots.get_latest_records(deliveries, TRACKED_COLUMNS[-1])
        .selectExpr(
            "cnpj",
            f"{month_index(months)} AS drop_no",
            f"struct({', '.join(TRACKED_COLUMNS)}) AS tracked",
        )
        .selectExpr("*", f"if({is_same_version}, 0, 1) AS begins")
        .selectExpr(
            "cnpj",
            "drop_no",
            "tracked.*",
            f"int(sum(begins) {key_window}) AS version_no",
        )
        .groupBy("cnpj", "version_no", *TRACKED_COLUMNS)
        .agg(*exprs("min(drop_no) AS first_drop", "max(drop_no) AS last_drop"))
        .selectExpr(
            "cnpj",
            "version_no",
            f"{month_at('first_drop', months)} AS valid_from",
            f"{month_at('last_drop + 1', months)} AS valid_to",
            *TRACKED_COLUMNS,
        )
    )


def count_status_transitions(deliveries: DataFrame) -> DataFrame:
    """Build the monthly status transition matrix. AUSENTE means the key is absent from a drop."""
    statuses = snapshots.get_latest_records(deliveries, "situacao_cadastral")
    status = status_class("situacao_cadastral")
    from_status_total = "sum(establishments) OVER (PARTITION BY mes, from_status)"
    return (
        month_over_month(statuses, ["cnpj"], status, snapshots.list_months(deliveries))
        .selectExpr(
            "mes",
            "coalesce(before, 'AUSENTE') AS from_status",
            "coalesce(after, 'AUSENTE') AS to_status",
        )
        .groupBy("mes", "from_status", "to_status")
        .agg(expr("count(*) AS establishments"))
        .selectExpr("*", f"establishments / {from_status_total} AS share")
    )


def count_relocations(deliveries: DataFrame) -> DataFrame:
    """Count establishments that changed municipality, by month, origin and destination."""
    locations = snapshots.get_latest_records(deliveries, "codigo_municipio")
    city_code = integer_code("codigo_municipio")
    return (
        month_over_month(
            locations, ["cnpj"], city_code, snapshots.list_months(deliveries)
        )
        .filter("before != after")
        .groupBy(*exprs("mes", "before AS from_municipio", "after AS to_municipio"))
        .agg(expr("count(*) AS establishments"))
    )


def count_field_changes(deliveries: DataFrame) -> DataFrame:
    """Count keys with value changes and whitespace-only changes, per month and raw column."""
    row_expr = f"array({', '.join(ESTABLISHMENT_COLUMNS)})"
    months = snapshots.list_months(deliveries)
    pairs = month_over_month(
        snapshots.get_latest_records(deliveries), ["cnpj"], row_expr, months
    )

    # Most rows are unchanged, so pre-aggregate them before exploding to one row per column.
    pair_counts = (
        pairs.selectExpr(
            "mes",
            "before IS NOT NULL AND after IS NOT NULL AS in_both",
            "if(before != after, before, NULL) AS before",
            "if(before != after, after, NULL) AS after",
        )
        .groupBy("mes", "in_both", "before", "after")
        .agg(expr("count(*) AS keys"))
    )
    column_names = ", ".join(map(literal, ESTABLISHMENT_COLUMNS))
    old, new = "before[position]", "after[position]"
    change_rules = {
        f"{old} <=> {new}": "same",
        f"{normalize_whitespace_or_empty(old)} = {normalize_whitespace_or_empty(new)}": "cosmetic",
    }
    return (
        pair_counts.selectExpr(
            "*", f"posexplode(array({column_names})) AS (position, column_name)"
        )
        .selectExpr("*", f"{case_when(change_rules, 'changed')} AS kind")
        .groupBy("mes", "column_name")
        .agg(
            *exprs(
                "sum(if(in_both, keys, 0)) AS compared",
                "sum(if(kind = 'changed', keys, 0)) AS changed",
                "sum(if(kind = 'cosmetic', keys, 0)) AS cosmetic",
            )
        )
    )


def partner_seats(monthly_partners: DataFrame) -> DataFrame:
    """Return distinct company-partner pairs per `mes`, normalizing case and whitespace."""
    return (
        monthly_partners.filter(is_company_key("cnpj_basico"))
        .selectExpr(
            "mes",
            "cnpj_basico",
            f"upper({normalize_whitespace_or_empty('cnpj_cpf_socio')}) AS documento",
            f"upper({normalize_whitespace_or_empty('nome_socio')}) AS nome",
        )
        .distinct()
    )


def detect_partner_changes(memberships: DataFrame) -> DataFrame:
    """Find partners who joined or left a company each month, given `partner_seats` output."""
    key_columns = ("cnpj_basico", "documento", "nome")
    return (
        month_over_month(memberships, key_columns, "true", distinct_months(memberships))
        .filter("before IS NULL OR after IS NULL")
        .selectExpr("mes", *key_columns, "if(after, 'joined', 'left') AS change")
    )


def count_segment_transitions(segmentations: Mapping[str, DataFrame]) -> DataFrame:
    """Build the segment transition matrix from monthly segmentations. FORA means no segment."""
    scores = union_all(
        segmentation.selectExpr(f"{literal(month)} AS mes", "cnpj_basico", "score")
        for month, segmentation in segmentations.items()
    )
    max_scores = scores.groupBy("mes", "cnpj_basico").agg(expr("max(score) AS score"))
    return (
        month_over_month(
            max_scores,
            ["cnpj_basico"],
            segment_for_score("score"),
            sorted(segmentations),
        )
        .selectExpr(
            "mes",
            "coalesce(before, 'FORA') AS from_segment",
            "coalesce(after, 'FORA') AS to_segment",
        )
        .groupBy("mes", "from_segment", "to_segment")
        .agg(expr("count(*) AS companies"))
    )
