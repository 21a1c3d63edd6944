"""Sales and management reports built directly from the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from firmbook.frames import exprs
from firmbook.functions.numbers import exact_mean, percent
from firmbook.models.markets import CITY_MARKET_KEYS, STATE_MARKET_KEYS
from firmbook.operators.dedupe import keep_max_per_key
from firmbook.operators.numbering import number_rows, top_per_group

# Sort order for each market report, with its key columns as tiebreakers.
REPORT_ORDERS = {
    "market_distribution": (
        "regiao",
        "uf",
        "total_empresas DESC",
        *CITY_MARKET_KEYS[2:],
    ),
    "market_opportunities": (
        "score_oportunidade DESC",
        "empresas_qualificadas DESC",
        *STATE_MARKET_KEYS,
    ),
    "kpi_dashboard": ("segmento", "total_empresas_ativas DESC", "geografia"),
}


def number_report_rows(report_name: str, mart: DataFrame) -> DataFrame:
    """Add row numbers to a mart in `REPORT_ORDERS`. The lookup tables bound its row count."""
    order_by = ", ".join(
        f"{sort_expr} NULLS LAST" for sort_expr in REPORT_ORDERS[report_name]
    )
    return mart.selectExpr(
        f"bigint(row_number() OVER (ORDER BY {order_by})) AS posicao", "*"
    )


def _priority_order(prospects: DataFrame) -> list[Column]:
    """Return sort keys: score and capital descending, then the other columns as tiebreakers."""
    priority_cols = ("score", "capital_social_valor")
    tiebreaker_cols = (
        column for column in prospects.columns if column not in priority_cols
    )
    return [*map(desc_nulls_last, priority_cols), *map(asc_nulls_last, tiebreaker_cols)]


def top_prospects(segmentation: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` high- and medium-potential prospects that have an email address."""
    prospects = segmentation.filter(
        "segmento IN ('ALTO_POTENCIAL', 'MEDIO_POTENCIAL') AND email_clean IS NOT NULL"
    ).selectExpr(
        "cnpj_completo",
        "razao_social_clean",
        "score",
        "segmento",
        "acao_recomendada",
        "setor_economico",
        "uf",
        "capital_social_valor",
        "email_clean",
    )
    return prospects.orderBy(*_priority_order(prospects)).limit(limit)


def high_potential_prospects(segmentation: DataFrame) -> DataFrame:
    """Return all high-potential prospects, sorted by score descending."""
    prospects = segmentation.filter("segmento = 'ALTO_POTENCIAL'").selectExpr(
        "cnpj_completo",
        "razao_social_clean",
        "score",
        "acao_recomendada",
        "setor_economico",
        "uf",
    )
    return prospects.orderBy(desc("score"), "cnpj_completo")


def ranked_prospects(segmentation: DataFrame) -> DataFrame:
    """Assign row numbers to all prospects in order of sales priority."""
    prospects = segmentation.selectExpr(
        "cnpj_completo",
        "razao_social_clean",
        "score",
        "segmento",
        "acao_recomendada",
        "capital_social_valor",
    )
    return number_rows(prospects, _priority_order(prospects), "posicao")


def top_prospects_per_city(segmentation: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` prospects per city, deduplicated by establishment."""
    city_keys = ("uf", "municipio_nome")
    prospects_with_city = segmentation.dropna(subset=city_keys).selectExpr(
        *city_keys, "cnpj_completo", "score", "capital_social_valor"
    )
    deduplicated = keep_max_per_key(prospects_with_city, [*city_keys, "cnpj_completo"])
    order_by = "score DESC, capital_social_valor DESC, cnpj_completo"
    return top_per_group(
        deduplicated, city_keys, order_by, limit, "posicao"
    ).selectExpr(
        *city_keys, "posicao", "cnpj_completo", "score", "capital_social_valor"
    )


def best_markets(opportunities: DataFrame, min_qualified: int = 50) -> DataFrame:
    """Rank premium and high-opportunity markets with enough qualified companies for expansion."""
    return opportunities.filter(
        "classificacao_oportunidade IN ('OPORTUNIDADE_PREMIUM', 'OPORTUNIDADE_ALTA')"
        f" AND empresas_qualificadas >= {min_qualified}"
    ).selectExpr(
        *STATE_MARKET_KEYS,
        "row_number() OVER (ORDER BY score_oportunidade DESC, ranking_geral) AS posicao",
        "empresas_qualificadas",
        "penetracao_tech",
        "capital_medio",
        "classificacao_oportunidade",
        "estrategia_entrada",
    )


def national_vs_regional(dashboard: DataFrame) -> DataFrame:
    """Rank the national and regional dashboard rows by active company count, descending."""
    order_by = "total_empresas_ativas DESC, segmento, geografia NULLS LAST"
    return dashboard.filter("segmento IN ('GERAL', 'REGIONAL')").selectExpr(
        "segmento",
        "geografia",
        f"row_number() OVER (ORDER BY {order_by}) AS posicao",
        "total_empresas_ativas",
        "capital_total_bilhoes",
        "penetracao_tech_nacional",
        "maturidade_digital",
    )


def tech_by_state(companies: DataFrame, min_companies: int = 1000) -> DataFrame:
    """Compute technology share and mean capital for states with enough active companies.

    `companies` can be either the company dimension or the company overview.
    """
    return (
        companies.filter("is_empresa_ativa")
        .groupBy("uf")
        .agg(
            *exprs(
                "count(*) AS total_empresas",
                "count_if(is_tech_sector) AS empresas_tech",
                f"{percent('count_if(is_tech_sector)', 'count(*)')} AS percentual_tech",
                f"double({exact_mean('capital_social_valor')}) AS capital_medio",
            )
        )
        .filter(f"total_empresas >= {min_companies}")
    )
