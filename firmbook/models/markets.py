"""Market-level marts, where a market is a sector within a city or state.

Company rows are aggregated first, with partial aggregation in every task, so large cities do not
cause skew. Window functions run only on the aggregated rows, whose count is bounded by the lookup
tables rather than by the size of the registry.
"""

from pyspark.sql import DataFrame

from firmbook.frames import exprs
from firmbook.functions.cases import case_when, tier
from firmbook.functions.numbers import exact_mean, percent, safe_divide, round_half_up
from firmbook.operators.joins import join_null_safe
from firmbook.operators.quantiles import medians, percentiles
from firmbook.settings import DEFAULT_SETTINGS, Settings
from firmbook.storage.workspace import materialize

CITY_KEYS = ("regiao", "uf", "municipio_nome", "is_capital")
CITY_MARKET_KEYS = (*CITY_KEYS, "setor_economico")
STATE_MARKET_KEYS = ("regiao", "uf", "setor_economico")

# Opportunity score components: points per threshold for each metric, followed by a default.
OPPORTUNITY_POINTS = (
    tier("empresas_qualificadas", {100: 25, 50: 20, 20: 15}, 10),
    tier("mean_capital", {100_000: 20, 50_000: 15, 10_000: 10}, 5),
    tier("penetracao_tech", {20: 25, 10: 20, 5: 15}, 10),
    tier("percentual_contatavel", {60: 15, 40: 10}, 5),
    case_when({"mean_age BETWEEN 3 AND 8": 15}, 10),
)

# Opportunity classes keyed by minimum score; lower scores are OPORTUNIDADE_BAIXA.
OPPORTUNITY_CLASSES = {
    80: "OPORTUNIDADE_PREMIUM",
    65: "OPORTUNIDADE_ALTA",
    50: "OPORTUNIDADE_MEDIA",
}

# Entry strategies. The first matching condition applies; the default is MONITORAMENTO.
ENTRY_STRATEGIES = {
    "score_oportunidade >= 80 AND penetracao_tech >= 15": "ENTRADA_IMEDIATA",
    "score_oportunidade >= 65 AND empresas_qualificadas >= 50": "PLANEJAMENTO_RAPIDO",
    "score_oportunidade >= 50": "ANALISE_DETALHADA",
}


def _hhi_sql(over_clause: str = "") -> str:
    """Return SQL for the Herfindahl-Hirschman index (sum of squared sector percentage shares)."""
    sum_squares_expr = f"sum(pow(total_empresas, 2)) {over_clause}"
    return f"round(10000 * {sum_squares_expr} / pow(sum(total_empresas) {over_clause}, 2), 2)"


def _city_market_sizes(overview: DataFrame) -> DataFrame:
    active_companies = overview.filter("is_empresa_ativa")
    return active_companies.groupBy(*CITY_MARKET_KEYS).agg(
        *exprs("count(*) AS total_empresas")
    )


def market_concentration(overview: DataFrame) -> DataFrame:
    """Compute each city's sector concentration (HHI) and national share of active companies."""
    return (
        _city_market_sizes(overview)
        .groupBy(*CITY_KEYS)
        .agg(
            *exprs(
                "sum(total_empresas) AS total_empresas",
                "count(*) AS setores",
                f"{_hhi_sql()} AS indice_concentracao",
            )
        )
        .selectExpr(
            "*",
            "100 * total_empresas / sum(total_empresas) OVER () AS participacao_nacional",
        )
    )


def sector_specialization(overview: DataFrame) -> DataFrame:
    """Compare each city market's size with the size expected from the national sector mix.

    A location quotient above 1 indicates a local cluster; below 1, a possibly underserved market.
    Every city is paired with every sector that is active anywhere, so a quotient can be 0.
    """
    sector_total_expr = (
        "sum(total_empresas) OVER (PARTITION BY setor_economico) AS in_sector"
    )
    sectors_expr = (
        "sort_array(collect_set(struct(setor_economico, in_sector)) OVER ()) AS sectors"
    )
    city_totals = (
        _city_market_sizes(overview)
        .selectExpr("*", sector_total_expr)
        .selectExpr("*", sectors_expr, "sum(total_empresas) OVER () AS in_country")
        .groupBy(*CITY_KEYS, "sectors", "in_country")
        .agg(
            *exprs(
                "double(sum(total_empresas)) AS in_city",
                "map_from_entries(collect_list((array(setor_economico), total_empresas))) AS sizes",
            )
        )
    )
    return city_totals.selectExpr("*", "inline(sectors)").selectExpr(
        *CITY_MARKET_KEYS,
        "coalesce(sizes[array(setor_economico)], 0) AS total_empresas",
        "in_city * in_sector / in_country AS empresas_esperadas",
        "total_empresas / empresas_esperadas AS quociente_locacional",
    )


# Conditions for the company counts in a market profile, keyed by output column.
_COUNT_CONDITIONS = {
    "micro_empresas": "porte_empresa_desc = 'MICRO_EMPRESA'",
    "pequenas_empresas": "porte_empresa_desc = 'PEQUENA_EMPRESA'",
    "demais_empresas": "porte_empresa_desc = 'DEMAIS_EMPRESAS'",
    "empresas_tech": "is_tech_sector",
    "empresas_capital_alto": "is_capital_significativo",
    "empresas_consolidadas": "anos_funcionamento >= 5",
    "empresas_simples": "regime_tributario_atual = 'SIMPLES_ATIVO'",
    "empresas_mei": "regime_tributario_atual = 'MEI_ATIVO'",
    "empresas_regime_normal": "regime_tributario_atual = 'REGIME_NORMAL'",
    "empresas_com_email": "email_clean != ''",
    "empresas_com_telefone": "telefone1_formatado != ''",
}


def market_distribution(
    overview: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile active companies by city and sector, for markets that meet the minimum size.

    The input is scanned once and pre-aggregated by market and capital value. The totals and the
    exact medians are both computed from that materialized result.
    """
    aggs = {
        name: f"count_if({condition})" for name, condition in _COUNT_CONDITIONS.items()
    } | {
        "total_empresas": "count(*)",
        "funded": "count(capital_social_valor)",
        "capital": "sum(capital_social_valor)",
        "dated": "count(anos_funcionamento)",
        "years": "sum(anos_funcionamento)",
    }
    pre_aggregated = materialize(
        overview.filter("is_empresa_ativa")
        .groupBy(*CITY_MARKET_KEYS, "capital_social_valor")
        .agg(*exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in aggs.items()))),
        "market-amounts",
    )
    city_window = f"OVER (PARTITION BY {', '.join(CITY_KEYS)})"
    eligible_markets = (
        pre_aggregated.groupBy(*CITY_MARKET_KEYS)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in aggs)))
        .selectExpr("*", f"{_hhi_sql(city_window)} AS indice_concentracao")
        .filter(f"total_empresas >= {settings.min_market_size}")
    )
    capital_medians = medians(
        pre_aggregated, CITY_MARKET_KEYS, "capital_social_valor", copies="funded"
    )
    return join_null_safe(
        eligible_markets, capital_medians, CITY_MARKET_KEYS, "left"
    ).selectExpr(
        *CITY_MARKET_KEYS,
        "total_empresas",
        "total_empresas AS empresas_ativas",
        "micro_empresas",
        "pequenas_empresas",
        "demais_empresas",
        "empresas_tech",
        f"{percent('empresas_tech', 'total_empresas')} AS percentual_tech",
        "empresas_capital_alto",
        "CAST(capital AS decimal(28,2)) AS capital_social_total",
        f"{safe_divide('capital', 'funded')} AS capital_social_medio",
        "median AS capital_social_mediano",
        f"{safe_divide('years', 'dated')} AS media_anos_funcionamento",
        "empresas_consolidadas",
        "empresas_simples",
        "empresas_mei",
        "empresas_regime_normal",
        "empresas_com_email",
        "empresas_com_telefone",
        "indice_concentracao",
    )


def _aggregate_state_markets(overview: DataFrame) -> DataFrame:
    """Compute indicators per state market, plus the two unrounded means used for scoring."""
    mean_capital_expr = exact_mean("capital_social_valor")
    companies_per_city_expr = safe_divide("count(*)", "count(DISTINCT municipio_nome)")
    return (
        overview.filter("is_empresa_ativa")
        .groupBy(*STATE_MARKET_KEYS)
        .agg(
            *exprs(
                "count(*) AS total_empresas_ativas",
                "count_if(porte_empresa_desc IN ('PEQUENA_EMPRESA', 'DEMAIS_EMPRESAS'))"
                " AS empresas_qualificadas",
                f"{round_half_up('sum(capital_social_valor) / 1000000')} AS capital_total_milhoes",
                f"{round_half_up(mean_capital_expr)} AS capital_medio",
                "count_if(is_tech_sector) AS empresas_tech",
                f"{percent('count_if(is_tech_sector)', 'count(*)')} AS penetracao_tech",
                "count(email_clean) AS empresas_com_contato",
                f"{percent('count(email_clean)', 'count(*)')} AS percentual_contatavel",
                "round(avg(anos_funcionamento), 1) AS maturidade_media_anos",
                "count_if(anos_funcionamento BETWEEN 2 AND 10) AS empresas_crescimento",
                f"round({companies_per_city_expr}, 2) AS densidade_competitiva",
                f"{mean_capital_expr} AS mean_capital",
                "avg(anos_funcionamento) AS mean_age",
            )
        )
    )


def market_indicators(overview: DataFrame) -> DataFrame:
    """Compute size, capital, technology share, contact rate and maturity by state and sector."""
    return _aggregate_state_markets(overview).drop("mean_capital", "mean_age")


def market_opportunities(
    overview: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score, rank, classify and assign a strategy to markets with enough qualified companies."""
    order_by = (
        "empresas_qualificadas DESC, mean_capital DESC, penetracao_tech DESC, "
        + ", ".join(f"{key} NULLS LAST" for key in STATE_MARKET_KEYS)
    )
    opportunity_class_expr = tier(
        "score_oportunidade", OPPORTUNITY_CLASSES, "OPORTUNIDADE_BAIXA"
    )
    return (
        _aggregate_state_markets(overview)
        .filter(f"empresas_qualificadas >= {settings.min_qualified}")
        .selectExpr(
            "*",
            f"{' + '.join(OPPORTUNITY_POINTS)} AS score_oportunidade",
            f"row_number() OVER (ORDER BY {order_by}) AS ranking_geral",
        )
        .selectExpr(
            "* EXCEPT (mean_capital, mean_age)",
            f"{opportunity_class_expr} AS classificacao_oportunidade",
            f"{case_when(ENTRY_STRATEGIES, 'MONITORAMENTO')} AS estrategia_entrada",
        )
    )


def capital_percentiles(overview: DataFrame) -> DataFrame:
    """Compute p25, p50, p90 and p99 of active companies' capital by state and sector."""
    active_companies = overview.filter("is_empresa_ativa")
    group_keys = ("uf", "setor_economico")
    quantiles = percentiles(
        active_companies, group_keys, "capital_social_valor", (25, 50, 90, 99)
    )
    return quantiles.withColumnRenamed("size", "companies")
