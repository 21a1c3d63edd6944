"""The executive KPI dashboard and its drill-down cells (aggregates at the `CELL_KEYS` grain)."""

from pyspark.sql import DataFrame

from firmbook.frames import exprs, union_all
from firmbook.functions.cases import case_when, literal
from firmbook.functions.numbers import exact_mean, percent, round_half_up
from firmbook.settings import DEFAULT_SETTINGS, Settings

CELL_KEYS = (
    "ano_fundacao",
    "quarter_atual",
    "regiao",
    "uf",
    "setor_economico",
    "porte_empresa_desc",
    "regime_tributario_atual",
)


def _aggregate_cells(overview: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate by `CELL_KEYS`, including the non-null capital count needed for weighted means."""
    return (
        overview.filter(f"data_inicio_atividade >= {literal(settings.kpi_since)}")
        .selectExpr(
            "*",
            "year(data_inicio_atividade) AS ano_fundacao",
            f"quarter({literal(settings.as_of)}) AS quarter_atual",
        )
        .groupBy(*CELL_KEYS)
        .agg(
            *exprs(
                "count(*) AS total_empresas",
                "count_if(is_empresa_ativa) AS empresas_ativas",
                "sum(capital_social_valor) AS capital_total",
                f"double({exact_mean('capital_social_valor')}) AS capital_medio",
                "count_if(is_tech_sector) AS empresas_tech",
                "count(email_clean) AS empresas_com_email",
                "avg(anos_funcionamento) AS media_anos_funcionamento",
                "count(capital_social_valor) AS known_capitals",
            )
        )
    )


def kpi_cells(overview: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Aggregate recently founded companies by year, location, sector, size and tax regime."""
    return _aggregate_cells(overview, settings).drop("known_capitals")


def kpi_dashboard(
    overview: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the KPI cells to national, regional and sector level in a single pass.

    Percentages can exceed 100 because the denominator counts only active companies while the
    numerators can include suspended ones. `capital_medio_nacional` weights each cell equally;
    `capital_medio_ponderado` weights each company equally.
    """

    def sum_or_zero(column: str) -> str:
        return f"coalesce(sum({column}), 0)"

    active_count_expr = sum_or_zero("empresas_ativas")
    new_count_expr = sum_or_zero(
        f"if(ano_fundacao >= {settings.new_since_year}, empresas_ativas, 0)"
    )
    unweighted_mean_expr = "avg(try_divide(capital_total, known_capitals))"
    weighted_mean_expr = "try_divide(sum(capital_total), sum(known_capitals))"
    levels = {
        "grouping(regiao) = 0": "REGIONAL",
        "grouping(setor_economico) = 0": "SETORIAL",
    }

    # Grouping sets return no rows on empty input; a zero-count cell guarantees the national row.
    placeholder_cell = overview.sparkSession.sql("SELECT 0L AS total_empresas")
    return (
        union_all([_aggregate_cells(overview, settings), placeholder_cell])
        .groupingSets(
            [[], ["regiao"], ["setor_economico"]], "regiao", "setor_economico"
        )
        .agg(
            *exprs(
                f"{case_when(levels, 'GERAL')} AS segmento",
                "sum(total_empresas) AS companies",
                f"{active_count_expr} AS total_empresas_ativas",
                f"{round_half_up('sum(capital_total) / 1000000000')} AS capital_total_bilhoes",
                f"{round_half_up(unweighted_mean_expr)} AS capital_medio_nacional",
                f"{round_half_up(weighted_mean_expr)} AS capital_medio_ponderado",
                f"{new_count_expr} AS empresas_novas_covid",
                f"{sum_or_zero('empresas_tech')} AS total_empresas_tech",
                f"{sum_or_zero('empresas_com_email')} AS empresas_digitais",
                "count(DISTINCT regiao) AS regions",
                "count(DISTINCT uf) AS estados_ativas",
                "count(DISTINCT setor_economico) AS sectors",
            )
        )
        .filter("companies > 0 OR segmento = 'GERAL'")
        .selectExpr(
            "segmento",
            "if(segmento = 'GERAL', 'BRASIL', coalesce(regiao, setor_economico)) AS geografia",
            "total_empresas_ativas",
            "capital_total_bilhoes",
            "capital_medio_nacional",
            "capital_medio_ponderado",
            "empresas_novas_covid",
            f"{_percent_of_active('empresas_novas_covid')} AS percentual_empresas_novas",
            "total_empresas_tech",
            f"{_percent_of_active('total_empresas_tech')} AS penetracao_tech_nacional",
            "empresas_digitais",
            f"{_percent_of_active('empresas_digitais')} AS maturidade_digital",
            "if(segmento = 'REGIONAL', 1, regions) AS regioes_ativas",
            "estados_ativas",
            "if(segmento = 'SETORIAL', 1, sectors) AS setores_distintos",
        )
    )


def _percent_of_active(count_col: str) -> str:
    return percent(count_col, "total_empresas_ativas")
