"""Company-level marts: the company dimension and the sales segmentation."""

from pyspark.sql import DataFrame

from firmbook.functions.cases import case_when, tier
from firmbook.operators.joins import join_aggregates
from firmbook.settings import DEFAULT_SETTINGS, Settings

# Life stages keyed by minimum age in years; younger companies are STARTUP.
LIFE_STAGES = {2: "CRESCIMENTO", 6: "CONSOLIDADA", 16: "MADURA"}

# Capital bands. The first matching condition applies; the default is GRANDE_CAPITAL.
CAPITAL_BANDS = {
    "capital_social_valor = 0": "SEM_CAPITAL",
    "capital_social_valor <= 10000": "MICRO_CAPITAL",
    "capital_social_valor <= 100000": "PEQUENO_CAPITAL",
    "capital_social_valor <= 1000000": "MEDIO_CAPITAL",
}

# Sales score points per condition. An active company scores between 25 and 130.
SCORE_POINTS = {
    "is_empresa_ativa": 20,
    "porte_empresa_desc = 'DEMAIS_EMPRESAS'": 25,
    "porte_empresa_desc = 'PEQUENA_EMPRESA'": 15,
    "porte_empresa_desc NOT IN ('DEMAIS_EMPRESAS', 'PEQUENA_EMPRESA')": 5,
    "is_tech_sector": 25,
    "anos_funcionamento >= 2": 15,
    "is_capital_significativo": 20,
    "email_clean IS NOT NULL": 10,
    "complexidade_societaria = 'MEDIA'": 10,
    "complexidade_societaria = 'COMPLEXA'": 15,
}

# Sales segments keyed by minimum score; lower scores are NAO_QUALIFICADO.
SEGMENTS = {80: "ALTO_POTENCIAL", 60: "MEDIO_POTENCIAL", 40: "BAIXO_POTENCIAL"}

# Sales actions. The first matching condition applies; the default is MONITORAMENTO.
ACTIONS = {
    "score >= 80 AND is_tech_sector": "PRIORIDADE_MAXIMA",
    "score >= 80": "CONTATO_DIRETO",
    "score >= 60 AND email_clean IS NOT NULL": "EMAIL_MARKETING",
    "score >= 40": "NURTURING_CAMPAIGN",
}


def segment_for_score(score_expr: str) -> str:
    """Return a SQL expression that maps a score to its sales segment."""
    return tier(score_expr, SEGMENTS, "NAO_QUALIFICADO")


def company_dimension(overview: DataFrame, ownership: DataFrame) -> DataFrame:
    """Rename overview columns for reporting and add ownership, life stage and capital band."""
    life_stage_expr = tier("anos_funcionamento", LIFE_STAGES, "STARTUP")
    return join_aggregates(overview, ownership, "cnpj_basico").selectExpr(
        "cnpj_completo",
        "cnpj_basico",
        "razao_social_clean AS razao_social",
        "nome_fantasia_clean AS nome_fantasia",
        "setor_economico",
        "atividade_principal",
        "is_tech_sector",
        "porte_empresa_desc AS porte_empresa",
        "natureza_juridica_codigo",
        "capital_social_valor",
        "is_capital_significativo",
        "regiao",
        "uf",
        "municipio_nome",
        "is_capital AS empresa_em_capital",
        "is_empresa_ativa",
        "situacao_cadastral_desc AS situacao_cadastral",
        "data_situacao_cadastral",
        "data_inicio_atividade",
        "anos_funcionamento",
        "regime_tributario_atual",
        "tem_opcao_simples",
        "tem_opcao_mei",
        "coalesce(total_socios, 0) AS total_socios",
        "coalesce(complexidade_societaria, 'NAO_INFORMADO') AS complexidade_societaria",
        "tem_participacao_estrangeira IS TRUE AS tem_participacao_estrangeira",
        "tem_participacao_corporativa IS TRUE AS tem_participacao_corporativa",
        "email_clean AS email",
        "telefone1_formatado AS telefone_principal",
        f"if(anos_funcionamento IS NULL, 'NAO_INFORMADO', {life_stage_expr}) AS fase_empresa",
        f"{case_when(CAPITAL_BANDS, 'GRANDE_CAPITAL')} AS faixa_capital",
    )


def company_segmentation(
    overview: DataFrame, ownership: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score active companies for sales potential and assign a segment and recommended action."""
    score_expr = " + ".join(
        f"if({cond}, {points}, 0)" for cond, points in SCORE_POINTS.items()
    )
    return (
        join_aggregates(overview.filter("is_empresa_ativa"), ownership, "cnpj_basico")
        .selectExpr("*", f"{score_expr} AS score")
        .filter(f"score >= {settings.min_score}")
        .selectExpr(
            "cnpj_completo",
            "cnpj_basico",
            "razao_social_clean",
            "nome_fantasia_clean",
            f"{segment_for_score('score')} AS segmento",
            "score",
            "setor_economico",
            "atividade_principal",
            "porte_empresa_desc",
            "capital_social_valor",
            "anos_funcionamento",
            "regime_tributario_atual",
            "regiao",
            "uf",
            "municipio_nome",
            "is_capital",
            "is_tech_sector",
            "email_clean",
            "telefone1_formatado",
            "total_socios",
            "complexidade_societaria",
            "tem_participacao_estrangeira",
            f"{case_when(ACTIONS, 'MONITORAMENTO')} AS acao_recomendada",
        )
    )
