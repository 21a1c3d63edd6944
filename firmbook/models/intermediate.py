"""Intermediate models: the joined views that feed all marts, and company-level aggregates."""

from pyspark.sql import DataFrame

from firmbook.frames import exprs
from firmbook.functions.cases import case_when, literals, tier
from firmbook.models.vocabulary import PARTNER_CLASSES, STATES_BY_REGION
from firmbook.operators.joins import left_join_skewed_duplicates
from firmbook.settings import DEFAULT_SETTINGS, Settings


def company_overview(
    establishments: DataFrame,
    companies: DataFrame,
    tax_regimes: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join active or suspended headquarters to company, tax regime, activity and location data.

    The three large inputs are joined first so they share one partitioning by company key. Spark
    broadcasts the two lookup tables if their files are small. Duplicate join keys multiply rows.
    """
    headquarters = establishments.filter(
        "tipo_estabelecimento = 'MATRIZ' AND situacao_cadastral_desc IN ('ATIVA', 'SUSPENSA')"
    )
    regimes = tax_regimes.selectExpr(
        "cnpj_basico", "regime_tributario_atual", "tem_opcao_simples", "tem_opcao_mei"
    )
    activity_lookup = activities.withColumnRenamed(
        "cnae_codigo", "cnae_principal_codigo"
    )
    city_lookup = municipalities.drop("uf").withColumnRenamed(
        "municipio_codigo", "codigo_municipio"
    )
    region_expr = case_when(
        {
            f"uf IN ({literals(ufs.values())})": region
            for region, ufs in STATES_BY_REGION.items()
        }
    )
    return (
        left_join_skewed_duplicates(
            headquarters.join(companies, "cnpj_basico"), regimes, "cnpj_basico"
        )
        .join(activity_lookup, "cnae_principal_codigo", "left")
        .join(city_lookup, "codigo_municipio", "left")
        .selectExpr(
            "cnpj_completo",
            "cnpj_basico",
            "razao_social_clean",
            "capital_social_valor",
            "porte_empresa_desc",
            "natureza_juridica_codigo",
            "tipo_estabelecimento",
            "nome_fantasia_clean",
            "situacao_cadastral_desc",
            "data_situacao_cadastral",
            "data_inicio_atividade",
            "cnae_principal_codigo",
            "cnae_descricao AS atividade_principal",
            "setor_economico",
            "is_tech_sector",
            "uf",
            "codigo_municipio",
            "municipio_nome",
            f"coalesce(nullif(regiao, 'EXTERIOR'), {region_expr}, regiao) AS regiao",
            "is_capital",
            "regime_tributario_atual",
            "tem_opcao_simples",
            "tem_opcao_mei",
            "email_clean",
            "telefone1_formatado",
            f"{settings.as_of.year} - year(data_inicio_atividade) AS anos_funcionamento",
            "situacao_cadastral_desc = 'ATIVA' AS is_empresa_ativa",
            f"(capital_social_valor >= {settings.significant_capital}) IS TRUE"
            " AS is_capital_significativo",
        )
    )


def ownership_structure(partners: DataFrame) -> DataFrame:
    """Count each company's partners by type and age band, and classify ownership complexity."""
    partner_types = (*PARTNER_CLASSES.values(), "OUTROS")
    type_count_expr = " + ".join(
        f"int(count_if(tipo_socio = '{t}') > 0)" for t in partner_types
    )
    complexity_expr = tier("count(*)", {6: "COMPLEXA", 2: "MEDIA"}, "SIMPLES")
    return partners.groupBy("cnpj_basico").agg(
        *exprs(
            "count(*) AS total_socios",
            "count_if(tipo_socio = 'PESSOA_FISICA') AS socios_pessoa_fisica",
            "count_if(tipo_socio = 'PESSOA_JURIDICA') AS socios_pessoa_juridica",
            "count_if(tipo_socio = 'ESTRANGEIRO') AS socios_estrangeiros",
            f"bigint({type_count_expr}) AS tipos_socios_distintos",
            "count(DISTINCT qualificacao_socio_codigo) AS qualificacoes_distintas",
            "count_if(faixa_etaria_codigo = '3') AS socios_21_30",
            "count_if(faixa_etaria_codigo = '4') AS socios_31_40",
            "count_if(faixa_etaria_codigo = '5') AS socios_41_50",
            "count_if(faixa_etaria_codigo IN ('6', '7', '8')) AS socios_51_80",
            "count_if(tipo_socio = 'ESTRANGEIRO') > 0 AS tem_participacao_estrangeira",
            "count_if(tipo_socio = 'PESSOA_JURIDICA') > 0 AS tem_participacao_corporativa",
            f"{complexity_expr} AS complexidade_societaria",
        )
    )


def get_company_capital(companies: DataFrame) -> DataFrame:
    """Return the maximum staged share capital per company key, as `capital`."""
    return companies.groupBy("cnpj_basico").agg(
        *exprs("max(capital_social_valor) AS capital")
    )


def get_headquarters_cities(establishments: DataFrame) -> DataFrame:
    """Return the minimum staged headquarters municipality code per company key, as `city`."""
    headquarters = establishments.filter("tipo_estabelecimento = 'MATRIZ'")
    return headquarters.groupBy("cnpj_basico").agg(
        *exprs("min(codigo_municipio) AS city")
    )
