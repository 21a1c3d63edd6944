"""Staging models: row-level cleaning, casting and classification of raw text, with no shuffle.

Rows with an invalid key are dropped, and unparseable values become null. The data quality checks
account for both. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame

from firmbook.functions.cases import decode, case_when, literals
from firmbook.functions.dates import parse_date
from firmbook.functions.keys import FULL_KEY, is_company_key
from firmbook.functions.numbers import amount, integer_code
from firmbook.functions.text import lower_trim, full_match, upper_clean
from firmbook.models import vocabulary

_COMPANY_KEY_RULES = {
    "null_key": "cnpj_basico IS NOT NULL",
    "bad_key": is_company_key("cnpj_basico"),
}
_CODE_RULES = {
    "null_key": "codigo IS NOT NULL",
    "bad_key": full_match("codigo", "[0-9]+"),
}

# Conditions a raw row must satisfy to be staged, keyed by table and rejection reason.
VALIDATION_RULES = {
    "empresa": _COMPANY_KEY_RULES,
    "estabelecimento": {
        **_COMPANY_KEY_RULES,
        "bad_order": "length(cnpj_ordem) = 4",
        "bad_check": "length(cnpj_dv) = 2",
    },
    "socio": _COMPANY_KEY_RULES,
    "simples": _COMPANY_KEY_RULES,
    "cnae": _CODE_RULES,
    "municipio": _CODE_RULES,
}


def accepted(df: DataFrame, table_name: str) -> DataFrame:
    """Return the raw rows that pass all of the table's validation rules."""
    return df.filter(" AND ".join(VALIDATION_RULES[table_name].values()))


def status_class(code_expr: str) -> str:
    """Return SQL that decodes a registration status code, restoring a missing leading zero."""
    return decode(f"lpad({code_expr}, 2, '0')", vocabulary.STATUS_CLASSES, "OUTROS")


def companies(empresa: DataFrame) -> DataFrame:
    """Stage companies with a cleaned name, integer codes, numeric capital and a size class."""
    return accepted(empresa, "empresa").selectExpr(
        "cnpj_basico",
        f"{upper_clean('razao_social')} AS razao_social_clean",
        "razao_social AS razao_social_raw",
        f"{integer_code('natureza_juridica')} AS natureza_juridica_codigo",
        f"{integer_code('qualificacao_responsavel')} AS qualificacao_responsavel_codigo",
        f"{amount('capital_social')} AS capital_social_valor",
        f"{decode('porte_empresa', vocabulary.SIZE_CLASSES, 'OUTROS')} AS porte_empresa_desc",
        "porte_empresa AS porte_empresa_codigo",
        f"{integer_code('ente_federativo')} AS ente_federativo_codigo",
    )


def establishments(estabelecimento: DataFrame) -> DataFrame:
    """Stage establishments with their full CNPJ, status, dates, address and contact details."""
    type_expr = decode(
        "identificador_matriz_filial", vocabulary.ESTABLISHMENT_TYPES, "NAO_INFORMADO"
    )
    return accepted(estabelecimento, "estabelecimento").selectExpr(
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        f"{FULL_KEY} AS cnpj_completo",
        f"{type_expr} AS tipo_estabelecimento",
        "identificador_matriz_filial AS tipo_estabelecimento_codigo",
        f"{upper_clean('nome_fantasia')} AS nome_fantasia_clean",
        "nome_fantasia AS nome_fantasia_raw",
        f"{status_class('situacao_cadastral')} AS situacao_cadastral_desc",
        "situacao_cadastral AS situacao_cadastral_codigo",
        f"{parse_date('data_situacao_cadastral')} AS data_situacao_cadastral",
        f"{parse_date('data_inicio_atividade')} AS data_inicio_atividade",
        f"{integer_code('motivo_situacao_cadastral')} AS motivo_situacao_cadastral_codigo",
        "cnae_principal AS cnae_principal_codigo",
        "cnaes_secundarios",
        "upper(uf) AS uf",
        f"{integer_code('codigo_municipio')} AS codigo_municipio",
        f"{lower_trim('correio_eletronico')} AS email_clean",
        "correio_eletronico AS email_raw",
        f"{upper_clean('tipo_logradouro')} AS tipo_logradouro",
        f"{upper_clean('logradouro')} AS logradouro",
        "numero",
        f"{upper_clean('complemento')} AS complemento",
        f"{upper_clean('bairro')} AS bairro",
        "cep",
        "concat_ws('-', ddd1, telefone1) AS telefone1_formatado",
        "concat_ws('-', ddd2, telefone2) AS telefone2_formatado",
        "concat_ws('-', ddd_fax, fax) AS fax_formatado",
    )


def partners(socio: DataFrame) -> DataFrame:
    """Stage partners with their type, document, entry date, representative and age band."""
    document_expr = "trim(nullif(cnpj_cpf_socio, ''))"
    document_type_cases = {
        f"length({document_expr}) = 11": "CPF",
        f"length({document_expr}) = 14": "CNPJ",
        f"{document_expr} IS NULL": "NAO_INFORMADO",
    }
    return accepted(socio, "socio").selectExpr(
        "cnpj_basico",
        f"{decode('identificador_socio', vocabulary.PARTNER_CLASSES, 'OUTROS')} AS tipo_socio",
        "identificador_socio AS tipo_socio_codigo",
        f"{upper_clean('nome_socio')} AS nome_socio_clean",
        "nome_socio AS nome_socio_raw",
        f"{document_expr} AS documento_socio",
        f"{case_when(document_type_cases, 'INVALIDO')} AS tipo_documento_socio",
        f"{integer_code('qualificacao_socio')} AS qualificacao_socio_codigo",
        f"{parse_date('data_entrada_sociedade')} AS data_entrada_sociedade",
        f"{integer_code('codigo_pais')} AS codigo_pais",
        f"{upper_clean('representante_legal')} AS representante_legal_clean",
        "representante_legal AS representante_legal_raw",
        f"{upper_clean('nome_representante')} AS nome_representante_clean",
        "nome_representante AS nome_representante_raw",
        f"{integer_code('qualificacao_representante')} AS qualificacao_representante_codigo",
        f"{decode('faixa_etaria', vocabulary.AGE_CLASSES, 'NAO_INFORMADO')} AS faixa_etaria_desc",
        "faixa_etaria AS faixa_etaria_codigo",
    )


def tax_regimes(simples: DataFrame) -> DataFrame:
    """Stage the Simples and MEI opt-in flags and dates, and derive the current tax regime."""

    def has_opted_in(regime: str) -> str:
        flag = f"opcao_{regime}"
        return f"CASE WHEN {flag} IN ('S', 's') THEN true WHEN {flag} IN ('N', 'n') THEN false END"

    def is_active(regime: str) -> str:
        return f"{has_opted_in(regime)} AND coalesce(data_exclusao_{regime}, '0') = '0'"

    def build_regime_exprs(regime: str) -> list[str]:
        return [
            f"{has_opted_in(regime)} AS tem_opcao_{regime}",
            f"opcao_{regime} AS opcao_{regime}_raw",
            f"{parse_date(f'data_opcao_{regime}')} AS data_opcao_{regime}",
            f"{parse_date(f'data_exclusao_{regime}')} AS data_exclusao_{regime}",
        ]

    current_regime_cases = {
        is_active("simples"): "SIMPLES_ATIVO",
        is_active("mei"): "MEI_ATIVO",
        has_opted_in("simples"): "SIMPLES_EXCLUIDO",
        has_opted_in("mei"): "MEI_EXCLUIDO",
    }
    return accepted(simples, "simples").selectExpr(
        "cnpj_basico",
        *build_regime_exprs("simples"),
        *build_regime_exprs("mei"),
        f"{case_when(current_regime_cases, 'REGIME_NORMAL')} AS regime_tributario_atual",
    )


def activities(cnae: DataFrame) -> DataFrame:
    """Stage CNAE activity codes with their economic sector and a technology flag."""
    activity_class_expr = (
        "try_cast(if(length(codigo) = 7, substr(codigo, 1, 5), codigo) AS int)"
    )
    sector_cases = {
        f"class >= {low} AND class <= {high}": sector
        for sector, (low, high) in vocabulary.SECTOR_RANGES.items()
    }
    cnae_with_class = accepted(cnae, "cnae").selectExpr(
        "*", f"{activity_class_expr} AS class"
    )
    return cnae_with_class.selectExpr(
        "codigo AS cnae_codigo",
        f"{upper_clean('descricao')} AS cnae_descricao",
        f"{case_when(sector_cases, 'NAO_CLASSIFICADO')} AS setor_economico",
        f"(lower(descricao) RLIKE '{'|'.join(vocabulary.TECH_KEYWORDS)}') IS TRUE AS is_tech_sector",
    )


def municipalities(municipio: DataFrame) -> DataFrame:
    """Stage municipalities, deriving the state, region and state capital flag from the code."""
    region_states = vocabulary.STATES_BY_REGION.items()
    state_by_code = {
        code: state for _, states in region_states for code, state in states.items()
    }
    region_by_code = {
        code: region for region, states in region_states for code in states
    }
    return accepted(municipio, "municipio").selectExpr(
        "try_cast(codigo AS int) AS municipio_codigo",
        f"{upper_clean('descricao')} AS municipio_nome",
        f"{decode('substr(codigo, 1, 2)', state_by_code, 'EXTERIOR')} AS uf",
        f"{decode('substr(codigo, 1, 2)', region_by_code, 'EXTERIOR')} AS regiao",
        f"codigo IN ({literals(vocabulary.STATE_CAPITALS.values())}) AS is_capital",
    )
