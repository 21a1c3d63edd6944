"""Schemas for the ten tables in a data drop (columns in file order) and the related log tables.

All raw columns are strings. Casting happens in staging, so ingestion never loses a value.
"""

COMPANY_COLUMNS = (
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte_empresa",
    "ente_federativo",
)

ESTABLISHMENT_COLUMNS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "codigo_pais",
    "data_inicio_atividade",
    "cnae_principal",
    "cnaes_secundarios",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "codigo_municipio",
    "ddd1",
    "telefone1",
    "ddd2",
    "telefone2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
)

PARTNER_COLUMNS = (
    "cnpj_basico",
    "identificador_socio",
    "nome_socio",
    "cnpj_cpf_socio",
    "qualificacao_socio",
    "data_entrada_sociedade",
    "codigo_pais",
    "representante_legal",
    "nome_representante",
    "qualificacao_representante",
    "faixa_etaria",
)

TAX_REGIME_COLUMNS = (
    "cnpj_basico",
    "opcao_simples",
    "data_opcao_simples",
    "data_exclusao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "data_exclusao_mei",
)

CODE_COLUMNS = ("codigo", "descricao")

REGISTRY_TABLES = ("empresa", "estabelecimento", "socio", "simples")
CODE_TABLES = ("cnae", "motivo", "municipio", "natureza", "pais", "qualificacao")

COLUMNS = {
    "empresa": COMPANY_COLUMNS,
    "estabelecimento": ESTABLISHMENT_COLUMNS,
    "socio": PARTNER_COLUMNS,
    "simples": TAX_REGIME_COLUMNS,
    **dict.fromkeys(CODE_TABLES, CODE_COLUMNS),
}

# The substring that identifies each table in the publisher's file names.
FILE_NAME_MARKERS = {
    "empresa": "EMPRECSV",
    "estabelecimento": "ESTABELE",
    "socio": "SOCIOCSV",
    "simples": "SIMPLES",
    "cnae": "CNAECSV",
    "motivo": "MOTICSV",
    "municipio": "MUNICCSV",
    "natureza": "NATJUCSV",
    "pais": "PAISCSV",
    "qualificacao": "QUALSCSV",
}


def raw_schema(table: str) -> str:
    """Return the all-string DDL schema of a raw table."""
    return ", ".join(f"{column} string" for column in COLUMNS[table])


def columns_through(table: str, last_column: str) -> tuple[str, ...]:
    """Return a table's columns up to and including `last_column`.

    Deduplication breaks ties by comparing columns in this order. Later columns cannot change the
    values chosen for these, so a job that does not output them can skip reading them.
    """
    return COLUMNS[table][: COLUMNS[table].index(last_column) + 1]


LOG_SCHEMAS = {
    # Establishment rows from earlier drops, with their month and arrival time.
    "estabelecimento_mensal": f"{raw_schema('estabelecimento')}, mes string, recebido_em timestamp",
    # Every record of every delivered file, as raw bytes.
    "drop_records": "path string, record_no bigint, arrived_at timestamp, content binary",
    # JSON lines produced by export runs.
    "export_lines": "line_id bigint, exported_at timestamp, line string",
    # Requests to the lookup service.
    "key_lookups": (
        "request_id bigint, requested_at timestamp, logged_at timestamp, client_id bigint,"
        " key_text string, cache_hit boolean, response_ms int"
    ),
}
