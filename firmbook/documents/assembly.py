"""Assemble the documents from the raw tables.

Company-level fields are aggregated and formatted once per company, in a single shuffle of three
tables, and then joined to the establishments. The output is deterministic: duplicate keys are
resolved by value and arrays are sorted, so a serialized document changes only when its data does.
Whitespace in all text fields is normalized for the same reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmbook.documents import labels
from firmbook.documents.labels import code_to_label
from firmbook.frames import exprs, union_all
from firmbook.functions.dates import iso_date_text
from firmbook.functions.keys import DOCUMENT_KEY, HAS_DOCUMENT_KEY
from firmbook.functions.text import split_codes, normalize_whitespace_or_empty
from firmbook.operators.dedupe import keep_max_per_key, deduplicate_repeated_keys
from firmbook.operators.joins import join_aggregates
from firmbook.schemas import columns_through
from firmbook.sources.tables import Tables

DOCUMENT_FIELDS = (
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "matriz_filial",
    "data_inicio_atividade",
    "cnae_principal",
    "cnaes_secundarios",
    "natureza_juridica",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "email",
    "telefones",
    "capital_social",
    "porte_empresa",
    "opcao_simples",
    "data_opcao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "qsa",
)

PARTNER_FIELDS = (
    "nome_socio",
    "cnpj_cpf_socio",
    "qualificacao_socio",
    "data_entrada_sociedade",
    "identificador_socio",
    "faixa_etaria",
)

# (area code column, number column, fax flag) for each phone slot.
PHONE_SLOTS = (
    ("ddd1", "telefone1", False),
    ("ddd2", "telefone2", False),
    ("ddd_fax", "fax", True),
)

# Establishment columns after this one are not used in documents.
LAST_DOCUMENT_COLUMN = "correio_eletronico"

# Two ways to aggregate a company's partners. The fixed-size digest is for jobs that only compare
# documents: equal lists have equal digests, and different lists match only on a hash collision.
PARTNER_LIST_EXPR = "sort_array(collect_list(partner)) AS qsa"
PARTNER_DIGEST_EXPR = (
    "array_compact(array("
    "sum(CAST(xxhash64(partner) AS decimal(20,0))) FILTER (WHERE partner IS NOT NULL)"
    ")) AS qsa"
)


def _text_field(column: str, name: str | None = None) -> str:
    return f"{normalize_whitespace_or_empty(column)} AS {name or column.rpartition('.')[2]}"


def _date_field(column: str) -> str:
    return f"{iso_date_text(column)} AS {column.rpartition('.')[2]}"


def _join_description(
    df: DataFrame, code_column: str, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Join each code's description, using the maximum if the lookup table has duplicate codes."""
    descriptions = lookup_df.groupBy("codigo").agg(
        *exprs(_text_field("max(descricao)", name))
    )
    return join_aggregates(
        df, descriptions.withColumnRenamed("codigo", code_column), code_column
    )


def phones_expr() -> str:
    """Return SQL for the phone array, skipping slots whose area code and number are both null."""
    slot_exprs = (
        f"if(coalesce({area_code}, {number}) IS NULL, array(),"
        f" array(struct({_text_field(area_code, 'ddd')}, {_text_field(number, 'numero')}, {is_fax} AS is_fax)))"
        for area_code, number, is_fax in PHONE_SLOTS
    )
    return f"concat({', '.join(slot_exprs)})"


def _build_partner_structs(tables: Tables) -> DataFrame:
    fields = (
        _text_field("nome_socio"),
        _text_field("cnpj_cpf_socio"),
        "coalesce(role, '') AS qualificacao_socio",
        _date_field("data_entrada_sociedade"),
        f"coalesce({code_to_label('identificador_socio', labels.PARTNER_TYPE_LABELS)}, '')"
        " AS identificador_socio",
        f"coalesce({code_to_label('faixa_etaria', labels.AGE_RANGE_LABELS)}, '') AS faixa_etaria",
    )
    partners = _join_description(
        tables["socio"], "qualificacao_socio", tables["qualificacao"], "role"
    )
    return partners.selectExpr("cnpj_basico", f"struct({', '.join(fields)}) AS partner")


def build_partner_lists(tables: Tables) -> DataFrame:
    """Aggregate each company's partners into the sorted `qsa` array used in its documents."""
    partners = _build_partner_structs(tables).filter("cnpj_basico IS NOT NULL")
    return partners.groupBy("cnpj_basico").agg(*exprs(PARTNER_LIST_EXPR))


def _build_company_fields(tables: Tables, partners: str) -> DataFrame:
    """Return one row per company key with the formatted fields shared by its establishments."""

    def select_as_struct(table: str, last_column: str, name: str) -> DataFrame:
        value_columns = ", ".join(columns_through(table, last_column)[1:])
        return tables[table].selectExpr(
            "cnpj_basico", f"struct({value_columns}) AS {name}"
        )

    combined_df = union_all(
        [
            select_as_struct("empresa", "porte_empresa", "company"),
            select_as_struct("simples", "data_opcao_mei", "regime"),
            _build_partner_structs(tables),
        ]
    )
    aggregated_df = (
        combined_df.filter("cnpj_basico IS NOT NULL")
        .groupBy("cnpj_basico")
        .agg(*exprs("max(company) AS company", "max(regime) AS regime", partners))
        .selectExpr("*", "company.natureza_juridica AS legal_form")
    )
    return _join_description(
        aggregated_df, "legal_form", tables["natureza"], "natureza_juridica"
    ).selectExpr(
        "cnpj_basico",
        _text_field("company.razao_social"),
        "natureza_juridica",
        _text_field("company.capital_social"),
        f"{code_to_label('company.porte_empresa', labels.COMPANY_SIZE_LABELS)} AS porte_empresa",
        _text_field("regime.opcao_simples"),
        _date_field("regime.data_opcao_simples"),
        _text_field("regime.opcao_mei"),
        _date_field("regime.data_opcao_mei"),
        "qsa",
    )


def _with_document_key(
    establishments: DataFrame, through: str = LAST_DOCUMENT_COLUMN
) -> DataFrame:
    columns = columns_through("estabelecimento", through)
    return establishments.filter(HAS_DOCUMENT_KEY).selectExpr(
        f"{DOCUMENT_KEY} AS cnpj", *columns
    )


def deduplicate_establishments(
    establishments: DataFrame, through: str = LAST_DOCUMENT_COLUMN
) -> DataFrame:
    """Keep the maximum row per document key `cnpj`, with the raw columns up to `through`."""
    return keep_max_per_key(_with_document_key(establishments, through), ["cnpj"])


def assemble_documents(
    establishments: DataFrame,
    tables: Tables,
    keep: Sequence[str] = (),
    partners: str = PARTNER_LIST_EXPR,
) -> DataFrame:
    """Return the `keep` columns followed by the document fields for each keyed establishment."""
    companies = _build_company_fields(tables, partners)
    status_expr = code_to_label(
        "situacao_cadastral", labels.STATUS_LABELS, "lpad(situacao_cadastral, 2, '0')"
    )
    with_municipality_df = _join_description(
        establishments, "codigo_municipio", tables["municipio"], "municipio"
    )
    joined_text_columns = [
        "municipio",
        *(c for c in companies.columns if c not in ("cnpj_basico", "qsa")),
    ]
    return (
        join_aggregates(with_municipality_df, companies, "cnpj_basico")
        .selectExpr(
            *keep,
            "cnpj",
            *map(_text_field, ("nome_fantasia", "cnae_principal")),
            *map(
                _text_field,
                ("logradouro", "numero", "complemento", "bairro", "cep", "uf"),
            ),
            *map(_date_field, ("data_situacao_cadastral", "data_inicio_atividade")),
            _text_field("correio_eletronico", "email"),
            f"{status_expr} AS situacao_cadastral",
            f"{code_to_label('identificador_matriz_filial', labels.ESTABLISHMENT_TYPE_LABELS)} AS matriz_filial",
            f"{split_codes('cnaes_secundarios')} AS cnaes_secundarios",
            f"{phones_expr()} AS telefones",
            *(f"coalesce({column}, '') AS {column}" for column in joined_text_columns),
            "coalesce(qsa, array()) AS qsa",
        )
        .selectExpr(*keep, *DOCUMENT_FIELDS)
    )


def documents(tables: Tables, keep: Sequence[str] = ()) -> DataFrame:
    """Build one document per establishment key from a drop's tables."""
    establishments = deduplicate_repeated_keys(
        _with_document_key(tables["estabelecimento"]), "cnpj"
    )
    return assemble_documents(establishments, tables, keep)
