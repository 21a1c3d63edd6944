"""Flatten documents into summary cards for display on a results page."""

from pyspark.sql import DataFrame

from firmbook.documents.assembly import documents
from firmbook.frames import exprs
from firmbook.functions.text import concat_non_empty, normalize_whitespace_or_empty
from firmbook.operators.joins import join_aggregates
from firmbook.operators.numbering import top_per_group
from firmbook.sources.tables import Tables

SEPARATOR = " · "
MAX_PARTNERS_SHOWN = 8
UNNAMED_PARTNER = "Sócio"


def build_summary_cards(tables: Tables) -> DataFrame:
    """Build one card per document with its address, phones, activities and first partners by name.

    Cards need only a partner count and a few names, so partners are limited before being collected.
    """
    partners = tables["socio"]
    sort_key = normalize_whitespace_or_empty("nome_socio")
    top_partners = top_per_group(
        partners, ["cnpj_basico"], sort_key, MAX_PARTNERS_SHOWN, "position"
    )
    partner_counts = partners.groupBy("cnpj_basico").agg(
        *exprs("int(count(*)) AS total_socios")
    )
    documents_df = documents(tables.replacing(socio=top_partners), keep=["cnpj_basico"])

    street = concat_non_empty(", ", "logradouro", "numero", "complemento")
    phone = concat_non_empty(" ", "phone.ddd", "phone.numero")
    phones = f"transform(telefones, phone -> nullif({phone}, ''))"
    partner_names = (
        f"transform(qsa.nome_socio, name -> if(name = '', '{UNNAMED_PARTNER}', name))"
    )
    field_exprs = {
        "cnpj": "cnpj",
        "razao_social": "razao_social",
        "situacao_cadastral": "situacao_cadastral",
        "endereco": concat_non_empty(
            SEPARATOR, street, concat_non_empty(" / ", "municipio", "uf"), "cep"
        ),
        "telefones": f"array_join({phones}, '{SEPARATOR}')",
        "cnaes_secundarios": "array_join(cnaes_secundarios, ', ')",
    }
    return join_aggregates(documents_df, partner_counts, "cnpj_basico").selectExpr(
        *(f"nullif({expr}, '') AS {name}" for name, expr in field_exprs.items()),
        "coalesce(total_socios, 0) AS total_socios",
        f"nullif(array_join({partner_names}, ', '), '') AS socios",
    )
