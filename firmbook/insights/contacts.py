"""Contacts shared by many companies, usually belonging to an accountant or mailbox service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.functions.text import has_content, squeeze
from firmbook.models import staging

# The raw columns that make up each kind of contact.
CONTACT_PARTS = {
    "email": ("correio_eletronico",),
    "phone": ("ddd1", "telefone1"),
    "address": ("cep", "logradouro", "numero"),
}
_CONTACT_STACK_ARGS = ", ".join(f"'{kind}', {kind}" for kind in CONTACT_PARTS)

MIN_SHARING_COMPANIES = 5


def contacts(raw_establishments: DataFrame) -> DataFrame:
    """Count establishments per company, `kind` and contact, excluding incomplete contacts."""

    def build_contact_expr(kind: str) -> str:
        parts = (
            f"if({has_content(p)}, upper({squeeze(p)}), NULL)"
            for p in CONTACT_PARTS[kind]
        )
        return " || '|' || ".join(parts) + f" AS {kind}"

    return (
        staging.accepted(raw_establishments, "estabelecimento")
        .selectExpr(
            "cnpj_basico",
            "cnpj_ordem || cnpj_dv AS site",
            *map(build_contact_expr, CONTACT_PARTS),
        )
        .selectExpr(
            "cnpj_basico",
            "site",
            f"explode(map({_CONTACT_STACK_ARGS})) AS (kind, contact)",
        )
        .filter("contact IS NOT NULL")
        .groupBy("kind", "contact", "cnpj_basico")
        .agg(expr("count(DISTINCT site) AS establishments"))
    )


def shared(
    company_contacts: DataFrame, min_companies: int = MIN_SHARING_COMPANIES
) -> DataFrame:
    """Find contacts shared by at least `min_companies` companies, given `contacts` output."""
    return (
        company_contacts.groupBy("kind", "contact")
        .agg(*exprs("count(*) AS companies", "sum(establishments) AS establishments"))
        .filter(f"companies >= {min_companies}")
    )
