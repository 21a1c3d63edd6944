"""Partner aggregations across companies.

Personal ID numbers are published masked and are not unique, so partners are identified by a
composite key of number and name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.functions.cases import case_when
from firmbook.functions.numbers import hll_sketch
from firmbook.functions.text import has_content, squeeze
from firmbook.models.intermediate import get_company_capital
from firmbook.operators.joins import join_aggregates

PARTNER_KEYS = ("documento", "nome")


def get_memberships(partners: DataFrame) -> DataFrame:
    """Return `documento`, `nome`, company and entry date for staged rows with a full partner key."""
    valid_partners = partners.filter(
        f"{has_content('documento_socio')} AND {has_content('nome_socio_raw')}"
    )
    return valid_partners.selectExpr(
        f"{squeeze('documento_socio')} AS documento",
        f"upper({squeeze('nome_socio_raw')}) AS nome",
        "cnpj_basico",
        "data_entrada_sociedade",
    )


def build_portfolios(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return partners in two or more companies, with total company capital and first entry date."""
    holdings = (
        get_memberships(partners)
        .groupBy(*PARTNER_KEYS, "cnpj_basico")
        .agg(expr("min(data_entrada_sociedade) AS entry"))
    )
    return (
        join_aggregates(holdings, get_company_capital(companies), "cnpj_basico")
        .groupBy(*PARTNER_KEYS)
        .agg(
            *exprs(
                "count(*) AS companies",
                "coalesce(sum(capital), 0) AS capital_total",
                "min(entry) AS first_entry",
            )
        )
        .filter("companies >= 2")
    )


def estimate_partners_per_market(overview: DataFrame, partners: DataFrame) -> DataFrame:
    """Estimate distinct partners of active companies per market, per state and nationwide.

    HyperLogLog sketches are built once per market and merged for the state and country totals.
    """
    market_keys = ("uf", "setor_economico")
    active_companies = (
        overview.filter("is_empresa_ativa")
        .select("cnpj_basico", *market_keys)
        .distinct()
    )
    partner_hashes = get_memberships(partners).selectExpr(
        "cnpj_basico", "xxhash64(documento, nome) AS partner"
    )
    levels = {"grouping(uf) = 1": "country", "grouping(setor_economico) = 1": "state"}
    return (
        active_companies.join(partner_hashes, "cnpj_basico")
        .groupBy(*market_keys)
        .agg(expr(f"{hll_sketch('partner')} AS sketch"))
        .rollup(*market_keys)
        .agg(
            *exprs(
                f"{case_when(levels, 'market')} AS level",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS partners_estimate",
            )
        )
        .select("level", *market_keys, "partners_estimate")
    )
