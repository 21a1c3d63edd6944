"""Construction and analysis of the company-to-company ownership graph.

The graph operators use each company's eight-digit key, cast to bigint, as its node ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, union_all
from firmbook.functions.keys import extract_company_key
from firmbook.functions.text import full_match
from firmbook.models.intermediate import get_company_capital
from firmbook.operators import paths
from firmbook.operators.components import (
    connected_components,
    build_star_edges,
    strong_components,
)
from firmbook.operators.joins import join_aggregates
from firmbook.ownership.partners import get_memberships
from firmbook.storage.workspace import materialize

_COMPANY_NODE = "try_cast(cnpj_basico AS bigint) AS node"


def _node_to_company_key(node_expr: str, alias: str) -> str:
    return f"lpad(string({node_expr}), 8, '0') AS {alias}"


def build_ownership_links(partners: DataFrame) -> DataFrame:
    """Return `owner`, `owned` and `since` for each company that is a partner in another."""
    return (
        partners.filter(
            f"tipo_socio = 'PESSOA_JURIDICA' AND {full_match('documento_socio', '[0-9]{14}')}"
        )
        .groupBy(
            *exprs(
                f"{extract_company_key('documento_socio')} AS owner",
                "cnpj_basico AS owned",
            )
        )
        .agg(expr("min(data_entrada_sociedade) AS since"))
        .filter("owner != owned")
    )


def build_links_with_owner_flag(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ownership links, flagging whether each owner exists in the registry."""
    known_owners = companies.selectExpr(
        "cnpj_basico AS owner", "true AS known"
    ).distinct()
    return join_aggregates(
        build_ownership_links(partners), known_owners, "owner"
    ).selectExpr("owner", "owned", "since", "known IS TRUE AS owner_known")


def _build_edges(partners: DataFrame) -> DataFrame:
    """Materialise the ownership links as directed edges from owner to owned company."""
    edges = build_ownership_links(partners).selectExpr(
        "bigint(owner) AS src", "bigint(owned) AS dst"
    )
    return materialize(edges, "ownership-edges")


def find_economic_groups(partners: DataFrame) -> DataFrame:
    """Assign each company to a group of companies connected by ownership or shared partners."""
    ownership_edges = _build_edges(partners)
    partner_edges = build_star_edges(
        get_memberships(partners).selectExpr(
            r"documento || '\t' || nome AS tie", _COMPANY_NODE
        )
    )
    companies = union_all(
        [partners.selectExpr(_COMPANY_NODE), ownership_edges.selectExpr("src AS node")]
    )
    return (
        companies.distinct()
        .join(
            connected_components(ownership_edges.unionByName(partner_edges)),
            "node",
            "left",
        )
        .selectExpr(
            _node_to_company_key("node", "cnpj_basico"),
            _node_to_company_key("coalesce(component, node)", "group_id"),
            "coalesce(size, 1) AS group_size",
        )
    )


def _expand_holdings(partners: DataFrame) -> DataFrame:
    """Return each ultimate owner's direct and indirect subsidiaries, plus itself at depth 0."""
    edges = _build_edges(partners)
    owners, owned = (
        edges.selectExpr(f"{column} AS node").distinct() for column in ("src", "dst")
    )
    return paths.compute_shortest_distances(
        edges, owners.join(owned, "node", "left_anti")
    ).selectExpr(
        _node_to_company_key("node", "cnpj_basico"),
        _node_to_company_key("origin", "ultimate_owner"),
        "distance AS depth",
    )


def ultimate_owners(partners: DataFrame) -> DataFrame:
    """Return each company's ultimate owners (root ancestors) and the shortest distance to each."""
    return _expand_holdings(partners).filter("depth > 0")


def consolidate_holdings(
    partners: DataFrame, companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Aggregate capital and active establishments over each ultimate owner and its subsidiaries."""
    active = establishments.filter("situacao_cadastral_desc = 'ATIVA'")
    site_counts = active.groupBy("cnpj_basico").agg(
        expr("count(DISTINCT cnpj_completo) AS sites")
    )
    facts = union_all(
        [
            get_company_capital(companies),
            site_counts,
            active.select("cnpj_basico", "uf").distinct(),
        ]
    )
    members = _expand_holdings(partners)
    member_facts = join_aggregates(members.drop("depth"), facts, "cnpj_basico", "inner")
    return (
        union_all([members, member_facts])
        .groupBy("ultimate_owner")
        .agg(
            *exprs(
                "count_if(depth > 0) AS subsidiaries",
                "max(depth) AS max_depth",
                "coalesce(sum(capital), 0) AS capital_total",
                "coalesce(sum(sites), 0) AS active_establishments",
                "count(DISTINCT uf) AS states",
            )
        )
    )


def rings(partners: DataFrame) -> DataFrame:
    """Return companies in circular ownership, with each ring's ID (minimum key) and size."""
    return strong_components(_build_edges(partners)).selectExpr(
        _node_to_company_key("node", "cnpj_basico"),
        _node_to_company_key("component", "ring_id"),
        "size AS ring_size",
    )


def trace_foreign_ownership(partners: DataFrame) -> DataFrame:
    """Return companies with a foreign partner, plus their direct and indirect subsidiaries.

    Each row includes the nearest company with a foreign partner and the distance from it.
    """
    sources = partners.filter("tipo_socio = 'ESTRANGEIRO'").selectExpr(_COMPANY_NODE)
    return paths.find_nearest_source(
        _build_edges(partners), sources.distinct()
    ).selectExpr(
        _node_to_company_key("node", "cnpj_basico"),
        "distance",
        _node_to_company_key("origin", "nearest_source"),
    )


def compute_influence(partners: DataFrame) -> DataFrame:
    """Compute PageRank on edges from owned companies to their owners, normalised to a mean of 1."""
    reversed_edges = _build_edges(partners).selectExpr("dst AS src", "src AS dst")
    return paths.page_rank(reversed_edges).selectExpr(
        _node_to_company_key("node", "cnpj_basico"), "rank AS influence"
    )
