"""Test model boundary conditions on synthetic companies, and check the models' physical plans."""

import re

import pytest

from firmbook import Models, Settings, Tables
from firmbook.models import queries
from firmbook.quality import profile
from firmbook.session import configured
from firmbook.settings import DEFAULT_SETTINGS
from tests.support import (
    SKEW_JOIN_CONF,
    get_final_plan,
    make_df,
    records,
    site,
    make_raw_tables,
    collect_sorted_tuples,
)


def build_company_models(spark, *companies, settings=DEFAULT_SETTINGS):
    """Build Models from one dict per company, with raw columns and an optional `partners` count."""
    rows = [company | {"cnpj_basico": f"{n:08}"} for n, company in enumerate(companies)]
    tables = make_raw_tables(
        spark,
        empresa=rows,
        estabelecimento=[site(f"{row['cnpj_basico']}000100") | row for row in rows],
        socio=[row for row in rows for _ in range(row.get("partners", 0))],
        cnae=[{"codigo": "6201501", "descricao": "PROGRAMAÇÃO"}, {"codigo": "4711301"}],
        municipio=[{"codigo": "3550308", "descricao": "capital"}, {"codigo": "9701"}],
    )
    return Models(tables, settings)


def collect_column(df, column):
    return [row[column] for row in df.orderBy("cnpj_basico").collect()]


def test_lifecycle_stages_use_calendar_years(spark):
    stages = {
        None: "NAO_INFORMADO",
        "20270101": "STARTUP",
        "20250101": "STARTUP",
        "20241231": "CRESCIMENTO",
        "20210101": "CRESCIMENTO",
        "20201231": "CONSOLIDADA",
        "20110101": "CONSOLIDADA",
        "20101231": "MADURA",
    }
    models = build_company_models(
        spark, *({"data_inicio_atividade": start_date} for start_date in stages)
    )
    assert collect_column(models["company_dimension"], "fase_empresa") == list(
        stages.values()
    )


def test_capital_band_upper_bounds_are_inclusive(spark):
    bands = {
        None: "SEM_CAPITAL",
        "-1": "MICRO_CAPITAL",
        "10000": "MICRO_CAPITAL",
        "10000,01": "PEQUENO_CAPITAL",
        "1000000": "MEDIO_CAPITAL",
        "N/D": "GRANDE_CAPITAL",
    }
    models = build_company_models(
        spark, *({"capital_social": capital} for capital in bands)
    )
    assert collect_column(models["company_dimension"], "faixa_capital") == list(
        bands.values()
    )


def test_region_falls_back_to_establishment_state(spark):
    regions = {
        ("3550308", "ba"): "SUDESTE",
        ("9701", "ba"): "NORDESTE",
        ("9701", "EX"): "EXTERIOR",
        (None, "RS"): "SUL",
        (None, "EX"): None,
    }
    models = build_company_models(
        spark, *({"codigo_municipio": city, "uf": uf} for city, uf in regions)
    )
    assert collect_column(models["company_overview"], "regiao") == list(
        regions.values()
    )


def test_segmentation_assigns_scores_segments_and_actions(spark):
    top_company = {
        "porte_empresa": "05",
        "cnae_principal": "6201501",
        "data_inicio_atividade": "20240101",
        "capital_social": "10000",
        "correio_eletronico": "",
        "partners": 6,
    }
    companies = [
        top_company,
        top_company
        | {
            "cnae_principal": None,
            "data_inicio_atividade": None,
            "correio_eletronico": None,
        },
        {"porte_empresa": "03", "correio_eletronico": "a@b.example", "partners": 6},
        {"data_inicio_atividade": "20000101"},
        {"partners": 2},
        {"partners": 1},
        top_company | {"situacao_cadastral": "03"},
    ]
    segmented_df = build_company_models(spark, *companies)[
        "company_segmentation"
    ].orderBy("cnpj_basico")
    assert segmented_df.select("score", "segmento", "acao_recomendada").collect() == [
        (130, "ALTO_POTENCIAL", "PRIORIDADE_MAXIMA"),
        (80, "ALTO_POTENCIAL", "CONTATO_DIRETO"),
        (60, "MEDIO_POTENCIAL", "EMAIL_MARKETING"),
        (40, "BAIXO_POTENCIAL", "NURTURING_CAMPAIGN"),
        (35, "NAO_QUALIFICADO", "MONITORAMENTO"),
    ]


def test_small_sectors_count_towards_concentration_but_are_excluded_from_output(spark):
    retailers = [
        {"cnae_principal": "4711301", "capital_social": c} for c in ("1", "2", "x")
    ]
    models = build_company_models(
        spark, *retailers, {}, settings=Settings(min_market_size=2)
    )
    (market,) = records(models["market_distribution"])
    assert (market["indice_concentracao"], market["capital_social_mediano"]) == (
        6250,
        1.5,
    )


def test_dashboard_always_includes_national_row(spark):
    columns = ("segmento", "geografia", "total_empresas_ativas", "maturidade_digital")
    national_row = ("GERAL", "BRASIL", 0, None)
    assert collect_sorted_tuples(
        build_company_models(spark)["kpi_dashboard"].select(*columns)
    ) == [national_row]
    suspended = {"situacao_cadastral": "03", "data_inicio_atividade": "20150101"}
    assert collect_sorted_tuples(
        build_company_models(spark, suspended)["kpi_dashboard"].select(*columns)
    ) == [
        national_row,
        ("REGIONAL", None, 0, None),
        ("SETORIAL", None, 0, None),
    ]


def test_drift_flags_drops_in_fill_rate_and_row_count(spark):
    counts_df = make_df(
        spark,
        "table_name string, column_name string, mes string, row_count bigint, filled bigint",
        *[("t", "c", "m1", 1000, 900), ("t", "c", "m2", 1010, 890)],
        *[("t", "c", "m3", 1010, 500), ("t", "c", "m4", 505, 250)],
    )
    flags = dict(profile.detect_drift(counts_df).select("mes", "drifted").collect())
    assert flags == {"m2": False, "m3": True, "m4": True}


@pytest.mark.parametrize("query", [queries.market_distribution, queries.kpi_dashboard])
def test_mart_scans_each_table_once_and_limits_shuffles(
    spark, small_dir, monkeypatch, query
):
    materialized = []
    monkeypatch.setattr(
        "firmbook.models.markets.materialize",
        lambda df, _: materialized.append(df) or df,
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        result_df = query(spark, small_dir)
        plan = get_final_plan(materialized[0] if materialized else result_df)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scans) == 5
    assert not re.search("razao_social|nome_fantasia|logradouro", " ".join(scans))
    # The overview joins need four shuffles. Materialized market aggregates need one more.
    assert plan.count("Exchange hashpartitioning") <= (5 if materialized else 7)


def test_company_dimension_uses_skew_joins_for_hot_company_key(spark, medium_dir):
    tables = Tables.from_parquet(spark, medium_dir)
    hot_key = Models(tables)["stage_companies"].first().cnpj_basico
    establishments_df = tables["estabelecimento"].repartition(8)
    skewed_df = establishments_df.selectExpr(
        f"if(pmod(hash(cnpj_basico), 3) = 0, '{hot_key}', cnpj_basico) AS cnpj_basico",
        "* EXCEPT (cnpj_basico)",
    )
    with configured(spark, SKEW_JOIN_CONF):
        plan = get_final_plan(
            Models(tables.replacing(estabelecimento=skewed_df))["company_dimension"]
        )
    assert len(re.findall(r"Join\(skew=true\) \[cnpj_basico", plan)) == 3
