"""Edge-case tests for the analyses, using small synthetic inputs and hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from firmbook import Models
from firmbook.frames import create_local_df
from firmbook.history import changes
from firmbook.insights import activities, lifecycle
from firmbook.models import markets
from firmbook.plans import integrity
from firmbook.plans.publish import PublishedStore
from firmbook.quality import constraints, profile
from firmbook.quality.queries import drop_drift
from firmbook.schemas import LOG_SCHEMAS
from tests.support import make_df, records, site, make_raw_tables, collect_sorted_tuples

OVERVIEW_SCHEMA = (
    "regiao string, uf string, municipio_nome string, is_capital boolean, setor_economico string,"
    " is_empresa_ativa boolean, porte_empresa_desc string, capital_social_valor decimal(18,2),"
    " is_tech_sector boolean, email_clean string, anos_funcionamento int"
)
SHOP, GARAGE, FARM = "47113", "45111", "01111"


def key(company_id, branch_number=1):
    return f"{company_id:08}{branch_number:04}00"


def build_staging_models(spark, *establishments):
    codes = [{"codigo": code} for code in (SHOP, GARAGE, FARM)]
    models = Models(make_raw_tables(spark, estabelecimento=establishments, cnae=codes))
    return models["stage_establishments"], models["stage_activities"]


def deliveries(spark, *rows):
    arrival_metadata = {"recebido_em": datetime(2025, 1, 1, tzinfo=UTC)}
    schema = LOG_SCHEMAS["estabelecimento_mensal"]
    return create_local_df(spark, (row | arrival_metadata for row in rows), schema)


def market(state, qualified=10, capital="0", tech=0, contacts=0, age=0):
    """Build 100 company rows so counts equal percentages. Defaults give the minimum score, 40."""
    return [
        {
            "uf": state,
            "is_empresa_ativa": True,
            "porte_empresa_desc": (
                "PEQUENA_EMPRESA" if n < qualified else "MICRO_EMPRESA"
            ),
            "capital_social_valor": Decimal(capital),
            "is_tech_sector": n < tech,
            "email_clean": "" if n < contacts else None,
            "anos_funcionamento": int(age) + (n < round(age % 1 * 100)),
        }
        for n in range(100)
    ]


def compute_opportunities(spark, cases):
    rows = (
        row for index, case in enumerate(cases) for row in market(str(index), **case)
    )
    result_df = markets.market_opportunities(
        create_local_df(spark, rows, OVERVIEW_SCHEMA)
    )
    return sorted(records(result_df), key=lambda row: int(row["uf"]))


def test_opportunity_scores_at_threshold_boundaries(spark):
    expected_scores = {
        "qualified": {10: 40, 19: 40, 20: 45, 49: 45, 50: 50, 99: 50, 100: 55},
        "capital": {"9999.99": 40, "10000": 45, "49999.99": 45}
        | {"50000": 50, "99999.99": 50, "100000": 55},
        "tech": {4: 40, 5: 45, 9: 45, 10: 50, 19: 50, 20: 55},
        "contacts": {39: 40, 40: 45, 59: 45, 60: 50},
        "age": {2.99: 40, 3: 45, 8: 45, 8.01: 40},
    }
    cases = [
        {metric: value} for metric, tiers in expected_scores.items() for value in tiers
    ]
    actual = [
        row["score_oportunidade"]
        for row in compute_opportunities(spark, [*cases, {"qualified": 9}])
    ]
    assert actual == [
        score for tiers in expected_scores.values() for score in tiers.values()
    ]


def test_opportunity_classes_strategies_and_ranks(spark):
    high_value_case = {"capital": "100000", "contacts": 60}
    cases = [
        ({"age": 3}, (45, "BAIXA", "MONITORAMENTO", 8)),
        ({"contacts": 60, "capital": "1"}, (50, "MEDIA", "ANALISE_DETALHADA", 7)),
        ({"qualified": 50, "contacts": 60}, (60, "MEDIA", "ANALISE_DETALHADA", 2)),
        (
            {"qualified": 50, "capital": "100000"},
            (65, "ALTA", "PLANEJAMENTO_RAPIDO", 1),
        ),
        (high_value_case | {"qualified": 49}, (70, "ALTA", "ANALISE_DETALHADA", 3)),
        (high_value_case | {"tech": 19}, (75, "ALTA", "ANALISE_DETALHADA", 4)),
        (
            high_value_case | {"tech": 14, "age": 3},
            (80, "PREMIUM", "ANALISE_DETALHADA", 6),
        ),
        (
            high_value_case | {"tech": 15, "age": 3},
            (80, "PREMIUM", "ENTRADA_IMEDIATA", 5),
        ),
    ]
    actual = compute_opportunities(spark, [case for case, _ in cases])
    assert [tuple(row.values())[-4:] for row in actual] == [
        (score, rank, f"OPORTUNIDADE_{category}", strategy)
        for _, (score, category, strategy, rank) in cases
    ]


def test_empty_market_has_zero_location_quotient(spark):
    companies = [("A", "x"), ("A", "x"), ("A", None), ("B", "x")]
    rows = (
        {"municipio_nome": city, "setor_economico": sector, "is_empresa_ativa": True}
        for city, sector in companies
    )
    result_df = markets.sector_specialization(
        create_local_df(spark, rows, OVERVIEW_SCHEMA)
    )
    assert collect_sorted_tuples(result_df.drop("regiao", "uf", "is_capital")) == [
        ("A", "x", 2, 2.25, 2 / 2.25),
        ("A", None, 1, 0.75, 1 / 0.75),
        ("B", "x", 1, 0.75, 1 / 0.75),
        ("B", None, 0, 0.25, 0.0),
    ]


def test_activity_reach_merges_duplicates_and_prefers_primary(spark):
    result_df = activities.reach(
        *build_staging_models(
            spark,
            site(
                key(1),
                cnae_principal=SHOP,
                cnaes_secundarios=f"{SHOP}, {GARAGE},,9,{GARAGE}",
            ),
            site(key(1, 2), cnaes_secundarios=SHOP),
            site(key(1, 2), cnae_principal=SHOP),
            site(key(2), cnaes_secundarios=SHOP),
            site(key(3), cnae_principal=FARM, situacao_cadastral="08"),
        )
    )
    expected = [(FARM, 0, 0, 0), (GARAGE, 0, 1, 1), (SHOP, 2, 1, 2)]
    assert collect_sorted_tuples(result_df.drop("setor_economico")) == expected


def test_activity_pairs_require_at_least_five_establishments(spark):
    code_lists = [f"{SHOP},{GARAGE}"] * 5 + [f"{SHOP},{FARM}"] * 4 + [GARAGE, "unknown"]
    rows = [site(key(n), cnaes_secundarios=codes) for n, codes in enumerate(code_lists)]
    assert collect_sorted_tuples(
        activities.pairs(*build_staging_models(spark, *rows, *rows))
    ) == [(GARAGE, SHOP, 5, 50 / 54)]


def test_branch_footprint_counts_distinct_active_establishments(spark):
    establishments_df, _ = build_staging_models(
        spark,
        site(key(1), uf="SP", codigo_municipio="1", data_inicio_atividade="20200101"),
        site(key(1), uf="SP", codigo_municipio="2"),
        site(key(1, 2), uf="RJ", data_inicio_atividade="20220101"),
        site(key(1, 3)),
        site(key(1, 4), uf="AC", situacao_cadastral="08"),
        *[site(key(2), uf="SP")] * 2,
    )
    assert collect_sorted_tuples(
        lifecycle.compute_branch_footprint(establishments_df)
    ) == [("00000001", 3, 2, ["RJ", "SP"], "RJ", date(2020, 1, 1), date(2022, 1, 1))]


def closed(company_id, start_date, end_date):
    dates = {"data_inicio_atividade": start_date, "data_situacao_cadastral": end_date}
    return site(key(company_id), situacao_cadastral="08", **dates)


def test_running_total_ignores_closures_before_opening_or_in_future(spark):
    end_dates = ["20251231", "20251014", "20260101", "20251015"]
    rows = [closed(n, "20251015", end_date) for n, end_date in enumerate(end_dates)]
    establishments_df, _ = build_staging_models(
        spark, *rows, rows[0], closed(9, "20260101", None)
    )
    assert collect_sorted_tuples(
        lifecycle.count_openings_and_closures(establishments_df).drop("uf")
    ) == [
        ("2025-10", 4, 1, 3),
        ("2025-11", 0, 0, 3),
        ("2025-12", 0, 1, 2),
    ]


def test_closure_on_anniversary_counts_as_survival(spark):
    leap_day_rows = [
        closed(n, "20200229", end_date)
        for n, end_date in enumerate(["20210227", "20210228", None])
    ]
    result_df = lifecycle.compute_cohort_survival(
        *build_staging_models(spark, *leap_day_rows, closed(8, "20250101", None))
    )
    assert collect_sorted_tuples(result_df.drop("setor_economico")) == [
        (2020, 1, 3, 2, 2 / 3),
        (2020, 3, 3, 1, 1 / 3),
        (2020, 5, 3, 1, 1 / 3),
    ]


def test_tax_regime_period_includes_entry_date_but_not_exclusion_date(spark):
    periods = [
        (1, "20201231", "20221231"),
        (1, "20210101", "20210601"),
        (2, "20220101", "20230101"),
        (3, "20210101", "20190101"),
        (4, "20000101", "20080101"),
    ]
    rows = [
        {
            "cnpj_basico": f"{n:08}",
            "data_opcao_mei": entry_date,
            "data_exclusao_mei": exclusion_date,
        }
        for n, entry_date, exclusion_date in periods
    ]
    result_df = lifecycle.tax_regime_stock(
        Models(make_raw_tables(spark, simples=rows))["stage_tax_regime"]
    )
    assert [row for row in collect_sorted_tuples(result_df) if any(row[2:])] == [
        ("MEI", 2007, 1, 0, 0),
        ("MEI", 2008, 0, 0, 1),
        ("MEI", 2020, 1, 1, 0),
        ("MEI", 2021, 1, 0, 0),
        ("MEI", 2022, 1, 1, 1),
        ("MEI", 2023, 0, 0, 1),
    ]


@pytest.fixture(scope="module")
def history(spark):
    """Monthly snapshots of two establishments: one is missing in m3, the other closes in m2."""
    names = {"m1": "A B", "m2": " A  B", "m4": "A B"}
    statuses = {"m1": "02", "m2": "08", "m3": "08", "m4": "8"}
    return deliveries(
        spark,
        *(site(key(1), mes=month, nome_fantasia=name) for month, name in names.items()),
        *(
            site(key(2), mes=month, situacao_cadastral=code)
            for month, code in statuses.items()
        ),
    )


def test_snapshot_gap_or_raw_value_change_closes_version(history):
    assert [row[:5] for row in collect_sorted_tuples(changes.versions(history))] == [
        (key(1), 1, "m1", "m3", "02"),
        (key(1), 2, "m4", None, "02"),
        (key(2), 1, "m1", "m2", "02"),
        (key(2), 2, "m2", "m4", "08"),
        (key(2), 3, "m4", None, "8"),
    ]


def test_transitions_count_absence_as_a_status(history):
    assert collect_sorted_tuples(changes.count_status_transitions(history)) == [
        ("m2", "ATIVA", "ATIVA", 1, 0.5),
        ("m2", "ATIVA", "BAIXADA", 1, 0.5),
        ("m3", "ATIVA", "AUSENTE", 1, 1.0),
        ("m3", "BAIXADA", "BAIXADA", 1, 1.0),
        ("m4", "AUSENTE", "ATIVA", 1, 1.0),
        ("m4", "BAIXADA", "BAIXADA", 1, 1.0),
    ]


def test_whitespace_only_field_changes_are_counted_separately(history):
    actual = collect_sorted_tuples(changes.count_field_changes(history))
    assert len(actual) == 90
    assert [row for row in actual if any(row[3:])] == [
        ("m2", "nome_fantasia", 2, 0, 1),
        ("m2", "situacao_cadastral", 2, 1, 0),
        ("m4", "situacao_cadastral", 1, 1, 0),
    ]


def test_reappearing_key_is_compared_with_last_published_document(spark):
    rows = [("m1", "a", "x"), ("m1", "b", "x"), ("m2", "c", "x")]
    rows += [("m3", "a", "x"), ("m3", "b", "y")]
    fingerprints_df = make_df(
        spark, "mes string, cnpj string, fingerprint string", *rows
    )
    # Monthly counts of new, changed, unchanged, removed and reappearing keys.
    assert collect_sorted_tuples(
        changes.summarize_changes(fingerprints_df, ["m1", "m2", "m3"])
    ) == [
        ("m1", 2, 0, 0, 0, 0),
        ("m2", 1, 0, 0, 2, 0),
        ("m3", 0, 1, 1, 1, 2),
    ]


def test_partner_matching_ignores_case_and_whitespace_but_not_accents(spark):
    names = [
        ("m1", "Ana  Teste"),
        ("m2", "ANA TESTE "),
        ("m1", "João"),
        *[("m2", "Joao")] * 2,
    ]
    rows = [(month, "00000001", None, name) for month, name in names] + [
        ("m2", "1", None, "X")
    ]
    schema = "mes string, cnpj_basico string, cnpj_cpf_socio string, nome_socio string"
    assert collect_sorted_tuples(
        changes.detect_partner_changes(
            changes.partner_seats(make_df(spark, schema, *rows))
        )
    ) == [
        ("m2", "00000001", "", "JOAO", "joined"),
        ("m2", "00000001", "", "JOÃO", "left"),
    ]


def test_segment_transitions_use_max_score_per_company(spark):
    scores = {
        "m1": [("a", 79), ("b", 39), ("c", 60)],
        "m2": [("a", 80), ("a", 30), ("c", 59), ("d", 40)],
    }
    monthly_dfs = {
        month: make_df(spark, "cnpj_basico string, score int", *rows)
        for month, rows in scores.items()
    }
    assert collect_sorted_tuples(
        changes.count_segment_transitions(monthly_dfs).drop("mes")
    ) == [
        ("FORA", "BAIXO_POTENCIAL", 1),
        ("MEDIO_POTENCIAL", "ALTO_POTENCIAL", 1),
        ("MEDIO_POTENCIAL", "BAIXO_POTENCIAL", 1),
        ("NAO_QUALIFICADO", "FORA", 1),
    ]


def test_audit_reports_mismatched_fields(spark, tmp_path):
    schema = "cnpj string, json string"
    store = PublishedStore(spark, str(tmp_path))
    old_json = '{"uf":"SP","cep":"1","email":null,"cnaes_secundarios":["1","2"]}'
    new_json = '{"uf":"sp","cep":"1","email":"","cnaes_secundarios":["2","1"]}'
    store.publish(
        make_df(spark, schema, ("a", old_json), ("b", old_json), ("c", old_json)), "m1"
    )
    rebuilt_df = make_df(
        spark, schema, ("a", old_json), ("b", new_json), ("d", new_json)
    )
    assert collect_sorted_tuples(integrity.audit(rebuilt_df, store)) == [
        ("a", "ok", []),
        ("b", "differs", ["cnaes_secundarios", "email", "uf"]),
        ("c", "orphan", []),
        ("d", "missing", []),
    ]


def test_company_without_establishments_is_flagged_as_no_headquarters(spark):
    companies = [{"cnpj_basico": f"{n:08}"} for n in (1, 2, 2)]
    establishments = [site(key(1)), site(key(3)), site(key(3, 2))]
    models = Models(
        make_raw_tables(spark, empresa=companies, estabelecimento=establishments)
    )
    result_df = constraints.audit_headquarters(
        models["stage_establishments"], models["stage_companies"]
    )
    assert collect_sorted_tuples(result_df) == [
        ("00000002", 0, 0, 0, "no_headquarters"),
        ("00000003", 2, 2, 0, "several_headquarters"),
    ]


def test_drift_flags_table_disappearance_and_reappearance(spark):
    df = make_df(
        spark, "mes string, c string", *((month, "x") for month in ("m1", "m3", "m4"))
    )
    result_df = profile.detect_drift(
        profile.count_populated_values({"t": df}, ["m1", "m2", "m3", "m4"])
    )
    assert collect_sorted_tuples(result_df.drop("table_name", "column_name")) == [
        ("m2", 0, -1.0, None, None, True),
        ("m3", 1, None, 1.0, None, True),
        ("m4", 1, 0.0, 1.0, 0.0, False),
    ]


def test_drift_flags_missing_country_file_in_sample_data(spark, tiny_dir):
    missing_df = drop_drift(spark, tiny_dir).filter("row_count = 0 AND drifted")
    assert set(collect_sorted_tuples(missing_df.select("mes", "table_name"))) == {
        ("2025-11", "pais")
    }
