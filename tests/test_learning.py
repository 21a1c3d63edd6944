"""Test the statistical models on held-out companies and with insufficient training data."""

from datetime import date

import numpy as np
import pytest

from firmbook import Models
from firmbook.duckdb_sql import render_statement
from firmbook.learning import forecast, outcomes, profiles, queries, sectors
from firmbook.models.vocabulary import SECTOR_RANGES
from tests.support import (
    duckdb_rows,
    duckdb_table,
    make_df,
    max_operator_output_rows,
    site,
    make_raw_tables,
    collect_sorted_tuples,
)


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.fixture(scope="module")
def population(small_dir):
    unique_key_filter = "QUALIFY count(*) OVER (PARTITION BY cnpj_basico) = 1"
    sql = f"""
        WITH sites AS ({render_statement("stage_establishments")})
        SELECT
            cnpj_basico,
            cnpj_basico::INT % 5 = 0 AS held_out,
            year(data_inicio_atividade) AS started,
            nullif(setor_economico, 'NAO_CLASSIFICADO') AS sector,
            (situacao_cadastral_desc IN ('BAIXADA', 'INAPTA')
                AND data_situacao_cadastral - data_inicio_atividade <= 1826
            ) IS TRUE AS closed_early,
            cnpj_basico IN (
                SELECT cnpj_basico FROM sites WHERE tipo_estabelecimento = 'FILIAL'
                AND year(data_inicio_atividade) BETWEEN 2023 AND 2025
            ) AS grew
        FROM (FROM ({render_statement("stage_companies")}) {unique_key_filter})
        JOIN (FROM sites WHERE tipo_estabelecimento = 'MATRIZ' {unique_key_filter}) USING (cnpj_basico)
        LEFT JOIN ({render_statement("stage_activities")}) ON cnae_codigo = cnae_principal_codigo
    """
    return duckdb_table(small_dir, sql).to_pandas().set_index("cnpj_basico")


@pytest.fixture(scope="module")
def points(small_dir):
    sql = f"""
        SELECT
            cnpj_basico, ln(1 + max(capital_social_valor)), max(anos_funcionamento),
            ln(1 + max(total_socios))
        FROM ({render_statement("company_dimension")})
        WHERE is_empresa_ativa AND capital_social_valor >= 0 AND anos_funcionamento IS NOT NULL
        GROUP BY ALL
    """
    features = duckdb_table(small_dir, sql).to_pandas().set_index("cnpj_basico")
    return (features - features.mean()) / features.std(ddof=0)


def test_closure_risk_meets_auc_threshold_and_is_calibrated(
    spark, small_dir, population
):
    predictions = (
        queries.closure_risk_model(spark, small_dir).toPandas().set_index("cnpj_basico")
    )
    expected = population.query("held_out and started < 2021")
    assert predictions.closed_early.to_dict() == expected.closed_early.to_dict()
    assert area_under_curve(predictions.closed_early, predictions.risk) > 0.67
    assert abs(predictions.risk.mean() - predictions.closed_early.mean()) < 0.04


def test_branch_growth_meets_auc_threshold(spark, small_dir, population):
    predictions = (
        queries.branch_growth_model(spark, small_dir)
        .toPandas()
        .set_index("cnpj_basico")
    )
    assert (
        predictions.grew.to_dict()
        == population.query("held_out and started < 2023").grew.to_dict()
    )
    assert area_under_curve(predictions.grew, predictions.probability) > 0.8


def test_sector_prediction_beats_majority_class_baseline(spark, small_dir, population):
    predictions = (
        queries.sector_from_name(spark, small_dir).toPandas().set_index("cnpj_basico")
    )
    assert set(predictions.index) == set(
        population.index[population.held_out | population.sector.isna()]
    )
    assert predictions.predicted_sector.notna().all()
    labeled = predictions.dropna()
    baseline_accuracy = labeled.setor_economico.value_counts(normalize=True).max()
    assert (
        labeled.setor_economico == labeled.predicted_sector
    ).mean() > baseline_accuracy + 0.3


def test_sector_prediction_uses_tokens_seen_once_in_training(spark):
    companies = {
        1: ("OFICINA", "45111"),
        2: ("OBRAS", "41204"),
        5: ("Oficina", ""),
        10: ("Obras", ""),
    }
    tables = make_raw_tables(
        spark,
        empresa=[
            {"cnpj_basico": f"{n:08}", "razao_social": companies[n][0]}
            for n in companies
        ],
        estabelecimento=[
            site(f"{n:08}000100", cnae_principal=companies[n][1]) for n in companies
        ],
        cnae=[{"codigo": "45111"}, {"codigo": "41204"}],
    )
    actual = collect_sorted_tuples(sectors.predict_sector_from_name(Models(tables)))
    assert actual == [("00000005", None, "COMERCIO"), ("00000010", None, "CONSTRUCAO")]


def test_scoring_uses_one_row_per_token_regardless_of_sector_count(spark):
    codes = {sector: str(low) for sector, (low, _) in SECTOR_RANGES.items()}
    names = {sector: f"Casa {code} Ltda" for sector, code in codes.items()}
    train_set = {
        5 * n + 1: (names[sector], codes[sector]) for n, sector in enumerate(codes)
    }
    expected = {5 * n: sector for n, sector in enumerate([*codes] * 5, 1)}
    test_set = {n: (names[sector], "") for n, sector in expected.items()} | {
        0: ("Casa Nova Ltda", "")
    }
    rows = (train_set | test_set).items()
    tables = make_raw_tables(
        spark,
        empresa=[
            {"cnpj_basico": f"{n:08}", "razao_social": name} for n, (name, _) in rows
        ],
        estabelecimento=[
            site(f"{n:08}000100", cnae_principal=code) for n, (_, code) in rows
        ],
        cnae=[{"codigo": code} for code in codes.values()],
    )
    predictions_df = sectors.predict_sector_from_name(Models(tables))
    tie_break = {0: max(codes)}
    assert collect_sorted_tuples(predictions_df) == [
        (f"{n:08}", None, sector) for n, sector in (tie_break | expected).items()
    ]
    assert max_operator_output_rows(predictions_df) <= 3 * len(test_set)


def test_clustering_warns_if_it_has_not_converged(spark, caplog):
    features = (
        f"double(hash(id, '{name}') % 100) AS {name}" for name in profiles.FEATURES
    )
    profiles.assign_clusters(
        spark.range(300).selectExpr("id AS cnpj_basico", *features), max_passes=1
    )
    assert "not converged" in caplog.text


def test_clustering_converges_with_low_inertia(spark, small_dir, points):
    assignments = (
        queries.company_clusters(spark, small_dir).toPandas().set_index("cnpj_basico")
    )
    assert len(assignments) == len(points)
    cluster_ids = assignments.cluster_id[points.index].to_numpy()
    centroids = points.groupby(cluster_ids).mean().loc[range(8)].to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        < 0.28 * points.size
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() > 0.98


def test_lookalikes_are_the_nearest_neighbours(spark, small_dir, points):
    lookalikes = (
        queries.lookalike_companies(spark, small_dir).toPandas().sort_values("posicao")
    )
    prospects = duckdb_table(small_dir, render_statement("top_prospects"))[
        "cnpj_completo"
    ].to_pylist()
    assert set(lookalikes.seed_basico) == {key[:8] for key in prospects} & set(
        points.index
    )
    for seed, rows in lookalikes.groupby("seed_basico"):
        distances = np.sqrt(((points.drop(seed) - points.loc[seed]) ** 2).sum(axis=1))
        assert list(rows.distance) == pytest.approx(
            list(distances.nsmallest(10)), abs=1e-9
        )
        assert list(rows.distance) == pytest.approx(
            list(distances[rows.cnpj_basico]), abs=1e-9
        )


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir):
    sql = f"""
        SELECT uf, strftime(data_inicio_atividade, '%Y-%m') AS mes,
            count(DISTINCT cnpj_completo) AS n
        FROM ({render_statement("stage_establishments")}) GROUP BY ALL
    """
    openings = {
        (row["uf"], row["mes"]): row["n"] for row in duckdb_rows(small_dir, sql)
    }
    predictions = queries.openings_forecast(spark, small_dir).collect()
    assert all(row.actual == openings.get((row.uf, row.mes), 0) for row in predictions)
    baseline_error = sum(
        abs(row.actual - openings.get((row.uf, f"2024{row.mes[4:]}"), 0))
        for row in predictions
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in predictions)
        < 0.9 * baseline_error
    )


def test_forecast_follows_trend_without_data_leakage(spark):
    def run_forecast(openings_by_year):
        rows = (
            (f"{year}-{n}", "SP", date(year, 1 + n % 12, 1))
            for year, count in openings_by_year.items()
            for n in range(count)
        )
        establishments_df = make_df(
            spark, "cnpj_completo string, uf string, data_inicio_atividade date", *rows
        )
        return [
            row.forecast
            for row in forecast.forecast_openings(establishments_df, 2025).collect()
        ]

    assert run_forecast({2022: 12, 2023: 24, 2024: 48, 2025: 500}) == pytest.approx(
        [8] * 12
    )
    assert all(0 < value < 0.1 for value in run_forecast({2015: 12}))
    assert run_forecast({2010: 600, 2024: 48}) != run_forecast({2024: 48})


def test_models_handle_degenerate_training_data(spark):
    keys = ["00000001", "00000005"]
    establishment_fields = {
        "data_inicio_atividade": "20100101",
        "cnae_principal": "45111",
    }
    models = Models(
        make_raw_tables(
            spark,
            empresa=[{"cnpj_basico": key} for key in keys],
            estabelecimento=[
                site(f"{key}000100", **establishment_fields) for key in keys
            ],
            cnae=[{"codigo": "45111"}],
        )
    )
    assert collect_sorted_tuples(outcomes.predict_closure_risk(models)) == [
        ("00000005", False, 1 / 3)
    ]
    assert collect_sorted_tuples(sectors.predict_sector_from_name(models)) == [
        ("00000005", "COMERCIO", "COMERCIO")
    ]
    constant_features_df = profiles.standardize_features(models["company_dimension"])
    assert collect_sorted_tuples(profiles.assign_clusters(constant_features_df)) == [
        (key, 0) for key in keys
    ]
