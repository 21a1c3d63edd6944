"""Company lifecycle metrics: branch footprint, openings, closures, survival and tax regimes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from firmbook.frames import exprs, create_local_df
from firmbook.functions.cases import literal, literals
from firmbook.operators.joins import join_aggregates
from firmbook.settings import DEFAULT_SETTINGS, Settings

SURVIVAL_HORIZONS = (1, 3, 5, 10)
TAX_REGIMES = ("SIMPLES", "MEI")

# The year the simplified tax regime took effect.
FIRST_REGIME_YEAR = 2007


def compute_branch_footprint(establishments: DataFrame) -> DataFrame:
    """Summarize cities, states and opening dates per company with 2+ active establishments."""
    active = establishments.filter("situacao_cadastral_desc = 'ATIVA'")
    candidate_keys = (
        active.groupBy("cnpj_basico").count().filter("count > 1").drop("count")
    )
    state_rollup = (
        join_aggregates(active, candidate_keys, "cnpj_basico", "left_semi")
        .groupingSets([["cnpj_basico"], ["cnpj_basico", "uf"]], "cnpj_basico", "uf")
        .agg(
            *exprs(
                "count(DISTINCT cnpj_completo) AS establishments",
                "count(DISTINCT codigo_municipio) AS cities",
                "min(data_inicio_atividade) AS first_opening",
                "max(data_inicio_atividade) AS last_opening",
            )
        )
    )
    return (
        state_rollup.groupBy("cnpj_basico")
        .agg(
            *exprs(
                "max(establishments) AS establishments",
                "max(cities) AS cities",
                "sort_array(collect_list(uf)) AS states",
                "min(if(uf IS NULL, NULL, struct(-establishments, uf))).uf AS main_uf",
                "min(first_opening) AS first_opening",
                "max(last_opening) AS last_opening",
            )
        )
        .filter("establishments > 1")
    )


def count_openings_and_closures(
    establishments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count openings, closures and the running net total per state and month before `as_of`."""
    last_day = literal(settings.as_of - timedelta(days=1))

    def to_month_index(date_expr: str) -> str:
        return f"year({date_expr}) * 12 + month({date_expr}) - 1"

    closing_month = (
        "if(situacao_cadastral_desc = 'BAIXADA'"
        f" AND data_situacao_cadastral BETWEEN data_inicio_atividade AND {last_day},"
        f" {to_month_index('data_situacao_cadastral')}, NULL)"
    )
    events = f"{to_month_index('data_inicio_atividade')}, 1, 0, {closing_month}, 0, 1"
    window = "OVER (PARTITION BY uf ORDER BY busy_month)"
    return (
        establishments.filter(f"data_inicio_atividade <= {last_day}")
        .selectExpr(
            "cnpj_completo",
            "uf",
            "situacao_cadastral_desc",
            "data_inicio_atividade",
            "data_situacao_cadastral",
        )
        .distinct()
        .selectExpr("uf", f"stack(2, {events}) AS (busy_month, opened, closed)")
        .filter("busy_month IS NOT NULL")
        .groupBy("uf", "busy_month")
        .agg(*exprs("sum(opened) AS opened", "sum(closed) AS closed"))
        .selectExpr(
            "*",
            f"sum(opened - closed) {window} AS stock",
            f"coalesce(lead(busy_month) {window} - 1, {to_month_index(last_day)}) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(busy_month, quiet_until)) AS month_no")
        .selectExpr(
            "uf",
            "format_string('%04d-%02d', month_no DIV 12, month_no % 12 + 1) AS mes",
            "if(month_no = busy_month, opened, 0) AS opened",
            "if(month_no = busy_month, closed, 0) AS closed",
            "stock",
        )
    )


def compute_cohort_survival(
    establishments: DataFrame,
    activities: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the survival rate of headquarters at each anniversary, by start year and sector.

    Only anniversaries before the analysis date are included, to avoid inflating the survival
    rates of recent cohorts.
    """
    sectors = activities.selectExpr(
        "cnae_codigo AS cnae_principal_codigo", "setor_economico"
    )
    is_closed = (
        "situacao_cadastral_desc = 'BAIXADA' AND data_situacao_cadastral < anniversary"
    )
    return (
        establishments.filter("tipo_estabelecimento = 'MATRIZ'")
        .distinct()
        .join(sectors, "cnae_principal_codigo", "left")
        .selectExpr(
            "*", f"explode(array({literals(SURVIVAL_HORIZONS)})) AS horizon_years"
        )
        .selectExpr(
            "*", "add_months(data_inicio_atividade, 12 * horizon_years) AS anniversary"
        )
        .filter(f"anniversary < {literal(settings.as_of)}")
        .withColumn("cohort", year("data_inicio_atividade"))
        .groupBy("cohort", "setor_economico", "horizon_years")
        .agg(
            *exprs(
                "count(*) AS observed", f"count(*) - count_if({is_closed}) AS survived"
            )
        )
        .selectExpr("*", "survived / observed AS survival_rate")
    )


def tax_regime_stock(
    tax_regimes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count companies enrolled on December 31, plus entries and exits, per regime and past year.

    Year-end membership is encoded as a bitmask with one bit per year, so overlapping periods
    merge with `bit_or` and only the distinct bitmasks need to be exploded by year.
    """
    base_year = FIRST_REGIME_YEAR - 1
    num_years = settings.as_of.year - base_year
    if not 1 < num_years < 63:
        raise ValueError(
            f"the analysis date must lie within 61 years after {FIRST_REGIME_YEAR}"
        )

    def mask_years_before(date_expr: str) -> str:
        num_bits = f"least(greatest(coalesce(year({date_expr}) - {base_year}, {num_years}), 0), {num_years})"
        return f"(shiftleft(1L, {num_bits}) - 1)"

    regime_masks = ", ".join(
        f"'{name}', {mask_years_before(f'data_exclusao_{name}')} & ~{mask_years_before(f'data_opcao_{name}')}"
        for name in TAX_REGIMES
    )
    mask_counts = (
        tax_regimes.selectExpr(
            "cnpj_basico", f"stack(2, {regime_masks}) AS (regime, covered)"
        )
        .filter("covered != 0")
        .groupBy("regime", "cnpj_basico")
        .agg(expr("bit_or(covered) AS covered"))
        .groupBy("regime", "covered")
        .agg(expr("count(*) AS weight"))
    )
    zero_counts = create_local_df(
        tax_regimes.sparkSession,
        ({"regime": name, "covered": 0, "weight": 0} for name in TAX_REGIMES),
        "regime string, covered bigint, weight bigint",
    )
    return (
        mask_counts.unionByName(zero_counts)
        .selectExpr("*", f"explode(sequence(1, {num_years - 1})) AS bit")
        .selectExpr(
            "*", "getbit(covered, bit) AS now", "getbit(covered, bit - 1) AS before"
        )
        .groupBy(*exprs("regime", f"{base_year} + bit AS ano"))
        .agg(
            *exprs(
                "sum(now * weight) AS companies",
                "sum(if(now > before, weight, 0)) AS entered",
                "sum(if(now < before, weight, 0)) AS exited",
            )
        )
    )
