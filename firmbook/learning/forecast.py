"""Forecast each state's monthly openings.

A single state's monthly series is too noisy to estimate trend and seasonality. Both are therefore
fitted on the national series, and only the level is estimated per state.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.storage.workspace import materialize

# Exponential decay per year, used to down-weight older data in the trend and the state levels.
YEARLY_DISCOUNT = 0.7


def _fit_growth_and_seasonality(
    national_counts: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Estimate the yearly growth factor and monthly shares from a year-by-month count matrix."""
    yearly_totals = national_counts.sum(axis=1)
    years = np.flatnonzero(yearly_totals)
    growth = 1.0
    if len(years) > 1:
        weights = yearly_totals[years] * YEARLY_DISCOUNT ** (years[-1] - years)
        log_ratios = np.log(yearly_totals[years] / yearly_totals[years[-1]])
        (variance, covariance), _ = np.cov(
            years - years[-1], log_ratios, bias=True, aweights=weights
        )
        growth = np.exp(covariance / variance)
    monthly_totals = national_counts.sum(axis=0) + 1
    return float(growth), monthly_totals / monthly_totals.sum()


def forecast_openings(establishments: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` from all prior years, and return it alongside the actuals."""
    openings = materialize(
        establishments.filter(
            f"uf IS NOT NULL AND year(data_inicio_atividade) <= {year}"
        )
        .groupBy(
            *exprs(
                "uf",
                f"{year} - year(data_inicio_atividade) AS years_ago",
                "month(data_inicio_atividade) AS month",
            )
        )
        .agg(expr("count(DISTINCT cnpj_completo) AS openings")),
        "openings",
    )
    history = openings.filter("years_ago > 0")
    monthly_rows = history.groupBy("years_ago", "month").sum("openings").collect()

    national_counts = np.zeros(
        (max((row.years_ago for row in monthly_rows), default=1), 12)
    )
    for years_ago, month, count in monthly_rows:
        national_counts[-years_ago, month - 1] = count
    growth, seasonality = _fit_growth_and_seasonality(national_counts)

    # Normalize the level by the growth-adjusted weights of all years since the series began.
    with np.errstate(over="ignore"):
        exposure = float(
            np.sum((YEARLY_DISCOUNT / growth) ** np.arange(1, len(national_counts) + 1))
        )
    weighted_openings = expr(f"sum(openings * pow({YEARLY_DISCOUNT}, years_ago))")
    share_literals = ", ".join(f"{share}D" for share in seasonality)
    return (
        history.groupBy("uf")
        .agg((weighted_openings / exposure).alias("level"))
        .selectExpr("*", f"posexplode(array({share_literals})) AS (position, share)")
        .selectExpr("uf", "position + 1 AS month", "level * share AS forecast")
        .join(openings.filter("years_ago = 0"), ["uf", "month"], "left")
        .selectExpr(
            "uf",
            f"format_string('{year}-%02d', month) AS mes",
            "coalesce(openings, 0) AS actual",
            "forecast",
        )
    )
