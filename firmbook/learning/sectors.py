"""Predict a company's sector from the words in its names, using naive Bayes.

The model is a table of word-sector weights joined to the names, so vocabulary size is not limited.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.functions.cases import literal
from firmbook.functions.text import fold
from firmbook.learning.population import get_unambiguous_companies
from firmbook.models.catalog import Models
from firmbook.operators.joins import join_aggregates
from firmbook.storage.workspace import materialize

# Smoothing pseudo-count added to each word, split across sectors in proportion to their priors.
# This limits the influence of rare words, such as surnames.
PRIOR_COMPANIES = 20

# Sentinel token added to every training company. Its weights are the sectors' log priors.
_PRIOR_TOKEN = " "


def _weights(train_df: DataFrame) -> DataFrame:
    """Compute the log-odds `weight` of each (`word`, `sector`) pair in the training data."""
    word_expr = f"explode(array_append(words, '{_PRIOR_TOKEN}')) AS word"
    word_counts = materialize(
        train_df.selectExpr("setor_economico AS sector", word_expr)
        .groupBy("word", "sector")
        .count(),
        "word-counts",
    )
    sector_shares = word_counts.filter(f"word = '{_PRIOR_TOKEN}'").selectExpr(
        "sector", "count / sum(count) OVER () AS share"
    )
    weight_expr = f"ln(if(word = '{_PRIOR_TOKEN}', share, 1 + count / ({PRIOR_COMPANIES} * share)))"
    # Decimal sums are order-independent, so ties are resolved deterministically.
    return join_aggregates(word_counts, sector_shares, "sector", "inner").selectExpr(
        "word", "sector", f"CAST({weight_expr} AS decimal(8,5)) AS weight"
    )


def _predict_sectors(companies: DataFrame, weights: DataFrame) -> DataFrame:
    """Pick the top-scoring sector for each company's `words`; ties go to the last alphabetically.

    There are few sectors, so they are pivoted into columns. This gives one row per word however
    many sectors use it, and one row of running sums per company.
    """
    keys = ["cnpj_basico", "setor_economico"]
    priors = (
        weights.filter(f"word = '{_PRIOR_TOKEN}'").select("sector", "weight").collect()
    )
    if not priors:
        return companies.selectExpr(
            *keys, "'NAO_CLASSIFICADO' AS predicted_sector"
        ).distinct()
    pivot_exprs, score_exprs = [], []
    for i, (sector, prior) in enumerate(sorted(priors)):
        pivot_exprs.append(
            f"max(if(sector = {literal(sector)}, weight, NULL)) AS weight_{i}"
        )
        score = f"count_if(is_first) * {prior}BD + coalesce(sum(weight_{i}), 0)"
        score_exprs.append(f"struct({score} AS score, {literal(sector)} AS sector)")
    tokens = companies.selectExpr(
        *keys, "posexplode(words) AS (place, word)"
    ).selectExpr(*keys, "word", "place = 0 AS is_first")
    # Repartition first: the join spreads a company's words across partitions, so partial aggregation
    # would not reduce rows and would make every task hold sums for a large share of all companies.
    return (
        join_aggregates(
            tokens, weights.groupBy("word").agg(*exprs(*pivot_exprs)), "word"
        )
        .repartition("cnpj_basico")
        .groupBy(*keys)
        .agg(
            expr(
                f"array_max(array({', '.join(score_exprs)})).sector AS predicted_sector"
            )
        )
    )


def predict_sector_from_name(models: Models) -> DataFrame:
    """Return a `predicted_sector` for held-out companies and those without a known sector."""
    normalized_names = fold("concat_ws(' ', razao_social_clean, nome_fantasia_clean)")
    companies = materialize(
        get_unambiguous_companies(models).selectExpr(
            "cnpj_basico",
            "nullif(setor_economico, 'NAO_CLASSIFICADO') AS setor_economico",
            "(NOT held_out AND setor_economico != 'NAO_CLASSIFICADO') IS TRUE AS teaches",
            f"array_distinct(split({normalized_names}, ' ')) AS words",
        ),
        "company-words",
    )
    return _predict_sectors(
        companies.filter("NOT teaches"), _weights(companies.filter("teaches"))
    )
