"""Company clustering and nearest-neighbour search on capital, age and number of partners."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from firmbook.frames import exprs
from firmbook.functions.keys import extract_company_key
from firmbook.operators.neighbours import nearest_neighbours
from firmbook.storage.workspace import Scratch

logger = logging.getLogger(__name__)

FEATURES = {
    "capital": "ln(1 + max(capital_social_valor))",
    "age": "double(max(anos_funcionamento))",
    "partners": "ln(1 + max(total_socios))",
}


def standardize_features(company_dim: DataFrame) -> DataFrame:
    """Return one row of z-scored features per active company with known capital and age."""
    points, stats = Scratch(company_dim.sparkSession, "company-points").save_measured(
        company_dim.filter(
            "is_empresa_ativa AND capital_social_valor >= 0 AND anos_funcionamento IS NOT NULL"
        )
        .groupBy("cnpj_basico")
        .agg(*exprs(*(f"{feature} AS {name}" for name, feature in FEATURES.items()))),
        *(f"avg({name}) AS {name}_mean" for name in FEATURES),
        *(f"stddev_pop({name}) AS {name}_spread" for name in FEATURES),
        *(f"min({name}) < max({name}) AS {name}_varies" for name in FEATURES),
    )

    def standardize(name: str) -> Column:
        if not stats[f"{name}_varies"]:
            return lit(0.0)
        return (col(name) - stats[f"{name}_mean"]) / stats[f"{name}_spread"]

    return points.withColumns({name: standardize(name) for name in FEATURES})


def assign_clusters(
    points: DataFrame, k: int = 8, seed: int = 1, max_passes: int = 300
) -> DataFrame:
    """Assign each company a `cluster_id` with k-means, fitted on distinct points weighted by count.

    Logs a warning if the fit has not converged after `max_passes` iterations.
    """
    feature_vector = array_to_vector(array(*FEATURES)).alias("features")
    scratch = Scratch(points.sparkSession, "distinct-points")
    weighted_points, stats = scratch.save_measured(
        points.groupBy(*FEATURES).agg(expr("double(count(*)) AS weight")),
        "count(*) AS points",
    )
    if stats["points"] < 2:
        return points.selectExpr("cnpj_basico", "0 AS cluster_id")
    k_means = KMeans(k=k, seed=seed, weightCol="weight", maxIter=max_passes, tol=0.01)
    model = k_means.fit(weighted_points.select(feature_vector, "weight"))
    if model.summary.numIter == max_passes:
        logger.warning("k-means has not converged after %d passes", max_passes)
    scratch.keep_only()
    predictions = model.transform(points.select("cnpj_basico", feature_vector))
    return predictions.selectExpr("cnpj_basico", "prediction AS cluster_id")


def find_lookalikes(points: DataFrame, prospects: DataFrame, k: int = 10) -> DataFrame:
    """Find the `k` nearest other companies for each company in a small set of prospects."""
    prospect_keys = prospects.selectExpr(
        f"{extract_company_key('cnpj_completo')} AS cnpj_basico"
    )
    query_points = points.join(prospect_keys, "cnpj_basico", "left_semi")
    neighbours = nearest_neighbours(
        points, query_points, "cnpj_basico", list(FEATURES), k
    )
    return neighbours.toDF("seed_basico", "posicao", "cnpj_basico", "distance")
