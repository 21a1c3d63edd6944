"""Fuzzy matching of company legal names within each city."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.functions.text import squeeze
from firmbook.models.intermediate import get_headquarters_cities
from firmbook.operators.similarity import find_similar_texts
from firmbook.storage.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)


def find_similar_names(
    companies: DataFrame,
    establishments: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Find all company pairs in the same city whose names have trigram similarity >= `threshold`.

    The similarity search runs on distinct names. Companies are joined back only at the end, where
    each pair is an output row.
    """
    names = companies.groupBy("cnpj_basico").agg(
        expr(f"{squeeze('max(razao_social_clean)')} AS text")
    )
    with_city = names.join(get_headquarters_cities(establishments), "cnpj_basico")
    company_names = materialize(
        with_city.filter("length(text) >= 3 AND city IS NOT NULL").toDF(
            "company", "text", "block"
        ),
        "company-names",
    )
    exact_matches = (
        company_names.groupBy("block", "text")
        .count()
        .filter("count > 1")
        .selectExpr("block", "text AS text_a", "text AS text_b", "1D AS similarity")
    )
    return (
        find_similar_texts(company_names, threshold)
        .unionByName(exact_matches)
        .join(company_names.toDF("a", "text_a", "block"), ["block", "text_a"])
        .join(company_names.toDF("b", "text_b", "block"), ["block", "text_b"])
        .filter("text_a != text_b OR a < b")
        .selectExpr(
            "least(a, b) AS cnpj_basico_a",
            "greatest(a, b) AS cnpj_basico_b",
            "block AS codigo_municipio",
            "similarity",
        )
    )
