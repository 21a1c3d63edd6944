"""Select the companies used to train and evaluate the supervised models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first

from firmbook.models.catalog import Models

# Hold out 20% of companies. Splitting on the company key keeps the split stable across runs.
IS_HELD_OUT = "try_cast(cnpj_basico AS bigint) % 5 = 0"


def _filter_unique_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose company key occurs once. Unused columns are pruned from the aggregate."""
    value_aggs = (
        first(column).alias(column) for column in df.columns if column != "cnpj_basico"
    )
    with_counts = df.groupBy("cnpj_basico").agg(expr("count(*) AS copies"), *value_aggs)
    return with_counts.filter("copies = 1").drop("copies")


def get_unambiguous_companies(models: Models) -> DataFrame:
    """Return companies with exactly one company row and one headquarters row, with their sector."""
    companies = models["stage_companies"].selectExpr(
        "cnpj_basico",
        "razao_social_clean",
        "capital_social_valor",
        "porte_empresa_desc",
        "natureza_juridica_codigo",
    )
    headquarters = (
        models["stage_establishments"]
        .filter("tipo_estabelecimento = 'MATRIZ'")
        .selectExpr(
            "cnpj_basico",
            "nome_fantasia_clean",
            "situacao_cadastral_desc",
            "data_situacao_cadastral",
            "data_inicio_atividade",
            "cnae_principal_codigo AS cnae_codigo",
            "uf",
            "codigo_municipio",
        )
    )
    return (
        _filter_unique_keys(companies)
        .join(_filter_unique_keys(headquarters), "cnpj_basico")
        .join(models["stage_activities"], "cnae_codigo", "left")
        .selectExpr("*", f"{IS_HELD_OUT} AS held_out")
    )
