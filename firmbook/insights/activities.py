"""Analysis of the primary and secondary activities of active establishments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs
from firmbook.storage.workspace import Scratch


def _explode_activities(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Explode active establishments into one row per known activity code, keeping duplicates."""
    all_codes = "array(cnae_principal_codigo) || coalesce(split(cnaes_secundarios, ','), array())"
    return (
        establishments.filter("situacao_cadastral_desc = 'ATIVA'")
        .selectExpr(
            "cnpj_basico",
            "cnpj_completo",
            f"posexplode({all_codes}) AS (position, code)",
        )
        .selectExpr("*", "trim(code) AS cnae_codigo", "position = 0 AS is_primary")
        .join(activities, "cnae_codigo", "left_semi")
    )


def reach(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Count establishments (primary vs. secondary-only) and distinct companies per activity."""
    counts = (
        _explode_activities(establishments, activities)
        .groupBy("cnae_codigo", "cnpj_basico", "cnpj_completo")
        .agg(expr("bool_or(is_primary) AS is_primary"))
        .groupBy("cnae_codigo")
        .agg(
            *exprs(
                "count_if(is_primary) AS as_primary",
                "count_if(NOT is_primary) AS as_secondary",
                "count(DISTINCT cnpj_basico) AS companies",
            )
        )
    )
    sectors = activities.select("cnae_codigo", "setor_economico")
    return sectors.join(counts, "cnae_codigo", "left").fillna(0)


def pairs(
    establishments: DataFrame, activities: DataFrame, min_pair_count: int = 5
) -> DataFrame:
    """Compute co-occurrence counts and lift for activity pairs within establishments.

    Each establishment's code set is bounded by the size of the code table. Identical sets are
    collapsed into one weighted row, and pairs are partially aggregated within each task, so a
    task's shuffle output is bounded by the number of code pairs.
    """
    code_sets, metrics = Scratch(
        establishments.sparkSession, "activity-sets"
    ).save_measured(
        _explode_activities(establishments, activities)
        .groupBy("cnpj_completo")
        .agg(expr("sort_array(collect_set(cnae_codigo)) AS codes"))
        .groupBy("codes")
        .agg(expr("count(*) AS weight")),
        "coalesce(sum(weight), 0) AS establishments",
    )
    codes = code_sets.selectExpr("*", "posexplode(codes) AS (position, cnae_b)")
    code_counts = codes.groupBy("cnae_b").agg(expr("double(sum(weight)) AS with_b"))
    return (
        codes.selectExpr(
            "explode(slice(codes, 1, position)) AS cnae_a", "cnae_b", "weight"
        )
        .groupBy("cnae_a", "cnae_b")
        .agg(expr("sum(weight) AS together"))
        .filter(f"together >= {min_pair_count}")
        .join(code_counts.toDF("cnae_a", "with_a"), "cnae_a")
        .join(code_counts, "cnae_b")
        .selectExpr(
            "cnae_a",
            "cnae_b",
            "together",
            f"together * {metrics['establishments']}D / (with_a * with_b) AS lift",
        )
    )
