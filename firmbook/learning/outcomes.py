"""Logistic regression models for company outcomes: early closure and branch openings."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firmbook.frames import exprs
from firmbook.functions.cases import literal, literals
from firmbook.learning.population import get_unambiguous_companies
from firmbook.models.catalog import Models
from firmbook.models.vocabulary import STATE_CAPITALS
from firmbook.storage.workspace import Scratch, make_scratch_path

EARLY_CLOSURE_YEARS = 5
EARLY_CLOSURE_DAYS = 1826
GROWTH_YEARS = 3

# Feature hashing bounds the model size regardless of the categorical features' cardinality.
NUM_HASHED_FEATURES = 1 << 12

# Precision of the Gaussian prior on each weight (L2 regularization). It shrinks the weights of
# rare categories, and its effect decreases as the training set grows.
PRIOR_PRECISION = 10.0

# Features known at a company's founding. Numeric features are centred and roughly unit-scaled.
PROFILE_FEATURES = {
    "capital": "if(capital_social_valor > 0, log10(1 + capital_social_valor) - 4, 0)",
    "capital_state": "CASE WHEN capital_social_valor > 0 THEN 'funded'"
    " WHEN capital_social_valor IS NULL THEN 'unknown' ELSE 'none' END",
    "size": "porte_empresa_desc",
    "legal_form": "string(natureza_juridica_codigo)",
    "sector": "setor_economico",
    "technology": "string(is_tech_sector)",
    "state": "uf",
    "in_capital": f"string(string(codigo_municipio) IN ({literals(STATE_CAPITALS.values())}))",
}


def predict_holdout_probabilities(
    companies: DataFrame, label_expr: str, features: Mapping[str, str]
) -> DataFrame:
    """Fit on the training rows and return `outcome` and `probability` for the `held_out` rows.

    If the training set is empty or has a single class, predict the smoothed base rate instead.
    """
    examples, train_stats = Scratch(companies.sparkSession, "examples").save_measured(
        companies.selectExpr(
            "cnpj_basico",
            "held_out",
            f"({label_expr}) IS TRUE AS outcome",
            *(f"{expression} AS {name}" for name, expression in features.items()),
        ),
        "count_if(NOT held_out) AS examples",
        "count_if(NOT held_out AND outcome) AS positives",
    )
    if 0 < train_stats["positives"] < train_stats["examples"]:
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        vectors = hasher.transform(examples).selectExpr("*", "double(outcome) AS label")
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / train_stats["examples"],
            standardization=False,
            tol=1e-5,
        )
        # Save and reload: a freshly fitted model holds its session, which is not serializable.
        model_dir = make_scratch_path(companies.sparkSession, "model")
        estimator.fit(vectors.filter("NOT held_out")).save(model_dir)
        scored = LogisticRegressionModel.load(model_dir).transform(vectors)
        probability = vector_to_array("probability")[1]
    else:
        scored = examples
        probability = lit(
            (train_stats["positives"] + 1) / (train_stats["examples"] + 2)
        )
    held_out = scored.filter("held_out")
    return held_out.select("cnpj_basico", "outcome", probability.alias("probability"))


def predict_closure_risk(models: Models) -> DataFrame:
    """Predict each held-out company's risk of being closed or declared unfit within five years.

    Only companies old enough for the outcome to be observed are included.
    """
    cutoff = date(models.settings.as_of.year - EARLY_CLOSURE_YEARS, 1, 1)
    companies = get_unambiguous_companies(models).filter(
        f"data_inicio_atividade < {literal(cutoff)}"
    )
    closed_early = (
        "situacao_cadastral_desc IN ('BAIXADA', 'INAPTA')"
        f" AND datediff(data_situacao_cadastral, data_inicio_atividade) <= {EARLY_CLOSURE_DAYS}"
    )
    scored = predict_holdout_probabilities(
        companies, closed_early, PROFILE_FEATURES | {"age": _log_age_feature(cutoff)}
    )
    return scored.toDF("cnpj_basico", "closed_early", "risk")


def predict_branch_growth(models: Models) -> DataFrame:
    """Predict the probability of opening a branch in the last three years from earlier data."""
    end_year = models.settings.as_of.year
    cutoff = date(end_year - GROWTH_YEARS, 1, 1)
    opened_before_cutoff = f"data_inicio_atividade < {literal(cutoff)}"
    closed_before_cutoff = f"situacao_cadastral_desc = 'BAIXADA' AND data_situacao_cadastral < {literal(cutoff)}"

    def count_recent_openings(year: int) -> str:
        return f"count_if(year(data_inicio_atividade) BETWEEN {year - GROWTH_YEARS} AND {year - 1})"

    branch_counts = (
        models["stage_establishments"]
        .filter("tipo_estabelecimento = 'FILIAL'")
        .groupBy("cnpj_basico")
        .agg(
            *exprs(
                f"{count_recent_openings(end_year)} AS opened_since",
                f"{count_recent_openings(cutoff.year)} AS opened_lately",
                f"count_if({opened_before_cutoff}) AS opened",
                f"count_if({opened_before_cutoff} AND {closed_before_cutoff}) AS closed",
            )
        )
    )
    history_features = {
        "age": _log_age_feature(cutoff),
        "has_branches": "string((opened > 0) IS TRUE)",
        **{
            name: f"ln(1 + coalesce({name}, 0))"
            for name in ("opened", "opened_lately", "closed")
        },
    }
    companies = (
        get_unambiguous_companies(models)
        .filter(opened_before_cutoff)
        .join(branch_counts, "cnpj_basico", "left")
    )
    scored = predict_holdout_probabilities(
        companies, "opened_since > 0", PROFILE_FEATURES | history_features
    )
    return scored.toDF("cnpj_basico", "grew", "probability")


def _log_age_feature(as_of: date) -> str:
    return f"ln(1 + datediff({literal(as_of)}, data_inicio_atividade) / 365.25D) - 2"
