"""Score companies on shell-company indicators. The score prioritizes review; it is not a finding.

Each signal ranges from 0 to 1 and the score is their weighted sum, from 0 to 100. No single signal
reaches the medium risk level, since each has legitimate explanations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, union_all
from firmbook.functions.cases import matching_condition_names, tier
from firmbook.insights import contacts
from firmbook.models.catalog import Models
from firmbook.ownership.partners import PARTNER_KEYS, get_memberships
from firmbook.storage.workspace import Scratch

# The weight of each signal.
SIGNAL_WEIGHTS = {
    "shared_address": 20,
    "shared_phone": 10,
    "shared_email": 10,
    "nominee_partner": 25,
    "implausible_partner_age": 10,
    "unusual_capital": 20,
    "unreachable": 5,
}

RISK_LEVELS = {50: "ALTO", 30: "MEDIO"}

# Number of companies sharing a contact or partner. The signal is 0 up to the lower bound and
# saturates at the upper bound.
SHARING_COUNT_RANGE = (4, 50)

# Absolute z-score of log capital within the peer group. The signal is 0 up to the lower bound and
# saturates at the upper bound.
CAPITAL_DEVIATION_RANGE = (1.5, 3.5)


def _min_max_scale(value_expr: str, lower: float | str, upper: float | str) -> str:
    return f"least(1D, greatest(0D, ({value_expr} - {lower}) / ({upper} - {lower})))"


def _sharing_score(count_col: str) -> str:
    return _min_max_scale(
        f"ln({count_col})", *(f"ln({bound})" for bound in SHARING_COUNT_RANGE)
    )


def _contact_signals(establishments: DataFrame, scratch: Scratch) -> DataFrame:
    company_contacts = scratch.save(contacts.contacts(establishments))
    shared_contacts = scratch.save(
        contacts.shared(company_contacts, SHARING_COUNT_RANGE[0] + 1)
    )
    return company_contacts.join(
        shared_contacts, ["kind", "contact"], "left"
    ).selectExpr(
        "cnpj_basico",
        "kind != 'address' AS reachable",
        *(
            f"if(kind = '{kind}', {_sharing_score('companies')}, 0) AS shared_{kind}"
            for kind in contacts.CONTACT_PARTS
        ),
    )


def _partner_signals(partners: DataFrame, scratch: Scratch) -> DataFrame:
    individuals = partners.filter("tipo_socio = 'PESSOA_FISICA'")
    memberships = scratch.save(
        get_memberships(individuals).select(*PARTNER_KEYS, "cnpj_basico").distinct()
    )
    shared_partners = scratch.save(
        memberships.groupBy(*PARTNER_KEYS)
        .count()
        .filter(f"count > {SHARING_COUNT_RANGE[0]}")
    )
    nominee_signals = memberships.join(shared_partners, list(PARTNER_KEYS)).selectExpr(
        "cnpj_basico", f"{_sharing_score('count')} AS nominee_partner"
    )
    is_implausible_age = (
        "faixa_etaria_desc IN ('0_12_ANOS', '13_20_ANOS', 'MAIS_80_ANOS')"
    )
    age_signals = individuals.groupBy("cnpj_basico").agg(
        expr(f"avg(int({is_implausible_age})) AS implausible_partner_age")
    )
    return union_all([nominee_signals, age_signals])


def _capital_signals(companies: DataFrame, scratch: Scratch) -> DataFrame:
    """Score capital outliers against companies of the same size class with positive capital."""
    log_capital = companies.selectExpr(
        "cnpj_basico", "porte_empresa_desc", "ln(capital_social_valor) AS magnitude"
    )
    peer_stats = log_capital.groupBy("porte_empresa_desc").agg(
        *exprs("avg(magnitude) AS usual", "stddev_pop(magnitude) AS spread")
    )
    abs_z_score = "try_divide(abs(magnitude - usual), spread)"
    return log_capital.join(scratch.save(peer_stats), "porte_empresa_desc").selectExpr(
        "cnpj_basico",
        "true AS registered",
        f"{_min_max_scale(abs_z_score, *CAPITAL_DEVIATION_RANGE)} AS unusual_capital",
    )


def compute_shell_scores(models: Models) -> DataFrame:
    """Return one row per staged company: score, risk level, strong signals and all signal values."""
    scratch = Scratch(models.tables.spark, "shell-signals")
    signals = union_all(
        [
            _contact_signals(models.tables["estabelecimento"], scratch),
            _partner_signals(models["stage_partners"], scratch),
            _capital_signals(models["stage_companies"], scratch),
        ]
    )
    signal_aggs = {
        name: f"round(coalesce(max({name}), 0), 3)" for name in SIGNAL_WEIGHTS
    }
    signal_aggs["unreachable"] = "if(bool_or(reachable), 0D, 1D)"
    score_expr = " + ".join(
        f"{weight} * {name}" for name, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        signals.groupBy("cnpj_basico")
        .agg(
            expr("bool_or(registered) AS registered"),
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in signal_aggs.items())
            ),
        )
        .filter("registered")
        .selectExpr(
            "cnpj_basico",
            f"round({score_expr}, 1) AS shell_score",
            f"{tier('shell_score', RISK_LEVELS, 'BAIXO')} AS risk_level",
            f"{matching_condition_names({name: f'{name} >= 0.5' for name in SIGNAL_WEIGHTS})} AS reasons",
            *SIGNAL_WEIGHTS,
        )
    )
