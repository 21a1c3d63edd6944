"""Catalog of the thirteen analytical models, with their inputs and materializations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmbook.models import companies, intermediate, kpis, markets, staging
from firmbook.settings import DEFAULT_SETTINGS, Settings
from firmbook.sources.tables import Tables


@dataclass(frozen=True)
class Model:
    """A model definition. `inputs` lists raw tables or upstream models, in argument order."""

    layer: str
    materialized: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    takes_settings: bool = False


_OVERVIEW_INPUTS = (
    "stage_establishments",
    "stage_companies",
    "stage_tax_regime",
    "stage_activities",
    "stage_municipalities",
)
_OVERVIEW = ("company_overview",)
_OVERVIEW_AND_OWNERSHIP = ("company_overview", "ownership_structure")

MODELS = {
    "stage_companies": Model("staging", "view", staging.companies, ("empresa",)),
    "stage_establishments": Model(
        "staging", "view", staging.establishments, ("estabelecimento",)
    ),
    "stage_partners": Model("staging", "view", staging.partners, ("socio",)),
    "stage_tax_regime": Model("staging", "view", staging.tax_regimes, ("simples",)),
    "stage_activities": Model("staging", "table", staging.activities, ("cnae",)),
    "stage_municipalities": Model(
        "staging", "table", staging.municipalities, ("municipio",)
    ),
    "company_overview": Model(
        "intermediate",
        "view",
        intermediate.company_overview,
        _OVERVIEW_INPUTS,
        takes_settings=True,
    ),
    "ownership_structure": Model(
        "intermediate", "view", intermediate.ownership_structure, ("stage_partners",)
    ),
    "company_dimension": Model(
        "marts", "table", companies.company_dimension, _OVERVIEW_AND_OWNERSHIP
    ),
    "company_segmentation": Model(
        "marts",
        "table",
        companies.company_segmentation,
        _OVERVIEW_AND_OWNERSHIP,
        takes_settings=True,
    ),
    "market_distribution": Model(
        "marts", "table", markets.market_distribution, _OVERVIEW, takes_settings=True
    ),
    "market_opportunities": Model(
        "marts", "table", markets.market_opportunities, _OVERVIEW, takes_settings=True
    ),
    "kpi_dashboard": Model(
        "marts", "table", kpis.kpi_dashboard, _OVERVIEW, takes_settings=True
    ),
}


class Models:
    """Lazily built model DataFrames, accessed by name: `models["company_dimension"]`."""

    def __init__(self, tables: Tables, settings: Settings = DEFAULT_SETTINGS):
        self.tables = tables
        self.settings = settings
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Models:
        """Create the models from a directory containing each raw table as `<name>.parquet`."""
        return cls(Tables.from_parquet(spark, data_dir), settings)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            model = MODELS[name]
            input_dfs = (
                self[dep] if dep in MODELS else self.tables[dep] for dep in model.inputs
            )
            kwargs = {"settings": self.settings} if model.takes_settings else {}
            self._frames[name] = model.transform(*input_dfs, **kwargs)
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override a model with `df`, such as a materialized copy, for models built afterwards."""
        self._frames[name] = df
