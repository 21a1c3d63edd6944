"""Build the analytics models layer by layer, registering views and materializing tables."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmbook.frames import create_local_df, count_rows, run_concurrently
from firmbook.models.catalog import MODELS, Models
from firmbook.plans.ingest import ingest_drop
from firmbook.settings import DEFAULT_SETTINGS, Settings
from firmbook.sources.tables import Tables
from firmbook.storage.versions import VersionedFolder
from firmbook.storage.workspace import Scratch

logger = logging.getLogger(__name__)

LAYERS = ("staging", "intermediate", "marts")
SUMMARY_SCHEMA = "model string, layer string, materialized string, row_count bigint"


class BuildError(RuntimeError):
    """Raised when models fail to build. Tables of failed and skipped models are left unchanged."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__(
            f"failed models: {sorted(failed)}; skipped as a result: {skipped}"
        )
        self.failed = failed
        self.skipped = skipped


def _resolve_dependencies(names: Collection[str]) -> set[str]:
    dependencies = {
        dep for name in names for dep in MODELS[name].inputs if dep in MODELS
    }
    return {*names, *_resolve_dependencies(dependencies)} if names else set()


def build_models(
    tables: Tables,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    select: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Build the selected models (all by default) and their upstream dependencies.

    Each model is registered as a temporary view under its name; tables are also written to
    `output_dir`. Staging models get the run's `processed_at` and marts get the analysis date
    `data_analise`. Intermediate models feed several marts, so they are materialized for the
    duration of the build.

    Raises:
        BuildError: If any model fails, once all models unaffected by the failure have been built.
    """
    spark = tables.spark
    models = Models(tables, settings)
    required = _resolve_dependencies(MODELS if select is None else select)
    audit_columns_by_layer = {
        "staging": {"processed_at": lit(datetime.now(UTC))},
        "marts": {"data_analise": lit(settings.as_of)},
    }
    built: dict[str, DataFrame] = {}
    failed: dict[str, Exception] = {}
    scratch = Scratch(spark, "intermediate-models")

    def build_model(name: str) -> None:
        model = MODELS[name]
        audit_columns = audit_columns_by_layer.get(model.layer, {})
        try:
            df = models[name].withColumns(audit_columns)
            if model.materialized == "table":
                df = VersionedFolder(spark, f"{output_dir}/{name}").write(df)
            source_df = scratch.save(df) if model.layer == "intermediate" else df
        except Exception as error:
            logger.exception("model %s failed", name)
            failed[name] = error
            return
        df.createOrReplaceTempView(name)
        models[name] = source_df.drop(*audit_columns)
        built[name] = df

    def is_ready(name: str) -> bool:
        return all(dep in built for dep in MODELS[name].inputs if dep in MODELS)

    for layer in LAYERS:
        layer_models = [
            name for name in MODELS if name in required and MODELS[name].layer == layer
        ]
        run_concurrently(
            spark, build_model, [name for name in layer_models if is_ready(name)]
        )
    scratch.keep_only()
    if failed:
        skipped = sorted(required - built.keys() - failed.keys())
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return {name: built[name] for name in MODELS if name in built}


def build_from_drop(
    spark: SparkSession,
    drop_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Ingest a drop's files into `tables/` and build all models from them into `models/`."""
    drop = ingest_drop(spark, drop_dir, f"{output_dir}/tables")
    return build_models(drop.tables, f"{output_dir}/models", settings)


def build_summary(built: dict[str, DataFrame]) -> DataFrame:
    """Return one row per built model with its layer, materialization and row count."""
    spark = next(iter(built.values())).sparkSession
    rows = (
        {"model": name, "row_count": count} | vars(MODELS[name])
        for name, count in zip(built, count_rows(*built.values()), strict=True)
    )
    return create_local_df(spark, rows, SUMMARY_SCHEMA)
