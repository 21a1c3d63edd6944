"""Look up a job's input tables by name."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from firmbook.frames import create_empty_df
from firmbook.schemas import COLUMNS, LOG_SCHEMAS, REGISTRY_TABLES, raw_schema
from firmbook.storage.files import Folder
from firmbook.storage.versions import VersionedFolder


class Tables:
    """Named DataFrames, loaded lazily on first access: `tables["empresa"]`."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load tables stored as `<name>.parquet` under `data_dir`."""

        def load_table(name: str) -> DataFrame:
            schema = raw_schema(name) if name in COLUMNS else LOG_SCHEMAS[name]
            return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")

        return cls(spark, load_table)

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str) -> Tables:
        """Load the tables of an ingested drop. Tables missing from the drop are empty.

        The four registry tables also include their partition column, `cnpj_prefix`.
        """

        def load_table(name: str) -> DataFrame:
            table_dir = VersionedFolder(spark, f"{store_dir}/{name}")
            if table_dir.is_unfinished():
                raise RuntimeError(
                    f"{name} in {store_dir} is half written; ingest the drop again"
                )
            partition_ddl = ", cnpj_prefix string" if name in REGISTRY_TABLES else ""
            return table_dir.read(raw_schema(name) + partition_ddl)

        if not Folder(spark, store_dir).names():
            raise FileNotFoundError(f"no drop has been ingested into {store_dir}")
        return cls(spark, load_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Tables:
        """Wrap the given DataFrames. All other tables of a drop are empty."""
        return cls(
            spark, lambda name: create_empty_df(spark, raw_schema(name))
        ).replacing(**dfs)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def narrowed(self, row_filter: Callable[[DataFrame], DataFrame]) -> Tables:
        """Return a copy with `row_filter` applied to each of the four registry tables."""
        return Tables(
            self.spark,
            lambda name: (
                row_filter(self[name]) if name in REGISTRY_TABLES else self[name]
            ),
        )

    def register_views(self, names: Collection[str] = tuple(COLUMNS)) -> None:
        """Register each table as a temporary view of the same name, for use in `spark.sql`."""
        for name in names:
            self[name].createOrReplaceTempView(name)
