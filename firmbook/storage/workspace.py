"""Working folders under `spark.checkpoint.dir`, which every executor can reach and outlive."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from firmbook.frames import exprs
from firmbook.storage.files import Folder


def get_workspace_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmbook-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the workspace."""
    return f"{get_workspace_root(spark)}/firmbook-{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """Workspace storage for the intermediate tables of one computation.

    Saving a DataFrame truncates its lineage in a way that survives executor loss. It also gives
    the optimizer accurate size statistics, so the next step broadcasts it only if it is small.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Folder(spark, make_scratch_path(spark, purpose))
        self._saved: dict[str, DataFrame] = {}

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write the DataFrame to Parquet and read it back."""
        name = uuid.uuid4().hex
        path = f"{self._folder.path}/{name}"
        df.write.parquet(path, partitionBy=partition_by)
        self._saved[name] = self._folder.spark.read.schema(df.schema).parquet(path)
        return self._saved[name]

    def save_measured(self, df: DataFrame, *metrics: str) -> tuple[DataFrame, dict]:
        """Like `save`, but also return named SQL aggregates observed during the write."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, *exprs(*metrics)))
        return saved_df, observation.get

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete all saved tables except `dfs`, which must be the objects returned by `save`."""
        for name, saved_df in list(self._saved.items()):
            if not any(saved_df is df for df in dfs):
                self._folder.remove(name)
                del self._saved[name]


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame in the workspace so it can be reused without recomputation."""
    return Scratch(df.sparkSession, purpose).save(df, partition_by)
