"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime performance tuning. These settings do not affect job results.
RUNTIME_DEFAULTS = {
    # Split skewed partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE split and coalesce the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let identical stages share one generated class regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # List a table's roughly 100 prefix partitions on the driver instead of launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Streaming state can outgrow the heap, so store it in RocksDB with changelog checkpointing.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same stages across months and iterations, so cache their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` to the session without overriding existing values."""
    for key, value in get_unset_defaults(spark, RUNTIME_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("firmbook").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
