"""Replay a stored log as a stream, to backfill a streaming job or rebuild its tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from firmbook.storage.files import Folder
from firmbook.storage.versions import VersionedFolder, parquet_writer

# Small logs are replayed in NUM_BATCHES micro-batches; larger logs are split further by size.
NUM_BATCHES = 3
MAX_BATCH_BYTES = 1 << 30

# Each micro-batch is split into one file per core, subject to these row limits.
MIN_ROWS_PER_FILE = 5_000
MAX_ROWS_PER_FILE = 1_000_000


def tasks_per_batch(log_df: DataFrame, batches: int = NUM_BATCHES) -> int:
    """Return the number of files, and therefore tasks, per replayed micro-batch."""
    batch_rows = log_df.count() // batches
    cores = log_df.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(cores, batch_rows // MIN_ROWS_PER_FILE), batch_rows // MAX_ROWS_PER_FILE
    )


def replay(
    log_df: DataFrame, arrival_col: str, inbox_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Return the log as a file stream whose micro-batches are ordered by `arrival_col`.

    The files are written to `inbox_dir` only once, so a restarted job reads the same input.
    """
    spark = log_df.sparkSession
    inbox = VersionedFolder(spark, inbox_dir)
    if inbox.latest() is None:
        num_files = batches * tasks_per_batch(log_df, batches)
        # Salt with a row hash to spread rows with the same arrival time across files.
        partitioned_df = log_df.repartitionByRange(
            num_files, arrival_col, xxhash64(*log_df.columns)
        )
        inbox.commit(parquet_writer(partitioned_df))
    folder = Folder(spark, inbox.latest().path)
    part_files = [name for name in folder.names() if name.startswith("part-")]
    for name in part_files:
        folder.set_modified(name, 1000 * (1 + int(name.split("-")[1])))
    batches = max(batches, math.ceil(folder.size() / MAX_BATCH_BYTES))
    files_per_batch = max(1, math.ceil(len(part_files) / batches))
    reader = spark.readStream.schema(log_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder.path)
