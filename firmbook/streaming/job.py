"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmbook.session import STREAMING_DEFAULTS, configured, get_unset_defaults
from firmbook.storage.workspace import Scratch


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables share one directory.

    After a restart, Spark replays the interrupted micro-batch with the same rows and batch ID.
    Writes are idempotent: each is labelled with the batch ID and skipped if already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job, forwarding `trigger` to `DataStreamWriter.trigger`.

        The number of state partitions is fixed at the first start, and Spark cannot adapt it to
        the data. It defaults to the session's number of shuffle partitions.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger or {"processingTime": "0 seconds"})
        )
        settings = get_unset_defaults(self.spark, STREAMING_DEFAULTS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with configured(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scratch = Scratch(self.spark, "batch")
        self.store(self._hold(batch_df, scratch), str(batch_id), scratch)
        scratch.keep_only()

    def _hold(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Materialize the entire micro-batch once, as stateful operators require.

        The saved copy belongs to the main session, where adaptive query execution is available.
        """
        return scratch.save(batch_df)
