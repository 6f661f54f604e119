"""Base classes for streaming jobs with an output directory, a checkpoint and idempotent batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstat.scratch import cached
from reelstat.session import unless_configured
from reelstat.sources.paths import escape_glob

# For unbounded state: keep it on disk and use changelog checkpointing.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from a stream.

    The checkpoint is stored in the same directory, so a restarted job resumes where the previous
    run stopped. Spark then retries the in-flight batch with the same ID and rows, so ``update``
    must be idempotent.
    """

    output_mode = "update"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def stream_id(self) -> str:
        """The query ID that Spark assigned on the first start. Batch IDs are unique per query."""
        metadata_path = escape_glob(f"{self.folder}/checkpoint/metadata")
        return self.spark.read.json(metadata_path, schema="id string").collect()[0].id

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, running until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the settings are only needed here.
        with unless_configured(self.spark, self.settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(batch_df, batch_id)


class StatefulJob(StreamJob):
    """A job whose ``prepare`` step uses Spark's state store."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is evaluated, so force evaluation here. ``update``
        # skips the rows when it retries a batch or joins them to an empty table.
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            self.update(batch_df, batch_id)
