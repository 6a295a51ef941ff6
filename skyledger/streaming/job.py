"""Shared streaming job logic: startup, checkpoint recovery and message deduplication."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import settings
from skyledger.sources import files
from skyledger.sources.stored import AppendTable, KeyedTable
from skyledger.sources.workspace import pin

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Spark replays an unfinished micro-batch with the same batch number, and the tables skip batches
    they have already committed. Restarting a job therefore neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        """Return the path of `name` within the job's folder."""
        return files.join(self.folder, name)

    def track(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including stateful ones, in update mode."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of `track` output to the tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`.

        Without an interval, the query processes all available input and then stops.
        """
        self._check_resumable()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.track(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        configured_provider = self.spark.conf.get(_PROVIDER, None)
        with settings.overridden(
            self.spark, {} if configured_provider else _ROCKSDB_STATE_CONF
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _check_resumable(self) -> None:
        """Raise if the tables have committed batches but the checkpoint is missing.

        Batch numbers would restart at 1, and the tables would skip them as already committed.
        """
        if files.exists(self.spark, self.path("checkpoint")):
            return
        tables = [
            x for x in vars(self).values() if isinstance(x, AppendTable | KeyedTable)
        ]
        if any(table.version() > 0 for table in tables):
            raise RuntimeError(
                f"{self.folder} has results but no checkpoint; use a new folder"
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run in a session with adaptive query execution (AQE) disabled. A global
        # temp view passes the batch to the job's session, where AQE can tune joins and file sizes.
        view_name = f"batch_{uuid.uuid4().hex}"
        pin(batch_df).createGlobalTempView(view_name)
        try:
            self.store(self.spark.table(f"global_temp.{view_name}"), batch_id + 1)
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Emit each distinct message once, in the micro-batch in which it first arrives.

    `dropDuplicates` would shuffle every duplicate of a message to one task, whereas an aggregation
    combines them before the shuffle. A message is new if its first-seen timestamp equals the
    current batch timestamp, which Spark preserves when it replays the batch.
    """
    timestamped_df = messages.withColumn("_seen", F.current_timestamp())
    return (
        timestamped_df.groupBy(*messages.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
