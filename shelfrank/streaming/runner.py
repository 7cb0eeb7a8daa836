"""Run configuration for streaming queries: checkpoint location, trigger and state partition count."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.sources import files
from shelfrank.workspace import short_lived_work

# Without Hadoop's native library, Spark's default checkpoint file manager spawns several shell
# commands per file. The local file system already provides atomic renames and checksums.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# State is never evicted, so on a cluster it must be stored on disk rather than on the executor heap.
_SHARED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Settings for a streaming query that resumes from ``checkpoint``.

    With ``once``, the query processes all available data and stops. Otherwise it triggers a
    micro-batch every ``interval``, such as ``"5 minutes"``, or as soon as possible if unset.
    ``state_partitions`` overrides ``spark.sql.shuffle.partitions`` for the query. Spark
    pins that value when the checkpoint is first used.
    """

    checkpoint: str
    once: bool = False
    state_partitions: int | None = None
    interval: str | None = None

    def session(self, spark: SparkSession) -> SparkSession:
        """Create an isolated session with the settings of ``spark`` and this run. Use it to open the stream."""
        defaults = (
            _LOCAL_CHECKPOINT_SETTINGS
            if files.is_local(spark, self.checkpoint)
            else _SHARED_CHECKPOINT_SETTINGS
        )
        settings = defaults | spark.conf.getAll
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        stream_session = spark.newSession()
        for key, value in settings.items() - stream_session.conf.getAll.items():
            if (
                key in defaults
                or key.startswith("spark.shelfrank.")
                or stream_session.conf.isModifiable(key)
            ):
                stream_session.conf.set(key, value)
        return stream_session

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. With ``once``, block until it terminates; otherwise leave it running."""
        if self.once:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        query = writer.option("checkpointLocation", self.checkpoint).start()
        if self.once:
            query.awaitTermination()
        return query

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and a tag identifying the batch.

        A batch that is replayed after a failure keeps the same tag.
        """

        def process_with_tag(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with short_lived_work(batch.sparkSession):
                process_batch(batch, f"{query_id}-{batch_id}")

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(process_with_tag)
        )
