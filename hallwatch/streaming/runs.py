"""Configure and run streaming queries: checkpoint location, trigger and state store settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import isqrt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hallwatch.session import overridden, get_shuffle_partitions
from hallwatch.sinks.folders import LoadId
from hallwatch.storage import SharedPath, new_scratch_path

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# On a mounted filesystem, the default checkpoint file manager spawns several shell commands per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class RunConfig:
    """Streaming query settings. Offsets, watermark and state are stored at `checkpoint` so later runs can resume.

    `interval_seconds` sets a processing-time trigger; without it the query processes the available data and stops.
    `empty_batches` enables no-data micro-batches, so the watermark can close windows without waiting for new input.
    `large_state` stores state in RocksDB rather than on the heap, unless the session configures its own state store.
    Like `state_partitions`, it takes effect only on the first run of a checkpoint.
    """

    checkpoint: str
    interval_seconds: float | None = None
    state_partitions: int | None = None
    large_state: bool = False
    empty_batches: bool = True

    @classmethod
    def fresh(cls, spark: SparkSession, **settings) -> RunConfig:
        """Create a config with a new checkpoint in shared storage, so the query starts from the beginning."""
        return cls(new_scratch_path(spark, "checkpoint"), **settings)

    def part(self, name: str) -> RunConfig:
        """Return a config for one query of a multi-query job, checkpointed in the subdirectory `name`."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def site_wide(self, spark: SparkSession) -> RunConfig:
        """Default to fewer state partitions: site-wide windows are few, and each partition costs a commit per batch."""
        return replace(
            self,
            state_partitions=self.state_partitions
            or isqrt(get_shuffle_partitions(spark)),
        )

    def to_parquet(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        SharedPath(stream.sparkSession, path).make_folder()
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(stream.sparkSession, writer)

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, LoadId], None]
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch. A batch replayed after a failure gets the same `LoadId`."""
        checkpoint_id = self._origin(stream.sparkSession)
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch, LoadId(checkpoint_id, batch_id))
        )
        return self._start(stream.sparkSession, writer)

    def _origin(self, spark: SparkSession) -> str:
        """Get or create the checkpoint's unique ID, so a new checkpoint's batch 0 is not mistaken for a replay."""
        checkpoint = SharedPath(spark, self.checkpoint)
        if not (checkpoint / "origin").exists():
            checkpoint.add_text("origin", uuid4().hex)
        return (checkpoint / "origin").read_text()

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            )
        # A query copies the session config on start, so the overrides can be reverted immediately.
        with overridden(spark, self._settings(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _settings(self, spark: SparkSession) -> dict[str, object]:
        defaults = _ROCKSDB_STATE_CONF if self.large_state else {}
        if SharedPath(spark, self.checkpoint).is_mounted():
            defaults = defaults | _MOUNTED_CHECKPOINT_CONF
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in defaults.items()
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = self.empty_batches
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return settings


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block so that multiple actions do not recompute it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def drain_to_dataframe(stream: DataFrame, run: RunConfig | None = None) -> DataFrame:
    """Run the stream to completion, writing to a new Parquet directory in shared storage, and read the result back."""
    spark = stream.sparkSession
    output_path = new_scratch_path(spark, "output")
    (run or RunConfig.fresh(spark)).to_parquet(stream, output_path).awaitTermination()
    return spark.read.schema(stream.schema).parquet(output_path)
