"""Replay a stored topic in broker delivery order, batched by time period or by message count."""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.functions.times import period_index
from hallwatch.operators.ordered import OrderedRows, WindowFrame, row_count
from hallwatch.sources.tables import DELIVERY_ORDER
from hallwatch.sources.topics import CapturedTopic, FolderTopic, KafkaTopic
from hallwatch.storage import SharedPath, new_scratch_path

_MESSAGES_PER_FILE = 1_000_000


def capped(
    spark: SparkSession,
    topic: KafkaTopic | CapturedTopic | FolderTopic,
    batch_size: int,
) -> KafkaTopic | CapturedTopic:
    """Return a rate-limited topic in which every micro-batch except the last has `batch_size` messages.

    Spark limits file sources by file count, so a stored topic is copied, in `DELIVERY_ORDER`, into files sized
    so that a fixed number of them holds exactly one batch.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one message")
    if isinstance(topic, KafkaTopic):
        return replace(topic, batch_cap=batch_size)
    files_per_batch = ceil(batch_size / _MESSAGES_PER_FILE)
    staging_dir = SharedPath(spark, new_scratch_path(spark, "capped"))
    numbered_df = (
        OrderedRows.of(topic.snapshot(spark), [], DELIVERY_ORDER)
        .scan(file=row_count(WindowFrame.BEFORE))
        .result()
    )
    bucketed_df = numbered_df.withColumn(
        "file", F.expr(f"file * {files_per_batch} DIV {batch_size:d}")
    )
    bucketed_df.repartition("file").write.option("maxRecordsPerFile", 0).partitionBy(
        "file"
    ).parquet(staging_dir.location)
    # The file stream source processes files in order of modification time.
    for folder in staging_dir.names():
        (file_name,) = (staging_dir / folder).names()
        (staging_dir / folder / file_name).set_modified(
            int(folder.removeprefix("file=")) + 1
        )
    return CapturedTopic(staging_dir.location, files_per_batch)


class TopicReplayer:
    """Replays captured messages to `topic`, one period of broker time per delivery.

    The capture is partitioned by period in a single parallel pass. Each period is delivered by renaming its
    directory, so a batch can contain any number of files.
    """

    def __init__(self, messages_df: DataFrame, period_seconds: int):
        root = SharedPath(
            messages_df.sparkSession,
            new_scratch_path(messages_df.sparkSession, "replay"),
        )
        self._waiting = root / "waiting"
        self._delivered = root / "delivered"
        self._nothing = messages_df.limit(0)
        with_period_df = messages_df.withColumn(
            "period", period_index("broker_time", period_seconds)
        )
        with_period_df.write.partitionBy("period").parquet(self._waiting.location)
        self._delivered.make_folder()
        self._periods = sorted(
            self._waiting.names(), key=lambda name: int(name.removeprefix("period="))
        )
        self.topic = CapturedTopic(self._delivered.location)

    def deliveries(self) -> Iterator[str]:
        """Deliver the periods in order, yielding the directory name after each one."""
        for name in self._periods:
            (self._waiting / name).publish_as(self._delivered / name)
            yield name

    def feed(self, query: StreamingQuery) -> None:
        """Feed a running query one batch per period, then an empty batch to apply the final watermark, and stop it.

        Requires atomic directory renames; otherwise the query could read a partial period.
        """
        try:
            for _ in self.deliveries():
                query.processAllAvailable()
            self._nothing.write.parquet((self._delivered / "end").location)
            query.processAllAvailable()
        finally:
            query.stop()
