"""Consume a topic in size-limited micro-batches and record per-batch statistics."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.operators.ordered import OrderedRows, WindowFrame, row_count, total
from hallwatch.sinks.folders import LoadId, append_idempotent, read_appended
from hallwatch.sources.replay import capped
from hallwatch.sources.topics import (
    CapturedTopic,
    FolderTopic,
    KafkaTopic,
    sensor_topic,
)
from hallwatch.storage import new_scratch_path
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.runs import RunConfig, await_all

MAX_MESSAGES_PER_BATCH = 5
_BATCH_STATS_SCHEMA = (
    "run_no BIGINT, message_count BIGINT, first_event TIMESTAMP, last_event TIMESTAMP"
)
_CAPTURE_BATCHES = 12


def drain_in_batches(
    spark: SparkSession,
    source: KafkaTopic | CapturedTopic | FolderTopic,
    message_cap: int = MAX_MESSAGES_PER_BATCH,
) -> DataFrame:
    """Read a sensor topic from the earliest to the latest offset, at most `message_cap` messages per batch.

    Each batch writes its statistics as it runs. Returns one row per non-empty batch: `batch_no` (zero-based),
    `message_count`, `first_event`, `last_event`, and `backlog_count` (messages still unread after the batch).
    """
    path = new_scratch_path(spark, "batches")

    def write_batch_stats(readings: DataFrame, load_id: LoadId) -> None:
        stats = readings.agg(
            F.lit(load_id.number).cast("bigint").alias("run_no"),
            F.count("*").alias("message_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        append_idempotent(stats, path, load_id)

    await_all(
        RunConfig.fresh(spark).each_batch(
            stream_readings(spark, capped(spark, source, message_cap)),
            write_batch_stats,
        )
    )
    batches = OrderedRows.of(
        read_appended(spark, path, _BATCH_STATS_SCHEMA).filter("message_count > 0"),
        [],
        ["run_no"],
    )
    numbered = batches.scan(
        batch_no=row_count(WindowFrame.BEFORE),
        backlog_count=total("message_count", WindowFrame.AFTER),
    )
    return numbered.result().select(
        "batch_no", "message_count", "first_event", "last_event", "backlog_count"
    )


@job
def microbatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the sensor topic's backlog, about a twelfth per micro-batch, and report the batches that actually ran.

    Returns one row per batch with its message count, event-time range and remaining backlog.
    """
    topic = sensor_topic(data_dir)
    return drain_in_batches(
        spark,
        topic,
        max(
            ceil(topic.snapshot(spark).count() / _CAPTURE_BATCHES),
            MAX_MESSAGES_PER_BATCH,
        ),
    )
