"""Decode raw topic messages into typed rows and quarantine invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    rejection_reason,
    with_alert,
    with_reading,
)
from hallwatch.sources.topics import Source, open_alert_topic, sensor_topic
from hallwatch.storage import new_scratch_path
from hallwatch.streaming.runs import RunConfig, drain_to_dataframe

_POSITION_COLUMNS = ("partition_id", "msg_offset")
VALIDATED_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, reason STRING, payload STRING,"
    " sensor_id STRING, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE, output STRING"
)


def stream_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Stream a sensor topic, decoding every message into `READING_COLUMNS`."""
    return with_reading(source.stream(spark)).select(*READING_COLUMNS)


def start_validation(
    spark: SparkSession, source: Source, path: str, run: RunConfig
) -> StreamingQuery:
    """Write valid messages as typed rows to `path/output=readings` and invalid ones raw to `path/output=quarantine`."""
    return route_by_reason(
        with_reading(source.stream(spark)), rejection_reason(), path, run
    )


def route_by_reason(
    decoded: DataFrame, reason: Column, path: str, run: RunConfig
) -> StreamingQuery:
    """Route decoded messages with a non-null `reason` to the quarantine partition and the rest to readings.

    Both partitions are written in a single pass and commit, so every message lands in exactly one of them.
    """
    is_invalid = F.isnotnull("reason")
    routing_columns = {
        "payload": F.when(is_invalid, F.col("payload")),
        "output": F.when(is_invalid, "quarantine").otherwise("readings"),
    }
    validated = decoded.withColumn("reason", reason)
    return run.to_parquet(
        validated.withColumns(routing_columns).drop("is_object"),
        path,
        partition_by=["output"],
    )


def read_validated_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid messages written by `start_validation`."""
    valid_df = (
        spark.read.schema(VALIDATED_SCHEMA).parquet(path).filter("output = 'readings'")
    )
    return valid_df.select(*_POSITION_COLUMNS, "broker_time", *READING_COLUMNS)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages quarantined by `start_validation`, with their rejection reasons."""
    invalid_df = (
        spark.read.schema(VALIDATED_SCHEMA)
        .parquet(path)
        .filter("output = 'quarantine'")
    )
    return invalid_df.select(*_POSITION_COLUMNS, "reason", "payload")


@job
def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sensor stream into typed readings, one per message, including malformed messages.

    Each row keeps its partition and offset so that a null can be traced back to its payload.
    """
    return drain_to_dataframe(
        with_reading(sensor_topic(data_dir).stream(spark)).select(
            *_POSITION_COLUMNS, *READING_COLUMNS
        )
    )


@job
def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give consumers of the alert topic typed rows instead of JSON.

    One row per message, republished and unreadable ones included, with its partition and offset.
    """
    return drain_to_dataframe(
        with_alert(open_alert_topic(data_dir).stream(spark)).select(
            *_POSITION_COLUMNS, *ALERT_COLUMNS
        )
    )


@job
def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sensor stream and return the quarantined messages.

    Returns one row per invalid message with its raw payload and the first reason found by `rejection_reason`.
    """
    path = new_scratch_path(spark, "validated")
    start_validation(
        spark, sensor_topic(data_dir), path, RunConfig.fresh(spark)
    ).awaitTermination()
    return quarantined(spark, path)
