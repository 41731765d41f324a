"""Streaming site-wide sliding-window averages. Each window is emitted once, after the watermark passes its end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.times import SECONDS_PER_HOUR
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    average_aggs,
    compute_window_averages,
)
from hallwatch.sources.replay import TopicReplayer
from hallwatch.sources.tables import read_table
from hallwatch.sources.topics import sensor_topic
from hallwatch.storage import new_scratch_path
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.runs import RunConfig, drain_to_dataframe


def compute_distinct_window_averages(
    readings_df: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute window averages after deduplicating on sensor, event time, temperature and humidity.

    Deduplicates with an aggregation because streaming `dropDuplicates` would shuffle every duplicate of a
    hot key to a single task. The watermark bounds the state of both aggregations.
    """
    time_keys = windowing.pane_of("event_time"), F.unix_micros("event_time").alias(
        "event_micros"
    )
    deduped_df = (
        windowing.watermarked(readings_df)
        .groupBy(*time_keys, "sensor_id", "temperature", "humidity")
        .count()
    )
    windows_df = deduped_df.groupBy(windowing.of("pane")).agg(
        F.count("*").alias("reading_count"), *average_aggs()
    )
    return windowing.closed(windows_df)


@job
def window_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor stream's site-wide window averages, which the alert job evaluates rules against.

    Returns one row per non-empty window. Windows still open at the end of the stream are not emitted.
    """
    windows_df = compute_window_averages(
        stream_readings(spark, sensor_topic(data_dir))
    ).drop("reading_count")
    return drain_to_dataframe(windows_df, RunConfig.fresh(spark).site_wide(spark))


@job
def stream_deduped_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide averages over deduplicated readings, so that resent readings do not bias them.

    Returns one row per closed window, with the count and averages of its distinct readings.
    """
    windows_df = compute_distinct_window_averages(
        stream_readings(spark, sensor_topic(data_dir))
    )
    return drain_to_dataframe(windows_df, RunConfig.fresh(spark, large_state=True))


@job
def late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic in hourly batches through a single query whose watermark drops late readings.

    Returns one row per closed window, with the count and averages of its on-time readings.
    """
    replayer = TopicReplayer(
        read_table(spark, data_dir, "sensor_messages"), SECONDS_PER_HOUR
    )
    output_path = new_scratch_path(spark, "windows")
    windows_df = compute_window_averages(stream_readings(spark, replayer.topic))
    replayer.feed(
        RunConfig.fresh(spark, interval_seconds=0, empty_batches=False)
        .site_wide(spark)
        .to_parquet(windows_df, output_path)
    )
    return spark.read.schema(windows_df.schema).parquet(output_path)
