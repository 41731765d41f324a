"""Flush the alert job's open windows after a wall-clock timeout when its topic is idle.

The watermark advances only on new readings, so windows still open when the sensors stop sending would never
be evaluated. To close them, the job also reads a directory of ticks (synthetic heartbeat events). After the
timeout, a tick is written whose event time closes exactly those windows. Ticks advance the watermark but are
excluded from the averages.
"""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.operators.windows import average_aggs, aggregate_by_window
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.sources.topics import FolderTopic, sensor_topic
from hallwatch.storage import SharedPath, new_scratch_path
from hallwatch.streaming.alerting import AlertJob, read_published_alerts
from hallwatch.streaming.runs import RunConfig

_CAPTURE_IDLE_SECONDS = 0.2


class IdleFlusher:
    """Starts `alert_job` as a long-running query with idle flushing. Requires a dedicated checkpoint."""

    def __init__(self, spark: SparkSession, alert_job: AlertJob, run: RunConfig):
        self._windowing = alert_job.windowing
        self._ticks = SharedPath(spark, run.checkpoint) / "ticks"
        # An empty tick forces a resumed query to run a batch and report its watermark, even if no messages arrive.
        self._ticks.add_text(f"start-{uuid4().hex}", "")
        long_running_config = replace(
            run, interval_seconds=run.interval_seconds or 0, empty_batches=True
        )
        self.query = alert_job.start(
            spark, long_running_config.part("flushing"), self._windows_with_ticks
        )

    def _windows_with_ticks(self, readings: DataFrame) -> DataFrame:
        tick_time = F.timestamp_seconds(F.col("value").cast("bigint"))
        ticks = readings.sparkSession.readStream.text(self._ticks.location).select(
            tick_time.alias("event_time")
        )
        observed = readings.observe(
            "readings", F.max(F.unix_seconds("event_time")).alias("latest")
        )
        events = observed.withColumn("is_reading", F.lit(True)).unionByName(
            ticks, allowMissingColumns=True
        )
        aggregates = [F.count("is_reading").alias("reading_count"), *average_aggs()]
        return aggregate_by_window(
            events, aggregates, windowing=self._windowing
        ).filter("reading_count > 0")

    def flush_when_idle(self, idle_seconds: float) -> None:
        """Wait until no message has arrived for `idle_seconds`, then publish the open windows.

        Any further readings for those windows are late, so on a live topic use a timeout longer than the window size.
        """
        offsets = self._caught_up()
        previous_offsets = object()
        while offsets != previous_offsets:
            if self.query.awaitTermination(idle_seconds):
                return
            offsets, previous_offsets = self._caught_up(), offsets
        max_event_time = self._latest_reading()
        if max_event_time is not None:
            last_window_end = (
                max_event_time
                - max_event_time % self._windowing.slide
                + self._windowing.size
            )
            tick = str(last_window_end + self._windowing.delay)
            if not (self._ticks / tick).exists():
                self._ticks.add_text(tick, tick)
                self.query.processAllAvailable()

    def run_forever(self, idle_seconds: float) -> None:
        """Flush after every idle period until the query is stopped."""
        while self.query.isActive:
            self.flush_when_idle(idle_seconds)
        self.query.awaitTermination()

    def _caught_up(self) -> list[str]:
        """Wait until all available input is processed and return each source's end offset."""
        self.query.processAllAvailable()
        progress = self.query.lastProgress
        return [source.endOffset for source in progress.sources] if progress else []

    def _latest_reading(self) -> int | None:
        """Return the maximum event time of any reading, in epoch seconds."""
        updates = self.query.recentProgress
        event_times = [
            update.observedMetrics["readings"].latest
            for update in updates
            if "readings" in update.observedMetrics
        ]
        # The watermark also reflects readings from before a restart, unless it was set by a tick.
        if updates and "watermark" in updates[-1].eventTime:
            watermark = int(
                np.datetime64(
                    updates[-1].eventTime["watermark"].strip("+Z"), "s"
                ).astype(np.int64)
            )
            inferred_event_time = (
                watermark - self._windowing.lead + self._windowing.delay
            )
            if watermark and not (self._ticks / str(inferred_event_time)).exists():
                event_times.append(inferred_event_time)
        return max(
            (event_time for event_time in event_times if event_time is not None),
            default=None,
        )


@job
def stream_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job until the captured topic is idle and its remaining windows have been flushed.

    Returns the output of `sensor_alert_job` plus the alerts for the windows that job leaves open.
    """
    output_topic = FolderTopic(new_scratch_path(spark, "alerts"))
    alert_job = AlertJob(
        sensor_topic(data_dir), output_topic, load_site_rules(spark, data_dir)
    )
    flusher = IdleFlusher(spark, alert_job, RunConfig.fresh(spark))
    try:
        flusher.flush_when_idle(_CAPTURE_IDLE_SECONDS)
    finally:
        flusher.query.stop()
    return read_published_alerts(spark, output_topic)
