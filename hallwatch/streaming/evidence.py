"""Enrich each published alert with the count, minimum and maximum of the raw readings in its window.

Spark's native stream-stream join would hold every reading in state, keyed by only a few time buckets,
and its watermark would delay the latest alerts. Instead, readings are pre-aggregated to one row per event time.
Both sides are stored in tables, and each batch recomputes only the alerts it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import decode_valid_alerts, with_reading
from hallwatch.functions.measures import nan_to_null
from hallwatch.functions.times import (
    SECONDS_PER_DAY,
    period_index,
    period_start,
    add_seconds,
    utc_day,
)
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG, WINDOW_COLUMNS
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.topics import Source, open_alert_topic, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.runs import RunConfig

_STATS_SCHEMA = (
    "reading_count BIGINT, t_min DOUBLE, t_max DOUBLE, h_min DOUBLE, h_max DOUBLE"
)
_EVENT_TIME_STATS_SCHEMA = f"event_time TIMESTAMP, {_STATS_SCHEMA}"
_ALERT_SCHEMA = (
    f"window_start TIMESTAMP, code STRING, window_end TIMESTAMP, {_STATS_SCHEMA}"
)
_ALERT_KEY = ["window_start", "code", "window_end"]


def _min_max_aggs() -> list[Column]:
    agg_funcs = {"t_min": F.min, "t_max": F.max, "h_min": F.min, "h_max": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _merge_stats(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"), *_min_max_aggs()
    )


def _merge_stats_by_event_time(stats: DataFrame) -> DataFrame:
    return _merge_stats(stats, "event_time")


def _get_latest_evidence(versions: DataFrame) -> DataFrame:
    """Return each alert's latest evidence. Readings are only added, so the latest version has the highest count."""
    return versions.groupBy(*_ALERT_KEY).agg(
        F.max("reading_count").alias("reading_count"), *_min_max_aggs()
    )


class AlertEvidenceJob:
    """Joins alerts whose window is `window_seconds` long with their readings, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = DEFAULT_WINDOW_CONFIG.size,
    ):
        if not 0 < window_seconds <= SECONDS_PER_DAY:
            raise ValueError("a window must last from a second to a day")
        self._spark, self._seconds = spark, window_seconds
        self._instants = Table(
            spark,
            f"{path}/instants",
            _EVENT_TIME_STATS_SCHEMA,
            utc_day("event_time"),
            _merge_stats_by_event_time,
        )
        self._alerts = Table(
            spark,
            f"{path}/alerts",
            _ALERT_SCHEMA,
            F.trunc(utc_day("window_start"), "week"),
            _get_latest_evidence,
        )

    def read(self) -> DataFrame:
        """Return the alerts that have at least one matching reading."""
        return self._alerts.read().filter("reading_count > 0")

    def start(
        self, alert_source: Source, sensor_source: Source, run: RunConfig
    ) -> StreamingQuery:
        alerts = decode_valid_alerts(alert_source.stream(self._spark)).select(
            *_ALERT_KEY
        )
        alerts = alerts.filter(
            F.col("window_end") == add_seconds("window_start", self._seconds)
        )
        temperature = nan_to_null("temperature")
        humidity = nan_to_null("humidity")
        readings = with_reading(sensor_source.stream(self._spark)).filter(
            "event_time IS NOT NULL"
        )
        stats = readings.select(
            "event_time", F.lit(1), temperature, temperature, humidity, humidity
        )
        stats = stats.toDF(
            "event_time", "reading_count", "t_min", "t_max", "h_min", "h_max"
        )
        return run.each_batch(
            alerts.unionByName(stats, allowMissingColumns=True), self._apply
        )

    def _apply(self, batch: DataFrame, load_id: LoadId) -> None:
        aggregated = materialize(_merge_stats(batch, *_ALERT_KEY, "event_time"))
        new_stats = aggregated.filter("code IS NULL")
        self._instants.append(new_stats, load_id)
        new_alerts = aggregated.filter("code IS NOT NULL").select(*_ALERT_KEY)
        affected_alerts = materialize(
            new_alerts.union(self._stored_alerts_near(new_stats)).distinct()
        )
        self._alerts.append(self._with_evidence(affected_alerts), load_id)

    def _stored_alerts_near(self, stats: DataFrame) -> DataFrame:
        """Return stored alerts that may cover an event time in `stats`: those starting in its period or the previous one."""
        period = period_start("event_time", self._seconds)
        periods = stats.select(
            F.explode(F.array(period, add_seconds(period, -self._seconds))).alias(
                "period"
            )
        )
        period_bounds = F.explode(
            F.array("period", add_seconds("period", self._seconds))
        ).alias("window_start")
        stored_alerts = self._alerts.read_near(
            periods.select(period_bounds), "window_start", self._seconds
        ).select(*_ALERT_KEY)
        starts_in_period = period_start("window_start", self._seconds) == F.col(
            "period"
        )
        return stored_alerts.join(periods.distinct(), starts_in_period, "left_semi")

    def _with_evidence(self, alerts: DataFrame) -> DataFrame:
        """Add the stored reading statistics for each alert's window, aggregating once per distinct window."""
        windows = alerts.select(*WINDOW_COLUMNS).distinct()
        bounds = windows.select(F.explode(F.array(*WINDOW_COLUMNS)).alias("event_time"))
        stats = self._instants.read_near(bounds, "event_time", self._seconds)
        periods = F.explode(
            F.sequence(
                *(period_index(bound, self._seconds) for bound in WINDOW_COLUMNS)
            )
        )
        matched_stats = SkewAwareLookup(
            windows.withColumn("period", periods), ["period"]
        ).join(
            stats.withColumn("period", period_index("event_time", self._seconds)),
            F.expr("event_time >= window_start AND event_time < window_end"),
        )
        return alerts.join(
            _merge_stats(matched_stats, "window_start"), "window_start", "left"
        )


@job
def stream_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw sensor readings in the window of each alert on the alert stream.

    Returns one row per one-minute window and code with readings: the count and the min/max temperature and humidity.
    """
    evidence_job = AlertEvidenceJob(spark, new_scratch_path(spark, "evidence"))
    evidence_job.start(
        open_alert_topic(data_dir), sensor_topic(data_dir), RunConfig.fresh(spark)
    ).awaitTermination()
    return evidence_job.read()
