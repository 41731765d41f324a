"""Build a table of per-room incidents from the raw sensor topic.

The first query parses each message once and routes it to the valid readings or the quarantine. The second
deduplicates the valid readings to their latest version, averages them per room and window, and merges the closed
windows that trigger an alert code into the incident table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import rejection_reason, with_reading
from hallwatch.functions.times import utc_day
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.ordered import OrderedRows
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.spans import with_chain_number
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WINDOW_COLUMNS,
    WindowConfig,
    average_aggs,
)
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import DELIVERY_ORDER, read_table
from hallwatch.sources.topics import Source, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.decoding import VALIDATED_SCHEMA, route_by_reason, quarantined
from hallwatch.streaming.runs import RunConfig, await_all

_INCIDENT_SCHEMA = (
    "room_id BIGINT, code STRING, incident_start TIMESTAMP, incident_end TIMESTAMP,"
    " window_count BIGINT, t_max DOUBLE, h_max DOUBLE"
)
_ROOM_CODE_KEY = ["room_id", "code"]


def _merge_incident_parts(pieces: DataFrame) -> DataFrame:
    max_aggs = (F.max(name).alias(name) for name in ("incident_end", "t_max", "h_max"))
    return pieces.groupBy(*_ROOM_CODE_KEY, "incident_start").agg(
        F.sum("window_count").alias("window_count"), *max_aggs
    )


def compute_corrected_room_windows(
    readings: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute per-room averages for closed windows, using the latest reading for each sensor and event time.

    Deduplication uses an aggregation, so large numbers of resent messages are reduced before the shuffle.
    """
    time_keys = windowing.pane_of("event_time"), F.unix_micros("event_time").alias(
        "event_micros"
    )
    versions = windowing.watermarked(readings).groupBy(
        *time_keys, "room_id", "sensor_id"
    )
    deduplicated = versions.agg(
        F.max(F.struct(*DELIVERY_ORDER, "temperature", "humidity")).alias("last")
    )
    room_windows = deduplicated.select("pane", "room_id", "last.*").groupBy(
        "room_id", windowing.of("pane")
    )
    return windowing.closed(room_windows.agg(*average_aggs()))


class RoomIncidentJob:
    """Maintains the incident table and the quarantined messages under `path`.

    An incident is a sequence of overlapping or adjacent windows in one room that trigger the same code. It appears
    once its first window closes and is then extended in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._messages = f"{path}/messages"
        self._table = Table(
            spark,
            f"{path}/incidents",
            _INCIDENT_SCHEMA,
            utc_day("incident_start"),
            _merge_incident_parts,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return rejected messages with their payload and reason (`no_room` if the sensor has no registered room)."""
        return quarantined(self._spark, self._messages)

    def follow(
        self,
        source: Source,
        sensors: DataFrame,
        rules: RuleMatcher,
        run: RunConfig,
        windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    ) -> None:
        """Process all available messages or, if `run` has a trigger interval, keep running until a query fails."""
        validation_query = self._start_filing(source, sensors, run.part("messages"))
        try:
            if run.interval_seconds is None:
                validation_query.awaitTermination()
            await_all(
                validation_query,
                self._start_judging(rules, run.part("incidents"), windowing),
            )
        finally:
            validation_query.stop()

    def _start_filing(
        self, source: Source, sensors: DataFrame, run: RunConfig
    ) -> StreamingQuery:
        room_lookup = SkewAwareLookup(
            sensors.select("sensor_id", "room_id"), ["sensor_id"]
        )
        enriched = room_lookup.join(
            with_reading(source.stream(self._spark)), how="left"
        )
        reason = F.coalesce(rejection_reason(), F.when(F.isnull("room_id"), "no_room"))
        return route_by_reason(enriched, reason, self._messages, run)

    def _start_judging(
        self, rules: RuleMatcher, run: RunConfig, windowing: WindowConfig
    ) -> StreamingQuery:
        def update_incidents(windows: DataFrame, load_id: LoadId) -> None:
            # Even a replayed batch must be computed, because that is what commits the aggregation state.
            alerts = materialize(rules.with_code(materialize(windows)))
            if not self._table.has_applied(load_id) and not alerts.isEmpty():
                self._table.append(self._pieces(alerts), load_id)

        validated = self._spark.readStream.schema(
            f"room_id BIGINT, {VALIDATED_SCHEMA}"
        ).parquet(self._messages)
        return run.each_batch(
            compute_corrected_room_windows(
                validated.filter("output = 'readings'"), windowing
            ),
            update_incidents,
        )

    def _pieces(self, alerts: DataFrame) -> DataFrame:
        """Build the batch's partial incidents. Windows close in order, so only the latest incident per room and code can grow."""
        window_groups = with_chain_number(
            OrderedRows.of(alerts, _ROOM_CODE_KEY, ["window_start"]), *WINDOW_COLUMNS
        ).groupBy(*_ROOM_CODE_KEY, "chain_no")
        partial_incidents = window_groups.agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.count("*").alias("window_count"),
            F.max("t_avg").alias("t_max"),
            F.max("h_avg").alias("h_max"),
        )
        (min_start_micros,) = alerts.agg(F.unix_micros(F.min("window_start"))).first()
        existing_start = F.when(
            F.col("incident_start") <= F.col("open_until"), F.col("open_since")
        )
        joined = partial_incidents.join(
            self._open_at(F.timestamp_micros(F.lit(min_start_micros))),
            _ROOM_CODE_KEY,
            "left",
        )
        return joined.withColumn(
            "incident_start", F.coalesce(existing_start, "incident_start")
        )

    def _open_at(self, timestamp: Column) -> DataFrame:
        open_incidents = (
            self._table.read_unmerged()
            .filter(F.col("incident_end") >= timestamp)
            .groupBy(*_ROOM_CODE_KEY)
        )
        return open_incidents.agg(
            F.max("incident_start").alias("open_since"),
            F.max("incident_end").alias("open_until"),
        )


@job
def room_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-room incidents in the raw sensor stream, quarantining invalid messages and applying corrections.

    Returns one row per room, code and contiguous sequence of closed windows that trigger the code, with its time
    range, window count and maximum window averages.
    """
    incident_job = RoomIncidentJob(spark, new_scratch_path(spark, "incidents"))
    sensors = read_table(spark, data_dir, "sensors")
    incident_job.follow(
        sensor_topic(data_dir),
        sensors,
        load_site_rules(spark, data_dir),
        RunConfig.fresh(spark, large_state=True),
    )
    return incident_job.read()
