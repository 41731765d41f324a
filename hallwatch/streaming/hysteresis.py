"""Per-sensor heat alarms with hysteresis: two thresholds keep a sensor near the limit from flapping.

The alarm state depends only on the latest reading outside the band between the thresholds. The state
machine can therefore be expressed as two cumulative scans, which spread a high-volume sensor across many
tasks, whereas a per-key stateful function would process it in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import with_reading
from hallwatch.functions.measures import has_valid_temperature
from hallwatch.functions.times import add_seconds, utc_day
from hallwatch.operators.latest import last_per_key
from hallwatch.operators.ordered import (
    OrderedRows,
    WindowFrame,
    nearest_non_null,
    total,
)
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.topics import Source, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.runs import RunConfig

_ALARM_SCHEMA = (
    "sensor_id STRING, alarm_no BIGINT, raised_at TIMESTAMP, cleared_at TIMESTAMP,"
    " reading_count BIGINT, peak_temperature DOUBLE"
)
_STATE_SCHEMA = "sensor_id STRING, alarm_no BIGINT, seen_until TIMESTAMP, on_since TIMESTAMP, late_count BIGINT"
_RECENT_SCHEMA = "sensor_id STRING, temperature DOUBLE, event_time TIMESTAMP, partition_id BIGINT, msg_offset BIGINT"
_ORDER_COLUMNS = ("event_time", "partition_id", "msg_offset")


class HeatAlarmJob:
    """Raises an alarm at or above `raise_at` degrees and clears it at or below `clear_at`.

    Each sensor has its own watermark, `delay` seconds behind its latest event time from earlier batches. Readings at
    or after the watermark may arrive out of order, so they are buffered raw and re-evaluated whenever alarms are read.
    Older readings are finalized: `path` stores their alarms and, per sensor, the latest alarm's number and its start
    time if still active. Readings that arrive behind the watermark are dropped and counted in `late_counts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raise_at: float = 40,
        clear_at: float = 38,
        delay: int = DEFAULT_WINDOW_CONFIG.delay,
    ):
        if clear_at >= raise_at:
            raise ValueError("an alarm must clear below the temperature that raises it")
        self._spark = spark
        self._raise_at = raise_at
        self._clear_at = clear_at
        self._delay = delay
        self._alarms = Table(
            spark,
            f"{path}/alarms",
            _ALARM_SCHEMA,
            utc_day("raised_at"),
            _merge_alarm_parts,
        )
        self._state = Table(
            spark, f"{path}/state", _STATE_SCHEMA, merge=_get_latest_states
        )
        self._recent = Table(
            spark, f"{path}/recent", _RECENT_SCHEMA, merge=self._unsettled
        )

    def read(self) -> DataFrame:
        """Return all alarms so far, including provisional ones from buffered readings."""
        provisional = self._numbered_cycles(materialize(self._recent.read())).filter(
            "raised_at IS NOT NULL"
        )
        return _merge_alarm_parts(
            self._alarms.read().unionByName(provisional, allowMissingColumns=True)
        )

    def late_counts(self) -> DataFrame:
        """Return the number of dropped late readings for each sensor that has any."""
        return (
            self._state.read()
            .filter("late_count > 0")
            .select("sensor_id", "late_count")
        )

    def start(self, source: Source, run: RunConfig) -> StreamingQuery:
        readings = with_reading(source.stream(self._spark)).filter(
            has_valid_temperature()
        )
        return run.each_batch(
            readings.select("sensor_id", "temperature", *_ORDER_COLUMNS), self._apply
        )

    def _apply(self, batch: DataFrame, load_id: LoadId) -> None:
        # Write each table before the tables it is derived from, so a failed batch can be retried safely.
        if self._recent.has_applied(load_id):
            return
        buffered = self._recent.read()
        batch = materialize(self._with_is_behind(batch, buffered))
        candidates = (
            batch.filter("NOT is_behind").drop("is_behind").unionByName(buffered)
        )
        cycles = materialize(
            self._numbered_cycles(
                self._with_is_behind(candidates, candidates).filter("is_behind")
            )
        )
        self._alarms.append(cycles.filter("raised_at IS NOT NULL"), load_id)
        states = cycles.withColumn(
            "on_since", F.when(F.isnull("cleared_at"), F.col("raised_at"))
        )
        late_readings = batch.filter("is_behind").select(
            "sensor_id", F.lit(1).alias("late_count")
        )
        self._state.append(
            _get_latest_states(
                states.unionByName(late_readings, allowMissingColumns=True)
            ),
            load_id,
        )
        self._recent.append(
            self._unsettled(batch.filter("NOT is_behind").drop("is_behind")), load_id
        )

    def _with_is_behind(
        self, readings: DataFrame, reference_df: DataFrame
    ) -> DataFrame:
        """Flag readings older than their sensor's watermark: its latest event time in `reference_df` minus the delay."""
        watermarks = reference_df.groupBy("sensor_id").agg(
            add_seconds(F.max("event_time"), -self._delay).alias("limit")
        )
        joined = SkewAwareLookup(watermarks, ["sensor_id"]).join(readings, how="left")
        return joined.withColumn(
            "is_behind", (F.col("event_time") < F.col("limit")).eqNullSafe(True)
        ).drop("limit")

    def _unsettled(self, readings: DataFrame) -> DataFrame:
        return (
            self._with_is_behind(readings, readings)
            .filter("NOT is_behind")
            .drop("is_behind")
        )

    def _numbered_cycles(self, readings: DataFrame) -> DataFrame:
        """Compute `_cycles`, carrying over alarm numbers and start times from the finalized state."""
        state_lookup = SkewAwareLookup(
            self._state.read().select("sensor_id", "alarm_no", "on_since"),
            ["sensor_id"],
        )
        alarm_columns = {
            "alarm_no": F.zeroifnull("alarm_no") + F.col("new_alarms"),
            "raised_at": F.coalesce("raised_at", "on_since"),
        }
        return self._cycles(
            materialize(state_lookup.join(readings, how="left"))
        ).withColumns(alarm_columns)

    def _cycles(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings per cycle (an alarm and the inactive period after it). `new_alarms` is 0 if it began earlier."""
        temperature = F.col("temperature")
        event_time = F.col("event_time")
        threshold_state = F.when(temperature >= self._raise_at, True).when(
            temperature <= self._clear_at, False
        )
        was_active = F.coalesce("last_verdict", F.isnotnull("on_since"))
        is_active = F.coalesce(threshold_state, was_active)
        return (
            OrderedRows.of(readings, ["sensor_id"], _ORDER_COLUMNS)
            .scan(last_verdict=nearest_non_null(threshold_state, WindowFrame.BEFORE))
            .scan(
                new_alarms=total(
                    (is_active & ~was_active).cast("int"), WindowFrame.UP_TO
                )
            )
            .result()
            .groupBy("sensor_id", "new_alarms", "alarm_no", "on_since")
            .agg(
                F.min(F.when(is_active & ~was_active, event_time)).alias("raised_at"),
                F.min(F.when(was_active & ~is_active, event_time)).alias("cleared_at"),
                F.count_if(is_active).alias("reading_count"),
                F.max(F.when(is_active, temperature)).alias("peak_temperature"),
                F.max(event_time).alias("seen_until"),
            )
        )


def _merge_alarm_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sensor_id", "alarm_no").agg(
        F.min("raised_at").alias("raised_at"),
        F.max("cleared_at").alias("cleared_at"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak_temperature").alias("peak_temperature"),
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    late_count = F.sum("late_count").alias("late_count")
    return last_per_key(
        states, ["sensor_id"], ["alarm_no", "seen_until"], ["on_since"], late_count
    )


@job
def stream_heat_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a heat alarm per sensor at 40 degrees and clear it only at 38.

    Returns one row per alarm, numbered per sensor, with the reading count and peak temperature while it was active.
    `cleared_at` is null if the alarm is still active.
    """
    alarm_job = HeatAlarmJob(spark, new_scratch_path(spark, "heat"))
    alarm_job.start(sensor_topic(data_dir), RunConfig.fresh(spark)).awaitTermination()
    return alarm_job.read()
