"""Detect sensors that have stopped reporting, which threshold rules cannot do.

The job sessionizes each sensor's readings. A session is followed by a silence once a later session exists
or the watermark, which is shared by all sensors, has passed it. Each batch updates the open sessions of the
sensors it contains; finalized sessions can no longer change and are partitioned by the day reporting resumed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import with_reading
from hallwatch.functions.measures import has_sensor_and_time
from hallwatch.functions.times import (
    SECONDS_PER_MINUTE,
    period_index,
    add_seconds,
    utc_day,
)
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.spans import with_chain_number
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.topics import Source, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.runs import RunConfig

_OPEN_PARTITION = "open"


def _is_finalized() -> Column:
    return (F.col("resumed_at") <= F.col("watermark")).eqNullSafe(True)


def _drop_superseded_sessions(spells: DataFrame) -> DataFrame:
    """Keep all finalized sessions and the latest revision of each sensor's open sessions."""
    is_current = F.col("revision") == F.max("revision").over(
        Window.partitionBy("sensor_id")
    )
    current_df = (
        spells.filter(~_is_finalized())
        .withColumn("is_current", is_current)
        .filter("is_current")
    )
    return spells.filter(_is_finalized()).union(current_df.drop("is_current"))


def open_session_table(spark: SparkSession, path: str) -> Table:
    """Open the table of reporting sessions, each with the watermark and `revision` of the batch that wrote it."""
    schema = (
        "sensor_id STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, resumed_at TIMESTAMP,"
        " watermark TIMESTAMP, revision BIGINT"
    )
    finalized_day = F.when(_is_finalized(), utc_day("resumed_at").cast("string"))
    return Table(
        spark,
        path,
        schema,
        finalized_day.otherwise(_OPEN_PARTITION),
        _drop_superseded_sessions,
    )


def _get_running_max(table: Table, column: str) -> Column:
    """Return the maximum of `column` as a scalar subquery.

    Every batch with an on-time reading leaves an open session, so only the open partition needs to be read.
    """
    return table.read_unmerged([_OPEN_PARTITION]).agg(F.max(column)).scalar()


def silences(table: Table, gap_seconds: int = SECONDS_PER_MINUTE) -> DataFrame:
    """Return the start and end of each silence in the session table. The end is null for an ongoing silence."""
    is_overdue = _get_running_max(table, "watermark") > add_seconds(
        "last_seen", gap_seconds
    )
    return (
        table.read()
        .filter(F.isnotnull("resumed_at") | is_overdue)
        .select("sensor_id", "last_seen", "resumed_at")
    )


def _extend_open_sessions(
    table: Table, readings: DataFrame, gap_seconds: int, delay_seconds: int
) -> DataFrame:
    """Merge a batch's readings into its sensors' open sessions, dropping readings older than the watermark."""
    watermark = _get_running_max(table, "watermark")
    bounds_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        # A period is only as long as the gap and cannot contain a silence, so its first and last readings suffice.
        period = period_index("first_seen", gap_seconds).alias("period")
        return materialize(df.groupBy("sensor_id", period).agg(*bounds_aggs))

    on_time_df = readings.filter(~(F.col("event_time") < watermark).eqNullSafe(True))
    batch_periods = aggregate_by_period(
        on_time_df.withColumns(
            {"first_seen": F.col("event_time"), "last_seen": F.col("event_time")}
        )
    )
    open_sessions = table.read([_OPEN_PARTITION]).join(
        batch_periods.select("sensor_id").distinct(), "sensor_id", "left_semi"
    )
    merged_periods = aggregate_by_period(
        batch_periods.unionByName(open_sessions, allowMissingColumns=True)
    )
    ordered = OrderedRows.of(merged_periods, ["sensor_id"], ["period"]).scan(
        next_seen=nearest_non_null("first_seen", WindowFrame.AFTER)
    )
    batch_watermark = batch_periods.agg(
        add_seconds(F.max("last_seen"), -delay_seconds)
    ).scalar()
    return (
        with_chain_number(ordered, "first_seen", "last_seen", gap_seconds)
        .groupBy("sensor_id", "chain_no")
        .agg(*bounds_aggs, F.max_by("next_seen", "period").alias("resumed_at"))
        .withColumn("watermark", F.greatest(watermark, batch_watermark))
        .withColumn("revision", F.zeroifnull(_get_running_max(table, "revision")) + 1)
    )


def start_silence_monitor(
    spark: SparkSession,
    source: Source,
    table: Table,
    run: RunConfig,
    gap_seconds: int = SECONDS_PER_MINUTE,
    delay_seconds: int = DEFAULT_WINDOW_CONFIG.delay,
) -> StreamingQuery:
    """Start a query that maintains the session table, from which `silences` reads gaps longer than `gap_seconds`."""

    def update_sessions(readings: DataFrame, load_id: LoadId) -> None:
        if not table.has_applied(load_id):
            table.append(
                _extend_open_sessions(table, readings, gap_seconds, delay_seconds),
                load_id,
            )

    readings = with_reading(source.stream(spark)).filter(has_sensor_and_time())
    return run.each_batch(readings.select("sensor_id", "event_time"), update_sessions)


@job
def stream_sensor_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time a sensor went more than a minute without reporting, even if it has not resumed yet.

    One row per silence, from `last_seen` until `resumed_at`, which is null while the silence is ongoing.
    """
    table = open_session_table(spark, new_scratch_path(spark, "spells"))
    start_silence_monitor(
        spark, sensor_topic(data_dir), table, RunConfig.fresh(spark)
    ).awaitTermination()
    return silences(table)
