"""Tables maintained incrementally from a topic.

Each batch is reduced to one row per key and appended to the table, which is the job's only state, so a batch
writes only its changes. Merge results do not depend on batch boundaries, so late messages are never dropped.
Writes are idempotent: a batch that is retried after a failure is applied once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import READING_COLUMNS, decode_valid_alerts, with_reading
from hallwatch.functions.measures import has_sensor_and_time
from hallwatch.functions.times import SECONDS_PER_MINUTE, period_index, utc_day
from hallwatch.operators.latest import first_per_key, last_per_key
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    SUMS_SCHEMA,
    WindowConfig,
    merge_sum_aggs,
    averages_from_sums,
    aggregate_by_window,
    partial_sum_aggs,
)
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import DELIVERY_ORDER, SCHEMAS, read_table
from hallwatch.sources.topics import Source, open_alert_topic, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.runs import RunConfig

_DELIVERY_SCHEMA = "broker_time TIMESTAMP, partition_id BIGINT, msg_offset BIGINT"
_ALERT_KEY = ("window_start", "window_end", "code")
_READING_KEY = ("sensor_id", "event_time")


def _merge_latest_readings(rows: DataFrame) -> DataFrame:
    message_count = F.sum("message_count").alias("message_count")
    return last_per_key(
        rows,
        ["sensor_id"],
        ["event_time", *DELIVERY_ORDER],
        ["temperature", "humidity"],
        message_count,
    )


def open_latest_state_table(spark: SparkSession, path: str) -> Table:
    """Open the table that holds the latest reading for each sensor."""
    schema = (
        "sensor_id STRING, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE,"
        f" message_count BIGINT, {_DELIVERY_SCHEMA}"
    )
    return Table(spark, path, schema, merge=_merge_latest_readings)


def read_latest_readings(table: Table) -> DataFrame:
    """Return the current contents of the latest-state table."""
    return table.read().drop(*DELIVERY_ORDER)


def start_latest_state(
    spark: SparkSession, source: Source, table: Table, run: RunConfig
) -> StreamingQuery:
    """Upsert each sensor's latest reading by event time. An older reading that arrives late is only counted."""
    readings = with_reading(source.stream(spark)).filter(has_sensor_and_time())
    counted_df = readings.select(
        *READING_COLUMNS, *DELIVERY_ORDER, F.lit(1).alias("message_count")
    )
    return run.each_batch(
        counted_df,
        lambda batch_df, load_id: table.append(
            _merge_latest_readings(batch_df), load_id
        ),
    )


def _merge_latest_alerts(rows: DataFrame) -> DataFrame:
    history_aggs = [
        F.sum("copy_count").alias("copy_count"),
        F.min("first_published").alias("first_published"),
    ]
    return last_per_key(
        rows, _ALERT_KEY, DELIVERY_ORDER, ["t_avg", "h_avg", "message"], *history_aggs
    )


def open_alert_store_table(spark: SparkSession, path: str) -> Table:
    """Open the table of each alert's last published values. Alert volume is low, so it is partitioned by month."""
    schema = (
        "window_start TIMESTAMP, window_end TIMESTAMP, code STRING, t_avg DOUBLE, h_avg DOUBLE, message STRING,"
        f" copy_count BIGINT, first_published TIMESTAMP, {_DELIVERY_SCHEMA}"
    )
    return Table(
        spark,
        path,
        schema,
        F.trunc(utc_day("window_start"), "month"),
        _merge_latest_alerts,
    )


def read_stored_alerts(table: Table) -> DataFrame:
    """Return the current contents of the alert store table."""
    return (
        table.read()
        .withColumnRenamed("broker_time", "last_published")
        .drop(*DELIVERY_ORDER)
    )


def start_alert_store(
    spark: SparkSession, source: Source, table: Table, run: RunConfig
) -> StreamingQuery:
    """Upsert alerts by window and code, deduplicating those that reruns publish again."""
    alerts = decode_valid_alerts(source.stream(spark)).drop("payload")
    counted_df = alerts.withColumns(
        {"copy_count": F.lit(1), "first_published": F.col("broker_time")}
    )
    return run.each_batch(
        counted_df,
        lambda batch_df, load_id: table.append(_merge_latest_alerts(batch_df), load_id),
    )


def _merge_room_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("room_id", "window_start").agg(*merge_sum_aggs())


def open_room_dashboard_table(spark: SparkSession, path: str) -> Table:
    """Open the table of running sums per room and window."""
    schema = f"room_id BIGINT, window_start TIMESTAMP, {SUMS_SCHEMA}"
    return Table(spark, path, schema, utc_day("window_start"), _merge_room_sums)


def room_board(table: Table) -> DataFrame:
    """Return the current averages per room and window from the room dashboard table."""
    return table.read().select(
        "room_id", "window_start", "reading_count", *averages_from_sums()
    )


def start_room_dashboard(
    spark: SparkSession,
    source: Source,
    sensors: DataFrame,
    table: Table,
    run: RunConfig,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Update each room's window aggregates as readings arrive. Unmatched readings are grouped under a null room."""
    room_lookup = SkewAwareLookup(sensors.select("sensor_id", "room_id"), ["sensor_id"])

    def append_partial_sums(readings: DataFrame, load_id: LoadId) -> None:
        table.append(
            aggregate_by_window(
                room_lookup.join(readings, how="left"),
                partial_sum_aggs(),
                ["room_id"],
                window_config,
            ),
            load_id,
        )

    return run.each_batch(
        with_reading(source.stream(spark)).select(*READING_COLUMNS, *DELIVERY_ORDER),
        append_partial_sums,
    )


def open_archive_table(spark: SparkSession, path: str) -> Table:
    """Open the reading archive, partitioned by event date with a separate partition for null event times."""
    return Table(
        spark,
        path,
        SCHEMAS["readings"],
        F.coalesce(utc_day("event_time").cast("string"), F.lit("undated")),
    )


def create_archive_copy(spark: SparkSession, data_dir: str) -> Table:
    """Copy the site's `readings` to a new archive table in shared storage, for jobs that modify the archive."""
    archive = open_archive_table(spark, new_scratch_path(spark, "archive"))
    archive.append(read_table(spark, data_dir, "readings"), LoadId("initial"))
    return archive


def start_archiving(
    spark: SparkSession, source: Source, archive: Table, run: RunConfig
) -> StreamingQuery:
    """Insert the first message for each sensor and event time that is not yet archived.

    Only archive rows in the minutes covered by the batch are checked for existing keys.
    """

    def insert_new_readings(batch_df: DataFrame, load_id: LoadId) -> None:
        deduped_df = materialize(
            first_per_key(
                batch_df, _READING_KEY, DELIVERY_ORDER, ["temperature", "humidity"]
            )
        )
        minute = period_index("event_time", SECONDS_PER_MINUTE).alias("minute")
        candidates_df = archive.read_near(deduped_df, "event_time").select(
            "reading_id", *_READING_KEY, minute
        )
        overlapping_df = SkewAwareLookup(
            deduped_df.select(minute).distinct(), ["minute"]
        ).join(candidates_df, how="left_semi")
        # The archive may hold any number of rows per key, so deduplicate its keys before the join shuffles them.
        existing_keys = overlapping_df.select(*_READING_KEY).distinct()
        new_df = deduped_df.join(existing_keys, list(_READING_KEY), "left_anti")
        metadata_columns = {
            "reading_id": F.lit(None).cast("bigint"),
            "arrived_at": F.col("broker_time"),
        }
        archive.append(new_df.withColumns(metadata_columns), load_id)

    readings = with_reading(source.stream(spark)).filter(has_sensor_and_time())
    return run.each_batch(
        readings.select(*READING_COLUMNS, *DELIVERY_ORDER), insert_new_readings
    )


@job
def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each sensor's current reading from the sensor stream.

    One row per sensor: its latest reading by event time and the number of messages it has sent.
    """
    table = open_latest_state_table(spark, new_scratch_path(spark, "latest-state"))
    start_latest_state(
        spark, sensor_topic(data_dir), table, RunConfig.fresh(spark)
    ).awaitTermination()
    return read_latest_readings(table)


@job
def alert_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert topic, where reruns republish alerts, into a table of distinct alerts.

    One row per window and code: the values of its last message, the number of copies, and when it was first and
    last published.
    """
    table = open_alert_store_table(spark, new_scratch_path(spark, "alert-store"))
    start_alert_store(
        spark, open_alert_topic(data_dir), table, RunConfig.fresh(spark)
    ).awaitTermination()
    return read_stored_alerts(table)


@job
def stream_room_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table behind the room climate dashboard, without waiting for windows to close.

    One row per room and window, with its reading count and running averages.
    """
    table = open_room_dashboard_table(spark, new_scratch_path(spark, "room-board"))
    sensors = read_table(spark, data_dir, "sensors")
    start_room_dashboard(
        spark, sensor_topic(data_dir), sensors, table, RunConfig.fresh(spark)
    ).awaitTermination()
    return room_board(table)


@job
def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new readings from the sensor topic into a copy of the reading archive and return the result.

    A reading is new if no row has its sensor and event time. Inserted rows have a null `reading_id` and use their
    broker time as `arrived_at`.
    """
    archive = create_archive_copy(spark, data_dir)
    start_archiving(
        spark, sensor_topic(data_dir), archive, RunConfig.fresh(spark)
    ).awaitTermination()
    return archive.read()
