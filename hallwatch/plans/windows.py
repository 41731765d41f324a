"""Sliding windows over the reading archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.times import SECONDS_PER_DAY, add_seconds, utc_day
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    SUMS_SCHEMA,
    WINDOW_COLUMNS,
    WindowConfig,
    merge_sum_aggs,
    averages_from_sums,
    explode_windows,
    aggregate_by_window,
    partial_sum_aggs,
    compute_window_averages,
)
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import read_table
from hallwatch.storage import new_scratch_path

_EPOCH = date(1970, 1, 1)


def assign_windows(
    readings: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return one row per reading and window that contains it."""
    return explode_windows(readings, windowing).select(
        "reading_id", *WINDOW_COLUMNS, "sensor_id", "event_time"
    )


def open_sensor_window_table(spark: SparkSession, path: str) -> Table:
    """Open the table of sums per sensor and window, which also tracks each row's first and last load date."""
    schema = f"sensor_id STRING, window_start TIMESTAMP, {SUMS_SCHEMA}, first_load DATE, last_load DATE"
    return Table(spark, path, schema, utc_day("window_start"))


def load_day(
    table: Table,
    readings: DataFrame,
    day: date,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Idempotently upsert the readings that arrived on the UTC `day` into a table from `open_sensor_window_table`."""

    def merge_window_sums(df: DataFrame) -> DataFrame:
        load_date_aggs = [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        return df.groupBy("sensor_id", "window_start").agg(
            *merge_sum_aggs(), *load_date_aggs
        )

    # A range predicate on the raw column is pushed down to the scan, which then skips files from other days.
    day_start = F.timestamp_seconds(F.lit((day - _EPOCH).days * SECONDS_PER_DAY))
    arrived_on_day = (F.col("arrived_at") >= day_start) & (
        F.col("arrived_at") < add_seconds(day_start, SECONDS_PER_DAY)
    )
    updates = aggregate_by_window(
        readings.filter(arrived_on_day & F.isnotnull("sensor_id")),
        partial_sum_aggs(),
        ["sensor_id"],
        windowing,
    )
    updates = updates.drop("window_end").withColumns(
        {"first_load": F.lit(day), "last_load": F.lit(day)}
    )
    table.upsert(updates, merge_window_sums, LoadId(f"arrivals-{day}"))


@job
def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which readings contribute to each window average.

    Returns two rows per archived reading with an event time, one for each window that contains it.
    """
    return assign_windows(read_table(spark, data_dir, "readings"))


@job
def sliding_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages over the alert job's sliding windows for the whole archive, including late readings.

    Returns one row per non-empty window, with the reading count and the mean of both measures rounded to one decimal.
    Out-of-range values are included, as they are in the alert job.
    """
    return compute_window_averages(read_table(spark, data_dir, "readings"))


@job
def window_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-sensor window averages incrementally by arrival day, so that late readings update earlier windows.

    Returns one row per sensor and window, with the first and last load dates that contributed to it.
    """
    readings = read_table(spark, data_dir, "readings")
    table = open_sensor_window_table(spark, new_scratch_path(spark, "sensor-windows"))
    for (day,) in sorted(readings.select(utc_day("arrived_at")).distinct().collect()):
        load_day(table, readings, day)
    columns = [
        "sensor_id",
        "window_start",
        "reading_count",
        *averages_from_sums(),
        "first_load",
        "last_load",
    ]
    return table.read().select(*columns)
