"""Deduplicate, roll up, resample, compress, smooth and republish the reading archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.codec import (
    READING_COLUMNS,
    encode_reading_payload,
    with_reading,
)
from hallwatch.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    has_sensor_and_time,
)
from hallwatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from hallwatch.operators.latest import last_per_key
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.recurrence import with_recurrence
from hallwatch.operators.series import READING_ORDER, select_valid_temperatures
from hallwatch.operators.skew import find_hot_keys, repartition_for_sort
from hallwatch.operators.thinning import apply_deadband
from hallwatch.operators.windows import (
    merge_sum_aggs,
    mean_from_sums,
    measure_sum_terms,
)
from hallwatch.sinks.folders import LoadId
from hallwatch.sources.tables import read_table
from hallwatch.sources.topics import FolderTopic, Sink
from hallwatch.storage import new_scratch_path

_MEASURES = {"t": ("temperature", TEMPERATURE_RANGE), "h": ("humidity", HUMIDITY_RANGE)}
_MIN_MAX_AGGS = {"t_min": F.min, "t_max": F.max, "h_min": F.min, "h_max": F.max}
_GRAIN_SECONDS = {
    "minute": SECONDS_PER_MINUTE,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
}


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the last reading to arrive per sensor and event time, with its copy count and a conflict flag.

    Most readings have no duplicates, so map-side aggregation would only double their width. Rows are therefore
    shuffled unaggregated, except for hot event times that a first pass over a few columns finds too large for one task.
    """

    def has_conflict(measure: str) -> Column:
        return ~F.equal_null(F.min(measure), F.max(measure)) | F.count(measure).between(
            1, F.count("*") - 1
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(
            df,
            ["event_time", "sensor_id"],
            ["arrived_at", "reading_id"],
            ["temperature", "humidity"],
            F.count("*").alias("copy_count"),
            (has_conflict("temperature") | has_conflict("humidity")).alias(
                "conflicting"
            ),
        ).select(
            "sensor_id",
            "event_time",
            "reading_id",
            "temperature",
            "humidity",
            "copy_count",
            "conflicting",
        )

    keyed_readings = readings.filter(has_sensor_and_time())
    hot_keys = find_hot_keys(
        keyed_readings, ["event_time"], ["sensor_id", "reading_id"]
    )
    if not hot_keys:
        return deduplicate(
            repartition_for_sort(keyed_readings, hot_keys.keys, hot_keys.table_rows)
        )
    non_hot_count = hot_keys.table_rows - sum(hot_keys.sizes.values())
    non_hot_readings = repartition_for_sort(
        keyed_readings.filter(~hot_keys.holds_row()), hot_keys.keys, non_hot_count
    )
    return deduplicate(non_hot_readings).unionByName(
        deduplicate(keyed_readings.filter(hot_keys.holds_row()))
    )


def write_rollups(readings: DataFrame, path: str) -> DataFrame:
    """Write count, min, max and mean per sensor and period to `path/grain=minute`, `hour` and `day`; return all grains.

    Out-of-range measures are ignored. Each table stores its partial sums and each coarser grain is aggregated from
    the previous grain's output, so the raw readings are scanned and shuffled only once.
    """
    agg_inputs = {"period_start": F.col("event_time"), "reading_count": F.lit(1)}
    for prefix, (measure, valid_range) in _MEASURES.items():
        value = F.when(F.col(measure).between(*valid_range), F.col(measure))
        agg_inputs |= {
            **measure_sum_terms(prefix, value),
            f"{prefix}_min": value,
            f"{prefix}_max": value,
        }
    min_max_aggs = [
        agg_func(name).alias(name) for name, agg_func in _MIN_MAX_AGGS.items()
    ]
    means = {f"{prefix}_mean": mean_from_sums(prefix) for prefix in _MEASURES}

    spark = readings.sparkSession
    source = readings.filter(has_sensor_and_time()).withColumns(agg_inputs)
    for grain, seconds in _GRAIN_SECONDS.items():
        grouped = source.groupBy(
            "sensor_id", period_start("period_start", seconds).alias("period_start")
        )
        rollup = grouped.agg(*merge_sum_aggs(), *min_max_aggs).withColumns(means)
        rollup.write.parquet(f"{path}/grain={grain}")
        source = spark.read.schema(rollup.schema).parquet(f"{path}/grain={grain}")
    stored = spark.read.schema(f"{source.schema.toDDL()}, grain STRING").parquet(path)
    stat_columns = [
        f"{prefix}_{stat}" for prefix in _MEASURES for stat in ("min", "mean", "max")
    ]
    return stored.select(
        "grain", "sensor_id", "period_start", "reading_count", *stat_columns
    )


def resample(
    readings: DataFrame,
    step_seconds: int = 10,
    max_gap_seconds: int = SECONDS_PER_MINUTE,
) -> DataFrame:
    """Resample each sensor's temperature at multiples of `step_seconds`, linearly interpolating across short gaps."""
    points = (
        select_valid_temperatures(readings)
        .groupBy("sensor_id", F.unix_micros("event_time").alias("time"))
        .agg(F.avg("temperature").alias("value"))
    )
    segments = OrderedRows.of(points, ["sensor_id"], ["time"]).scan(
        next_time=nearest_non_null("time", WindowFrame.AFTER),
        next_value=nearest_non_null("value", WindowFrame.AFTER),
    )
    time, next_time, value, next_value, grid = map(
        F.col, ("time", "next_time", "value", "next_value", "grid")
    )
    step = F.lit(step_seconds * MICROS_PER_SECOND).cast("bigint")
    grid_start = time + F.pmod(-time, step)
    grid_end = F.when(
        next_time - time <= max_gap_seconds * MICROS_PER_SECOND, next_time - 1
    ).otherwise(time)
    interpolated_value = value + (next_value - value) * (grid - time) / (
        next_time - time
    )
    return (
        segments.result()
        .withColumn(
            "grid",
            F.explode(
                F.when(grid_start <= grid_end, F.sequence(grid_start, grid_end, step))
            ),
        )
        .select(
            "sensor_id",
            F.timestamp_micros(grid).alias("grid_time"),
            F.when(grid > time, interpolated_value)
            .otherwise(value)
            .alias("temperature"),
            (grid > time).alias("interpolated"),
        )
    )


def deadband(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the first reading per sensor and hour, and each one over `threshold` degrees from the last one retained."""
    hourly = select_valid_temperatures(readings).withColumn(
        "hour", period_index("event_time", SECONDS_PER_HOUR)
    )
    return apply_deadband(
        OrderedRows.of(hourly, ["sensor_id", "hour"], READING_ORDER),
        "temperature",
        threshold,
    ).drop("hour")


def smooth(
    readings: DataFrame, weight: float = 0.25, max_gap_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Exponentially smooth each sensor's temperature, resetting after a gap longer than `max_gap_seconds`."""
    ordered = OrderedRows.of(
        select_valid_temperatures(readings), ["sensor_id"], READING_ORDER
    )
    ordered = ordered.scan(
        previous_time=nearest_non_null("event_time", WindowFrame.BEFORE)
    )
    alpha = F.when(
        F.col("event_time") <= add_seconds("previous_time", max_gap_seconds), weight
    ).otherwise(1.0)
    columns = ["reading_id", "sensor_id", "event_time"]
    return with_recurrence(
        ordered, "smoothed", 1 - alpha, alpha * F.col("temperature"), columns
    )


def publish_readings(readings: DataFrame, sink: Sink, load_id: LoadId) -> None:
    """Publish each reading as a sensor message, e.g. to test the alert job with real data."""
    sink.publish(readings.select(encode_reading_payload().alias("payload")), load_id)


@job
def republish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a sensor topic for a test run and return the readings as a consumer decodes them.

    Returns one row per archived reading. Nulls and NaN survive the round trip; infinite measures become null.
    """
    topic = FolderTopic(new_scratch_path(spark, "sensor-topic"))
    publish_readings(read_table(spark, data_dir, "readings"), topic, LoadId("archive"))
    return with_reading(topic.read(spark)).select(*READING_COLUMNS)


@job
def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that a device sent more than once.

    Returns the last arrival per sensor and event time. `conflicting` is true if the duplicates' measures differ.
    """
    return deduplicate_readings(read_table(spark, data_dir, "readings"))


@job
def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive by minute, hour and day to retain history after the raw readings expire.

    Returns one row per grain, sensor and period, with the reading count and each measure's min, mean and max.
    """
    return write_rollups(
        read_table(spark, data_dir, "readings"), new_scratch_path(spark, "rollups")
    )


@job
def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors onto a common 10-second grid so their temperatures can be compared point by point.

    Returns one row per sensor and grid time with a reading, plus `interpolated` rows in gaps of up to a minute.
    """
    return resample(read_table(spark, data_dir, "readings"))


@job
def deadband_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the archive by dropping readings within half a degree of the last retained reading.

    Returns one row per retained reading; `covered_count` is the number of readings it represents. The filter resets
    for each sensor and hour, so each hour can be read independently.
    """
    return deadband(read_table(spark, data_dir, "readings"))


@job
def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth sensor noise with an exponential moving average, for decisions that cannot wait for a window to close.

    Returns one row per valid temperature. The smoothing factor is 0.25, and a gap of over a minute resets the average.
    """
    return smooth(read_table(spark, data_dir, "readings"))
