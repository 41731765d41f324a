"""Sensor health reports: outages, stuck values, spikes, clock skew and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import has_sensor_and_time, is_out_of_range
from hallwatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    period_index,
    period_start,
    add_seconds,
    seconds_between,
    utc_day,
)
from hallwatch.operators.medians import compute_group_medians
from hallwatch.operators.ordered import (
    OrderedRows,
    WindowFrame,
    running_max,
    nearest_non_null,
    row_count,
    total,
)
from hallwatch.operators.series import (
    READING_ORDER,
    minute_means,
    select_valid_temperatures,
)
from hallwatch.operators.spans import with_chain_number
from hallwatch.operators.trailing import EXACT_DECIMAL_TYPE, with_trailing_totals
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG
from hallwatch.sources.tables import read_table


def build_quality_report(
    readings: DataFrame,
    sensors: DataFrame,
    late_seconds: int = DEFAULT_WINDOW_CONFIG.delay,
) -> DataFrame:
    """Count incomplete, out-of-range, duplicate and late readings per sensor and arrival day."""
    quality_checks = {
        "no_time": F.isnull("event_time"),
        "no_measure": F.isnull("temperature") | F.isnull("humidity"),
        "out_of_range": is_out_of_range(),
        "late_count": F.col("arrived_at") > add_seconds("event_time", late_seconds),
    }
    event_time_counts = readings.groupBy(
        "sensor_id", utc_day("arrived_at").alias("arrival_day"), "event_time"
    ).agg(
        F.count("*").alias("reading_count"),
        F.greatest(F.count("event_time") - 1, F.lit(0)).alias("repeat_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    count_columns = [
        "reading_count",
        "no_time",
        "no_measure",
        "out_of_range",
        "repeat_count",
        "late_count",
    ]
    daily_counts = event_time_counts.groupBy("sensor_id", "arrival_day").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return daily_counts.join(sensors, "sensor_id", "left").select(
        "sensor_id", "arrival_day", "model_name", *count_columns
    )


def sessionize_readings(
    readings: DataFrame, gap_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Split each sensor's readings into sessions at gaps over `gap_seconds`, with the outage before each session.

    Such a gap cannot fit within a period of `gap_seconds`, so readings are pre-aggregated per sensor and period.
    """
    periods = (
        readings.filter(has_sensor_and_time())
        .groupBy("sensor_id", period_index("event_time", gap_seconds).alias("period"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("readings"),
        )
    )
    return (
        with_chain_number(
            OrderedRows.of(periods, ["sensor_id"], ["period"]),
            "first",
            "last",
            gap_seconds,
        )
        .groupBy("sensor_id", "chain_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("readings").alias("reading_count"),
            seconds_between(F.max("previous_end"), F.min("first")).alias(
                "outage_seconds"
            ),
        )
        .drop("chain_no")
    )


def stuck_stretches(readings: DataFrame, least_readings: int = 12) -> DataFrame:
    """Find runs of at least `least_readings` consecutive readings from one sensor with an identical temperature."""
    run_start = F.when(
        ~F.equal_null("temperature", "previous"),
        F.struct("reading_id", "event_time", "position"),
    )
    runs = (
        OrderedRows.of(
            select_valid_temperatures(readings), ["sensor_id"], READING_ORDER
        )
        .scan(
            previous=nearest_non_null("temperature", WindowFrame.BEFORE),
            position=row_count(WindowFrame.BEFORE),
        )
        .scan(first=nearest_non_null(run_start, WindowFrame.UP_TO))
        .result()
        .withColumn("length_so_far", F.col("position") - F.col("first.position") + 1)
    )
    # Filter before grouping: most runs are short, and aggregating them would hold state for almost every reading.
    return (
        runs.filter(F.col("length_so_far") >= least_readings)
        .groupBy(F.col("first.reading_id").alias("first_reading_id"), "sensor_id")
        .agg(
            F.min("first.event_time").alias("stuck_from"),
            F.max("event_time").alias("stuck_to"),
            F.max("temperature").alias("temperature"),
            F.max("length_so_far").alias("reading_count"),
        )
    )


def spikes(
    readings: DataFrame,
    lookback_seconds: int = 300,
    min_baseline_count: int = 6,
    jump: float = 5,
) -> DataFrame:
    """Find readings more than `jump` degrees from their sensor's mean over the preceding `lookback_seconds`."""
    valid_readings = select_valid_temperatures(readings)
    count = F.col("trailing_count")
    mean = F.try_divide(F.col("trailing_sum").cast("double"), "trailing_count")
    # Scale by the count instead of dividing to keep the comparison exact: a deviation of exactly `jump` is not a spike.
    scaled_deviation = F.abs(
        F.col("temperature").cast(EXACT_DECIMAL_TYPE) * count.cast("int")
        - F.col("trailing_sum")
    )
    return (
        with_trailing_totals(
            valid_readings,
            ["sensor_id"],
            READING_ORDER,
            "temperature",
            lookback_seconds,
        )
        .filter(
            (count >= min_baseline_count)
            & (
                scaled_deviation
                > F.lit(jump).cast(EXACT_DECIMAL_TYPE) * count.cast("int")
            )
        )
        .select(
            *valid_readings.columns,
            F.col("trailing_count").alias("baseline_count"),
            mean.alias("baseline_mean"),
        )
    )


def compute_clock_lags(
    readings: DataFrame, tolerance_seconds: int = DEFAULT_WINDOW_CONFIG.delay
) -> DataFrame:
    """Compute the event-to-arrival lag in seconds and classify the clock skew, per sensor and arrival hour."""
    lags = readings.filter(has_sensor_and_time()).select(
        "sensor_id",
        period_start("arrived_at", SECONDS_PER_HOUR).alias("arrival_hour"),
        "reading_id",
        micros_between("event_time", "arrived_at").alias("lag"),
    )
    lag_aggs = [
        F.count("*").alias("reading_count"),
        F.min("lag").alias("min"),
        F.max("lag").alias("max"),
    ]
    hourly_stats = compute_group_medians(
        lags, ["sensor_id", "arrival_hour"], ["reading_id"], {"median": "lag"}, lag_aggs
    )
    lag_columns = [
        (F.col(name) / MICROS_PER_SECOND).alias(f"{name}_lag")
        for name in ("min", "median", "max")
    ]
    median = F.col("median")
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    clock_status = (
        F.when(median < -tolerance_micros, "ahead")
        .when(median > tolerance_micros, "behind")
        .otherwise("ok")
    )
    return hourly_stats.select(
        "sensor_id",
        "arrival_hour",
        "reading_count",
        *lag_columns,
        clock_status.alias("verdict"),
    )


def watermark_blame(
    readings: DataFrame, delay_seconds: int = DEFAULT_WINDOW_CONFIG.delay
) -> DataFrame:
    """Count, per sensor, the readings from other sensors that were late against a watermark it had advanced.

    In arrival order, the watermark is attributed to the sensor with the maximum event time so far, with ties broken
    by the highest id. `needless_count` counts the readings that arrived within the delay of their own event time and
    so were late only because that sensor's clock runs fast. Null ids are treated as a single sensor.
    """
    timestamped = readings.filter("event_time IS NOT NULL").select(
        "arrived_at", "reading_id", "sensor_id", "event_time"
    )
    arrivals = OrderedRows.of(timestamped, [], ["arrived_at", "reading_id"])
    deadline = add_seconds("event_time", delay_seconds)
    return (
        arrivals.scan(
            front=running_max(F.struct("event_time", "sensor_id"), WindowFrame.BEFORE)
        )
        .result()
        .filter(
            (F.col("front.event_time") > deadline)
            & ~F.equal_null("sensor_id", "front.sensor_id")
        )
        .groupBy(F.col("front.sensor_id").alias("pusher_id"))
        .agg(
            F.count("*").alias("late_count"),
            F.count_if(F.col("arrived_at") <= deadline).alias("needless_count"),
            F.count_distinct("sensor_id").alias("late_sensors"),
        )
    )


def compute_room_drift(
    readings: DataFrame, sensors: DataFrame, min_minutes: int = 10
) -> DataFrame:
    """Compute the hourly mean and slope of each sensor's per-minute deviation from the other sensors in its room."""
    sensor_rooms = sensors.filter("room_id IS NOT NULL").select("sensor_id", "room_id")
    sensor_means = minute_means(readings).join(sensor_rooms, "sensor_id")
    deviations = (
        OrderedRows.of(sensor_means, ["room_id", "minute"], ["sensor_id"])
        .scan(
            room_sum=total("t_mean", WindowFrame.ALL),
            room_size=row_count(WindowFrame.ALL),
        )
        .result()
        .filter("room_size > 1")
        .withColumn(
            "gap", F.expr("t_mean - try_divide(room_sum - t_mean, room_size - 1)")
        )
    )
    epoch_seconds = F.col("minute") * SECONDS_PER_MINUTE
    return (
        deviations.groupBy(
            "sensor_id",
            period_start(F.timestamp_seconds(epoch_seconds), SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "room_id",
        )
        .agg(
            F.count("*").alias("minute_count"),
            F.avg("gap").alias("mean_gap"),
            F.regr_slope(
                "gap", F.pmod(epoch_seconds, F.lit(SECONDS_PER_HOUR)) / SECONDS_PER_HOUR
            ).alias("drift_per_hour"),
        )
        .filter(F.col("minute_count") >= min_minutes)
    )


def find_registry_mismatches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find sensor ids that have readings but no registry entry (`unregistered`), or the reverse (`silent`)."""
    active_sensors = (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    mismatch_type = (
        F.when(F.isnull("readings"), "silent")
        .when(F.isnull("is_listed"), "unregistered")
        .alias("finding")
    )
    return (
        active_sensors.join(
            sensors.select("sensor_id", F.lit(True).alias("is_listed")),
            "sensor_id",
            "full",
        )
        .select(
            "sensor_id",
            mismatch_type,
            F.zeroifnull("readings").alias("reading_count"),
            "first_arrival",
            "last_arrival",
        )
        .filter("finding IS NOT NULL")
    )


@job
def sensor_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality per sensor, to find devices and models that need attention.

    Returns one row per sensor and arrival day, with the sensor model and a failure count for each quality check. A
    reading can fail several checks. Readings with a null sensor id are grouped together.
    """
    return build_quality_report(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


@job
def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings to report its uptime.

    Returns one row per session with no gap longer than a minute, with the preceding outage in seconds.
    """
    return sessionize_readings(read_table(spark, data_dir, "readings"))


@job
def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck on one value, which alert rules cannot catch.

    Returns one row per run of 12 or more consecutive identical valid temperatures, with its time range and length.
    """
    return stuck_stretches(read_table(spark, data_dir, "readings"))


@job
def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings more than 5 degrees from their sensor's trailing five-minute mean.

    Returns one row per spike, with the count and mean of its baseline. A baseline requires at least six readings.
    """
    return spikes(read_table(spark, data_dir, "readings"))


@job
def clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clock skew by comparing each sensor's event times with their arrival times.

    Returns one row per sensor and hour, with the minimum, median and maximum lag. A clock is `ahead` or `behind` if
    the absolute median lag exceeds the watermark delay.
    """
    return compute_clock_lags(read_table(spark, data_dir, "readings"))


@job
def watermark_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late readings to the sensors that advanced the watermark, to prioritize clock resets.

    Returns one row per sensor that made other sensors' readings late. See `watermark_blame` for the counts.
    """
    return watermark_blame(read_table(spark, data_dir, "readings"))


@job
def peer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with the others in its room to find those that need calibration.

    Returns one row per sensor and hour with at least ten comparable minutes: the mean deviation in degrees and the
    slope of the deviation.
    """
    return compute_room_drift(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


@job
def registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the device registry with the sensor ids seen in the readings.

    Returns one row per id present on only one side, with its reading count and first and last arrival times. Ids are
    matched exactly, so misspelled ids are reported.
    """
    return find_registry_mismatches(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
