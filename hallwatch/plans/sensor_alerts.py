"""Sensor-level alert analysis for cases where the site-wide average is misleading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import has_valid_measures, round_to_tenth
from hallwatch.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.medians import compute_group_medians
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    explode_windows,
    compute_window_averages,
)
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.session import limit_file_split_size
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize

# Maximum data shuffled per task, in input file bytes. Each reading counts once per window it belongs to.
_SHUFFLED_FILE_BYTES = 32 << 20


def compute_median_alerts(
    readings: DataFrame,
    rules: RuleMatcher,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Return the alert codes each window fires when rules are evaluated on the median of per-sensor medians."""
    windowed = explode_windows(readings.filter(has_valid_measures()), windowing)
    sensor_medians = compute_group_medians(
        windowed,
        ["window_start", "sensor_id"],
        ["reading_id"],
        {"t_vote": "temperature", "h_vote": "humidity"},
    )
    # Limit the split size: a task writing a wide shuffle buffers its rows in memory at many times their on-disk size.
    with limit_file_split_size(
        readings.sparkSession, _SHUFFLED_FILE_BYTES * windowing.slide // windowing.size
    ):
        sensor_medians = materialize(sensor_medians)
    window_medians = compute_group_medians(
        sensor_medians,
        ["window_start"],
        ["sensor_id"],
        {"t_median": "t_vote", "h_median": "h_vote"},
        [F.count("*").alias("sensor_count")],
    ).withColumns({name: round_to_tenth(name) for name in ("t_median", "h_median")})
    alerts = rules.with_code(window_medians, "t_median", "h_median")
    return alerts.select("window_start", "code", "sensor_count", "t_median", "h_median")


def find_masked_alerts(
    readings: DataFrame,
    rules: RuleMatcher,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count, per sensor and code, the windows where the sensor fired the code but the site-wide average did not."""
    site_alerts = rules.with_code(
        compute_window_averages(readings, windowing=windowing)
    )
    site_alerts = materialize(
        site_alerts.select("window_start", "code", F.lit(True).alias("site_fired"))
    )
    sensor_alerts = rules.with_code(
        compute_window_averages(
            readings.filter("sensor_id IS NOT NULL"), ["sensor_id"], windowing
        )
    )
    is_masked = F.isnull("site_fired")
    return (
        SkewAwareLookup(site_alerts, ["window_start", "code"])
        .join(sensor_alerts, how="left")
        .groupBy("sensor_id", "code")
        .agg(
            F.count("*").alias("fired_windows"),
            F.count_if(is_masked).alias("masked_windows"),
            F.min(F.when(is_masked, F.col("window_start"))).alias("first_masked"),
        )
        .filter("masked_windows > 0")
    )


def exposure(
    readings: DataFrame, rules: RuleMatcher, max_hold_seconds: int = 30
) -> DataFrame:
    """Compute how long raw readings stayed within each code's bands, per sensor, day and code.

    A reading lasts until the sensor's next reading, capped at `max_hold_seconds`.
    """
    valid_readings = readings.filter(has_valid_measures()).drop("arrived_at")
    ordered_readings = OrderedRows.of(
        valid_readings, ["sensor_id"], ["event_time", "reading_id"]
    )
    with_next_time = ordered_readings.scan(
        next_time=nearest_non_null("event_time", WindowFrame.AFTER)
    ).result()
    held_micros = F.least(
        micros_between("event_time", "next_time"),
        F.lit(max_hold_seconds * MICROS_PER_SECOND),
    )
    return (
        rules.with_code(with_next_time, "temperature", "humidity")
        .groupBy("sensor_id", utc_day("event_time").alias("event_day"), "code")
        .agg(
            F.count("*").alias("reading_count"),
            (F.sum(held_micros) / MICROS_PER_SECOND).alias("held_seconds"),
        )
    )


@job
def median_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert rules on each window's median across sensors, which is robust to message floods and outliers.

    Returns one row per window and fired code, with the sensor count and both medians. Only readings with a valid
    temperature and humidity are included.
    """
    return compute_median_alerts(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )


@job
def masked_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor-level alerts that are masked by site-wide averaging.

    Returns one row per sensor and code with at least one masked window: the number of windows in which the sensor
    fired, how many of those were masked, and the start of the first masked window.
    """
    return find_masked_alerts(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )


@job
def time_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds per day that each sensor spent within the bands of each alert code.

    Returns one row per sensor, day and code. Rules are evaluated on individual readings, not on averages.
    """
    return exposure(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )
