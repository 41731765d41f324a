"""Parameter sweeps for tuning rule bounds, the window length and the watermark delay."""

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.times import MICROS_PER_SECOND, micros_between, period_index
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.ordered import OrderedRows, WindowFrame, running_max
from hallwatch.operators.windows import (
    merge_sum_aggs,
    averages_from_sums,
    compute_site_panes,
    compute_window_averages,
)
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize

# Candidate values to sweep: inclusive integer threshold ranges, and window lengths and delays in seconds.
THRESHOLDS = {"temperature": (25, 45), "humidity": (15, 85)}
WINDOW_LENGTHS = (60, 300, 900, 3_600)
WATERMARK_DELAYS = (0, 10, 30, 60, 300, 3_600)


def count_windows_by_threshold(
    sensor_windows: DataFrame, thresholds: Mapping[str, tuple[int, int]] = THRESHOLDS
) -> DataFrame:
    """Count the windows and distinct sensors at or above, and at or below, each threshold of each measure.

    Thresholds are integers, so only the floor and ceiling of each average and the minimum and maximum of each
    sensor matter. Thresholds are compared against a histogram of these values instead of individual windows.
    """
    min_threshold = min(lower for lower, _ in thresholds.values())
    max_threshold = max(upper for _, upper in thresholds.values())
    clamped_average = F.least(
        F.greatest("average", F.lit(min_threshold - 1)), F.lit(max_threshold + 1)
    )
    sensor_histogram = (
        sensor_windows.withColumnsRenamed({"t_avg": "temperature", "h_avg": "humidity"})
        .unpivot("sensor_id", list(thresholds), "measure", "average")
        .filter("average IS NOT NULL AND NOT isnan(average)")
        .groupBy(
            "sensor_id",
            "measure",
            F.floor(clamped_average).alias("floor"),
            F.ceil(clamped_average).alias("ceiling"),
        )
        .agg(F.count("*").alias("windows"))
    )
    # Each sensor has at most two histogram rows per threshold, so every window partition stays small.
    window_spec = Window.partitionBy("sensor_id", "measure")
    bucket = F.col("floor") + F.col("ceiling")
    min_max_flags = {
        "top": bucket == F.max(bucket).over(window_spec),
        "bottom": bucket == F.min(bucket).over(window_spec),
    }
    histogram = (
        sensor_histogram.withColumns(min_max_flags)
        .groupBy("measure", "floor", "ceiling")
        .agg(
            F.sum("windows").alias("windows"),
            F.count_if("top").alias("tops"),
            F.count_if("bottom").alias("bottoms"),
        )
    )
    # Add a placeholder histogram row per measure so that its thresholds are reported even if it has no averages.
    single_row = sensor_windows.sparkSession.range(1, numPartitions=1)
    placeholder_rows = single_row.select(
        F.explode(F.lit(list(thresholds))).alias("measure")
    )
    candidate_thresholds = F.coalesce(
        *(
            F.when(F.col("measure") == name, F.sequence(*map(F.lit, bounds)))
            for name, bounds in thresholds.items()
        )
    )
    at_or_above = F.col("floor") >= F.col("threshold")
    at_or_below = F.col("ceiling") <= F.col("threshold")
    count_specs = {
        "windows_above": (at_or_above, "windows"),
        "windows_below": (at_or_below, "windows"),
        "sensors_above": (at_or_above, "tops"),
        "sensors_below": (at_or_below, "bottoms"),
    }
    return (
        histogram.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("threshold", F.explode(candidate_thresholds))
        .groupBy("measure", "threshold")
        .agg(
            *(
                F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)
                for name, (condition, column) in count_specs.items()
            )
        )
    )


def count_alerts_by_window_length(
    readings: DataFrame, rules: RuleMatcher, lengths: Sequence[int] = WINDOW_LENGTHS
) -> DataFrame:
    """Count total and fired site-wide windows per window length and code. Lengths must be even; windows overlap by half.

    Readings are pre-aggregated once into panes whose size divides every slide, and all lengths reuse those panes.
    """
    window_length = F.explode(F.lit(list(lengths))).alias("window_seconds")
    slide_index = period_index("event_time", F.col("window_seconds") / 2)
    windows = materialize(
        compute_site_panes(readings, gcd(*(length // 2 for length in lengths)))
        .select("*", window_length)
        .withColumn("window_no", F.explode(F.array(slide_index - 1, slide_index)))
        .groupBy("window_seconds", "window_no")
        .agg(*merge_sum_aggs())
        .select("window_seconds", "window_no", *averages_from_sums())
    )
    window_counts = windows.groupBy("window_seconds").agg(
        F.count("*").alias("window_count")
    )
    fired_counts = (
        rules.with_code(windows)
        .groupBy("window_seconds", "code")
        .agg(F.count("*").alias("fired_windows"))
    )
    length_code_pairs = (
        rules.rules.filter("code IS NOT NULL").select(window_length, "code").distinct()
    )
    joined = length_code_pairs.join(window_counts, "window_seconds", "left").join(
        fired_counts, ["window_seconds", "code"], "left"
    )
    return joined.fillna(0)


def late_counts(
    readings: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count, per watermark delay, the readings more than that delay behind the maximum event time seen before them."""
    timestamped = readings.filter("event_time IS NOT NULL").select(
        "arrived_at", "reading_id", "sensor_id", "event_time"
    )
    arrivals = OrderedRows.of(timestamped, [], ["arrived_at", "reading_id"]).scan(
        front=running_max("event_time", WindowFrame.BEFORE)
    )
    lateness_micros = micros_between("event_time", "front")
    late_aggs = [
        F.count_if(lateness_micros > delay * MICROS_PER_SECOND).alias(f"late_{delay}")
        for delay in delays
    ]
    sensor_counts = (
        arrivals.result()
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), *late_aggs)
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("readings")).alias("reading_count"),
            F.zeroifnull(F.sum(f"late_{delay}")).alias("late_count"),
            F.count(F.when(F.col(f"late_{delay}") > 0, F.col("sensor_id"))).alias(
                "late_sensors"
            ),
        )
        for delay in delays
    ]
    return sensor_counts.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each integer temperature and humidity threshold would match if used as a rule bound.

    Returns one row per measure and threshold in `THRESHOLDS`, counting the per-sensor windows and the sensors on each
    side. An average equal to the threshold counts on both sides.
    """
    readings = read_table(spark, data_dir, "readings").filter("sensor_id IS NOT NULL")
    return count_windows_by_threshold(compute_window_averages(readings, ["sensor_id"]))


@job
def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the window length affects alert volume.

    Returns one row per length in `WINDOW_LENGTHS` and code, with the total window count and the number that fire.
    """
    return count_alerts_by_window_length(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )


@job
def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the watermark delay affects the number of late readings.

    Returns one row per delay in `WATERMARK_DELAYS`, with the number of late readings and of affected sensors.
    """
    return late_counts(read_table(spark, data_dir, "readings"))
