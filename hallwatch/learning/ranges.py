"""Learn the normal range of each sensor or room from its historical readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.bands import MEASURE_COLUMNS
from hallwatch.functions.measures import has_valid_measures
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.plans.room_rules import compute_room_averages
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize

_MAX_CORRELATION = 0.999


def detect_anomalies(
    readings: DataFrame, threshold: float = 13.8, min_readings: int = 30
) -> DataFrame:
    """Return the readings whose squared Mahalanobis distance from their sensor's means exceeds `threshold`.

    The default flags 0.1% of normally distributed readings. Sensors whose covariance matrix is singular or
    near-singular are skipped.
    """
    valid_df = readings.filter(has_valid_measures()).select(
        "reading_id", "sensor_id", "temperature", "humidity"
    )
    stats_df = (
        valid_df.groupBy("sensor_id")
        .agg(
            F.avg("temperature").alias("t_mean"),
            F.avg("humidity").alias("h_mean"),
            F.var_samp("temperature").alias("t_var"),
            F.var_samp("humidity").alias("h_var"),
            F.covar_samp("temperature", "humidity").alias("covar"),
            F.count("*").alias("readings"),
            F.least(
                *(F.min(measure) < F.max(measure) for measure in MEASURE_COLUMNS)
            ).alias("both_vary"),
        )
        .filter((F.col("readings") >= min_readings) & F.col("both_vary"))
        .filter(
            F.abs("covar") <= _MAX_CORRELATION * F.sqrt(F.col("t_var") * F.col("h_var"))
        )
        .drop("readings", "both_vary")
    )
    t_diff = F.col("temperature") - F.col("t_mean")
    h_diff = F.col("humidity") - F.col("h_mean")
    t_var, h_var, covar = map(F.col, ("t_var", "h_var", "covar"))
    score = F.try_divide(
        t_diff * t_diff * h_var - 2 * t_diff * h_diff * covar + h_diff * h_diff * t_var,
        t_var * h_var - covar * covar,
    )
    scored_df = (
        SkewAwareLookup(materialize(stats_df), ["sensor_id"])
        .join(valid_df)
        .select(*valid_df.columns, score.alias("score"))
    )
    return scored_df.filter(F.col("score") > threshold)


def compute_room_bounds(
    readings: DataFrame,
    sensors: DataFrame,
    tail_percent: int = 5,
    min_windows: int = 30,
) -> DataFrame:
    """Return integer bounds per room that exclude at most `tail_percent` of its window averages in each tail.

    The averages are rounded to tenths and lie within the valid range, so a room's histogram has at most a few
    thousand rows and gives exact percentiles.
    """
    histogram_df = (
        compute_room_averages(readings.filter(has_valid_measures()), sensors)
        .withColumnsRenamed({"t_avg": "temperature", "h_avg": "humidity"})
        .unpivot("room_id", list(MEASURE_COLUMNS), "measure", "average")
        .groupBy("room_id", "measure", "average")
        .count()
    )
    running_window = Window.partitionBy("room_id", "measure").orderBy("average")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = histogram_df.withColumns(
        {
            "rank": F.sum("count").over(running_window),
            "windows": F.sum("count").over(full_window),
        }
    )

    def percentile(measure: str, percent: int) -> Column:
        reaches_percentile = (F.col("measure") == measure) & (
            100 * F.col("rank") >= percent * F.col("windows")
        )
        return F.min(F.when(reaches_percentile, F.col("average")))

    bound_cols = [
        round_fn(percentile(measure, percent)).alias(f"{measure}_{suffix}")
        for measure in MEASURE_COLUMNS
        for suffix, round_fn, percent in (
            ("min", F.floor, tail_percent),
            ("max", F.ceil, 100 - tail_percent),
        )
    ]
    bounds_df = ranked_df.groupBy("room_id").agg(
        F.max("windows").alias("window_count"), *bound_cols
    )
    return bounds_df.filter(F.col("window_count") >= min_windows)


@job
def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature and humidity combinations that are anomalous for their sensor, even if they violate no rule.

    Returns one row per anomalous reading, with its squared Mahalanobis distance as `score`.
    """
    return detect_anomalies(read_table(spark, data_dir, "readings"))


@job
def learned_room_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule for each room from the 5th and 95th percentiles of its historical window averages.

    Returns one row per room with at least 30 windows, with the four bounds rounded outwards to integers.
    """
    return compute_room_bounds(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
