"""A classifier that distinguishes sensor faults from real climate changes, trained on technicians' labels.

Real conditions change slowly and smoothly, so the features for a period of readings are its value range, its
residual variance around a linear trend, stuck values, and the rates of missing or out-of-range measures.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    has_sensor_and_time,
    is_out_of_range,
)
from hallwatch.functions.times import SECONDS_PER_MINUTE, period_start, seconds_between
from hallwatch.learning.linear import fit_classifier, get_holdout_start
from hallwatch.operators.intervals import interval_join
from hallwatch.operators.skew import find_hot_keys
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize

_VALID_RANGES = {"temperature": TEMPERATURE_RANGE, "humidity": HUMIDITY_RANGE}
_PERIOD_COLUMNS = ("period_start", "period_end")
_PERIOD_BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE
_MIN_FROZEN_READINGS = 5


def _aggregate_reading_stats(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute counts, sums, minima and maxima of the measures per reading, pre-aggregated by time for hot keys.

    A hot sensor also has many overlapping periods, so joining them to its individual readings would be quadratic.
    Its readings are grouped by second, or by exact timestamp if any period starts or ends mid-second.
    """
    stat_specs = {
        "readings": (F.lit(1), F.sum),
        "impossible": (is_out_of_range().cast("int"), F.sum),
    }
    for measure, valid_range in _VALID_RANGES.items():
        value = F.when(F.col(measure).between(*valid_range), F.col(measure))
        stat_specs |= {
            f"{measure}_missing": (F.isnull(measure).cast("int"), F.sum),
            f"{measure}_count": (value.isNotNull().cast("int"), F.sum),
            f"{measure}_sum": (value, F.sum),
            f"{measure}_squares": (value * value, F.sum),
            f"{measure}_min": (value, F.min),
            f"{measure}_max": (value, F.max),
        }
    readings = readings.filter(has_sensor_and_time())
    reading_stats = readings.select(
        "sensor_id",
        "event_time",
        *(value.alias(name) for name, (value, _) in stat_specs.items()),
    )
    hot_keys = find_hot_keys(readings, ["sensor_id"], ["reading_id"])
    if not hot_keys:
        return reading_stats
    has_subsecond_bound = F.greatest(
        *(F.col(bound) != period_start(bound, 1) for bound in _PERIOD_COLUMNS)
    )
    time_bucket = (
        period_start("event_time", 1)
        if periods.filter(has_subsecond_bound).isEmpty()
        else F.col("event_time")
    )
    hot_groups = reading_stats.filter(hot_keys.holds_row()).groupBy(
        "sensor_id", time_bucket.alias("event_time")
    )
    agg_exprs = [agg_fn(name).alias(name) for name, (_, agg_fn) in stat_specs.items()]
    return reading_stats.filter(~hot_keys.holds_row()).unionByName(
        hot_groups.agg(*agg_exprs)
    )


def _fraction_of_readings(count_col: str) -> Column:
    return F.sum(count_col) / F.sum("readings")


def _residual_variance(measure: str) -> Column:
    """Compute the residual variance of a least-squares line fitted to a period's `_aggregate_reading_stats` rows."""
    count, value_sum, sum_squares = (
        F.col(f"{measure}_{stat}") for stat in ("count", "sum", "squares")
    )
    elapsed = F.floor(seconds_between("period_start", "event_time")).cast("double")

    def mean(partial_sum: Column) -> Column:
        return F.try_divide(F.sum(partial_sum), F.sum(count))

    covariance = mean(value_sum * elapsed) - mean(value_sum) * mean(count * elapsed)
    time_variance = mean(count * elapsed * elapsed) - mean(count * elapsed) ** 2
    return F.abs(
        mean(sum_squares)
        - mean(value_sum) ** 2
        - F.zeroifnull(F.try_divide(covariance**2, time_variance))
    )


def _fault_features() -> dict[str, Column]:
    """Build feature aggregates over a period's `_aggregate_reading_stats` rows. All are near 0 for a healthy sensor."""
    features = {"impossible_share": _fraction_of_readings("impossible")}
    for measure in _VALID_RANGES:
        missing_rate = _fraction_of_readings(f"{measure}_missing")
        value_range = F.max(f"{measure}_max") - F.min(f"{measure}_min")
        features |= {
            f"{measure}_jitter": F.log1p(F.sqrt(_residual_variance(measure))),
            f"{measure}_swing": F.log1p(value_range),
            f"{measure}_frozen": (
                (value_range == 0) & (F.sum(f"{measure}_count") >= _MIN_FROZEN_READINGS)
            ).cast("int"),
            # An always-null measure means the device model lacks that probe; only intermittent nulls indicate a fault.
            f"{measure}_dropouts": missing_rate * (1 - missing_rate),
        }
    return features


def predict_fault_scores(reviews: DataFrame, readings: DataFrame) -> DataFrame:
    """Predict the fault probability for each reviewed period of the last day, training on earlier days."""
    features = _fault_features()
    period_keys = ["sensor_id", *_PERIOD_COLUMNS]
    periods = materialize(reviews.select(*period_keys).distinct())
    reading_stats = _aggregate_reading_stats(readings, periods)
    period_stats = interval_join(
        reading_stats,
        periods,
        "event_time",
        _PERIOD_COLUMNS,
        _PERIOD_BUCKET_SECONDS,
        ["sensor_id"],
    )
    period_features = period_stats.groupBy(*period_keys).agg(
        F.sum("readings").alias("reading_count"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples = materialize(
        reviews.join(period_features, period_keys, "left").fillna(
            0, ["reading_count", *features]
        )
    )

    holdout_start = F.timestamp_seconds(F.lit(get_holdout_start(readings)))
    train_df = examples.filter(
        F.isnotnull("faulty") & (F.col("period_end") <= holdout_start)
    )
    score = (
        fit_classifier(train_df, list(features), F.col("faulty"))
        .probability()
        .alias("fault_score")
    )
    holdout_df = examples.filter(F.col("period_start") >= holdout_start)
    return holdout_df.select("review_id", "sensor_id", "reading_count", "faulty", score)


@job
def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score periods of readings for sensor faults, so that technicians can prioritize inspections.

    Returns one row per `sensor_reviews` period on the last day, with a score from 0 to 1 and its label, which is
    held out from training.
    """
    return predict_fault_scores(
        read_table(spark, data_dir, "sensor_reviews"),
        read_table(spark, data_dir, "readings"),
    )
