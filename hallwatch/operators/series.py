"""Per-sensor temperature time series, excluding invalid readings."""

from pyspark.sql import Column, DataFrame

from hallwatch.functions.measures import exact_mean, has_valid_temperature
from hallwatch.functions.times import SECONDS_PER_MINUTE, period_index

# Sort order of a sensor's readings; the ID breaks ties on event time.
READING_ORDER = ("event_time", "reading_id")


def select_valid_temperatures(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(has_valid_temperature()).select(
        "reading_id", "sensor_id", "event_time", "temperature"
    )


def minute_means(readings_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `t_mean` and `aggregates` per `sensor_id` and `minute` since the epoch.

    The result has at most 1,440 rows per sensor per day regardless of input volume, so it has no hot keys.
    """
    per_minute = select_valid_temperatures(readings_df).groupBy(
        "sensor_id", period_index("event_time", SECONDS_PER_MINUTE).alias("minute")
    )
    return per_minute.agg(exact_mean("temperature").alias("t_mean"), *aggregates)
