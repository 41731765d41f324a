"""Decompose temperatures into a per-minute level and a constant per-sensor offset using alternating means."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.operators.series import minute_means
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize


def fit_offsets(readings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each sensor's offset by alternately updating the levels and the offsets `num_iterations` times.

    The minute means (at most 1,440 rows per sensor and day) are partitioned by sensor once. Each iteration then
    computes the offsets within partitions and shuffles only per-minute partial sums. The means and each iteration's
    levels are materialized to shared storage, so plans stay short and executor loss recomputes only part of one iteration.
    """
    means_df = (
        materialize(minute_means(readings))
        .repartition("sensor_id")
        .sortWithinPartitions("sensor_id")
        .persist()
    )
    try:
        offset = F.avg(F.col("t_mean") - F.col("level"))
        level_lookup = SkewAwareLookup(
            materialize(means_df.groupBy("minute").agg(F.avg("t_mean").alias("level"))),
            ["minute"],
        )
        corrected = (
            F.col("t_mean") - offset.over(Window.partitionBy("sensor_id"))
        ).alias("corrected")
        for _ in range(num_iterations - 1):
            by_minute = (
                level_lookup.join(means_df)
                .select("minute", corrected)
                .groupBy("minute")
            )
            level_lookup = level_lookup.refreshed(
                materialize(by_minute.agg(F.avg("corrected").alias("level")))
            )
        by_sensor = level_lookup.join(means_df).groupBy("sensor_id")
        return materialize(
            by_sensor.agg(
                F.count("*").alias("minute_count"), offset.alias("temperature_offset")
            )
        )
    finally:
        means_df.unpersist()


@job
def sensor_offset_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature offset from the site level, even if it reports only during some hours.

    Returns one row per sensor, with its offset in degrees and the number of minutes used in the estimate.
    """
    return fit_offsets(read_table(spark, data_dir, "readings"))
