"""Hourly aggregates of the site's climate and active sensor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import has_valid_measures
from hallwatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from hallwatch.operators.series import select_valid_temperatures
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import merge_sum_aggs, mean_from_sums, partial_sum_aggs
from hallwatch.sources.tables import read_table

_PERCENTILES = {"t_p05": 0.05, "t_p50": 0.5, "t_p95": 0.95}


def compute_hourly_climate(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return hourly sensor counts, reading counts and mean measures at room, floor and site level.

    Readings are pre-aggregated to one row per sensor and hour, so counting sensors needs no distinct count.
    """
    per_sensor = (
        readings.filter(has_valid_measures())
        .groupBy(
            period_start("event_time", SECONDS_PER_HOUR).alias("hour_start"),
            "sensor_id",
        )
        .agg(*partial_sum_aggs())
    )
    group_keys = ["hour_start", "floor_id", "room_id"]
    tier = (
        F.when(F.grouping("floor_id") == 1, "site")
        .when(F.grouping("room_id") == 1, "floor")
        .otherwise("room")
    )
    means = [mean_from_sums(prefix).alias(f"{prefix}_mean") for prefix in "th"]
    return (
        per_sensor.join(sensors, "sensor_id", "left")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(tier.alias("tier"), F.count("*").alias("sensor_count"), *merge_sum_aggs())
        .select(
            "hour_start",
            "tier",
            "floor_id",
            "room_id",
            "sensor_count",
            "reading_count",
            *means,
        )
    )


def compute_floor_percentiles(
    readings: DataFrame, sensors: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Approximate the 5th, 50th and 95th temperature percentiles per floor and hour to within `rank_error`."""
    readings_with_floor = SkewAwareLookup(
        sensors.select("sensor_id", "floor_id"), ["sensor_id"]
    ).join(select_valid_temperatures(readings), how="left")
    percentile_agg = F.percentile_approx(
        "temperature", list(_PERCENTILES.values()), round(1 / rank_error)
    )
    percentiles = [
        F.col("values")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        readings_with_floor.groupBy(
            "floor_id", period_start("event_time", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("reading_count"), percentile_agg.alias("values"))
        .select("floor_id", "hour_start", "reading_count", *percentiles)
    )


def estimate_active_sensors(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct sensor count per arrival hour, per day and overall using HyperLogLog.

    Only the hourly sketches are built from readings; the daily and overall ones are unions of them. With
    `lg_config_k=14` the standard error is 0.8 percent.
    """
    hourly_sketches = (
        readings.filter("sensor_id IS NOT NULL").groupBy(
            period_start("arrived_at", SECONDS_PER_HOUR).alias("hour")
        )
        # Hash the ID first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("sensor_id"), lg_config_k).alias("sketch"),
        )
    )
    total_aggs = [
        F.zeroifnull(F.sum("readings")).alias("reading_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensor_estimate"),
    ]
    per_period = (
        hourly_sketches.withColumn("day", period_start("hour", SECONDS_PER_DAY))
        .unpivot(["readings", "sketch"], ["hour", "day"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*total_aggs)
    )
    return per_period.unionByName(
        hourly_sketches.agg(F.lit("all").alias("grain"), *total_aggs),
        allowMissingColumns=True,
    )


@job
def floor_room_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly climate by room, floor and site.

    Returns one row per hour and `room`, `floor` or `site`, with the sensor count, reading count and mean measures.
    Sensors with an unknown location are grouped under a null floor and room.
    """
    return compute_hourly_climate(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


@job
def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each floor's temperature distribution to reveal uneven heating.

    Returns one row per floor and hour, with the exact reading count and the approximate 5th, 50th and 95th
    temperature percentiles.
    """
    return compute_floor_percentiles(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


@job
def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of active sensors using an approximate distinct count.

    Returns one row per arrival `hour` and `day` plus one `all` row, with the exact reading count and the estimated
    sensor count.
    """
    return estimate_active_sensors(read_table(spark, data_dir, "readings"))
