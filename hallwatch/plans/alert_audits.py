"""Audit published alerts for latency and for consistency with the rule file and the reading archive.

`alerts` are decoded alert messages with a code and a valid window (see `decode_valid_alerts`).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.bands import rule_fires
from hallwatch.functions.measures import has_valid_temperature, round_to_tenth
from hallwatch.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from hallwatch.operators.intervals import interval_join
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.medians import compute_group_medians
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WINDOW_COLUMNS,
    merge_measure_sum_aggs,
    mean_from_sums,
    measure_sum_aggs,
    compute_window_averages,
)
from hallwatch.plans.incidents import read_captured_alerts
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize


def summarize_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Return alert and message counts per day and code, with the latency in seconds from window end to first publish."""
    distinct_alerts = alerts.groupBy("code", *WINDOW_COLUMNS).agg(
        F.count("*").alias("messages"),
        F.min(micros_between("window_end", "broker_time")).alias("delay"),
    )
    summary = compute_group_medians(
        materialize(distinct_alerts.withColumn("alert_day", utc_day("window_start"))),
        ["alert_day", "code"],
        WINDOW_COLUMNS,
        {"median": "delay"},
        [
            F.count("*").alias("alert_count"),
            F.sum("messages").alias("message_count"),
            F.max("delay").alias("max"),
        ],
    )
    delay_columns = [
        (F.col(name) / MICROS_PER_SECOND).alias(f"{name}_delay")
        for name in ("median", "max")
    ]
    return summary.select(
        "alert_day", "code", "alert_count", "message_count", *delay_columns
    )


def find_invalid_alerts(alerts: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Return the alert messages that no rule with the same code would produce, each with the reason.

    Most messages match a rule and are removed by an anti join, so only the invalid ones are shuffled.
    """
    rules = matcher.rules.withColumnRenamed("message", "wording").withColumn(
        "is_rule", F.lit(True)
    )
    rule_lookup = SkewAwareLookup(rules, ["code"])
    unmatched = rule_lookup.join(
        alerts, rule_fires() & F.equal_null("message", "wording"), "left_anti"
    )
    finding = (
        F.when(F.count("is_rule") == 0, "unknown_code")
        .when(F.bool_or(rule_fires()), "other_message")
        .otherwise("outside_band")
    )
    per_message = rule_lookup.join(unmatched, how="left").groupBy(
        "partition_id", "msg_offset", "window_start", "code"
    )
    return per_message.agg(finding.alias("finding"))


def reconcile_alerts(
    alerts: DataFrame, windows: DataFrame, matcher: RuleMatcher
) -> DataFrame:
    """Label each window and code `confirmed`, `missed` (only expected) or `unfounded` (only published)."""
    windows = materialize(windows.select(*WINDOW_COLUMNS, "t_avg", "h_avg"))
    expected = matcher.with_code(windows).withColumn("is_due", F.lit(True))
    published = (
        alerts.groupBy(*WINDOW_COLUMNS, "code")
        .agg(F.count("*").alias("messages"))
        .join(windows, list(WINDOW_COLUMNS))
    )
    outcome = (
        F.when(F.count("is_due") == 0, "unfounded")
        .when(F.count("messages") == 0, "missed")
        .otherwise("confirmed")
    )
    return (
        expected.unionByName(published, allowMissingColumns=True)
        .groupBy("window_start", "code")
        .agg(
            outcome.alias("outcome"),
            F.zeroifnull(F.sum("messages")).alias("published_count"),
            *(F.first(name).alias(name) for name in ("t_avg", "h_avg")),
        )
    )


def find_outlier_sensors(
    alerts: DataFrame, readings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` sensors per alert window whose mean temperature deviates most from the site mean."""
    windows = materialize(alerts.select(*WINDOW_COLUMNS).distinct())
    valid_readings = readings.filter(has_valid_temperature()).select(
        "reading_id", "sensor_id", "event_time", "temperature"
    )
    per_sensor = materialize(
        interval_join(
            valid_readings,
            windows,
            "event_time",
            WINDOW_COLUMNS,
            DEFAULT_WINDOW_CONFIG.slide,
        )
        .groupBy(*WINDOW_COLUMNS, "sensor_id")
        .agg(*measure_sum_aggs("t", "temperature"))
    )
    average = round_to_tenth(mean_from_sums("t"))
    site_averages = (
        per_sensor.groupBy(*WINDOW_COLUMNS)
        .agg(*merge_measure_sum_aggs("t"))
        .select(*WINDOW_COLUMNS, average.alias("site_t_avg"))
    )
    deviation_tenths = F.rint(10 * F.abs(F.col("sensor_t_avg") - F.col("site_t_avg")))
    # Spark also applies the rank limit per input partition, so windows with many sensors are pruned before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*WINDOW_COLUMNS).orderBy(
            deviation_tenths.desc(), "sensor_id"
        )
    )
    return (
        SkewAwareLookup(materialize(site_averages), WINDOW_COLUMNS)
        .join(per_sensor.withColumn("sensor_t_avg", average))
        .select(
            *WINDOW_COLUMNS,
            rank.alias("sensor_rank"),
            "sensor_id",
            "sensor_t_avg",
            "site_t_avg",
        )
        .filter(F.col("sensor_rank") <= top_n)
    )


@job
def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily alert volume and publish latency.

    Returns one row per code and day of window start, with the distinct alert count, the message count, and the
    median and maximum delay in seconds.
    """
    return summarize_daily_alerts(read_captured_alerts(spark, data_dir))


@job
def alert_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate published alerts against the current rules to find those invalidated by rule changes.

    Returns one row per message that the current rules would not produce, labeled `unknown_code`, `outside_band` or,
    if only the message text differs, `other_message`.
    """
    return find_invalid_alerts(
        read_captured_alerts(spark, data_dir), load_site_rules(spark, data_dir)
    )


@job
def alert_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published alerts with the alerts expected from the reading archive.

    Returns one row per non-empty window and expected or published code, with the outcome and recomputed averages.
    """
    windows = compute_window_averages(read_table(spark, data_dir, "readings"))
    return reconcile_alerts(
        read_captured_alerts(spark, data_dir), windows, load_site_rules(spark, data_dir)
    )


@job
def alert_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sensors that a technician should inspect first after an alert.

    Returns up to three rows per alert window: the sensors whose mean temperature deviates most from the site mean.
    Deviations are compared in whole tenths of a degree, and ties are broken by ascending sensor ID.
    """
    return find_outlier_sensors(
        read_captured_alerts(spark, data_dir), read_table(spark, data_dir, "readings")
    )
