"""Reduce published window alerts to episodes, throttled notifications, and flapping and co-occurrence reports.

`alerts` are decoded alert messages with a code and a valid window (see `decode_valid_alerts`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.codec import decode_valid_alerts
from hallwatch.functions.measures import nan_to_null
from hallwatch.functions.times import MICROS_PER_SECOND, add_seconds
from hallwatch.operators.ordered import (
    OrderedRows,
    WindowFrame,
    nearest_non_null,
    total,
)
from hallwatch.operators.spans import with_chain_number
from hallwatch.operators.thinning import apply_deadband
from hallwatch.operators.tiles import tiled_join
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG, WINDOW_COLUMNS
from hallwatch.sources.tables import read_messages
from hallwatch.storage import materialize


def merge_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each code's overlapping or adjacent alert windows into episodes."""
    t_avg = nan_to_null("t_avg")
    windows = alerts.groupBy("code", *WINDOW_COLUMNS).agg(
        F.count("*").alias("messages"),
        F.min(t_avg).alias("t_min"),
        F.max(t_avg).alias("t_max"),
    )
    return (
        with_chain_number(
            OrderedRows.of(materialize(windows), ["code"], WINDOW_COLUMNS),
            *WINDOW_COLUMNS,
        )
        .groupBy("code", "chain_no")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.sum("messages").alias("message_count"),
            F.min("t_min").alias("t_min"),
            F.max("t_max").alias("t_max"),
        )
        .drop("chain_no")
    )


def throttle_notifications(alerts: DataFrame, cooldown_seconds: int = 900) -> DataFrame:
    """Keep alerts starting at least `cooldown_seconds` after the code's last notification; count those suppressed."""
    window_starts = materialize(
        alerts.select("code", F.unix_micros("window_start").alias("micros")).distinct()
    )
    notifications = apply_deadband(
        OrderedRows.of(window_starts, ["code"], ["micros"]),
        "micros",
        cooldown_seconds * MICROS_PER_SECOND - 1,
    )
    return notifications.selectExpr(
        "code",
        "timestamp_micros(micros) AS window_start",
        "covered_count - 1 AS suppressed_count",
    )


def detect_flapping(
    alerts: DataFrame,
    lookback_seconds: int = 600,
    min_raises: int = 3,
    slide_seconds: int = DEFAULT_WINDOW_CONFIG.slide,
) -> DataFrame:
    """Return each raise at which its code has been raised at least `min_raises` times in the last `lookback_seconds`.

    A raise is an alert whose code had no alert one slide earlier. It stays active for `lookback_seconds` from its
    start, so the number of active raises at any time is the number of later expiries minus the number of later starts.
    """
    window_starts = alerts.withColumn(
        "next_start", add_seconds("window_start", slide_seconds)
    ).selectExpr(
        "code",
        "stack(2, window_start, false, next_start, true) AS (window_start, follows_alert)",
    )
    raise_candidates = window_starts.groupBy("code", "window_start").agg(
        F.bool_or("follows_alert").alias("follows_alert")
    )
    events = (
        materialize(raise_candidates.filter("NOT follows_alert"))
        .withColumn("expiry", add_seconds("window_start", lookback_seconds))
        .selectExpr(
            "code",
            "window_start",
            "stack(2, window_start, false, expiry, true) AS (time, expires)",
        )
    )
    is_expiry = F.col("expires")
    return (
        OrderedRows.of(events, ["code"], ["time", "expires"])
        .scan(
            raise_count=total(F.when(is_expiry, 1).otherwise(-1), WindowFrame.AFTER),
            first_raise=nearest_non_null(
                F.when(is_expiry, F.col("window_start")), WindowFrame.AFTER
            ),
        )
        .result()
        .filter(~is_expiry & (F.col("raise_count") >= min_raises))
        .select("code", "window_start", "raise_count", "first_raise")
    )


def compute_cooccurrence(alerts: DataFrame) -> DataFrame:
    """Return the shared window count and Jaccard index for each pair of codes that share a window.

    Alerts are deduplicated before the self-join, so no window produces more pairs than the result has rows.
    """
    window_codes = materialize(alerts.select(*WINDOW_COLUMNS, "code").distinct())
    join_sides = [
        window_codes.withColumnRenamed("code", f"code_{side}") for side in "ab"
    ]
    pairs = tiled_join(*join_sides, WINDOW_COLUMNS, F.col("code_a") < F.col("code_b"))
    pair_counts = pairs.groupBy("code_a", "code_b").agg(
        F.count("*").alias("windows_both")
    )
    code_counts = window_codes.groupBy("code").count()
    for side in "ab":
        pair_counts = pair_counts.join(
            code_counts.toDF(f"code_{side}", f"windows_{side}"), f"code_{side}"
        )
    jaccard = F.expr("windows_both / (windows_a + windows_b - windows_both)").alias(
        "jaccard"
    )
    return pair_counts.select(
        "code_a", "code_b", "windows_a", "windows_b", "windows_both", jaccard
    )


def read_captured_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid alerts from the captured alert topic, including republished duplicates."""
    return decode_valid_alerts(read_messages(spark, data_dir, "alert_messages")).drop(
        "payload"
    )


@job
def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into episodes, so a persistent condition that fires every 30 seconds counts as one incident.

    Returns one row per code and contiguous run of windows, with its time range, window count, message count and
    `t_avg` range.
    """
    return merge_alert_episodes(read_captured_alerts(spark, data_dir))


@job
def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alerts to page on, suppressing each code for 15 minutes after a page.

    Returns one row per page, with the number of alerts suppressed for that code before the next page.
    """
    return throttle_notifications(read_captured_alerts(spark, data_dir))


@job
def alert_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rules that flap because a bound is too close to normal conditions.

    Returns one row each time a code is raised for at least the third time in ten minutes, with the raise count and
    the time of the first of those raises.
    """
    return detect_flapping(read_captured_alerts(spark, data_dir))


@job
def alert_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often alert codes co-occur, to identify rules that could be merged.

    Returns one row per pair of codes that share a window, with each code's window count, the shared window count
    and the Jaccard index.
    """
    return compute_cooccurrence(read_captured_alerts(spark, data_dir))
