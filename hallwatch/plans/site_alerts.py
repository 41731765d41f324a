"""Site-wide alerts computed from the reading archive, and diagnostics for why a window did or did not alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.bands import BOUND_COLUMNS, measure_in_band
from hallwatch.functions.codec import encode_alert_payload
from hallwatch.functions.measures import rounded_mean, nan_to_null
from hallwatch.functions.times import add_seconds, utc_day
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.skew import fits_broadcast
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    average_aggs,
    explode_windows,
    compute_window_averages,
)
from hallwatch.sinks.folders import LoadId
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import read_table
from hallwatch.sources.topics import FolderTopic, Sink
from hallwatch.storage import materialize, new_scratch_path

ALERT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE, code STRING, message STRING"


def compute_site_alerts(
    readings: DataFrame,
    rules: RuleMatcher,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Return the alerts that the alert job would publish if no readings were late and every window closed."""
    return rules.alerts(compute_window_averages(readings, windowing=windowing))


def open_alert_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ALERT_SCHEMA, utc_day("window_start"))


def backfill(
    readings: DataFrame,
    rules: RuleMatcher,
    path: str,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Overwrite the alert table at `path` and return its rows. Readers see the old alerts until the write commits."""
    table = open_alert_table(readings.sparkSession, path)
    table.overwrite(compute_site_alerts(readings, rules, windowing))
    return table.read()


def publish_alerts(alerts: DataFrame, sink: Sink, load_id: LoadId) -> DataFrame:
    """Publish one message per alert and return the `window_start`, `code` and `payload` of each."""
    messages = materialize(
        alerts.select("window_start", "code", encode_alert_payload().alias("payload"))
    )
    sink.publish(messages, load_id)
    return messages


def explain_windows(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Report whether the humidity and temperature bands matched for every window and rule.

    The cross join is intentional. The rules are broadcast if their measured size is small enough.
    """
    rules = rules.select("rule_id", "code", *BOUND_COLUMNS)
    pairs = windows.crossJoin(
        rules.hint("broadcast" if fits_broadcast(rules) else "shuffle_replicate_nl")
    )
    band_checks = [
        measure_in_band("humidity", "h_avg").alias("humidity_ok"),
        measure_in_band("temperature", "t_avg").alias("temperature_ok"),
    ]
    evaluated = pairs.select(
        "window_start", "t_avg", "h_avg", "rule_id", "code", *band_checks
    )
    return evaluated.withColumn("fired", F.col("humidity_ok") & F.col("temperature_ok"))


def find_windows_without_alerts(windows: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Return the windows that matched no rule, flagged as `blind` if either average is null or NaN."""
    has_missing_average = nan_to_null("t_avg").isNull() | nan_to_null("h_avg").isNull()
    return rules.unmatched(windows).select(
        "window_start", "t_avg", "h_avg", has_missing_average.alias("blind")
    )


def compute_late_data_corrections(
    readings: DataFrame,
    rules: RuleMatcher,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Find codes that fire only when late readings are included (`raise`) or only when excluded (`retract`).

    A reading is on time for a window if it arrived no later than the window end plus the watermark delay.
    """
    is_on_time = F.col("arrived_at") <= add_seconds("window_end", windowing.delay)
    windows = (
        explode_windows(readings, windowing)
        .groupBy("window_start")
        .agg(
            F.bool_or(is_on_time).alias("any_timely"),
            F.bool_and(is_on_time).alias("all_timely"),
            rounded_mean(F.when(is_on_time, F.col("temperature"))).alias(
                "timely_t_avg"
            ),
            rounded_mean(F.when(is_on_time, F.col("humidity"))).alias("timely_h_avg"),
            *average_aggs(),
        )
        .filter("NOT all_timely")
    )
    candidates = windows.selectExpr(
        "*",
        "stack(2, 'raise', t_avg, h_avg, 'retract', timely_t_avg, timely_h_avg) AS (correction, t_seen, h_seen)",
    ).filter("any_timely OR correction = 'raise'")
    columns = ["correction", "timely_t_avg", "timely_h_avg", "t_avg", "h_avg"]
    return (
        rules.with_code(candidates, "t_seen", "h_seen")
        .groupBy("window_start", "code")
        .agg(
            F.count("*").alias("views"),
            *(F.first(name).alias(name) for name in columns),
        )
        .filter("views = 1")
        .drop("views")
    )


def load_site_rules(spark: SparkSession, data_dir: str) -> RuleMatcher:
    return RuleMatcher(read_table(spark, data_dir, "alert_rules"))


@job
def alert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the archive's site-wide windows against the alert rules, without writing any output.

    Returns one row per window and matching rule, so duplicate rules produce duplicate alerts.
    """
    return compute_site_alerts(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )


@job
def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an alert table from the archive, for example after an outage or a rule change.

    Returns the same rows as `alert_match`, read back from the table.
    """
    readings = read_table(spark, data_dir, "readings")
    return backfill(
        readings, load_site_rules(spark, data_dir), new_scratch_path(spark, "backfill")
    )


@job
def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's alerts as JSON, byte-identical to the alert job's output.

    Returns one row per message, with its window start, code and `payload`.
    """
    return publish_alerts(
        alert_match(spark, data_dir),
        FolderTopic(new_scratch_path(spark, "alerts")),
        LoadId("archive"),
    )


@job
def window_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each rule did or did not fire for each window in the archive.

    Returns one row per window and rule, with flags for whether the humidity band, temperature band and both matched.
    """
    windows = compute_window_averages(read_table(spark, data_dir, "readings"))
    return explain_windows(windows, read_table(spark, data_dir, "alert_rules"))


@job
def silent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the windows that raised no alert, flagging those with missing data.

    A window is `blind` if either average is null or NaN, so rules on that measure could not be evaluated.
    """
    return find_windows_without_alerts(
        compute_window_averages(read_table(spark, data_dir, "readings")),
        load_site_rules(spark, data_dir),
    )


@job
def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts that late-arriving readings would have changed.

    Returns one row per window and code that needs a `raise` or a `retract`, with the averages excluding and including
    the late readings.
    """
    return compute_late_data_corrections(
        read_table(spark, data_dir, "readings"), load_site_rules(spark, data_dir)
    )
