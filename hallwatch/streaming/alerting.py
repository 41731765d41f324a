"""The alert job: decode the sensor topic, compute sliding-window averages, match rules and publish alerts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import (
    ALERT_COLUMNS,
    ALERT_TYPE,
    encode_alert_payload,
    with_alert,
)
from hallwatch.functions.times import SECONDS_PER_DAY
from hallwatch.operators.matching import RuleMatcher
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    compute_window_averages,
)
from hallwatch.plans.site_alerts import load_site_rules
from hallwatch.sinks.folders import LoadId, append_idempotent, read_appended
from hallwatch.sinks.listing import (
    Reporter,
    StreamListing,
    to_json_line,
    log_report,
    report_first_rows,
)
from hallwatch.sources.replay import TopicReplayer
from hallwatch.sources.rule_files import read_rule_file, write_rule_file
from hallwatch.sources.tables import read_table, table_path
from hallwatch.sources.topics import (
    SaslCredentials,
    FolderTopic,
    Sink,
    Source,
    open_sink,
    open_source,
    sensor_topic,
)
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.runs import RunConfig, await_all, cached, drain_to_dataframe

# Maximum number of readings, windows or alerts reported per batch.
MAX_LISTING_ROWS = 100
SENSOR_ALERT_SCHEMA = "sensor_id STRING, window_start TIMESTAMP, code STRING, window_end TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE"


@dataclass(frozen=True)
class AlertJob:
    """Publishes one JSON alert per closed site-wide window and matching rule.

    If `report` is set, the job also reports the first readings, windows and alerts of each batch that has any.
    Alerts are reported as the exact JSON payloads about to be published.
    """

    source: Source
    sink: Sink
    rules: RuleMatcher
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
    report: Reporter | None = None

    def start(
        self,
        spark: SparkSession,
        run_config: RunConfig,
        aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start the job as a single query that parses each message once. `aggregate_fn` overrides the default averaging."""

        def start_query(readings_df: DataFrame) -> StreamingQuery:
            windows_df = (
                aggregate_fn(readings_df)
                if aggregate_fn
                else compute_window_averages(readings_df, windowing=self.windowing)
            )
            return (
                run_config.part("alerts")
                .site_wide(spark)
                .each_batch(windows_df, self.publish)
            )

        readings_df = stream_readings(spark, self.source)
        if not self.report:
            return start_query(readings_df)
        self.report(f"Alert schema: {ALERT_TYPE}")
        return StreamListing(
            readings_df, ["event_time"], MAX_LISTING_ROWS, "Readings", self.report
        ).start(start_query)

    def publish(self, closed_windows_df: DataFrame, load_id: LoadId) -> None:
        """Evaluate the rules on one batch of closed windows and publish the resulting alerts, if any."""
        with cached(closed_windows_df) as windows_df:
            # Both counting and reporting evaluate every partition, which the state store needs to commit the batch.
            line_col = to_json_line(windows_df.columns)
            if not (
                self._list(windows_df, ["window_start"], line_col, "Windows", load_id)
                if self.report
                else windows_df.count()
            ):
                return
            alerts_df = self.rules.alerts(windows_df)
            payload = encode_alert_payload()
            order_by = ["window_start", "code"]
            if (
                self._list(alerts_df, order_by, payload, "Alerts", load_id)
                if self.report
                else not alerts_df.isEmpty()
            ):
                self.sink.publish(alerts_df.select(payload.alias("payload")), load_id)

    def _list(
        self,
        df: DataFrame,
        order_by: list[str],
        line_col: Column,
        label: str,
        load_id: LoadId,
    ) -> bool:
        return report_first_rows(
            df,
            order_by,
            MAX_LISTING_ROWS,
            line_col,
            f"{label} of batch {load_id.number}:",
            self.report,
        )


def load_rules(spark: SparkSession, rule_file: str) -> RuleMatcher:
    """Load a snapshot of the rule file. Later edits to the file do not affect a running job."""
    return RuleMatcher(materialize(read_rule_file(spark, rule_file)))


def run_alert_job(
    spark: SparkSession,
    source: str,
    sink: str,
    rule_file: str,
    run_config: RunConfig,
    credentials: SaslCredentials | None = None,
    batch_cap: int | None = None,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    report: Reporter | None = log_report,
) -> None:
    """Run the alert job from the `source` address to the `sink` address (see `open_source`), skipping lost offsets."""
    topics = open_source(source, credentials, batch_cap, skip_lost=True), open_sink(
        sink, credentials
    )
    await_all(
        AlertJob(*topics, load_rules(spark, rule_file), windowing, report).start(
            spark, run_config
        )
    )


def read_published_alerts(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read and decode the alerts published to `topic`, as a consumer would."""
    return with_alert(topic.read(spark)).select(*ALERT_COLUMNS)


def start_sensor_alerts(
    spark: SparkSession,
    source: Source,
    rules: RuleMatcher,
    path: str,
    run_config: RunConfig,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Evaluate the rules on per-sensor averages, appending one row per sensor, closed window and alert code to `path`."""

    def append_batch(closed_windows_df: DataFrame, load_id: LoadId) -> None:
        with cached(closed_windows_df) as windows_df:
            if windows_df.count():
                append_idempotent(rules.with_code(windows_df), path, load_id)

    readings_df = stream_readings(spark, source).filter("sensor_id IS NOT NULL")
    return run_config.each_batch(
        compute_window_averages(readings_df, ["sensor_id"], windowing).drop(
            "reading_count"
        ),
        append_batch,
    )


@job
def sensor_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job end to end on the captured sensor topic and return the published alerts.

    `alert_rules` is exported to CSV and loaded as in production. Returns one row per closed window and matching
    rule, with the window's bounds and averages and the rule's code and message.
    """
    rule_file = write_rule_file(
        read_table(spark, data_dir, "alert_rules"), new_scratch_path(spark, "rules")
    )
    output_path = new_scratch_path(spark, "alerts")
    run_alert_job(
        spark,
        table_path(data_dir, "sensor_messages"),
        output_path,
        rule_file,
        RunConfig.fresh(spark),
    )
    return read_published_alerts(spark, FolderTopic(output_path))


@job
def sensor_alert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job once per day of captured data, resuming from the previous run's checkpoint each time.

    This simulates scheduled runs. Windows still open at midnight carry over to the next run, and no alert
    is published twice. Returns the alerts from all runs.
    """
    replayer = TopicReplayer(
        read_table(spark, data_dir, "sensor_messages"), SECONDS_PER_DAY
    )
    output_topic = FolderTopic(new_scratch_path(spark, "alerts"))
    run_config = RunConfig.fresh(spark)
    alert_job = AlertJob(replayer.topic, output_topic, load_site_rules(spark, data_dir))
    for _ in replayer.deliveries():
        await_all(alert_job.start(spark, run_config))
    return read_published_alerts(spark, output_topic)


@job
def alert_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream site-wide alerts directly to a Parquet table, for sites with no alert consumers.

    Returns the same rows as `sensor_alert_job` in a single pass, without row previews or JSON encoding.
    """
    rules = load_site_rules(spark, data_dir)
    windows_df = compute_window_averages(stream_readings(spark, sensor_topic(data_dir)))
    return drain_to_dataframe(
        rules.alerts(windows_df), RunConfig.fresh(spark).site_wide(spark)
    )


@job
def sensor_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules on per-sensor streaming averages to detect localized problems.

    Returns one row per sensor, closed window and triggered code. Readings with a null `sensor_id` are excluded.
    """
    rules = load_site_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "sensor-alerts")
    await_all(
        start_sensor_alerts(
            spark,
            sensor_topic(data_dir),
            rules,
            output_path,
            RunConfig.fresh(spark, large_state=True),
        )
    )
    return read_appended(spark, output_path, SENSOR_ALERT_SCHEMA)
