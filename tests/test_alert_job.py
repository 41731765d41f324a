"""End-to-end tests for the alert job: late data, restarts, failure recovery and idle flushing."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hallwatch.cli import main
from hallwatch.sources.topics import (
    CapturedTopic,
    SaslCredentials,
    FolderTopic,
    open_sink,
    open_source,
)
from hallwatch.streaming.alerting import AlertJob, load_rules, read_published_alerts
from hallwatch.streaming.idle import IdleFlusher
from hallwatch.streaming.runs import await_all
from tests.comparing import collect_sorted
from tests.connector import make_fake_kafka_connector
from tests.sites import at, reading

# Readings as (sensor, seconds, temperature, humidity), in batches of three. The malformed payloads are synthetic.
BATCHES = [
    [reading(1, 5, 29, 39), reading(2, 25, 31, 41), reading(1, 45, 30, 40)],
    [reading(1, 70, 45, 80), reading(2, 100, 41, 70), "junk"],
    [reading(3, 10, 99, 99), reading(1, 89, 20, 20), "junk"],
    [reading(1, 200, 35, 50)],
]
PAYLOADS = [payload for batch in BATCHES for payload in batch]
# The reading at 10 s is too late for the window starting at -30 s, but still counts in the one starting at 0 s.
EXPECTED_ALERTS = [
    (at(-30), 30.0, 40.0, "101"),
    (at(-30), 30.0, 40.0, "103"),
    (at(0), 47.3, 54.8, "104"),
    (at(90), 41.0, 70.0, "102"),
    (at(90), 41.0, 70.0, "104"),
]


def alert_summary_rows(alerts_df):
    return collect_sorted(alerts_df.select("window_start", "t_avg", "h_avg", "code"))


@pytest.fixture
def output(tmp_path):
    return FolderTopic(f"{tmp_path}/alerts")


def test_rate_limited_run_drops_late_readings_and_reports_each_batch(
    spark, tmp_path, rule_file, output, capsys
):
    source_dir = tmp_path / "sensors"
    source_dir.mkdir()
    for batch_id, payloads in enumerate(BATCHES):
        (source_dir / str(batch_id)).write_text("\n".join(payloads))
        os.utime(source_dir / str(batch_id), (batch_id + 1, batch_id + 1))
    command = f"alert --source {source_dir} --sink {output.path} --rules {rule_file} --checkpoint {tmp_path}/checkpoint"
    main([*command.split(), "--batch-cap", "1"], spark)

    assert alert_summary_rows(read_published_alerts(spark, output)) == EXPECTED_ALERTS
    assert len(os.listdir(output.path)) == 3
    stdout = capsys.readouterr().out
    assert "Alert schema: STRUCT<window: STRUCT<start" in stdout
    assert [
        stdout.count(f"{section} of batch")
        for section in ("Readings", "Windows", "Alerts")
    ] == [4, 3, 3]
    assert (
        'Readings of batch 0:\n{"sensor_id":"1","event_time":"2024-01-01T00:00:05.000Z"'
        in stdout
    )


def test_kafka_run_authenticates_and_limits_batch_size(
    spark, tmp_path, run, rule_file, monkeypatch
):
    # The host and credentials are dummy values.
    credentials = SaslCredentials("someone", "made-up")
    connector = make_fake_kafka_connector(tmp_path, "made-up")
    spark.dataSource.register(connector)
    monkeypatch.setattr("hallwatch.sources.topics.KAFKA_FORMAT", connector.name())
    (tmp_path / "sensors").mkdir()
    (tmp_path / "sensors" / "log").write_text("\n".join(PAYLOADS))

    source = open_source("kafka://a.invalid:1/sensors", credentials, batch_cap=3)
    sink = open_sink("kafka://a.invalid:1/alerts", credentials)
    query = AlertJob(source, sink, load_rules(spark, rule_file)).start(
        spark, replace(run, interval_seconds=0)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        alert_summary_rows(
            read_published_alerts(spark, FolderTopic(f"{tmp_path}/alerts"))
        )
        == EXPECTED_ALERTS
    )


def test_batch_reports_match_with_and_without_idle_flush(
    spark, feed, output, run, rule_file
):
    def collect_reports(start_query):
        reports = []
        query = start_query(
            AlertJob(
                CapturedTopic(feed.path),
                output,
                load_rules(spark, rule_file),
                report=reports.append,
            )
        )
        query.processAllAvailable()
        query.stop()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 151
        return {title: rows for title, *rows in map(str.splitlines, reports)}

    feed.send(*(reading(1, tenths / 10, 44) for tenths in range(450, 0, -3)), None)
    baseline_reports = collect_reports(
        lambda alert_job: alert_job.start(spark, replace(run, interval_seconds=0))
    )
    assert baseline_reports == collect_reports(
        lambda alert_job: IdleFlusher(spark, alert_job, run).query
    )
    expected_row_counts = {
        "Alert schema": 0,
        "Readings of batch 0": 100,
        "Windows of batch 1": 1,
        "Alerts of batch 1": 1,
    }
    assert {
        title.partition(":")[0]: len(rows) for title, rows in baseline_reports.items()
    } == expected_row_counts
    event_times = [
        json.loads(row)["event_time"]
        for row in baseline_reports["Readings of batch 0:"]
    ]
    assert event_times == [
        None,
        *(f"2024-01-01T00:00:{tenths / 10:06.3f}Z" for tenths in range(3, 300, 3)),
    ]
    assert set(collect_sorted(output.read(spark))) == {
        tuple(baseline_reports["Alerts of batch 1:"])
    }


def test_recovers_window_state_after_crash_without_duplicate_alerts(
    spark, feed, output, run, rule_file
):
    class FailAfterPublishSink:
        def publish(self, messages, load):
            output.publish(messages, load)
            raise RuntimeError("power cut")

    def run_to_completion(sink):
        await_all(AlertJob(CapturedTopic(feed.path), sink, rules).start(spark, run))

    rules = load_rules(spark, rule_file)
    feed.send(reading(1, 5, 44))
    run_to_completion(output)
    assert not os.path.exists(output.path)
    feed.send(reading(2, 6, 38), reading(1, 40))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_to_completion(FailAfterPublishSink())
    for _ in range(2):
        run_to_completion(output)
        assert alert_summary_rows(read_published_alerts(spark, output)) == [
            (at(-30), 41.0, 50.0, "104")
        ]


def test_each_idle_period_flushes_open_windows_including_after_restart(
    spark, feed, output, run, rule_file
):
    alert_job = AlertJob(CapturedTopic(feed.path), output, load_rules(spark, rule_file))
    feed.send(reading(1, 5, 44))
    interrupted_query = IdleFlusher(spark, alert_job, run).query
    interrupted_query.processAllAvailable()
    interrupted_query.stop()

    flusher = IdleFlusher(spark, alert_job, run)
    try:
        flusher.flush_when_idle(0.1)
        assert alert_summary_rows(read_published_alerts(spark, output)) == [
            (at(start), 44.0, 50.0, "104") for start in (-30, 0)
        ]
        feed.send(reading(1, 6, 99), reading(1, 95, 44))
        flusher.flush_when_idle(0.1)
    finally:
        flusher.query.stop()
    assert alert_summary_rows(read_published_alerts(spark, output)) == [
        (at(start), 44.0, 50.0, "104") for start in (-30, 0, 60, 90)
    ]
