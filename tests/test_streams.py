"""Tests for the intermediate output of stateful streams between micro-batches."""

from dataclasses import replace

import pytest

from hallwatch.sources.topics import CapturedTopic, FolderTopic
from hallwatch.streaming.alerting import load_rules
from hallwatch.streaming.averages import compute_distinct_window_averages
from hallwatch.streaming.batches import drain_in_batches
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.hysteresis import HeatAlarmJob
from hallwatch.streaming.room_incidents import RoomIncidentJob
from hallwatch.streaming.runs import RunConfig, await_all
from hallwatch.streaming.silence import (
    silences,
    open_session_table,
    start_silence_monitor,
)
from tests.comparing import collect_sorted
from tests.sites import at, frame, reading


def test_silence_is_reported_while_ongoing_and_closed_when_sensor_resumes(
    spark, feed, run, tmp_path
):
    table = open_session_table(spark, f"{tmp_path}/spells")

    def send_and_collect(*payloads):
        feed.send(*payloads)
        await_all(start_silence_monitor(spark, CapturedTopic(feed.path), table, run))
        return collect_sorted(silences(table))

    assert send_and_collect(reading(1, 0), reading(2, 10), reading(2, 70)) == []
    assert send_and_collect(reading(2, 71)) == [("1", at(0), None)]
    assert send_and_collect(reading(1, 80)) == [("1", at(0), at(80))]


def test_heat_alarm_persists_across_batches_and_is_not_cleared_by_stale_reading(
    spark, feed, run, tmp_path
):
    job = HeatAlarmJob(spark, f"{tmp_path}/heat")

    def send_and_collect(*payloads):
        feed.send(*payloads)
        await_all(job.start(CapturedTopic(feed.path), run))
        return collect_sorted(job.read().drop("sensor_id"))

    assert send_and_collect(reading(1, 0, 39), reading(1, 10, 40)) == [
        (1, at(10), None, 1, 40)
    ]
    assert send_and_collect(
        reading(1, 5, 20), reading(1, 20, 38.5), reading(1, 30, 42)
    ) == [(1, at(10), None, 3, 42)]
    assert send_and_collect(reading(1, 40, 38), reading(1, 50, 41)) == [
        (1, at(10), at(40), 3, 42),
        (2, at(50), None, 1, 41),
    ]


def test_heat_readings_beyond_allowed_lateness_are_dropped_and_counted(
    spark, feed, run, tmp_path
):
    job = HeatAlarmJob(spark, f"{tmp_path}/heat")
    for payloads in (
        [reading(1, 20, 30)],
        [reading(1, 10, 45), reading(1, 9.5, 50), reading(2, 0, 41)],
    ):
        feed.send(*payloads)
        await_all(job.start(CapturedTopic(feed.path), run))
    assert collect_sorted(job.read()) == [
        ("1", 1, at(10), at(20), 1, 45),
        ("2", 1, at(0), None, 1, 41),
    ]
    assert collect_sorted(job.late_counts()) == [("1", 1)]


def test_incident_is_emitted_on_first_closed_window_and_updated_in_place(
    spark, feed, run, rule_file, tmp_path
):
    job = RoomIncidentJob(spark, f"{tmp_path}/rooms")
    rules = load_rules(spark, rule_file)
    sensors_df = frame(spark, [("1", 7)], "sensor_id STRING, room_id BIGINT")

    def send_and_collect(*payloads):
        feed.send(*payloads)
        job.follow(
            CapturedTopic(feed.path),
            sensors_df,
            rules,
            replace(run, state_partitions=2),
        )
        return collect_sorted(job.read())

    assert send_and_collect(
        reading(1, 5, 44), reading(1, 40, 42), reading(2, 5), ""
    ) == [(7, "104", at(-30), at(30), 1, 44, 50)]
    assert send_and_collect(reading(1, 40, 48), reading(1, 100)) == [
        (7, "104", at(-30), at(90), 3, 48, 50)
    ]
    assert collect_sorted(job.quarantine()) == [
        (0, 2, "no_room", reading(2, 5)),
        (0, 3, "empty", ""),
    ]


def test_size_limited_batch_can_span_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hallwatch.sources.replay._MESSAGES_PER_FILE", 3)
    (tmp_path / "lines").write_text(
        "\n".join(reading(1, seconds // 2) for seconds in range(17))
    )
    batches_df = drain_in_batches(spark, FolderTopic(str(tmp_path)), message_cap=7)
    assert collect_sorted(batches_df.drop("first_event", "last_event")) == [
        (0, 7, 10),
        (1, 7, 3),
        (2, 3, 0),
    ]


@pytest.mark.parametrize("large_state", [False, True])
def test_deduplication_evicts_state_older_than_watermark(
    spark, feed, tmp_path, large_state
):
    original_conf = spark.conf.getAll
    feed.send(*[reading(1, seconds) for seconds in range(0, 3_000, 10)] * 2)
    windows_df = compute_distinct_window_averages(
        stream_readings(spark, CapturedTopic(feed.path))
    )
    run_config = RunConfig(
        f"{tmp_path}/checkpoint", state_partitions=2, large_state=large_state
    )
    query = run_config.to_parquet(windows_df, f"{tmp_path}/windows")
    await_all(query)

    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/windows").groupBy("reading_count").count()
    ) == [(3, 1), (6, 98)]
    state_operators = query.lastProgress.stateOperators
    assert sorted(operator.numRowsRemoved for operator in state_operators) == [99, 297]
    assert all(
        ("rocksdbPutCount" in operator.customMetrics) == large_state
        for operator in state_operators
    )
    assert spark.conf.getAll == original_conf
