"""A stream that restarts from its checkpoint and replays its last batch gives the same result as an uninterrupted run."""

from math import inf
from pathlib import Path

import pytest

from hallwatch.catalog import expected_sql
from hallwatch.cli import main
from hallwatch.sinks.folders import LoadId
from hallwatch.sources.rule_files import write_rule_file
from hallwatch.sources.tables import read_table
from hallwatch.streaming.stores import open_archive_table
from tests.comparing import assert_same_rows, run_sql
from tests.sites import MIDNIGHT, TopicFeed

# Maps each CLI command to the job whose reference SQL defines its expected result.
COMMAND_TO_JOB = {
    "validate": "quarantine_messages",
    "archive": "archive_merge",
    "latest-state": "stream_latest_state",
    "alert-store": "alert_store_upsert",
    "room-board": "stream_room_board",
    "sensor-alerts": "sensor_window_alerts",
    "silences": "stream_sensor_silence",
    "heat-alarms": "stream_heat_hysteresis",
    "evidence": "stream_alert_evidence",
    "room-incidents": "room_incident_job",
}
# These commands drop readings more than ten seconds late, so their input is out of order by at most that much.
COMMANDS_DROPPING_LATE_READINGS = {
    "sensor-alerts",
    "silences",
    "heat-alarms",
    "room-incidents",
}
JITTERED_TIME_SQL = "event_time + to_seconds(msg_offset % 11)"


def messages_between(site, topic, time_expr, start, end):
    seconds_expr = f"coalesce(epoch({time_expr}), 0) - {MIDNIGHT.timestamp()}"
    sql = f"""SELECT partition_id, msg_offset, {topic}.broker_time, {topic}.payload
        FROM {topic} JOIN ({expected_sql(f"decoded_{topic}")}) AS decoded USING (partition_id, msg_offset)
        WHERE {seconds_expr} >= '{start}'::DOUBLE AND {seconds_expr} < '{end}'::DOUBLE"""
    return [tuple(message.values()) for message in run_sql(site, sql).to_pylist()]


def delete_last_commit(checkpoint_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash just after the batch's output was written."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results(ahead, new_session, awkward_site, tmp_path_factory):
    work_dirs = {
        command: tmp_path_factory.mktemp(command) for command in COMMAND_TO_JOB
    }

    def run_with_restart(command):
        spark = new_session()
        work_dir = work_dirs[command]
        sensor_feed = TopicFeed(work_dir / "sensors.parquet")
        alert_feed = TopicFeed(work_dir / "alerts.parquet")
        table_path = f"{work_dir}/table"
        source = alert_feed if command == "alert-store" else sensor_feed
        args = [
            command,
            "--source",
            source.path,
            "--table",
            table_path,
            "--checkpoint",
            f"{work_dir}/checkpoint",
        ]
        if command == "archive":
            open_archive_table(spark, table_path).append(
                read_table(spark, awkward_site, "readings"), LoadId("initial")
            )
        if command in ("room-board", "room-incidents"):
            args += ["--data", awkward_site]
        if command in ("sensor-alerts", "room-incidents"):
            args += [
                "--rules",
                write_rule_file(
                    read_table(spark, awkward_site, "alert_rules"), f"{work_dir}/rules"
                ),
            ]
        if command == "evidence":
            args += ["--alerts", alert_feed.path]

        time_expr = (
            JITTERED_TIME_SQL
            if command in COMMANDS_DROPPING_LATE_READINGS
            else "decoded.broker_time"
        )
        sensor_feed.deliver(
            messages_between(awkward_site, "sensor_messages", time_expr, -inf, 125)
        )
        alert_feed.deliver(
            messages_between(
                awkward_site, "alert_messages", "decoded.broker_time", -inf, 600
            )
        )
        main(args, spark)
        delete_last_commit(work_dir / "checkpoint")
        sensor_feed.deliver(
            messages_between(awkward_site, "sensor_messages", time_expr, 125, inf)
        )
        alert_feed.deliver(
            messages_between(
                awkward_site, "alert_messages", "decoded.broker_time", 600, inf
            )
        )
        main(args, spark)
        main(
            ["show", command, "--table", table_path, "--output", f"{work_dir}/result"],
            spark,
        )
        return spark.read.parquet(f"{work_dir}/result").toArrow()

    return ahead(run_with_restart)


@pytest.mark.parametrize("command", COMMAND_TO_JOB)
def test_resumed_stream_matches_uninterrupted_run(
    request, results, awkward_site, command
):
    assert_same_rows(
        results[request.node.name].result(),
        run_sql(awkward_site, expected_sql(COMMAND_TO_JOB[command])),
    )
