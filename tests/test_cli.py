"""Tests for the CLI, excluding the streaming commands covered by other test modules."""

import pytest

from hallwatch.catalog import all_jobs, expected_sql
from hallwatch.cli import PASSWORD_ENV_VAR, main
from hallwatch.plans.site_alerts import open_alert_table
from hallwatch.sources.tables import SCHEMAS
from hallwatch.streaming.decoding import quarantined, read_validated_readings
from hallwatch.streaming.stores import open_archive_table
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.sites import alert, at, frame, reading


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_details_for_every_job(capsys):
    for name in all_jobs():
        main(["describe", name])
        assert "\n\n" in capsys.readouterr().out, name


def test_run_writes_job_output(spark, small_site, tmp_path):
    main(
        [
            "run",
            "sliding_window_avg",
            "--data",
            small_site,
            "--output",
            f"{tmp_path}/result",
        ],
        spark,
    )
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(
        output_df.toArrow(), run_sql(small_site, expected_sql("sliding_window_avg"))
    )


def test_backfill_overwrites_previous_run(spark, awkward_site, rule_file, tmp_path):
    command = f"backfill --data {awkward_site} --rules {rule_file} --table {tmp_path}/alerts".split()
    main(command, spark)
    main([*command, "--window", "3600", "--slide", "1800"], spark)
    alerts_df = open_alert_table(spark, f"{tmp_path}/alerts").read()
    assert collect_sorted(
        alerts_df.selectExpr(
            "unix_seconds(window_end) - unix_seconds(window_start)"
        ).distinct()
    ) == [(3600,)]


@pytest.mark.parametrize(
    ("kind", "payload", "limit"), [("readings", reading, 30), ("alerts", alert, 20)]
)
def test_inspect_prints_count_and_earliest_messages_per_batch(
    spark, feed, capsys, kind, payload, limit
):
    feed.send(*(payload(seconds, seconds) for seconds in range(40, 0, -1)), None)
    feed.send(*[payload(1, 0)] * 5)
    main(["inspect", kind, "--source", feed.path, "--batch-cap", "1"], spark)

    batches = [
        batch.partition(": ")[2].splitlines()
        for batch in capsys.readouterr().out.split("Batch ")[1:]
    ]
    lines_by_heading = {heading: lines for heading, *lines in batches}
    assert {heading: len(lines) for heading, lines in lines_by_heading.items()} == {
        "41 messages": limit,
        "5 messages": 5,
    }
    unparsed_line, *parsed_lines = lines_by_heading["41 messages"]
    assert "2024" not in unparsed_line
    assert all(f':"{number}"' in line for number, line in enumerate(parsed_lines, 1))


def test_validate_routes_each_message_to_exactly_one_output(spark, feed, tmp_path):
    table_path = f"{tmp_path}/validated"
    feed.send(reading(7, 5, 20, None), reading(7, 6, 850), None)
    main(
        [
            "validate",
            "--source",
            feed.path,
            "--table",
            table_path,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ],
        spark,
    )
    assert collect_sorted(read_validated_readings(spark, table_path)) == [
        (0, 0, at(0), "7", at(5), 20, None)
    ]
    assert collect_sorted(quarantined(spark, table_path)) == [
        (0, 1, "out_of_range", reading(7, 6, 850)),
        (0, 2, "empty", None),
    ]


def test_expire_rewrites_only_affected_partitions_and_is_idempotent(
    spark, feed, tmp_path
):
    rows = [
        (reading_id, "1", at(time), None, None, at(time))
        for reading_id, time in enumerate([-500, -100, 0, 300])
    ]
    archive = open_archive_table(spark, f"{tmp_path}/archive")
    archive.overwrite(frame(spark, rows, SCHEMAS["readings"]))
    unaffected_files = archive.read(["2024-01-01"]).inputFiles()
    feed.send(alert("a", -510))
    files_per_run = []
    for _ in range(2):
        main(
            [
                "expire",
                "--table",
                f"{tmp_path}/archive",
                "--alerts",
                feed.path,
                "--keep",
                "300",
            ],
            spark,
        )
        files_per_run.append(set(archive.read().inputFiles()))
    assert collect_sorted(archive.read().select("reading_id")) == [(0,), (2,), (3,)]
    assert files_per_run[0] == files_per_run[1] > set(unaffected_files)


def test_username_requires_password_env_var(spark, monkeypatch):
    # The host and username are dummy values.
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=PASSWORD_ENV_VAR):
        main(
            [
                "inspect",
                "alerts",
                "--source",
                "kafka://a.invalid:1/alerts",
                "--username",
                "someone",
            ],
            spark,
        )
