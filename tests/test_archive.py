"""Performance and edge-case tests for archive retention and deduplication. All readings are synthetic."""

from math import inf

import pytest
from pyspark.sql import functions as F

from hallwatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hallwatch.plans.archive import deduplicate_readings
from hallwatch.plans.retention import expire_readings
from hallwatch.session import HOT_KEY_ROWS, SORT_ROWS
from hallwatch.sinks.folders import LoadId
from hallwatch.sources.tables import SCHEMAS
from hallwatch.streaming.stores import open_archive_table
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import NAN, at, frame


def create_readings_df(spark, rows):
    """Build a DataFrame from (id, sensor, event time, temperature, humidity, arrival time) tuples, times in seconds."""
    timestamped_rows = [
        [
            at(v) if index in (2, 5) and v is not None else v
            for index, v in enumerate(row)
        ]
        for row in rows
    ]
    return frame(spark, timestamped_rows, SCHEMAS["readings"])


def create_archive(spark, path, rows):
    archive = open_archive_table(spark, str(path))
    archive.append(create_readings_df(spark, rows), LoadId("test"))
    return archive


def create_alerts_df(spark, *windows):
    bounds = [(at(start), at(end)) for start, end in windows]
    return frame(spark, bounds, "window_start TIMESTAMP, window_end TIMESTAMP")


def test_expiry_scans_archive_once_and_rereads_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    archive = create_archive(
        spark,
        tmp_path,
        [
            (hour, "1", hour * SECONDS_PER_HOUR, 30, 50, hour * SECONDS_PER_HOUR)
            for hour in range(4 * 24)
        ],
    )
    alerts_df = create_alerts_df(
        spark,
        (0, SECONDS_PER_DAY),
        (SECONDS_PER_DAY + SECONDS_PER_HOUR, SECONDS_PER_DAY + SECONDS_PER_HOUR + 60),
    )
    original_read = archive.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        archive,
        "read",
        lambda days=None: original_read(days).mapInArrow(
            count_rows, SCHEMAS["readings"]
        ),
    )
    expire_readings(archive, alerts_df)
    retained_ids = [(hour,) for hour in [*range(24), 25, *range(71, 96)]]
    assert collect_sorted(original_read().select("reading_id")) == retained_ids
    assert rows_read.value == (4 + 2) * 24
    expire_readings(archive, alerts_df)
    assert rows_read.value == (4 + 2) * 24 + len(retained_ids)


def test_expiry_evaluates_duplicate_and_incomplete_readings_per_row(session, tmp_path):
    retained_rows = [
        *[(1, "1", 0, NAN, None, 0)] * 2,
        (None, None, 59, None, None, 0),
        (2, "1", 60, 30, 50, 8 * SECONDS_PER_DAY),
        (3, "1", None, 30, 50, 8 * SECONDS_PER_DAY),
        (4, "1", SECONDS_PER_DAY, 30, 50, 9 * SECONDS_PER_DAY),
        (5, "1", 3 * SECONDS_PER_DAY, 30, 50, None),
    ]
    expired_rows = [
        *[(1, "1", 60, 30, 50, 0)] * 2,
        (None, "1", None, 30, 50, 8 * SECONDS_PER_DAY - 1),
        (6, "1", 0, 30, 50, None),
    ]
    archive = create_archive(session, tmp_path, retained_rows + expired_rows)
    expire_readings(
        archive,
        create_alerts_df(
            session, (0, 60), (0, 60), (-30, 30), (SECONDS_PER_DAY, 2 * SECONDS_PER_DAY)
        ),
    )
    assert collect_sorted(archive.read()) == collect_sorted(
        create_readings_df(session, retained_rows)
    )


@pytest.mark.parametrize("flood", [0, 10_000])
def test_deduplication_shuffles_raw_rows_evenly_and_preaggregates_only_hot_keys(
    new_session, flood
):
    spark = new_session()
    spark.conf.set(SORT_ROWS.key, 2_000)
    spark.conf.set(HOT_KEY_ROWS.key, 1_000)
    readings_df = spark.range(-flood, 40_000, numPartitions=2).selectExpr(
        "id AS reading_id",
        "string(greatest(id, 0) % 10) AS sensor_id",
        "timestamp_seconds(greatest(id, 0) DIV 10) AS event_time",
        "double(id % 7) AS temperature",
        "double(id % 9) AS humidity",
        "timestamp_seconds(id) AS arrived_at",
    )
    deduplicated_df = deduplicate_readings(readings_df)
    plan = get_query_plan(deduplicated_df)
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert ["count#" in shuffle for shuffle in shuffles] == (
        [False, True] if flood else [False]
    )
    assert "Input [6]" in shuffles[0]
    assert (
        max(
            size
            for _, size in collect_sorted(
                deduplicated_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 4_000
    )
    assert collect_sorted(deduplicated_df.agg(F.count("*"), F.max("copy_count"))) == [
        (40_000, flood + 1)
    ]


def test_deduplication_keeps_latest_version_and_distinguishes_null_from_nan(session):
    cases = [
        ([(None, NAN)], False),
        ([(None, NAN)] * 30, False),
        ([(0.0, inf), (-0.0, inf)], False),
        ([(NAN, 50), (None, 50)], True),
        ([(30, None), (30, -inf)], True),
        ([(None, 50), (30, None)], True),
        ([*[(30, 50)] * 30, (30, 51), (30, 50)], True),
    ]
    rows = [
        (n, "1", time, *version, 0)
        for time, (versions, _) in enumerate(cases)
        for n, version in enumerate(versions)
    ]
    rows += [*[(None, " 1", 0, 20, 50, 0)] * 2, (7, " 1", 0, 20, 50, None)]
    null_key_rows = [(8, None, 0, 20, 50, 0), (9, "1", None, 20, 50, 0)]
    expected = [(" 1", at(0), None, 20, 50, 3, False)] + [
        (
            "1",
            at(time),
            len(versions) - 1,
            *("NaN" if v is NAN else v for v in versions[-1]),
            len(versions),
            has_conflict,
        )
        for time, (versions, has_conflict) in enumerate(cases)
    ]
    assert (
        collect_sorted(
            deduplicate_readings(create_readings_df(session, rows + null_key_rows))
        )
        == expected
    )
    assert collect_sorted(deduplicate_readings(create_readings_df(session, []))) == []
