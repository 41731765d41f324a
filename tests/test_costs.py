"""Performance tests for how much data jobs read, shuffle, parse and write."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hallwatch.learning.zones import _with_shared_minutes
from hallwatch.operators.medians import compute_group_medians
from hallwatch.operators.ordered import OrderedRows, WindowFrame, row_count
from hallwatch.operators.windows import compute_window_averages
from hallwatch.plans.archive import deadband, resample, smooth
from hallwatch.plans.sensor_alerts import exposure, compute_median_alerts
from hallwatch.plans.sensor_health import spikes, stuck_stretches, watermark_blame
from hallwatch.plans.tuning import late_counts
from hallwatch.session import HOT_KEY_ROWS, RETAINED_COMMITS, PARSE_TASKS, SORT_ROWS
from hallwatch.sinks.table import MAX_FOLDERS
from hallwatch.sources.topics import CapturedTopic
from hallwatch.streaming.alerting import load_rules
from hallwatch.streaming.averages import compute_distinct_window_averages
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.runs import await_all
from hallwatch.streaming.stores import (
    read_latest_readings,
    open_latest_state_table,
    start_latest_state,
)
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import reading

ROW_COUNT = 90_000
ROWS_PER_TASK = 2_000
SCAN_TRANSFORMS = (
    stuck_stretches,
    smooth,
    spikes,
    resample,
    late_counts,
    watermark_blame,
    deadband,
    exposure,
)


def skewed_readings(spark):
    """Generate readings in which one sensor (the hot key) accounts for a third of the rows."""
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id AS reading_id",
        "string(if(id % 3 = 0, -1, id % 500)) AS sensor_id",
        "timestamp_millis(id * 20) AS event_time",
        "30D + hash(id) % 200 / 16 AS temperature",
        "50D AS humidity",
        "timestamp_millis(id) AS arrived_at",
    )


@pytest.fixture(scope="module")
def passes(ahead, new_session, rule_file):
    def measure_input_passes(scan):
        spark = new_session()
        rows_read = accumulators.pop()

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        readings_df = skewed_readings(spark)
        readings_df = readings_df.mapInArrow(count_rows, readings_df.schema)
        result_df = (
            scan(readings_df, load_rules(spark, rule_file))
            if scan is exposure
            else scan(readings_df)
        )
        result_df.write.format("noop").mode("append").save()
        return rows_read.value / ROW_COUNT, result_df

    accumulators = [new_session().sparkContext.accumulator(0) for _ in SCAN_TRANSFORMS]
    return ahead(measure_input_passes)


@pytest.mark.parametrize("scan", SCAN_TRANSFORMS)
def test_scan_splits_hot_key_and_reads_input_only_twice(request, passes, scan):
    pass_count, result_df = passes[request.node.name].result()
    assert pass_count == 2
    assert re.search(r"hashpartitioning\(.*_slice", get_query_plan(result_df))


@pytest.fixture
def small_sorts(new_session):
    spark = new_session()
    spark.conf.set(SORT_ROWS.key, ROWS_PER_TASK)
    spark.conf.set(HOT_KEY_ROWS.key, ROWS_PER_TASK // 2)
    return spark


def max_rows_per_task(df, count_expr):
    [(max_rows,)] = collect_sorted(
        df.groupBy(F.spark_partition_id())
        .agg(count_expr.alias("weight"))
        .agg(F.max("weight"))
    )
    return max_rows


@pytest.mark.parametrize(
    "key",
    ["id % 9000", "if(id % 3 = 0, -1, id % 9000)", "id % 15", f"id DIV {ROW_COUNT}"],
)
def test_scan_parallelism_scales_with_row_count(small_sorts, key):
    df = small_sorts.range(ROW_COUNT, numPartitions=2).withColumn("key", F.expr(key))
    numbered_df = (
        OrderedRows.of(df, ["key"], ["id"])
        .scan(position=row_count(WindowFrame.BEFORE))
        .result()
    )
    assert (
        max_rows_per_task(numbered_df, F.count_if(F.col("position") >= 0))
        < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("least_readings", [1, 12])
def test_stuck_runs_are_merged_across_slices_and_tasks(small_sorts, least_readings):
    """Each sensor's nth run of constant values has 2n + 1 readings, so later runs span multiple slices."""
    readings_df = small_sorts.range(2 * 200**2, numPartitions=2).selectExpr(
        "id AS reading_id",
        "string(id % 2) AS sensor_id",
        "timestamp_seconds(id DIV 2) AS event_time",
        "double(floor(sqrt(id DIV 2))) AS temperature",
    )
    stuck_df = stuck_stretches(readings_df, least_readings)
    stuck_df = stuck_df.withColumns(
        {column: F.unix_seconds(column) for column in ("stuck_from", "stuck_to")}
    )
    runs = [
        (2 * n * n + s, str(s), n * n, n * n + 2 * n, n, 2 * n + 1)
        for n in range(200)
        for s in range(2)
    ]
    assert collect_sorted(stuck_df) == [
        run for run in runs if run[-1] >= least_readings
    ]


@pytest.mark.parametrize("hot_rows", [0, 30_000])
def test_median_parallelism_scales_with_row_count(small_sorts, hot_rows):
    df = small_sorts.range(-hot_rows, ROW_COUNT, numPartitions=2).selectExpr(
        "id", "if(id < 0, -1, id DIV 10) AS key"
    )
    medians_df = compute_group_medians(
        df, ["key"], ["id"], {"middle": "id"}, [F.count("*").alias("size")]
    )
    assert (
        max_rows_per_task(medians_df, F.sum(F.when(F.col("middle") > 0, F.col("size"))))
        < 2 * ROWS_PER_TASK
    )
    expected_hot_key = [(-1, hot_rows, -(hot_rows + 1) / 2)] if hot_rows else []
    assert collect_sorted(medians_df) == expected_hot_key + [
        (key, 10, 10 * key + 4.5) for key in range(ROW_COUNT // 10)
    ]


def test_median_alerts_read_archive_in_small_splits(
    new_session, rule_file, tmp_path, monkeypatch
):
    spark = new_session()
    path = str(tmp_path / "readings.parquet")
    pq.write_table(
        skewed_readings(spark).toArrow(), path, row_group_size=ROW_COUNT // 30
    )
    task_count = spark.sparkContext.accumulator(0)

    def count_tasks(batches):
        task_count.add(1)
        yield from batches

    readings_df = spark.read.parquet(path)
    rules = load_rules(spark, rule_file)
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = collect_sorted(compute_median_alerts(readings_df, rules))
    monkeypatch.setattr(
        "hallwatch.plans.sensor_alerts._SHUFFLED_FILE_BYTES",
        Path(path).stat().st_size // 5,
    )
    assert (
        expected
        and collect_sorted(
            compute_median_alerts(
                readings_df.mapInArrow(count_tasks, readings_df.schema), rules
            )
        )
        == expected
    )
    assert task_count.value >= 10
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_deadband_skips_python_udf_for_non_hot_keys(spark, monkeypatch):
    def assert_no_rows(batches, **_):
        assert not any(batches)
        yield from ()

    monkeypatch.setattr("hallwatch.operators.thinning._keep_rows", assert_no_rows)
    compressed_df = deadband(skewed_readings(spark).filter("sensor_id != '-1'"))
    assert collect_sorted(compressed_df.agg(F.sum("covered_count"))) == [(60_000,)]


def test_shared_minutes_are_counted_from_bitmasks(spark):
    minutes_by_node = {"a": range(-70, 200), "b": range(-200, 130, 3)}
    node_dfs = [
        spark.range(r.start, r.stop, r.step).select(F.lit(node), "id")
        for node, r in minutes_by_node.items()
    ]
    pair_df = spark.range(1).selectExpr("'a' AS node", "'b' AS peer")
    shared_df = _with_shared_minutes(
        pair_df, node_dfs[0].union(node_dfs[1]).toDF("node", "minute")
    )
    assert collect_sorted(shared_df) == [
        ("a", "b", len(set(minutes_by_node["a"]) & set(minutes_by_node["b"])))
    ]
    assert "minute" not in get_query_plan(shared_df).replace("_with_shared_minutes", "")


def test_streams_parse_once_and_aggregate_before_first_shuffle(spark, feed, rule_file):
    readings_df = stream_readings(spark, CapturedTopic(feed.path))
    for stream_df in (
        load_rules(spark, rule_file).alerts(compute_window_averages(readings_df)),
        compute_distinct_window_averages(readings_df),
    ):
        plan = get_query_plan(stream_df)
        assert plan.count("from_json") == 1 and not re.search(
            "Python|Cartesian|NestedLoop", plan
        )
        assert plan.index(") HashAggregate") < plan.index(") Exchange")


def test_messages_are_repartitioned_for_parsing_only_when_configured(new_session, feed):
    spark = new_session()
    assert "Exchange" not in get_query_plan(
        stream_readings(spark, CapturedTopic(feed.path))
    )
    spark.conf.set(PARSE_TASKS.key, 3)
    assert "Exchange" in get_query_plan(
        stream_readings(spark, CapturedTopic(feed.path))
    )


def test_small_batches_keep_write_amplification_and_folder_count_bounded(
    new_session, feed, run, tmp_path
):
    spark = new_session()
    path = tmp_path / "latest"
    batch_count = 2 * MAX_FOLDERS + 2

    def run_to_completion():
        table = open_latest_state_table(spark, str(path))
        await_all(
            start_latest_state(spark, CapturedTopic(feed.path, batch_cap=1), table, run)
        )
        return table

    feed.send(*(reading(sensor_id, 0) for sensor_id in range(20_000)))
    initial_file_names = {
        Path(file).name for file in run_to_completion().read().inputFiles()
    }
    spark.conf.set(RETAINED_COMMITS.key, 2)
    for sensor_id in range(batch_count):
        feed.send(reading(sensor_id, 10))
    counts_df = (
        read_latest_readings(run_to_completion()).groupBy("message_count").count()
    )
    assert collect_sorted(counts_df) == [(1, 20_000 - batch_count), (2, batch_count)]

    files = list(path.rglob("*.parquet"))
    assert initial_file_names <= {file.name for file in files}
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files
            if file.name not in initial_file_names
        )
        <= 2 * batch_count
    )
    assert len(list((path / "data").iterdir())) <= 2 * MAX_FOLDERS
    commits = [
        json.loads(file.read_text()) for file in (path / "commits").glob("*.json")
    ]
    assert max(len(commit["folders"]["0"]) for commit in commits) == MAX_FOLDERS + 1
