"""Table and folder sinks stay consistent when a write fails or is retried."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hallwatch.catalog import expected_sql
from hallwatch.plans.room_rules import (
    read_current_rules,
    merge_rule_changes,
    open_room_rule_table,
)
from hallwatch.plans.windows import load_day, open_sensor_window_table
from hallwatch.sinks.folders import LoadId, append_idempotent, read_appended
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import read_table
from hallwatch.storage import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_root,
)
from tests.comparing import assert_same_rows, collect_sorted, run_sql

SCHEMA = "key BIGINT, amount BIGINT"


def create_unit_amounts_df(spark, *keys):
    return (
        spark.range(10, numPartitions=1)
        .filter(F.col("id").isin(*keys))
        .selectExpr("id AS key", "1L AS amount")
    )


def added(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def failing(rows):
    return rows.withColumn("amount", F.raise_error("executor lost").cast("bigint"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, f"{tmp_path}/table", SCHEMA, F.col("key") % 2)


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, open_table):
    table, reader = open_table(), open_table()
    table.upsert(create_unit_amounts_df(spark, 1, 2), added, LoadId("stream", 0))
    unaffected_files = table.read(["0"]).inputFiles()
    for _ in range(2):
        open_table().upsert(
            create_unit_amounts_df(spark, 1, 3), added, LoadId("stream", 1)
        )
    assert collect_sorted(reader.read()) == [(1, 2), (2, 1), (3, 1)]
    assert table.read(["0"]).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.stale_folders()] == ["part=1"]


def test_upsert_handles_escaped_partition_paths(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), SCHEMA, F.format_string("floor/%d: 50%%", "key")
    )
    for keys in ([1], [2], [2, 3]):
        table.upsert(create_unit_amounts_df(spark, *keys), added)
    assert collect_sorted(table.read()) == [(1, 1), (2, 2), (3, 1)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, open_table):
    table, load_id = open_table(), LoadId("stream", 1)
    table.overwrite(create_unit_amounts_df(spark, 1))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(create_unit_amounts_df(spark, 1), failing, load_id)
    assert collect_sorted(table.read()) == [(1, 1)]
    table.upsert(create_unit_amounts_df(spark, 1), added, load_id)
    assert collect_sorted(table.read()) == [(1, 2)]


def test_overwrite_replaces_all_partitions_and_keeps_old_snapshot_readable(
    spark, open_table
):
    table = open_table()
    table.overwrite(create_unit_amounts_df(spark, 1, 2))
    snapshot_df = table.read()
    table.overwrite(create_unit_amounts_df(spark, 3))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, 1), (2, 1)],
        [(3, 1)],
    )


def test_compaction_preserves_rows_and_committed_load_ids(spark, open_table):
    table = open_table()
    for batch_id in range(2):
        table.append(create_unit_amounts_df(spark, 1), LoadId("stream", batch_id))
    table.compact()
    table.append(create_unit_amounts_df(spark, 1), LoadId("stream", 1))
    assert collect_sorted(table.read()) == [(1, 1), (1, 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_folder_append_is_atomic_and_idempotent(spark, tmp_path):
    path = f"{tmp_path}/folder"
    load_id = LoadId("stream", 3)
    with pytest.raises(Exception, match="executor lost"):
        append_idempotent(failing(create_unit_amounts_df(spark, 9)), path, load_id)
    assert collect_sorted(read_appended(spark, path, SCHEMA)) == []
    for _ in range(2):
        append_idempotent(create_unit_amounts_df(spark, 1), path, load_id)
    assert collect_sorted(read_appended(spark, path, SCHEMA)) == [(1, 1)]


def test_rule_merge_handles_out_of_order_and_duplicate_changes(
    spark, awkward_site, tmp_path
):
    changes_df = read_table(spark, awkward_site, "room_rule_changes")
    table = open_room_rule_table(spark, str(tmp_path))
    for predicate in ("removed", "NOT removed", "change_id < 50"):
        merge_rule_changes(table, changes_df.filter(predicate))
    assert_same_rows(
        read_current_rules(table).toArrow(),
        run_sql(awkward_site, expected_sql("room_rules_merge")),
    )


def test_load_day_is_idempotent(spark, awkward_site, tmp_path):
    readings_df = read_table(spark, awkward_site, "readings")
    table = open_sensor_window_table(spark, str(tmp_path))
    load_day(table, readings_df, date(2024, 1, 1))
    first_load_rows = collect_sorted(table.read())
    load_day(table, readings_df, date(2024, 1, 1))
    assert first_load_rows and collect_sorted(table.read()) == first_load_rows


def test_scratch_output_and_checkpoints_use_shared_directory(spark):
    root = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(root).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert new_scratch_path(spark, "label").startswith(root)
    assert (
        set(Path(root).glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_cluster_without_shared_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
