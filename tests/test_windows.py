"""Tests for sliding windows and window averages on batch DataFrames."""

import pytest

from hallwatch.operators.windows import (
    WindowConfig,
    explode_windows,
    compute_window_averages,
)
from hallwatch.plans.site_alerts import alert_match
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import NAN, at, frame


def readings(spark, *samples):
    rows = [
        ("1", None if seconds is None else at(seconds), *measurements)
        for seconds, *measurements in samples
    ]
    return frame(
        spark,
        rows,
        "sensor_id STRING, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE",
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    windowed_df = explode_windows(
        readings(spark, (29.999999, 1.0, 0.0), (30, 2.0, 0.0), (None, 3.0, 0.0))
    )
    assert collect_sorted(windowed_df.select("temperature", "window_start")) == [
        (1, at(-30)),
        (1, at(0)),
        (2, at(0)),
        (2, at(30)),
    ]


def test_averages_round_half_away_from_zero_skip_nulls_and_propagate_nan(spark):
    samples = [
        (0, 2.0, -2.0),
        (1, 2.5, -2.5),
        (2, None, None),
        (60, NAN, None),
        (61, 1.0, None),
    ]
    averages_df = compute_window_averages(
        readings(spark, *samples), windowing=WindowConfig(60, 60)
    )
    assert collect_sorted(averages_df) == [
        (at(0), at(60), 3, 2.3, -2.3),
        (at(60), at(120), 2, "NaN", None),
    ]


@pytest.mark.parametrize(
    "windowing", [WindowConfig(50, 20), WindowConfig(3_600, 1_800)]
)
def test_pane_based_aggregation_matches_direct_aggregation(spark, windowing):
    readings_df = readings(
        spark, *((seconds, seconds / 16, None) for seconds in range(-100, 4_000, 7))
    )
    direct_df = compute_window_averages(readings_df, ["sensor_id"], windowing).drop(
        "sensor_id"
    )
    assert collect_sorted(
        compute_window_averages(readings_df, windowing=windowing)
    ) == collect_sorted(direct_df)


@pytest.mark.parametrize("settings", [(60, 0, 10), (30, 60, 10), (60, 30, -1)])
def test_invalid_window_config_raises(settings):
    with pytest.raises(ValueError, match="slide"):
        WindowConfig(*settings)


def test_archive_scan_uses_column_pruning_and_predicate_pushdown(spark, small_site):
    plan = get_query_plan(alert_match(spark, small_site))
    assert (
        "ReadSchema: struct<event_time:timestamp,temperature:double,humidity:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
