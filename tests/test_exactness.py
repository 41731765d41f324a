"""Precision tests. Sensors report tenths, which are inexact as doubles; results must not depend on summation order."""

import math
from fractions import Fraction
from random import Random

import pytest

from hallwatch.operators.windows import WindowConfig, compute_window_averages
from hallwatch.plans.sensor_health import spikes
from hallwatch.sources.tables import SCHEMAS
from hallwatch.sources.topics import CapturedTopic
from hallwatch.streaming.decoding import stream_readings
from hallwatch.streaming.runs import drain_to_dataframe
from tests.comparing import collect_sorted
from tests.sites import at, frame, reading

MINUTE_WINDOWING = WindowConfig(60, 60)
VALUES_IN_TENTHS = [
    Random(minute).choices(range(-450, 450), k=4) for minute in range(1500)
]
SAMPLES = [
    (60 * minute + 7 * index, values[index] / 10)
    for minute, values in enumerate(VALUES_IN_TENTHS)
    for index in range(4)
]


def archive(spark, samples):
    rows = [
        (reading_id, "1", at(seconds), temperature, None, at(0))
        for reading_id, (seconds, temperature) in enumerate(samples)
    ]
    return frame(spark, rows, SCHEMAS["readings"])


@pytest.mark.parametrize("partitions", [1, 7])
def test_stream_and_backfill_round_half_away_from_zero(spark, feed, partitions):
    means = [Fraction(sum(values), 4) for values in VALUES_IN_TENTHS]
    assert sum(mean.denominator == 2 for mean in means) > 300
    expected = [
        math.copysign(math.floor(abs(mean) + Fraction(1, 2)), mean) / 10
        for mean in means
    ]

    readings_df = archive(spark, SAMPLES).repartition(partitions)
    feed.send(*(reading(1, *sample) for sample in SAMPLES), reading(1, 10**6))
    stream_df = stream_readings(spark, CapturedTopic(feed.path)).repartition(partitions)
    for averages_df in (
        compute_window_averages(readings_df, windowing=WindowConfig(60, 20)).filter(
            "unix_seconds(window_start) % 60 = 0"
        ),
        compute_window_averages(readings_df, ["sensor_id"], MINUTE_WINDOWING),
        drain_to_dataframe(
            compute_window_averages(stream_df, windowing=MINUTE_WINDOWING)
        ),
    ):
        assert [
            t_avg
            for _, t_avg in collect_sorted(averages_df.select("window_start", "t_avg"))
        ] == expected


def test_averages_include_extreme_and_high_precision_values(spark):
    samples = [
        (0, 1e308),
        (1, 1.0),
        (60, 0.0499996),
        (61, 0.0499996),
        (120, math.inf),
        (121, 1.0),
    ]
    averages_df = compute_window_averages(
        archive(spark, samples), windowing=MINUTE_WINDOWING
    )
    assert collect_sorted(averages_df.select("t_avg")) == [(0,), (5e307,), (math.inf,)]


@pytest.mark.parametrize(("jump", "expected"), [(50, 0), (51, 60), (-50, 0)])
def test_deviation_of_exactly_five_degrees_is_not_a_spike(session, jump, expected):
    baselines = enumerate(Random(1).choices(range(250, 400), k=60))
    series = (
        (1000 * segment + step, baseline + jump * (step == 7))
        for segment, baseline in baselines
        for step in range(8)
    )
    assert (
        spikes(
            archive(session, [(seconds, tenths / 10) for seconds, tenths in series])
        ).count()
        == expected
    )
