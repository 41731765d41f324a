"""Join operators and connected components match brute-force results."""

from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from hallwatch.operators.boxes import find_intersecting_boxes
from hallwatch.operators.components import connected_components
from hallwatch.operators.intervals import interval_join
from hallwatch.operators.skew import SkewAwareLookup, fits_broadcast
from hallwatch.operators.tiles import tiled_join
from hallwatch.session import BROADCAST_BYTES, overridden
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import at, frame

LEFT_ROWS = [(0 if i % 2 else i % 7 or None, i) for i in range(120)]
RIGHT_ROWS = [(0 if i % 3 else i % 5 or None, i) for i in range(0, 120, 7)]
EXPECTED_MATCHES = sorted(
    (a, b)
    for (left_key, a), (right_key, b) in product(LEFT_ROWS, RIGHT_ROWS)
    if left_key is not None and left_key == right_key and a < b
)


def create_join_inputs(spark):
    return frame(spark, LEFT_ROWS, "key INT, a INT"), frame(
        spark, RIGHT_ROWS, "key INT, b INT"
    )


def test_left_lookup_join_keeps_each_unmatched_row_once(session):
    left_df, right_df = create_join_inputs(session)
    joined_rows = collect_sorted(
        SkewAwareLookup(right_df, ["key"])
        .join(left_df, F.expr("a < b"), "left")
        .select("a", "b")
    )
    assert [pair for pair in joined_rows if pair[1] is not None] == EXPECTED_MATCHES
    assert [a for a, b in joined_rows if b is None] == [
        a for _, a in LEFT_ROWS if a not in dict(EXPECTED_MATCHES)
    ]


def test_lookup_too_large_to_broadcast_salts_hot_key(tight):
    left_df, right_df = create_join_inputs(tight)
    plan = get_query_plan(SkewAwareLookup(right_df, ["key"]).join(left_df))
    assert "_salt" in plan and "Broadcast" not in plan


def test_string_size_counts_towards_broadcast_threshold(spark):
    with overridden(spark, {BROADCAST_BYTES.key: 1_000}):
        fits = [
            fits_broadcast(
                spark.range(2).select(F.repeat(F.lit("é"), size).alias("text"))
            )
            for size in (9, 300)
        ]
    assert fits == [True, False]


def test_tiled_join_returns_each_match_once(session):
    assert (
        collect_sorted(
            tiled_join(*create_join_inputs(session), ["key"], F.expr("a < b")).select(
                "a", "b"
            )
        )
        == EXPECTED_MATCHES
    )


def test_interval_join_matches_short_long_and_open_ended_intervals(session):
    spans = [
        (0, 30),
        (29.5, 30.5),
        (-45, 4_000),
        (-(10**8), 10**8),
        (60, None),
        (10, 10),
        (50, 40),
    ]
    times = [
        -(10**8),
        -45,
        -1,
        0,
        10,
        29.5,
        30,
        30.5,
        45,
        60,
        3_999.999999,
        4_000,
        10**9,
    ]
    bounds = [(at(start), None if end is None else at(end)) for start, end in spans]
    intervals_df = frame(session, bounds, "start TIMESTAMP, end TIMESTAMP")
    points_df = frame(session, [(at(time),) for time in times], "time TIMESTAMP")
    pairs = product(times, spans)
    expected = [
        (at(time), at(start))
        for time, (start, end) in pairs
        if start <= time and (end is None or time < end)
    ]
    joined_df = interval_join(points_df, intervals_df, "time", ("start", "end"), 30)
    assert collect_sorted(joined_df.select("time", "start")) == sorted(expected)


@pytest.mark.parametrize(
    "spans",
    [[], [(-(10**8), -45), (0, 10), (10, 29.5), (45, 40), (60, 4_000), (10**6, None)]],
)
def test_interval_join_with_flag_keeps_each_point_once_for_any_interval_length(
    session, spans
):
    times = [
        -(10**9),
        -(10**8),
        -45,
        0,
        *[10] * 40,
        29.5,
        42,
        60,
        3_999.999999,
        *[4_000] * 40,
        10**9,
    ]
    bounds = [(at(start), None if end is None else at(end)) for start, end in spans]
    intervals_df = frame(session, bounds, "start TIMESTAMP, end TIMESTAMP")
    points_df = frame(
        session, [(None,), *((at(time),) for time in times)], "time TIMESTAMP"
    )
    expected = [
        (
            at(time),
            any(start <= time and (end is None or time < end) for start, end in spans),
        )
        for time in times
    ]
    flagged_df = interval_join(
        points_df, intervals_df, "time", ("start", "end"), 30, flag="is_held"
    )
    assert collect_sorted(flagged_df) == [(None, False), *expected]


def test_intersecting_boxes_are_paired_once(session):
    rng, boxes = Random(5), []
    for box_id in range(330):
        x, y = rng.randrange(40), rng.randrange(40)
        boxes.append(
            (
                box_id // 300,
                box_id,
                x,
                x + rng.choice([0, 2, 30]),
                y,
                y + rng.choice([0, 2, 30]),
            )
        )
    expected = [
        (a[1], b[1])
        for a, b in combinations(boxes, 2)
        if a[0] == b[0]
        and a[2] <= b[3]
        and b[2] <= a[3]
        and a[4] <= b[5]
        and b[4] <= a[5]
    ]
    boxes_df = frame(
        session, boxes, "file INT, id INT, x_min INT, x_max INT, y_min INT, y_max INT"
    )
    assert (
        collect_sorted(
            find_intersecting_boxes(boxes_df, "file").selectExpr(
                "a.id AS a", "b.id AS b"
            )
        )
        == expected
    )


def test_long_chain_and_star_each_form_one_connected_component(session):
    chain = Random(1).sample(range(40), 40)
    edges = (
        [(1, *edge) for edge in pairwise(chain)]
        + [(1, 130, leaf) for leaf in range(100, 130)]
        + [(2, 201, 200)]
    )
    components_df = connected_components(
        frame(session, edges, "floor INT, node INT, peer INT"), "floor"
    )
    assert collect_sorted(components_df) == [
        (node, node // 100 * 100) for node in [*range(40), *range(100, 131), 200, 201]
    ]
