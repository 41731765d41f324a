"""Scans, medians, recurrences and deadband filtering match plain Python loops, even when a hot key is split into slices."""

from dataclasses import replace
from itertools import groupby
from operator import itemgetter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from hallwatch.operators.medians import compute_group_medians
from hallwatch.operators.ordered import (
    OrderedRows,
    WindowFrame,
    running_max,
    nearest_non_null,
    row_count,
    total,
)
from hallwatch.operators.recurrence import with_recurrence
from hallwatch.operators.skew import find_hot_keys
from hallwatch.operators.thinning import apply_deadband
from hallwatch.operators.trailing import with_trailing_totals
from hallwatch.session import overridden
from tests.comparing import collect_sorted
from tests.sites import at, frame

ORDER_COLUMNS = ["time", "id"]


def _generate_skewed_rows():
    """Return (id, key, time, value) rows skewed towards the null and `hot` keys, with many sharing one timestamp."""
    rng, value, rows = Random(3), 0.0, []
    for row_id in range(500):
        value += rng.randint(-3, 3) / 8
        key = rng.choice(["hot"] * 10 + [None] * 5 + list("abcde"))
        rows.append((row_id, key, at(200 if 200 < row_id < 400 else row_id), value))
    return rows


ROWS = _generate_skewed_rows()
ROWS_BY_KEY = [
    list(group)
    for _, group in groupby(sorted(ROWS, key=lambda row: str(row[1])), itemgetter(1))
]


@pytest.fixture
def rows(session):
    with overridden(session, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        yield frame(
            session, ROWS, "id BIGINT, key STRING, time TIMESTAMP, value DOUBLE"
        )


def test_scans(rows):
    sparse_id = F.when(F.col("id") % 40 == 0, F.col("id"))
    scanned = OrderedRows.of(rows, ["key"], ORDER_COLUMNS).scan(
        running=total("value", WindowFrame.UP_TO),
        peak=running_max("value", WindowFrame.BEFORE),
        earlier=nearest_non_null(sparse_id, WindowFrame.BEFORE),
        later=nearest_non_null(sparse_id, WindowFrame.AFTER),
        size=row_count(WindowFrame.ALL),
    )
    expected = [
        (
            row_id,
            sum(row[3] for row in group[: index + 1]),
            max((row[3] for row in group[:index]), default=None),
            max((row[0] for row in group[:index] if row[0] % 40 == 0), default=None),
            min(
                (row[0] for row in group[index + 1 :] if row[0] % 40 == 0), default=None
            ),
            len(group),
        )
        for group in ROWS_BY_KEY
        for index, (row_id, *_) in enumerate(group)
    ]
    assert collect_sorted(scanned.result().drop("key", "time", "value")) == sorted(
        expected
    )


def test_medians(rows):
    medians_df = compute_group_medians(rows, ["key"], ["id"], {"middle": "value"})
    assert dict(collect_sorted(medians_df)) == {
        group[0][1]: median(row[3] for row in group) for group in ROWS_BY_KEY
    }


def test_linear_recurrence(rows):
    expected = {}
    for group in ROWS_BY_KEY:
        level = 0
        for row_id, _, _, value in group:
            expected[row_id] = level = 0.99 * level + value
    result_df = with_recurrence(
        OrderedRows.of(rows, ["key"], ORDER_COLUMNS),
        "level",
        F.lit(0.99),
        F.col("value"),
        ["id"],
    )
    assert dict(collect_sorted(result_df)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("tolerance", [0.25, 2])
def test_deadband_filter(rows, tolerance):
    expected_counts = {}
    for group in ROWS_BY_KEY:
        anchor_id = anchor_value = None
        for row_id, _, _, value in group:
            if anchor_value is None or abs(value - anchor_value) > tolerance:
                anchor_id, anchor_value = row_id, value
            expected_counts[anchor_id] = expected_counts.get(anchor_id, 0) + 1
    filtered_df = apply_deadband(
        OrderedRows.of(rows, ["key"], ORDER_COLUMNS), "value", tolerance
    )
    assert (
        dict(collect_sorted(filtered_df.select("id", "covered_count")))
        == expected_counts
    )


def test_trailing_totals(rows):
    expected = []
    for group in ROWS_BY_KEY:
        for row_id, _, time, _ in group:
            values = [
                row[3] for row in group if 0 < (time - row[2]).total_seconds() <= 200
            ]
            expected.append((row_id, len(values), sum(values)))
    totals_df = with_trailing_totals(rows, ["key"], ORDER_COLUMNS, "value", 200).select(
        "id", "trailing_count", "trailing_sum"
    )
    assert collect_sorted(totals_df) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time"
    )
    ordered = OrderedRows.of(skewed_df, ["key"], ORDER_COLUMNS)
    [(max_slice_size,)] = collect_sorted(
        ordered.rows.groupBy(*ordered.slice_keys).count().agg(F.max("count"))
    )
    assert max_slice_size < 15_000


def test_scan_scales_to_large_cluster_slice_count(tight):
    df = tight.range(3_000)
    hot_keys = replace(find_hot_keys(df, [], ["id"]).scaled(70), piece_rows=1)
    assert hot_keys.piece_count > 200_000
    numbered_df = (
        OrderedRows.of(df, [], ["id"], hot_keys)
        .scan(position=row_count(WindowFrame.BEFORE))
        .result()
    )
    assert collect_sorted(numbered_df) == [(i, i) for i in range(3_000)]
