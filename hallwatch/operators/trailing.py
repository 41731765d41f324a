"""Counts and sums over a trailing time window, computed in linear time.

A sliding window frame re-aggregates the whole frame for every row, which is quadratic for a high-volume sensor.
Both strategies here use running totals instead. The totals are decimal, so they are exact and the strategies agree.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.functions.times import MICROS_PER_SECOND
from hallwatch.operators.ordered import OrderedRows, WindowFrame, total
from hallwatch.operators.skew import estimate_hot_keys, sample_rows
from hallwatch.storage import materialize

EXACT_DECIMAL_TYPE = "DECIMAL(18, 12)"
# Each hot-key row expands into three events: read the total, add the row to it, and subtract the row on expiry.
_READS, _JOINS, _LEAVES = range(3)


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    window_seconds: int,
) -> DataFrame:
    """Add `trailing_count` and `trailing_sum` of `value` over [t - `window_seconds`, t), where t is the row's time.

    `order` must start with the timestamp column and be unique within each key. Neither `order` nor `value` may
    contain nulls. Values are summed as `EXACT_DECIMAL_TYPE`.
    """
    sample_df = materialize(sample_rows(df, keys, order))
    window_micros = window_seconds * MICROS_PER_SECOND
    hot_keys = estimate_hot_keys(sample_df, keys)

    def explode_events(source_df: DataFrame) -> DataFrame:
        event_type = F.explode(
            F.sequence(
                F.lit(_READS), F.when(hot_keys.holds_row(), _LEAVES).otherwise(_READS)
            )
        )
        event_micros = F.unix_micros(order[0]) + F.when(
            F.col("_turn") == _LEAVES, window_micros
        ).otherwise(0)
        return source_df.withColumn("_turn", event_type).withColumn(
            "_micros", event_micros
        )

    events_df = explode_events(
        df.withColumn("_exact", F.col(value).cast(EXACT_DECIMAL_TYPE))
    )
    ordered = OrderedRows.of(
        events_df,
        keys,
        ["_micros", "_turn", *order[1:]],
        hot_keys.scaled(3),
        explode_events(sample_df),
    )
    totals_df = _trailing_by_prefix_sums(ordered, window_micros).unionByName(
        _trailing_by_deltas(ordered)
    )
    return totals_df.filter(F.col("_turn") == _READS).drop("_exact", "_turn", "_micros")


def _trailing_by_prefix_sums(ordered: OrderedRows, window_micros: int) -> DataFrame:
    """Compute totals for non-hot keys as the prefix sum before the row's time minus that before the window start."""
    time_window = Window.partitionBy(*ordered.slice_keys).orderBy("_micros")
    preceding_frame, expired_frame = (
        time_window.rangeBetween(Window.unboundedPreceding, -offset - 1)
        for offset in (0, window_micros)
    )

    def trailing_total(aggregate: Column) -> Column:
        return F.zeroifnull(aggregate.over(preceding_frame)) - F.zeroifnull(
            aggregate.over(expired_frame)
        )

    non_hot_rows = replace(ordered, rows=ordered.rows.filter(~ordered.is_hot()))
    return non_hot_rows.with_columns(
        trailing_count=trailing_total(F.count("*")),
        trailing_sum=trailing_total(F.sum("_exact")),
    ).result()


def _trailing_by_deltas(ordered: OrderedRows) -> DataFrame:
    """Compute totals for hot keys as one running sum of signed deltas, which can be split across slices."""
    sign = F.when(F.col("_turn") == _JOINS, 1).when(F.col("_turn") == _LEAVES, -1)
    delta = F.when(sign > 0, F.col("_exact")).when(sign < 0, -F.col("_exact"))
    hot_rows = replace(ordered, rows=ordered.rows.filter(ordered.is_hot()))
    return hot_rows.scan(
        trailing_count=total(sign, WindowFrame.UP_TO),
        trailing_sum=total(delta, WindowFrame.UP_TO),
    ).result()
