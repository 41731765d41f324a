"""Skew-resistant running totals, running maxima and lag/lead within keys.

A window partitioned by sensor sends each sensor's entire history to a single task. This module first
range-partitions each hot key into consecutive slices at sampled boundaries. Each slice is windowed independently
and combined with carry-in values from a summary table with one row per slice. Boundaries compare all sort columns,
so even rows that share one timestamp can be split. Without hot keys this reduces to a plain window.

The input is read twice: once to sample its key and sort columns, then in full into one shuffle reused by every step.
The sample also determines the shuffle partition count, so larger inputs produce more tasks instead of larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hallwatch.operators.skew import (
    HotKeys,
    estimate_hot_keys,
    join_on_keys,
    key_hash,
    hash_sample_filter,
    sample_rows,
    get_sampling_rate,
    repartition_for_sort,
)
from hallwatch.storage import materialize

SLICE_COLUMN = "_slice"
_IS_HOT_COLUMN = "_is_hot"
# Using only every Nth sampled row as a boundary makes slice sizes more uniform.
_SAMPLES_PER_BOUNDARY = 8


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    UP_TO = auto()
    AFTER = auto()
    ALL = auto()

    def frame(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self is WindowFrame.AFTER else F.asc
        frame_end = {
            WindowFrame.UP_TO: Window.currentRow,
            WindowFrame.ALL: Window.unboundedFollowing,
        }.get(self, -1)
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    @property
    def over_slices(self) -> WindowFrame:
        return WindowFrame.BEFORE if self is WindowFrame.UP_TO else self


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over adjacent row ranges can be merged."""

    value: Column
    reach: WindowFrame
    in_order: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str, frame: WindowFrame) -> MergeableAggregate:
    """Build an aggregate for the sum of `value`, which is 0 for an empty frame."""
    return MergeableAggregate(
        _column(value),
        frame,
        F.sum,
        lambda _: F.sum(value),
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def row_count(frame: WindowFrame) -> MergeableAggregate:
    return total(F.lit(1), frame)


def running_max(value: Column | str, frame: WindowFrame) -> MergeableAggregate:
    """Build an aggregate for the maximum of `value`, which is null for an empty frame."""
    return MergeableAggregate(
        _column(value), frame, F.max, lambda _: F.max(value), F.greatest
    )


def nearest_non_null(value: Column | str, frame: WindowFrame) -> MergeableAggregate:
    """Build an aggregate for the nearest non-null `value`: like `lag` for `BEFORE` and `lead` for `AFTER`."""
    nearest_by = F.min_by if frame is WindowFrame.AFTER else F.max_by
    return MergeableAggregate(
        _column(value),
        frame,
        lambda column: F.last(column, ignorenulls=True),
        lambda sort_key: nearest_by(value, F.when(F.isnotnull(value), sort_key)),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by `keys` and sorted ascending by `order`, which must be unique within each key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
        sample_df: DataFrame | None = None,
    ) -> OrderedRows:
        """Partition `df` for ordered processing. It is read twice, so materialize it first if it is expensive.

        If `keys` is empty, all rows form one sequence. Pass `hot_keys` and `sample_df` if they are already computed.
        """
        sample_df = (
            materialize(sample_rows(df, keys, order))
            if sample_df is None
            else sample_df
        )
        hot_keys = estimate_hot_keys(sample_df, keys) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(
                repartition_for_sort(df, keys, hot_keys.table_rows) if keys else df,
                keys,
                order,
            )
        return cls(
            _repartition_by_slice(
                _with_slice_index(df, sample_df, order, hot_keys),
                keys,
                hot_keys.table_rows,
            ),
            keys,
            order,
            True,
        )

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice, a row range small enough for one task.

        Including the hot-key flag lets Spark push a filter on it through earlier windows and down to the shuffle.
        """
        return (
            [*self.keys, _IS_HOT_COLUMN, SLICE_COLUMN]
            if self.is_sliced
            else list(self.keys)
        )

    def is_hot(self) -> Column:
        """Return whether the row's key is split across multiple slices."""
        return F.col(_IS_HOT_COLUMN) if self.is_sliced else F.lit(False)

    def slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> OrderedRows:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_slice_facts(self, per_slice_df: DataFrame) -> OrderedRows:
        """Left join a table with one row per hot-key slice. Rows of other keys get nulls.

        The broadcast is bounded because there are only a few slices per task, regardless of data size.
        """
        return replace(
            self,
            rows=join_on_keys(
                self.rows,
                F.broadcast(per_slice_df),
                self.slice_keys,
                how="left",
                null_safe=True,
            ),
        )

    def scan(self, **aggregates: MergeableAggregate) -> OrderedRows:
        """Add one column per aggregate. Chained scans reuse one shuffle; only hot keys need an extra pass."""
        carry_names = {name: f"_carried_{name}" for name in aggregates}
        source = (
            self.with_slice_facts(self._carries(aggregates, carry_names))
            if self.is_sliced
            else self
        )
        columns = {}
        for name, agg in aggregates.items():
            local = agg.in_order(agg.value).over(
                agg.reach.frame(self.slice_keys, self.order)
            )
            carry = F.col(carry_names[name]) if self.is_sliced else F.lit(None)
            if agg.reach is WindowFrame.ALL:
                local = F.coalesce(carry, local)
                carry = F.lit(None)
            columns[name] = agg.combine(local, carry)
        return replace(
            self, rows=source.rows.withColumns(columns).drop(*carry_names.values())
        )

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN, _IS_HOT_COLUMN)

    def _carries(
        self, aggregates: dict[str, MergeableAggregate], carry_names: dict[str, str]
    ) -> DataFrame:
        """Compute the carry-in values for each hot-key slice: each aggregate over the key's slices in its frame."""
        sort_key = F.struct(*self.order)
        summaries_df = (
            self.rows.filter(self.is_hot())
            .groupBy(*self.slice_keys)
            .agg(
                F.max(key_hash(self.keys)).alias("_key"),
                *(
                    agg.of_slice(sort_key).alias(carry_names[name])
                    for name, agg in aggregates.items()
                ),
            )
        )
        carry_columns = [
            agg.in_order(F.col(carry_names[name]))
            .over(agg.reach.over_slices.frame(["_key", *self.keys], [SLICE_COLUMN]))
            .alias(carry_names[name])
            for name, agg in aggregates.items()
        ]
        return summaries_df.select(*self.slice_keys, *carry_columns)


def _slice_boundaries(
    sample_df: DataFrame, sort_key: Column, hot_keys: HotKeys
) -> Column:
    """Return a sorted array of boundaries about `hot_keys.piece_rows` rows apart. There are only a few per task."""
    samples_per_slice = ceil(
        hot_keys.piece_rows / get_sampling_rate(sample_df.sparkSession)
    )
    stride = min(_SAMPLES_PER_BOUNDARY, samples_per_slice)
    subsample_df = sample_df.filter(
        hot_keys.holds_row()
        & hash_sample_filter(ceil(samples_per_slice / stride), [F.lit("cut"), sort_key])
    )
    boundaries = F.filter(
        F.sort_array(F.collect_set(sort_key)),
        lambda _, index: (index + 1) % stride == 0,
    )
    return materialize(subsample_df.agg(boundaries.alias("cuts"))).scalar()


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Co-locate the rows of each slice in one shuffle that all downstream steps reuse.

    Spark reuses an exchange only when the plans match. The generator blocks predicate pushdown and column
    pruning, which would otherwise give each step its own scan of the input.
    """
    payload = F.struct(
        *(name for name in df.columns if name not in (*keys, SLICE_COLUMN))
    )
    shuffled_df = repartition_for_sort(df, [*keys, SLICE_COLUMN], estimated_rows)
    return shuffled_df.select(*keys, SLICE_COLUMN, F.inline(F.array(payload))).select(
        *df.columns
    )


def _with_slice_index(
    df: DataFrame, sample_df: DataFrame, order: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Assign each hot-key row a slice index: the number of sampled boundaries at or before it."""
    sort_key = F.struct(key_hash(hot_keys.keys).alias("_key"), *order)
    df = df.withColumns(
        {
            _IS_HOT_COLUMN: hot_keys.holds_row(),
            SLICE_COLUMN: F.lit(0),
            "_position": F.when(hot_keys.holds_row(), sort_key),
        }
    )
    boundaries = _slice_boundaries(sample_df, sort_key, hot_keys)
    # Binary search, unrolled to stay in generated code, with headroom for a larger sample than expected.
    for bit in reversed(range((hot_keys.piece_count * 3 // 2).bit_length())):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        is_past_boundary = F.get(boundaries, candidate - 1) <= F.col("_position")
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(F.col(_IS_HOT_COLUMN) & is_past_boundary, candidate).otherwise(
                F.col(SLICE_COLUMN)
            ),
        )
    # The generator acts as an optimizer barrier. Catalyst traces a join key by inlining each step into
    # the next, which would triple the expression size on every iteration.
    return df.drop("_position").withColumn(
        SLICE_COLUMN, F.explode(F.array(SLICE_COLUMN))
    )
