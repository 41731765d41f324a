"""Deadband filtering: keep a row only if its value differs from the last kept value by more than a tolerance.

Each decision depends on the previous one, so window functions cannot express this. Small keys are aggregated as
arrays in the JVM, and larger keys are streamed through Python. Hot keys still run in parallel, because the only
state a slice inherits is the last kept value, called its anchor:

1. Each slice lists the candidates for its first kept row and the final anchor each would produce. Only a new
   minimum or maximum is a candidate, and only until their range exceeds twice the tolerance.
2. A sequential pass over these short lists resolves each slice's actual incoming anchor.
3. Each slice is filtered starting from its anchor.
"""

from bisect import insort
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hallwatch.operators.ordered import SLICE_COLUMN, OrderedRows
from hallwatch.operators.workers import register_pickle_by_value
from hallwatch.session import TILE_ROWS

register_pickle_by_value(__name__)


def apply_deadband(ordered: OrderedRows, value: str, tolerance: float) -> DataFrame:
    """Keep each key's first row and every row whose `value` differs from the last kept by more than `tolerance`.

    `covered_count` counts a kept row and the dropped rows that follow it.
    """
    slice_size = F.count("*").over(Window.partitionBy(*ordered.slice_keys))
    flagged_df = ordered.rows.withColumn(
        "_is_long",
        ordered.is_hot() | (slice_size > 2 * TILE_ROWS.of(ordered.rows.sparkSession)),
    )
    short_series, long_series = (
        replace(ordered, rows=flagged_df.filter(predicate).drop("_is_long"))
        for predicate in ("NOT _is_long", "_is_long")
    )
    return _deadband_with_arrays(short_series, value, tolerance).unionByName(
        _deadband_with_arrow(long_series, value, tolerance)
    )


def _deadband_with_arrays(
    ordered: OrderedRows, value: str, tolerance: float
) -> DataFrame:
    """Apply the deadband with an array aggregate that accumulates the indices of the kept rows."""
    columns = ordered.result().columns
    row_array = F.col("_members")
    fields = [
        *ordered.order,
        *(name for name in columns if name not in (*ordered.keys, *ordered.order)),
    ]
    grouped = ordered.rows.groupBy(*ordered.slice_keys)

    def append_if_changed(kept_indices: Column, index: Column) -> Column:
        exceeds_tolerance = (
            F.abs(
                row_array[index][value]
                - row_array[F.element_at(kept_indices, -1)][value]
            )
            > tolerance
        )
        return F.when(
            exceeds_tolerance, F.concat(kept_indices, F.array(index))
        ).otherwise(kept_indices)

    next_kept_index = F.coalesce(
        F.get("_kept", F.col("_number") + 1), F.size(row_array)
    )
    return (
        grouped.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_members"))
        .withColumn(
            "_kept",
            F.aggregate(
                F.sequence(F.lit(0), F.size(row_array) - 1),
                F.array(F.lit(0)),
                append_if_changed,
            ),
        )
        .select("*", F.posexplode_outer("_kept").alias("_number", "_place"))
        .withColumns(
            {
                "_row": row_array[F.col("_place")],
                "covered_count": (next_kept_index - F.col("_place")).cast("bigint"),
            }
        )
        .select(*ordered.keys, "_row.*", "covered_count")
        .select(*columns, "covered_count")
    )


def _deadband_with_arrow(
    ordered: OrderedRows, value: str, tolerance: float
) -> DataFrame:
    schema = ordered.result().schema
    window = ordered.slice_window()
    ordered = ordered.with_columns(_opens=F.row_number().over(window) == 1)
    if ordered.is_sliced:
        is_last_row = F.lead(F.lit(True)).over(window).isNull()
        ordered = ordered.with_slice_facts(
            _compute_slice_anchors(ordered, value, tolerance)
        )
        ordered = ordered.with_columns(
            _weight=F.when(is_last_row, F.zeroifnull("_covered_later")).otherwise(0) + 1
        )
    else:
        ordered = ordered.with_columns(
            _anchor=F.lit(None).cast(schema[value].dataType), _weight=F.lit(1)
        )
    return ordered.rows.sortWithinPartitions(
        *ordered.slice_keys, *ordered.order
    ).mapInArrow(
        partial(_keep_rows, columns=schema.names, value=value, tolerance=tolerance),
        StructType([*schema, StructField("covered_count", LongType())]),
    )


def _compute_slice_anchors(
    ordered: OrderedRows, value: str, tolerance: float
) -> DataFrame:
    """Compute each hot-key slice's incoming anchor and the number of rows in later slices its last kept row covers."""
    keys = ordered.slice_keys
    hot_df = ordered.rows.filter(ordered.is_hot()).sortWithinPartitions(
        *keys, *ordered.order
    )
    key_fields = list(hot_df.select(*keys).schema)
    value_type = hot_df.schema[value].dataType
    summaries_df = hot_df.select(*keys, value, "_opens").mapInArrow(
        partial(_summarize_slices, keys=keys, value=value, tolerance=tolerance),
        StructType([*key_fields])
        .add("_size", LongType())
        .add("_positions", ArrayType(LongType()))
        .add("_firsts", ArrayType(value_type))
        .add("_lasts", ArrayType(value_type)),
    )

    def resolve_anchors(slices: pa.Table) -> pa.Table:
        return _link_slices(slices.sort_by(SLICE_COLUMN), keys, tolerance)

    schema = (
        StructType([*key_fields])
        .add("_anchor", value_type)
        .add("_covered_later", LongType())
    )
    return summaries_df.groupBy(*ordered.keys).applyInArrow(resolve_anchors, schema)


class _SliceSummary:
    """Tracks the anchor for every candidate first kept row of a slice, merging candidates that reach the same anchor."""

    def __init__(self, key: pa.RecordBatch, value_type: pa.DataType, tolerance: float):
        self.key = key
        self.value_type = value_type
        self.tolerance = tolerance
        self.size = 0
        self.low, self.high = float("inf"), float("-inf")
        self.positions, self.firsts = [], []
        # Tuples of (anchor, indices into `firsts` of the candidates that reached it), sorted by anchor.
        self.courses = []

    def add(self, value: float) -> None:
        merged = []
        for end in (0, -1):
            while self.courses and abs(value - self.courses[end][0]) > self.tolerance:
                smaller, merged = sorted((merged, self.courses.pop(end)[1]), key=len)
                merged += smaller
        if (
            self.high - self.low <= 2 * self.tolerance
            and not self.low <= value <= self.high
        ):
            merged.append(len(self.firsts))
            self.positions.append(self.size)
            self.firsts.append(value)
            self.low, self.high = min(self.low, value), max(self.high, value)
        if merged:
            insort(self.courses, (value, merged), key=itemgetter(0))
        self.size += 1

    def to_row(self) -> pa.RecordBatch:
        anchor_by_candidate = {
            candidate: anchor
            for anchor, candidates in self.courses
            for candidate in candidates
        }
        final_anchors = [
            anchor_by_candidate[candidate] for candidate in range(len(self.firsts))
        ]
        return (
            self.key.append_column("_size", pa.array([self.size]))
            .append_column("_positions", pa.array([self.positions]))
            .append_column(
                "_firsts", pa.array([self.firsts], pa.list_(self.value_type))
            )
            .append_column(
                "_lasts", pa.array([final_anchors], pa.list_(self.value_type))
            )
        )


def _summarize_slices(
    batches: Iterator[pa.RecordBatch], keys: list[str], value: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        for index, (is_first_row, current) in enumerate(
            zip(batch["_opens"].tolist(), batch[value].tolist(), strict=True)
        ):
            if is_first_row:
                if summary:
                    yield summary.to_row()
                summary = _SliceSummary(
                    batch.select(keys).take([index]), batch[value].type, tolerance
                )
            summary.add(current)
    if summary:
        yield summary.to_row()


def _link_slices(slices: pa.Table, keys: list[str], tolerance: float) -> pa.Table:
    anchors, covered_later = [], [0] * len(slices)
    anchor, anchor_slice = None, 0
    summaries = zip(
        *(
            slices[name].to_pylist()
            for name in ("_size", "_positions", "_firsts", "_lasts")
        ),
        strict=True
    )
    for index, (size, positions, first_values, final_anchors) in enumerate(summaries):
        anchors.append(anchor)
        for position, first_value, final_anchor in zip(
            positions, first_values, final_anchors, strict=True
        ):
            if anchor is None or abs(first_value - anchor) > tolerance:
                covered_later[anchor_slice] += position
                anchor, anchor_slice = final_anchor, index
                break
        else:
            covered_later[anchor_slice] += size
    return (
        slices.select(keys)
        .append_column("_anchor", pa.array(anchors, slices["_firsts"].type.value_type))
        .append_column("_covered_later", pa.array(covered_later, pa.int64()))
    )


def _keep_rows(
    batches: Iterator[pa.RecordBatch], columns: list[str], value: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    # Buffer a batch's kept rows until a later row is kept, because the last row's count can still grow.
    pending_batch, counts = None, []
    anchor, anchor_is_local = None, False
    for batch in batches:
        kept_indices = []
        inputs = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("_opens", value, "_weight")
        )
        for index, (is_first_row, current, weight) in enumerate(
            zip(*inputs, strict=True)
        ):
            if is_first_row:
                anchor = batch["_anchor"][index].as_py()
                anchor_is_local = False
            if anchor is None or abs(current - anchor) > tolerance:
                anchor, anchor_is_local = current, True
                kept_indices.append(index)
                counts.append(weight)
            elif anchor_is_local:
                counts[-1] += weight
        if kept_indices:
            if pending_batch is not None:
                yield pending_batch.append_column(
                    "covered_count", pa.array(counts[: len(pending_batch)], pa.int64())
                )
            pending_batch = batch.select(columns).take(kept_indices)
            counts = counts[-len(kept_indices) :]
    if pending_batch is not None:
        yield pending_batch.append_column("covered_count", pa.array(counts, pa.int64()))
