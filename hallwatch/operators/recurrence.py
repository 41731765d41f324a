"""First-order linear recurrences, such as exponential smoothing, which window functions cannot express."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hallwatch.operators.ordered import SLICE_COLUMN, OrderedRows, WindowFrame
from hallwatch.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def with_recurrence(
    ordered: OrderedRows,
    name: str,
    decay: Column,
    increment: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return `columns` and a new column `name`, where y[i] = `decay` * y[i - 1] + `increment`, starting from 0 per key.

    Consecutive steps compose into a single step of the same form. Each hot-key slice is therefore reduced to one
    step, the same recurrence over those steps gives each slice's carry-in value, and the slices run in parallel.
    """
    ordered = ordered.with_columns(_decay=decay, _inflow=increment)
    carry_in = F.lit(0.0)
    if ordered.is_sliced:
        ordered = ordered.with_slice_facts(_compute_carry_in(ordered))
        carry_in = F.zeroifnull("_entering")
    return _solve_slices(ordered, carry_in, name, columns)


def _compute_carry_in(ordered: OrderedRows) -> DataFrame:
    remaining_decay = F.product("_decay").over(
        WindowFrame.AFTER.frame(ordered.slice_keys, ordered.order)
    )
    slice_steps_df = (
        ordered.rows.filter(ordered.is_hot())
        .withColumn(
            "_inflow", F.col("_inflow") * F.coalesce(remaining_decay, F.lit(1.0))
        )
        .groupBy(*ordered.slice_keys)
        .agg(F.product("_decay").alias("_decay"), F.sum("_inflow").alias("_inflow"))
    )
    carry_in = F.lag("_leaving").over(
        Window.partitionBy(*ordered.keys).orderBy(SLICE_COLUMN)
    )
    carry_out_df = _solve_slices(
        OrderedRows(slice_steps_df, ordered.keys, [SLICE_COLUMN]),
        F.lit(0.0),
        "_leaving",
        ordered.slice_keys,
    )
    return carry_out_df.select(*ordered.slice_keys, carry_in.alias("_entering"))


def _solve_slices(
    steps: OrderedRows, carry_in: Column, name: str, columns: Sequence[str]
) -> DataFrame:
    """Evaluate the recurrence within each slice, using `carry_in` as the value before the slice's first row."""
    is_first_row, decay, increment = map(F.col, ("_opens", "_decay", "_inflow"))
    sorted_df = (
        steps.rows.withColumn("_opens", F.row_number().over(steps.slice_window()) == 1)
        .sortWithinPartitions(*steps.slice_keys, *steps.order)
        .select(
            *columns,
            F.when(is_first_row, 0.0).otherwise(decay).alias("_decay"),
            F.when(is_first_row, increment + decay * carry_in)
            .otherwise(increment)
            .alias("_inflow"),
        )
    )
    schema = StructType(
        [*sorted_df.select(*columns).schema, StructField(name, DoubleType())]
    )
    return sorted_df.mapInArrow(partial(_solve_batches, name=name), schema)


def _solve_batches(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Evaluate the recurrence one batch at a time with a vectorized prefix scan (recursive doubling)."""
    carry_in = 0.0
    for batch in batches:
        decay = np.array(batch["_decay"])
        values = np.array(batch["_inflow"])
        offset = 1
        while offset < len(values):
            values[offset:] += decay[offset:] * values[:-offset]
            decay[offset:] = decay[offset:] * decay[:-offset]
            offset *= 2
        values += decay * carry_in
        carry_in = values[-1]
        yield batch.drop_columns(["_decay", "_inflow"]).append_column(
            name, pa.array(values)
        )
