"""Select the first or last row per key.

These operators use aggregations rather than ranking window functions. Partial aggregation emits one candidate per
key from each input partition, so the rows of a heavily skewed key are never all shuffled to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return `order_cols` and `value_cols` of each key's last row by `order_cols`, plus `aggregates` over all its rows."""
    return _select_one_per_key(F.max, df, keys, [*order_cols, *value_cols], aggregates)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Like `last_per_key`, but select the first row by `order_cols`."""
    return _select_one_per_key(F.min, df, keys, [*order_cols, *value_cols], aggregates)


def smallest_n(value: Column, n: int) -> Column:
    """Aggregate the `n` smallest values in ascending order, using the same bounded heap as pandas on Spark."""
    return F.sort_array(InternalFunction.collect_top_k(value, n, True))


def _select_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*columns)).alias("_chosen"), *aggregates
    )
    return aggregated_df.select(
        *("_chosen.*" if name == "_chosen" else name for name in aggregated_df.columns)
    )
