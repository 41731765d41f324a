"""Exact rank-based medians. Avoids the built-in `median`, which buffers each group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.ordered import OrderedRows, WindowFrame, total
from hallwatch.operators.skew import find_hot_keys, join_on_keys, repartition_for_sort
from hallwatch.storage import materialize


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    median_cols: Mapping[str, str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Group by `keys` and compute `aggregates` and exact medians. `median_cols` maps output names to input columns.

    The input columns must not contain nulls, and `id_cols` must uniquely identify the rows within a group. For an
    even row count, the median is the mean of the two middle values.
    """
    hot_keys = find_hot_keys(df, keys, id_cols)
    if not hot_keys:
        return _medians_by_sorting(
            df, hot_keys.table_rows, keys, median_cols, aggregates
        )
    hot_df = df.filter(hot_keys.holds_row())
    hot_stats_df = _medians_by_histogram(hot_df, keys, median_cols)
    if aggregates:
        hot_stats_df = join_on_keys(
            hot_stats_df, hot_df.groupBy(*keys).agg(*aggregates), keys, null_safe=True
        )
    non_hot_row_count = hot_keys.table_rows - sum(hot_keys.sizes.values())
    return _medians_by_sorting(
        df.filter(~hot_keys.holds_row()),
        non_hot_row_count,
        keys,
        median_cols,
        aggregates,
    ).unionByName(hot_stats_df)


def _medians_by_sorting(
    df: DataFrame,
    estimated_rows: int,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute medians with a single shuffle sized for `estimated_rows`, then one sort of each group per column."""
    df = repartition_for_sort(df, keys, estimated_rows) if keys else df
    middle_values = {}
    for name, value_col in median_cols.items():
        rank, group_size = (
            F.count("*").over(window_frame.frame(keys, [value_col]))
            for window_frame in (WindowFrame.UP_TO, WindowFrame.ALL)
        )
        middle_values[f"_middle_{name}"] = F.when(
            (2 * rank - group_size).between(0, 2), F.col(value_col)
        )
    median_exprs = [F.avg(f"_middle_{name}").alias(name) for name in median_cols]
    return df.withColumns(middle_values).groupBy(*keys).agg(*aggregates, *median_exprs)


def _medians_by_histogram(
    df: DataFrame, keys: Sequence[str], median_cols: Mapping[str, str]
) -> DataFrame:
    """Compute medians from value counts that are pre-aggregated before the shuffle.

    If there are many distinct values, the cumulative count is split across partitions.
    """
    unpivoted_df = df.unpivot(
        list(keys), list(median_cols.values()), "_column", "_value"
    )
    histogram_df = materialize(unpivoted_df.groupBy(*keys, "_column", "_value").count())
    ranked = OrderedRows.of(histogram_df, [*keys, "_column"], ["_value"]).scan(
        _rank=total("count", WindowFrame.UP_TO), _size=total("count", WindowFrame.ALL)
    )
    middle_df = ranked.result().filter(
        "_size BETWEEN 2 * (_rank - count) AND 2 * _rank"
    )
    median_exprs = [
        F.avg(F.when(F.col("_column") == value_col, F.col("_value"))).alias(name)
        for name, value_col in median_cols.items()
    ]
    return middle_df.groupBy(*keys).agg(*median_exprs)
