"""Range join between timestamps and the intervals that contain them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.times import period_index
from hallwatch.operators.skew import SkewAwareLookup

_BUCKET_WIDTH_RATIO = 16
_MAX_MICROSECONDS = 2**63 - 1


class BucketedIntervals:
    """Intervals indexed by the time buckets they overlap. Statistics are computed once and reused by `interval_join`."""

    def __init__(
        self,
        intervals_df: DataFrame,
        bound_cols: tuple[str, str],
        bucket_seconds: int,
        keys: Sequence[str] = (),
    ):
        start, end = map(F.col, bound_cols)
        inclusive_end = F.timestamp_micros(
            F.coalesce(F.unix_micros(end) - 1, F.lit(_MAX_MICROSECONDS))
        )
        length_in_buckets = (
            F.unix_seconds(inclusive_end) - F.unix_seconds(start)
        ) / bucket_seconds
        level = F.floor(
            F.log(float(_BUCKET_WIDTH_RATIO), F.greatest(length_in_buckets, F.lit(1.0)))
        )
        with_width_df = intervals_df.filter(start <= inclusive_end).withColumn(
            "_width",
            F.pow(F.lit(_BUCKET_WIDTH_RATIO), level).cast("bigint") * bucket_seconds,
        )
        # Safe to collect: widths grow 16x per level, so about a dozen cover the entire timestamp range.
        self.widths = sorted(
            width for (width,) in with_width_df.select("_width").distinct().collect()
        )
        self.start, self.last = start, inclusive_end

        width = F.col("_width")
        buckets = F.sequence(
            period_index(start, width), period_index(inclusive_end, width)
        )
        self._rows = with_width_df.withColumn("_bucket", F.explode(buckets))
        self._keys = [*keys, "_width", "_bucket"]
        self.lookup = SkewAwareLookup(self._rows, self._keys)

    @cached_property
    def lookups_by_width(self) -> dict[int, SkewAwareLookup]:
        """One lookup per bucket width, in ascending order.

        This lets the few long intervals be broadcast even when there are too many short ones to broadcast.
        """
        if self.lookup.is_small:
            return dict.fromkeys(self.widths, self.lookup)
        return {
            width: SkewAwareLookup(
                self._rows.filter(F.col("_width") == width), self._keys
            )
            for width in self.widths
        }


def interval_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    time_col: str,
    bound_cols: tuple[str, str],
    bucket_seconds: int,
    keys: Sequence[str] = (),
    condition: Column | None = None,
    flag: str | None = None,
    filed: BucketedIntervals | None = None,
) -> DataFrame:
    """Inner join on `keys`, `start <= time_col < end` and `condition`. An interval with a null end is open-ended.

    Both sides are bucketed by time to make this an equi-join. Long intervals use buckets wider than
    `bucket_seconds`, so none is replicated more than about 16 times, and each point probes one bucket per
    width in use. `intervals_df` is scanned more than once, unless prebuilt buckets are passed as `filed`.

    If `flag` is set, each point is instead returned exactly once, with a boolean column of that name indicating
    whether it matched. In this mode, intervals with the same key must not overlap.
    """
    filed = filed or BucketedIntervals(intervals_df, bound_cols, bucket_seconds, keys)
    in_interval = F.col(time_col).between(filed.start, filed.last)
    join_condition = in_interval if condition is None else in_interval & condition

    def add_bucket_keys(df: DataFrame, width: Column) -> DataFrame:
        return df.withColumn("_width", width).withColumn(
            "_bucket", period_index(time_col, F.col("_width"))
        )

    if flag is None:
        exploded_widths = F.explode(F.lit(filed.widths).cast("ARRAY<BIGINT>"))
        return filed.lookup.join(
            add_bucket_keys(points_df, exploded_widths), join_condition
        ).drop("_width", "_bucket")
    flagged_df = points_df.withColumn(flag, F.lit(False))
    for width, lookup in filed.lookups_by_width.items():
        joined_df = lookup.join(
            add_bucket_keys(flagged_df, F.lit(width).cast("bigint")),
            join_condition,
            "left",
        )
        flagged_df = joined_df.select(
            *points_df.columns, (F.col(flag) | filed.start.isNotNull()).alias(flag)
        )
    return flagged_df
