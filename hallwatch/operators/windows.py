"""Sliding event-time windows and window averages for both batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.measures import (
    split_fixed_point,
    mean_from_fixed_point,
    rounded_mean,
    round_to_tenth,
)
from hallwatch.functions.times import SECONDS_PER_DAY, period_start, add_seconds

WINDOW_COLUMNS = ("window_start", "window_end")
SUMS_SCHEMA = "reading_count BIGINT, t_units DOUBLE, t_rest DOUBLE, t_count BIGINT, h_units DOUBLE, h_rest DOUBLE, h_count BIGINT"
_FOUR_THOUSAND_YEARS_SECONDS = 1_460_970 * SECONDS_PER_DAY


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned, end-exclusive windows of `size` seconds that start every `slide` seconds.

    In streaming, a window is finalized once a reading `delay` seconds past its end has been seen.
    """

    size: int = 60
    slide: int = 30
    delay: int = 10

    def __post_init__(self):
        if not 0 < self.slide <= self.size or self.delay < 0:
            raise ValueError(f"expected 0 < slide <= size and delay >= 0, got {self}")

    @property
    def pane(self) -> int:
        """The pane length in seconds: the longest tumbling interval that never straddles a window boundary."""
        return gcd(self.size, self.slide)

    def of(self, time_col: Column | str) -> Column:
        return F.window(time_col, f"{self.size} seconds", f"{self.slide} seconds")

    @property
    def lead(self) -> int:
        """The offset in seconds added to event time in streaming: 4,000 years, rounded down to a multiple of `slide`.

        Spark's watermark starts at the epoch, so without the offset any reading before 1970 would be late from the
        start. Progress reports show the shifted watermark, which has the same date in a later year.
        """
        return _FOUR_THOUSAND_YEARS_SECONDS - _FOUR_THOUSAND_YEARS_SECONDS % self.slide

    def watermarked(self, readings_df: DataFrame) -> DataFrame:
        """Shift `event_time` forward by `lead` and define the watermark on it."""
        shifted_df = readings_df.withColumn(
            "event_time", add_seconds("event_time", self.lead)
        )
        return shifted_df.withWatermark("event_time", f"{self.delay} seconds")

    def closed(self, windows_df: DataFrame) -> DataFrame:
        """Flatten the `window` struct of an aggregation over `watermarked` readings and undo the `lead` offset."""
        return flatten_window(windows_df).withColumns(
            {bound: add_seconds(bound, -self.lead) for bound in WINDOW_COLUMNS}
        )

    def pane_of(self, time_col: str) -> Column:
        """Return a tumbling window of one `pane`, for a streaming step that precedes the sliding windows."""
        return F.window(time_col, f"{self.pane} seconds").alias("pane")


DEFAULT_WINDOW_CONFIG = WindowConfig()


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end` columns."""
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return df.select(
        *(
            column
            for name in df.columns
            for column in (bounds if name == "window" else [name])
        )
    )


def explode_windows(
    readings_df: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Emit each row once per window that contains its `event_time`, with that window's start and end."""
    return flatten_window(readings_df.withColumn("window", windowing.of("event_time")))


def aggregate_by_window(
    readings_df: DataFrame,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Aggregate readings by `keys` and window. Readings with a null event time are excluded.

    Partial aggregation reduces each input partition to one row per group before the shuffle, so a dense
    window or a high-volume sensor costs no more to shuffle than any other.
    """
    if not readings_df.isStreaming:
        return (
            explode_windows(readings_df, windowing)
            .groupBy(*keys, *WINDOW_COLUMNS)
            .agg(*aggregates)
        )
    # Grouping by flat columns is faster, but only the window struct carries the watermark.
    return windowing.closed(
        windowing.watermarked(readings_df)
        .groupBy(*keys, windowing.of("event_time"))
        .agg(*aggregates)
    )


def average_aggs() -> list[Column]:
    return [
        rounded_mean("temperature").alias("t_avg"),
        rounded_mean("humidity").alias("h_avg"),
    ]


def compute_window_averages(
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Compute `reading_count`, `t_avg` and `h_avg` per `keys` and window, or site-wide if `keys` is empty."""
    if keys or readings_df.isStreaming:
        return aggregate_by_window(
            readings_df,
            [F.count("*").alias("reading_count"), *average_aggs()],
            keys,
            windowing,
        )
    windows_df = aggregate_by_window(
        compute_site_panes(readings_df, windowing.pane),
        merge_sum_aggs(),
        windowing=windowing,
    )
    return windows_df.select(*WINDOW_COLUMNS, "reading_count", *averages_from_sums())


def compute_site_panes(readings_df: DataFrame, pane_seconds: int) -> DataFrame:
    """Compute site-wide partial sums per pane of `pane_seconds`, with the pane start as `event_time`.

    Building windows from panes aggregates each reading only once, regardless of how many windows overlap.
    """
    timestamped_df = readings_df.filter("event_time IS NOT NULL")
    return timestamped_df.groupBy(
        period_start("event_time", pane_seconds).alias("event_time")
    ).agg(*partial_sum_aggs())


def measure_sum_terms(prefix: str, value: Column | str) -> dict[str, Column]:
    """Return the contribution of one temperature (`t`) or humidity (`h`) value to each of its partial sums."""
    units, remainder = split_fixed_point(value)
    return {
        f"{prefix}_units": units,
        f"{prefix}_rest": remainder,
        f"{prefix}_count": F.isnotnull(value).cast("int"),
    }


def measure_sum_aggs(prefix: str, value: Column | str) -> list[Column]:
    return [
        F.sum(term).alias(name)
        for name, term in measure_sum_terms(prefix, value).items()
    ]


def partial_sum_aggs() -> list[Column]:
    """Return aggregates that compute partial sums of readings (`SUMS_SCHEMA`). Unlike averages, these can be merged."""
    return [
        F.count("*").alias("reading_count"),
        *measure_sum_aggs("t", "temperature"),
        *measure_sum_aggs("h", "humidity"),
    ]


def merge_measure_sum_aggs(prefix: str) -> list[Column]:
    return [
        F.sum(f"{prefix}_{suffix}").alias(f"{prefix}_{suffix}")
        for suffix in ("units", "rest", "count")
    ]


def merge_sum_aggs() -> list[Column]:
    """Return aggregates that merge rows produced by `partial_sum_aggs`."""
    return [
        F.sum("reading_count").alias("reading_count"),
        *merge_measure_sum_aggs("t"),
        *merge_measure_sum_aggs("h"),
    ]


def mean_from_sums(prefix: str) -> Column:
    """Compute the unrounded mean temperature (`t`) or humidity (`h`) from a row of partial sums."""
    return mean_from_fixed_point(
        F.col(f"{prefix}_units"), F.col(f"{prefix}_rest"), F.col(f"{prefix}_count")
    )


def averages_from_sums() -> list[Column]:
    """Compute `t_avg` and `h_avg` from a row of partial sums."""
    return [
        round_to_tenth(mean_from_sums(prefix)).alias(f"{prefix}_avg") for prefix in "th"
    ]
