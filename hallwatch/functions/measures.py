"""Validity checks, deterministic averaging and rounding for sensor measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid physical ranges (inclusive), in degrees Celsius and percent relative humidity.
TEMPERATURE_RANGE = (-300, 300)
HUMIDITY_RANGE = (0, 100)
_FIXED_POINT_SCALE = 10_000
_MAX_FIXED_POINT_VALUE = 1e6


def round_to_tenth(value: Column | str) -> Column:
    """Round to one decimal, half away from zero. Rules use the rounded value, so 40.04 satisfies a maximum of 40."""
    return F.round(value, 1)


def split_fixed_point(value: Column | str) -> tuple[Column, Column]:
    """Split a measure into a fixed-point part (whole ten-thousandths) and a remainder, to be summed separately.

    Floating-point sums are order-dependent, which would make rounding ties nondeterministic; integer sums are not.
    The remainder is 0 for real device readings; it holds extra decimal places, very large values and NaN.
    """
    value = F.col(value) if isinstance(value, str) else value
    scaled = F.when(
        F.abs(value) < _MAX_FIXED_POINT_VALUE, F.rint(value * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return scaled, value - scaled / _FIXED_POINT_SCALE


def mean_from_fixed_point(
    scaled_sum: Column, remainder_sum: Column, count: Column
) -> Column:
    """Compute the mean from `split_fixed_point` sums. Dividing once gives the double that prints as the exact mean."""
    return F.try_divide(scaled_sum, count * _FIXED_POINT_SCALE) + F.try_divide(
        remainder_sum, count
    )


def exact_mean(value: Column | str) -> Column:
    """Compute a mean that is independent of partitioning. Nulls are ignored and NaN propagates."""
    return mean_from_fixed_point(*map(F.sum, split_fixed_point(value)), F.count(value))


def rounded_mean(value: Column | str) -> Column:
    """Compute the exact mean, rounded to one decimal for reporting."""
    return round_to_tenth(exact_mean(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def has_sensor_and_time() -> Column:
    """Check that `sensor_id` and `event_time` are both non-null."""
    return F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()


def has_valid_temperature() -> Column:
    """Check that the reading has a sensor id, an event time and an in-range temperature."""
    return has_sensor_and_time() & F.col("temperature").between(*TEMPERATURE_RANGE)


def has_valid_measures() -> Column:
    """Check that the reading has a sensor id, an event time and both measures in range."""
    return has_valid_temperature() & F.col("humidity").between(*HUMIDITY_RANGE)


def is_out_of_range() -> Column:
    """Check whether either measure is NaN or outside its valid range. A null measure is not out of range."""
    in_range = F.col("temperature").between(*TEMPERATURE_RANGE) & F.col(
        "humidity"
    ).between(*HUMIDITY_RANGE)
    return in_range.eqNullSafe(False)
