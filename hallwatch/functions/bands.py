"""Alert rule predicates. A rule has one inclusive range (band) per measure, and either end may be unbounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel for "no bound" in rule files, and the names of a rule's four bound columns.
NO_BOUND = -999
BOUND_COLUMNS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")
MEASURE_COLUMNS = ("humidity", "temperature")


def in_band(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether `value` is between `lower` and `upper`, inclusive. Never returns null.

    A `NO_BOUND` bound always passes. Otherwise a null bound or value fails, and NaN is greater than any number.
    """
    return (
        ((lower == NO_BOUND) | (value >= lower))
        & ((upper == NO_BOUND) | (value <= upper))
    ).eqNullSafe(True)


def measure_in_band(measure: str, value: str, rule: Column | None = None) -> Column:
    """Check column `value` against the bounds for `measure`, read from the `rule` struct or else top-level columns."""
    get_bound = F.col if rule is None else rule.getField
    return in_band(
        F.col(value), get_bound(f"{measure}_min"), get_bound(f"{measure}_max")
    )


def rule_fires(
    temperature_col: str = "t_avg",
    humidity_col: str = "h_avg",
    rule: Column | None = None,
) -> Column:
    """Check whether both measures are within their bands. Never returns null."""
    return measure_in_band("humidity", humidity_col, rule) & measure_in_band(
        "temperature", temperature_col, rule
    )


def has_null_bound() -> Column:
    return F.greatest(*(F.isnull(bound_col) for bound_col in BOUND_COLUMNS))


def has_inverted_bounds() -> Column:
    """Check whether any band's minimum exceeds its maximum."""
    bands = [
        (F.col(f"{measure}_min"), F.col(f"{measure}_max"))
        for measure in MEASURE_COLUMNS
    ]
    return F.greatest(
        *(
            (lower != NO_BOUND) & (upper != NO_BOUND) & (lower > upper)
            for lower, upper in bands
        )
    )


def can_fire() -> Column:
    """Check whether the rule is satisfiable, i.e. has no null or inverted bounds."""
    return ~has_null_bound() & ~has_inverted_bounds()


def bound_or_default(bound_col: str, default: float) -> Column:
    """Return the bound, replacing `NO_BOUND` with `default`."""
    return F.when(F.col(bound_col) == NO_BOUND, default).otherwise(F.col(bound_col))
