"""Band join between measurements and the rules they trigger.

The temperature-humidity plane is divided into a coarse grid. Each rule is replicated to every cell its bands
overlap, and each row is compared only with the rules in its own cell. This turns the match into an equi-join,
which runs as a broadcast join for typical rule files and as a shuffle join for larger ones.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.bands import (
    BOUND_COLUMNS,
    bound_or_default,
    can_fire,
    rule_fires,
)
from hallwatch.functions.codec import ALERT_COLUMNS
from hallwatch.operators.skew import SkewAwareLookup, join_on_keys

CELL_COLUMNS = ("_temperature_cell", "_humidity_cell")


@dataclass(frozen=True)
class _GridAxis:
    """A grid axis with cells of width `step` from `low` to `high`.

    Out-of-range values are clamped to the outer cells. Null maps to the first cell and NaN to the last.
    """

    measure: str
    low: int
    high: int
    step: int

    def cell(self, value: Column) -> Column:
        return F.floor(
            F.least(F.greatest(value, F.lit(self.low)), F.lit(self.high)) / self.step
        )

    def cells_of_band(self) -> Column:
        first_cell = self.cell(bound_or_default(f"{self.measure}_min", self.low))
        return F.sequence(
            first_cell, self.cell(bound_or_default(f"{self.measure}_max", self.high))
        )


_GRID_AXES = (_GridAxis("temperature", 15, 50, 5), _GridAxis("humidity", 10, 80, 10))


def with_grid_cell(df: DataFrame, temperature_col: str, humidity_col: str) -> DataFrame:
    """Add the `CELL_COLUMNS` join keys, derived from each row's temperature and humidity."""
    values = (F.col(temperature_col), F.col(humidity_col))
    return df.withColumns(
        {
            name: axis.cell(value)
            for name, axis, value in zip(CELL_COLUMNS, _GRID_AXES, values, strict=True)
        }
    )


def explode_rules_by_cell(rules: DataFrame) -> DataFrame:
    """Return one row per rule and grid cell (`CELL_COLUMNS`) in which the rule can fire."""
    rules = rules.filter(can_fire())
    for name, axis in zip(CELL_COLUMNS, _GRID_AXES, strict=True):
        rules = rules.withColumn(name, F.explode(axis.cells_of_band()))
    return rules


class RuleMatcher:
    """Match rows against a rule table with the four bound columns, `code` and `message`. Codes are cast to string."""

    def __init__(self, rules: DataFrame):
        self.rules = rules.select(
            *BOUND_COLUMNS, F.col("code").cast("string"), "message"
        )
        self._filed = explode_rules_by_cell(self.rules)

    @cached_property
    def _lookup(self) -> SkewAwareLookup:
        return SkewAwareLookup(self._filed, CELL_COLUMNS)

    def _join(
        self, df: DataFrame, temperature_col: str, humidity_col: str, how: str
    ) -> DataFrame:
        return self._lookup.join(
            with_grid_cell(df, temperature_col, humidity_col),
            rule_fires(temperature_col, humidity_col),
            how,
        ).drop(*CELL_COLUMNS)

    def alerts(self, windows_df: DataFrame) -> DataFrame:
        """Return one alert per window and matching rule. Duplicate rules produce duplicate alerts."""
        return self._join(windows_df, "t_avg", "h_avg", "inner").select(*ALERT_COLUMNS)

    def unmatched(self, windows_df: DataFrame) -> DataFrame:
        """Return the windows that match no rule."""
        return self._join(windows_df, "t_avg", "h_avg", "left_anti")

    def with_code(
        self, df: DataFrame, temperature_col: str = "t_avg", humidity_col: str = "h_avg"
    ) -> DataFrame:
        """Return each row once per matching `code`, even if several rules share it. Input rows must be distinct."""
        has_code = F.isnotnull("code")
        if not self._lookup.is_small:
            matches_df = self._join(df, temperature_col, humidity_col, "inner")
            return matches_df.filter(has_code).select(*df.columns, "code").distinct()
        # The rule table is small, so collect the bands into one row per cell and code to avoid a distinct.
        bands_by_code_df = (
            self._filed.filter(has_code)
            .groupBy(*CELL_COLUMNS, "code")
            .agg(F.collect_set(F.struct(*BOUND_COLUMNS)).alias("_any"))
        )
        any_rule_fires = F.exists(
            "_any", lambda rule: rule_fires(temperature_col, humidity_col, rule)
        )
        matches_df = join_on_keys(
            with_grid_cell(df, temperature_col, humidity_col),
            F.broadcast(bands_by_code_df),
            CELL_COLUMNS,
            any_rule_fires,
        )
        return matches_df.select(*df.columns, "code")
