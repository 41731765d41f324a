"""Validate and backtest proposed rule files before deployment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.bands import (
    BOUND_COLUMNS,
    MEASURE_COLUMNS,
    NO_BOUND,
    bound_or_default,
    can_fire,
    rule_fires,
    has_null_bound,
    has_inverted_bounds,
)
from hallwatch.operators.boxes import find_intersecting_boxes
from hallwatch.operators.matching import (
    CELL_COLUMNS,
    explode_rules_by_cell,
    with_grid_cell,
)
from hallwatch.operators.ordered import OrderedRows, WindowFrame, row_count
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import compute_window_averages
from hallwatch.sources.rule_files import (
    RULE_COLUMNS,
    parse_accepted_rules,
    parse_rule_lines,
)
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize, new_scratch_path

# Larger than any bound in a rule file, since bounds have at most 18 digits.
_UNBOUNDED = 10**18


def write_rule_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write typed rules to `path/accepted=true` and raw rejected lines to `path/accepted=false`; return both."""
    parsed = parse_rule_lines(lines).withColumn(
        "line_text", F.when(~F.col("accepted"), F.col("line_text"))
    )
    parsed.write.partitionBy("accepted").parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)


def lint_rules(rules: DataFrame) -> DataFrame:
    """Return a verdict per rule: the first reason it never fires, always fires or is redundant, otherwise `ok`."""
    verdict = (
        F.when(has_null_bound(), "null_bound")
        .when(has_inverted_bounds(), "inverted")
        .when(F.least(*(F.col(bound) == NO_BOUND for bound in BOUND_COLUMNS)), "always")
        .when(F.isnull("code"), "no_code")
        .when(F.col("earlier_twins") > 0, "repeat")
        .otherwise("ok")
    )
    with_duplicate_counts = OrderedRows.of(
        rules, ["file_id", *BOUND_COLUMNS, "code"], ["line_no"]
    ).scan(earlier_twins=row_count(WindowFrame.BEFORE))
    return with_duplicate_counts.result().select(
        "file_id", "line_no", "code", verdict.alias("verdict")
    )


def find_overlapping_rules(rules: DataFrame) -> DataFrame:
    """Return pairs of rules in the same file that can fire on the same window, and whether one contains the other."""
    box_bounds = [
        bound_or_default(f"{measure}_{suffix}", default).alias(f"{axis}_{suffix}")
        for axis, measure in zip("xy", MEASURE_COLUMNS, strict=True)
        for suffix, default in (("min", -_UNBOUNDED), ("max", _UNBOUNDED))
    ]
    boxes = rules.filter(can_fire()).select(
        "file_id", F.col("line_no").alias("id"), *box_bounds
    )

    def is_inside(inner: str, outer: str) -> Column:
        return F.expr(
            f"{inner}.x_min >= {outer}.x_min AND {inner}.x_max <= {outer}.x_max"
            f" AND {inner}.y_min >= {outer}.y_min AND {inner}.y_max <= {outer}.y_max"
        )

    overlap_kind = (
        F.when(is_inside("a", "b") & is_inside("b", "a"), "equal")
        .when(is_inside("a", "b"), "a_inside_b")
        .when(is_inside("b", "a"), "b_inside_a")
        .otherwise("partial")
    )
    return find_intersecting_boxes(boxes, "file_id").select(
        "file_id",
        F.col("a.id").alias("line_a"),
        F.col("b.id").alias("line_b"),
        overlap_kind.alias("overlap_kind"),
    )


def _representative_value(column_name: str) -> Column:
    """Return the value if it is an integer, otherwise the midpoint between its floor and ceiling."""
    rounded = F.rint(column_name)
    return F.nanvl(
        rounded + F.signum(F.col(column_name) - rounded) / 2, F.col(column_name)
    ).alias(column_name)


def backtest_rules(rules: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the number of windows each rule fires on, with the first and last of them.

    Bounds are integers, so windows whose averages fall between the same integers are equivalent, as are rules with
    identical bounds. Only these equivalence classes are joined, regardless of the number of windows and rules.
    """
    window_classes = windows.groupBy(
        _representative_value("t_avg"), _representative_value("h_avg")
    ).agg(
        F.count("*").alias("windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    agg_funcs = {"windows": F.sum, "first_window": F.min, "last_window": F.max}
    stats_by_bounds = (
        SkewAwareLookup(
            materialize(with_grid_cell(window_classes, "t_avg", "h_avg")), CELL_COLUMNS
        )
        .join(
            explode_rules_by_cell(rules.select(*BOUND_COLUMNS).distinct()), rule_fires()
        )
        .groupBy(*BOUND_COLUMNS)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    rule_stats = SkewAwareLookup(materialize(stats_by_bounds), BOUND_COLUMNS).join(
        rules.select("file_id", "line_no", *BOUND_COLUMNS), how="left"
    )
    fired_windows = F.zeroifnull("windows").alias("fired_windows")
    return rule_stats.select(
        "file_id", "line_no", fired_windows, "first_window", "last_window"
    )


def _read_proposed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_accepted_rules(read_table(spark, data_dir, "rule_file_lines"))


@job
def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse proposed rule files, storing valid lines as typed rules and rejected lines as raw text.

    Returns one row per non-blank, non-header line, with an `accepted` flag and, if accepted, its seven parsed fields.
    """
    stored = write_rule_lines(
        read_table(spark, data_dir, "rule_file_lines"),
        new_scratch_path(spark, "proposed-rules"),
    )
    return stored.select("file_id", "line_no", "accepted", *RULE_COLUMNS)


@job
def rule_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lint proposed rules to catch mistakes before deployment.

    Returns one row per accepted line. The verdict is the first match among `null_bound`, `inverted`, `always`,
    `no_code` and `repeat`, otherwise `ok`.
    """
    return lint_rules(_read_proposed_rules(spark, data_dir))


@job
def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposed rules that would fire together or make one another redundant.

    Returns one row per pair of lines in a file whose bands intersect, labeled `equal`, `a_inside_b`, `b_inside_a`
    or `partial`.
    """
    return find_overlapping_rules(_read_proposed_rules(spark, data_dir))


@job
def rule_file_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how noisy each proposed rule would be by backtesting it against the site's historical windows.

    Returns one row per accepted line, with the number of windows it fires on and the start of the first and last.
    """
    return backtest_rules(
        _read_proposed_rules(spark, data_dir),
        compute_window_averages(read_table(spark, data_dir, "readings")),
    )
