"""Find intersecting rectangles within each group, using a grid-based spatial join that emits no duplicate pairs.

Each intersecting pair is reported in the grid cell containing the lower-left corner of the intersection. In that
cell, either one box has its lower-left corner, or the left edge of one crosses the bottom edge of the other, so
only those two combinations are joined (Tsitsigkos et al., 2021).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.tiles import tiled_join
from hallwatch.storage import materialize

_BOXES_PER_CELL = 16
_MAX_CELLS_PER_AXIS = 128
_BOUND_COLUMNS = ("x_min", "x_max", "y_min", "y_max")


def find_intersecting_boxes(boxes_df: DataFrame, group_col: str) -> DataFrame:
    """Return `group_col` and the structs `a` and `b`, with `a.id < b.id`, for each pair of intersecting boxes.

    Bounds are inclusive, so boxes that only touch also intersect. `boxes_df` must have `group_col`, an `id` that is
    unique within the group, and `x_min`, `x_max`, `y_min` and `y_max`.
    """
    boxes_df = materialize(boxes_df)
    indexed_df = SkewAwareLookup(
        materialize(_build_grids(boxes_df, group_col)), [group_col]
    ).join(boxes_df, how="left")
    indexed_df = indexed_df.select(
        group_col,
        F.struct("id", *_BOUND_COLUMNS).alias("box"),
        *(_cell_index(bound_col) for bound_col in _BOUND_COLUMNS),
    )

    left_edges_df = indexed_df.withColumns(
        {"x": F.col("x_min"), "y": F.explode(F.sequence("y_min", "y_max"))}
    )
    left_edges_df = left_edges_df.select(
        group_col, "x", "y", F.expr("y > y_min AS crossing"), F.col("box").alias("one")
    )
    covered_cells_df = (
        indexed_df.withColumn("x", F.explode(F.sequence("x_min", "x_max")))
        .withColumn("y", F.explode(F.sequence("y_min", "y_max")))
        .withColumn(
            "crossing",
            F.expr(
                "explode(if(y = y_min AND x > x_min, array(false, true), array(false)))"
            ),
        )
        .selectExpr(
            group_col,
            "x",
            "y",
            "crossing",
            "x = x_min AND y = y_min AS is_corner",
            "box AS other",
        )
    )
    # Boxes whose lower-left corners share a cell match in both orders, so deduplicate by comparing ids.
    join_condition = F.expr(
        "(NOT is_corner OR one.id < other.id)"
        " AND one.x_min <= other.x_max AND other.x_min <= one.x_max"
        " AND one.y_min <= other.y_max AND other.y_min <= one.y_max"
    )
    pairs_df = tiled_join(
        left_edges_df,
        covered_cells_df,
        [group_col, "x", "y", "crossing"],
        join_condition,
    )
    return pairs_df.select(
        group_col,
        F.least("one", "other").alias("a"),
        F.greatest("one", "other").alias("b"),
    )


def _build_grids(boxes_df: DataFrame, group_col: str) -> DataFrame:
    """Compute grid lines at quantiles of the lower-left corners. Larger groups get more cells; small ones get one."""
    probabilities = F.array(
        *(F.lit(step / _MAX_CELLS_PER_AXIS) for step in range(1, _MAX_CELLS_PER_AXIS))
    )
    grid_sizes_df = (
        boxes_df.groupBy(group_col)
        .agg(F.sqrt(F.count("*") / _BOXES_PER_CELL).alias("cells"))
        .filter("cells >= 2")
    )
    stride = F.ceil(_MAX_CELLS_PER_AXIS / F.col("cells"))

    def compute_grid_lines(axis: str) -> Column:
        quantiles = F.percentile_approx(f"{axis}_min", probabilities, 1_000)
        return F.array_distinct(
            F.filter(quantiles, lambda _, index: (index + 1) % stride == 0)
        ).alias(f"{axis}_lines")

    return (
        SkewAwareLookup(materialize(grid_sizes_df), [group_col])
        .join(boxes_df)
        .groupBy(group_col, "cells")
        .agg(compute_grid_lines("x"), compute_grid_lines("y"))
    )


def _cell_index(bound_col: str) -> Column:
    grid_lines = F.coalesce(f"{bound_col[0]}_lines", F.array())
    return F.size(F.filter(grid_lines, lambda line: line <= F.col(bound_col))).alias(
        bound_col
    )
