"""A many-to-many equi-join that distributes hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.skew import SkewAwareLookup, join_on_keys
from hallwatch.session import TILE_ROWS, get_shuffle_partitions
from hallwatch.storage import materialize


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Inner join on `keys` and `condition`. Both sides are read twice.

    A key's cost is the product of its two row counts, which adaptive query execution cannot detect from input
    size. Each side of a hot key is therefore salted into buckets (strips) of `spark.hallwatch.tileRows` rows, and
    each pair of left and right buckets (a tile) gets its own join key. Every match falls in exactly one tile.
    """
    spark = left_df.sparkSession
    is_left = F.col("_is_left")
    tagged_keys_df = left_df.select(*keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    bucket_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.ceil(F.count_if(is_left) / TILE_ROWS.of(spark)).alias("_left_strips"),
        F.ceil(F.count_if(~is_left) / TILE_ROWS.of(spark)).alias("_right_strips"),
    )
    hot_keys_df = materialize(
        bucket_counts_df.filter("_left_strips * _right_strips > 1")
    )
    if hot_keys_df.isEmpty():
        return join_on_keys(left_df, right_df.hint("merge"), keys, condition)

    lookup = SkewAwareLookup(hot_keys_df, keys)
    tile_keys = [*keys, "_left_strip", "_right_strip"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.coalesce(f"_{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            lookup.join(df, how="left")
            .withColumn(
                f"_{this_side}_strip", F.pmod(F.xxhash64(*df.columns), num_buckets)
            )
            .withColumn(
                f"_{other_side}_strip",
                F.explode(F.sequence(F.lit(0), num_other_buckets - 1)),
            )
            .drop("_left_strips", "_right_strips")
            .repartition(get_shuffle_partitions(spark), *tile_keys)
        )

    joined_df = join_on_keys(
        assign_tiles(left_df, "left", "right"),
        assign_tiles(right_df, "right", "left").hint("merge"),
        tile_keys,
        condition,
    )
    return joined_df.drop("_left_strip", "_right_strip")
