"""Thermal zones: connected components of the sensors on a floor, where edges link sensors with similar readings.

Only sensors that are close in temperature in the same minute are paired. On a floor with many sensors that is
still too many pairs, but most are redundant: an edge within an already connected zone does not change the
result. Each sensor on such a floor is therefore first compared with its nearest neighbours, which clusters most
of the floor into a few seed zones. After that, only sensors from different seed zones are compared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import round_to_tenth
from hallwatch.operators.components import connected_components
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.series import minute_means
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.tiles import tiled_join
from hallwatch.session import TILE_ROWS
from hallwatch.sources.tables import create_empty_df, read_table
from hallwatch.storage import materialize

_PAIR_KEYS = ["floor_id", "node", "peer"]
_BAND_KEYS = ["floor_id", "minute", "band"]
_SEED_SCHEMA = "floor_id BIGINT, node STRING, root STRING"
_NEIGHBOUR_PERIOD_MINUTES = 15


@dataclass(frozen=True)
class SimilarityCriteria:
    """Two sensors are similar if they share at least `least_minutes` and are within `tenths` in half or more of them."""

    least_minutes: int = 5
    tenths: int = 5

    def holds(self) -> Column:
        """Return the similarity predicate over a pair's `shared` and `close` minute counts."""
        return (F.col("shared") >= self.least_minutes) & (
            2 * F.col("close") >= F.col("shared")
        )


def assign_zones(
    readings: DataFrame,
    sensors: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
) -> DataFrame:
    """Return each registered sensor's zone id (the smallest sensor id in the zone) and zone size."""
    sensor_floors_df = sensors.filter("floor_id IS NOT NULL").select(
        "sensor_id", "floor_id"
    )
    tenths = F.rint(10 * round_to_tenth("t_mean")).cast("int").alias("tenths")
    means_df = minute_means(readings).join(sensor_floors_df, "sensor_id")
    means_df = materialize(
        means_df.select("floor_id", F.col("sensor_id").alias("node"), "minute", tenths)
    )

    seeds_df = _build_seed_zones(means_df, sensor_floors_df, criteria)
    edges_df = (
        _with_shared_minutes(
            _find_candidate_pairs(means_df, seeds_df, criteria), means_df
        )
        .filter(criteria.holds())
        .select(*_PAIR_KEYS)
    )
    components_df = connected_components(
        edges_df.union(seeds_df.select("floor_id", "node", "root")), "floor_id"
    )
    members_df = sensors.join(
        components_df.withColumnRenamed("node", "sensor_id"), "sensor_id", "left"
    )
    members_df = materialize(
        members_df.select("sensor_id", F.coalesce("root", "sensor_id").alias("zone_id"))
    )
    return SkewAwareLookup(
        members_df.groupBy("zone_id").agg(F.count("*").alias("zone_size")), ["zone_id"]
    ).join(members_df)


def _filter_similar_pairs(
    pairs_df: DataFrame, means_df: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return the pairs that meet `criteria` over all their shared minutes. `pairs_df` must have no duplicates."""
    series_df = means_df.select("node", "minute", "tenths")
    is_close = F.abs(F.col("tenths") - F.col("peer_tenths")) <= criteria.tenths
    return (
        pairs_df.join(series_df, "node")
        .join(series_df.toDF("peer", "minute", "peer_tenths"), ["peer", "minute"])
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("shared"), F.count_if(is_close).alias("close"))
        .filter(criteria.holds())
        .select(*_PAIR_KEYS)
    )


def _with_shared_minutes(pairs_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add `shared`, the number of minutes in which both sensors reported, computed from presence bitmasks."""
    masks = means_df.groupBy("node", F.shiftright("minute", 6).alias("block"))
    masks = materialize(
        masks.agg(F.expr("bit_or(shiftleft(1L, int(minute & 63)))").alias("mask"))
    )
    node_masks_df = SkewAwareLookup(masks, ["node"]).join(materialize(pairs_df))
    pair_masks_df = SkewAwareLookup(
        masks.toDF("peer", "block", "peer_mask"), ["peer", "block"]
    ).join(node_masks_df)
    return pair_masks_df.groupBy(*pairs_df.columns).agg(
        F.expr("sum(bit_count(mask & peer_mask))").alias("shared")
    )


def _build_seed_zones(
    means_df: DataFrame, sensor_floors_df: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Build seed zones by linking similar nearest neighbours on floors with more than `TILE_ROWS` sensors."""
    spark = means_df.sparkSession
    large_floors_df = (
        sensor_floors_df.groupBy("floor_id")
        .count()
        .filter(F.col("count") > TILE_ROWS.of(spark))
        .select("floor_id")
    )
    if large_floors_df.isEmpty():
        return create_empty_df(spark, _SEED_SCHEMA)
    levels_df = (
        SkewAwareLookup(large_floors_df, ["floor_id"])
        .join(means_df, how="left_semi")
        .groupBy(
            "floor_id",
            F.floor(F.col("minute") / _NEIGHBOUR_PERIOD_MINUTES).alias("period"),
            "node",
        )
        .agg(F.avg("tenths").alias("level"))
    )
    by_level = OrderedRows.of(
        materialize(levels_df), ["floor_id", "period"], ["level", "node"]
    )
    neighbours_df = (
        by_level.scan(peer=nearest_non_null("node", WindowFrame.BEFORE))
        .result()
        .select(*_PAIR_KEYS)
        .distinct()
    )
    components_df = connected_components(
        _filter_similar_pairs(neighbours_df, means_df, criteria), "floor_id"
    )
    return materialize(
        components_df.join(
            sensor_floors_df.withColumnRenamed("sensor_id", "node"), "node"
        )
    )


def _find_candidate_pairs(
    means_df: DataFrame, seeds_df: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return the distinct pairs from different seed zones that are `close` in enough minutes to qualify as edges.

    In each minute, two sensors are matched in the temperature band of the cooler one. Members of the band's most
    common zone are left off the probe side: all their matches are in other zones, so those sensors find the pair.
    """
    tenths = F.col("tenths")
    band_width = criteria.tenths + 1
    bands = F.sequence(
        F.floor((tenths - criteria.tenths) / band_width), F.floor(tenths / band_width)
    )
    members_df = means_df.join(seeds_df.drop("floor_id"), "node", "left").withColumn(
        "band", F.explode(bands)
    )
    zone_counts_df = (
        members_df.filter("root IS NOT NULL").groupBy(*_BAND_KEYS, "root").count()
    )
    main_zones_df = materialize(
        zone_counts_df.groupBy(*_BAND_KEYS).agg(
            F.max(F.struct("count", "root"))["root"].alias("main")
        )
    )
    zone_cols = {
        "in_main": F.expr("(root = main) IS TRUE"),
        "root": F.coalesce("root", "node"),
    }
    members_df = (
        SkewAwareLookup(main_zones_df, _BAND_KEYS)
        .join(members_df, how="left")
        .withColumns(zone_cols)
        .drop("main")
    )

    probes_df = members_df.filter("NOT in_main").drop("in_main")
    peers_df = members_df.withColumnsRenamed(
        {"node": "peer", "tenths": "peer_tenths", "root": "peer_root"}
    )
    is_new_pair = F.expr("root != peer_root AND (in_main OR node < peer)")
    is_close = F.abs(tenths - F.col("peer_tenths")) <= criteria.tenths
    is_cooler_band = F.floor(F.least(tenths, "peer_tenths") / band_width) == F.col(
        "band"
    )
    matches_df = tiled_join(
        probes_df, peers_df, _BAND_KEYS, is_new_pair & is_close & is_cooler_band
    )
    by_pair = matches_df.groupBy(
        "floor_id",
        F.least("node", "peer").alias("node"),
        F.greatest("node", "peer").alias("peer"),
    )
    return by_pair.agg(F.count("*").alias("close")).filter(
        2 * F.col("close") >= criteria.least_minutes
    )


@job
def thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each floor's sensors by temperature similarity, so that one can serve as a fallback for another.

    Returns one row per registered sensor, with its zone's smallest sensor id and size. An isolated sensor is its own zone.
    """
    return assign_zones(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
