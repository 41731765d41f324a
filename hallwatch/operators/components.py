"""Connected components of a graph whose edges never cross group boundaries."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.workers import register_pickle_by_value
from hallwatch.session import HOT_KEY_ROWS
from hallwatch.storage import materialize

register_pickle_by_value(__name__)


def connected_components(links: DataFrame, group_col: str) -> DataFrame:
    """Return each endpoint of the `node` - `peer` edges as `node`, with the minimum node of its component as `root`.

    Groups with at most `spark.hallwatch.hotKeyRows` edges are resolved by union-find in a single pass. Larger groups
    use distributed star contraction, where the number of iterations is logarithmic in the group size.
    """
    links = materialize(links.select(group_col, "node", "peer").filter("node != peer"))
    group_sizes_df = links.groupBy(group_col).count()
    large_groups_df = materialize(
        group_sizes_df.filter(
            F.col("count") > HOT_KEY_ROWS.of(links.sparkSession)
        ).select(group_col)
    )
    if large_groups_df.isEmpty():
        return _union_find_per_group(links, group_col)
    lookup = SkewAwareLookup(large_groups_df, [group_col])
    contracted_df = _contract_to_stars(lookup.join(links, how="left_semi"))
    return _union_find_per_group(
        lookup.join(links, how="left_anti"), group_col
    ).unionByName(contracted_df)


def _union_find_per_group(links: DataFrame, group_col: str) -> DataFrame:
    node_type = links.schema["node"].dataType.simpleString()
    return links.groupBy(group_col).applyInArrow(
        _union_find, f"node {node_type}, root {node_type}"
    )


def _union_find(links: pa.Table) -> pa.Table:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(links["node"].to_pylist(), links["peer"].to_pylist(), strict=True):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    nodes = list(parent)
    node_type = links["node"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "root": pa.array(list(map(find_root, nodes)), node_type),
        }
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014). Edges point from larger to smaller nodes."""
    links = links.select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    while True:
        links = materialize(_small_star(materialize(_large_star(links))))
        if _is_star_forest(links):
            return links.union(
                links.select("peer", "peer").toDF("node", "peer").distinct()
            ).toDF("node", "root")


def _get_min_neighbors(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("peer").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbor_lookup = SkewAwareLookup(
        _get_min_neighbors(links).withColumnRenamed("node", "peer"), ["peer"]
    )
    return (
        min_neighbor_lookup.join(links, how="left")
        .select("node", F.coalesce("least", "peer").alias("peer"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    min_neighbors_df = _get_min_neighbors(links)
    other_neighbors_df = SkewAwareLookup(min_neighbors_df, ["node"]).join(
        links, F.col("peer") != F.col("least")
    )
    return (
        min_neighbors_df.union(other_neighbors_df.select("peer", "least"))
        .toDF("node", "peer")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints_df = links.select("node", F.lit(True).alias("is_leaf")).union(
        links.select("peer", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_leaf AND degree > 1").isEmpty()
