"""Connected components over 64-bit node IDs, using per-partition contraction and pointer jumping across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.batches import rebatch_by_key
from hallwatch.llm.frames import RollingCheckpoint

EDGE_SCHEMA = "node BIGINT, peer BIGINT"
_MAX_EDGES_IN_MEMORY = 1 << 20


class UnionFind:
    """Vectorised union-find over a fixed set of nodes. The root of each tree is its smallest node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._numbers[left]
        right = self._numbers[right]
        roots = self._roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self._roots = roots

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        non_root = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {"node": self._nodes[non_root], "peer": self._nodes[self._roots[non_root]]}
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    Edges must point from `node` to a smaller `peer`. The algorithm follows Kiveris et al., 2014, so the number of
    iterations is logarithmic in component size. Edges are only grouped by their larger endpoint. Edges pointing to
    the same root meet in a join of two materialised tables, where Spark can split skewed partitions.
    """
    edge_checkpoint = RollingCheckpoint("links")
    parent_checkpoint = RollingCheckpoint("onward-links")
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = edge_checkpoint.stash(
            edges_by_node.mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("peer", "root")
        parents = parent_checkpoint.stash(
            edges.groupBy(F.col("node").alias("via")).agg(F.min("peer").alias("beyond"))
        )
        joined = edges.join(parents, F.col("peer") == F.col("via"), "left")
        edges = joined.select("node", F.coalesce("beyond", "peer").alias("peer"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["node"], _MAX_EDGES_IN_MEMORY):
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["peer"].to_numpy()])
        )
        union_find.unite(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every `node` has exactly one edge and never appears as a `peer`."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "peer", F.lit(False)).alias(
            "end", "is_upper"
        )
    )
    return (
        endpoints.groupBy("end")
        .agg((F.bool_or("is_upper") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
