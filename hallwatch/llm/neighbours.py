"""Approximate nearest neighbour search by cosine similarity, using multiple shifted Hilbert curves.

Identical vectors are deduplicated into one point. Spark range-partitions and sorts the points by their key on each
curve, giving every point one position per curve. A query's candidates are the points within a window around its
positions; the top hits from each window are merged and ranked by exact cosine similarity. The window is calibrated
as the smallest that reaches the target recall on a sample of queries with brute-force ground truth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.llm.frames import (
    SERIAL_BITS,
    RollingCheckpoint,
    bounded_sample,
    stash,
    with_salt,
)
from hallwatch.llm.hilbert import HilbertCurves
from hallwatch.llm.sharing import share

_POINTS_PER_SLAB = 2048
_SLABS_PER_BAND = 32
_PRODUCTS_PER_BLOCK = 1 << 19
_PAIRS_PER_BLOCK = 1 << 13
# Exceeds the rounding error of a matrix multiplication, whose last digits depend on how it is blocked.
_ROUNDING_TOLERANCE = 1e-12
# Vectors are identified by a 128-bit hash, because grouping by an array of floats is slow.
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_RESULT_TYPES = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the search `window` (positions on each side) and the `recall` measured for it."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: int = 16,
    target_recall: float = 0.96,
    sample_rows: int = 4096,
    trial_queries: int = 256,
    seed: int = 0,
    curves_per_pass: int = 4,
) -> SearchResult:
    """Find each query's approximate `k` nearest `vectors`: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own ID, and ties go to the smaller ID.
    Scores are exact in double precision. The curves are fitted on at most `sample_rows` vectors and the window is
    calibrated on at most `trial_queries` queries, but every vector is indexed. Each curve shuffles a copy of the
    vectors, so `curves_per_pass` bounds disk usage and recomputation after executor loss. It never affects the result.

    Rows are dropped if the ID is null or the vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows with the same ID are treated as one, using their highest cosine similarity.
    Extra columns are ignored, and the result is empty if there are no vectors or no queries.
    """
    if min(k, curves, curves_per_pass) < 1:
        raise ValueError("k, curves and curves_per_pass must be positive")
    vectors = _prepare_vectors(vectors)
    queries = with_salt(_prepare_vectors(queries), "id")
    checkpoint = RollingCheckpoint("points")
    points = checkpoint.stash(_deduplicate_vectors(vectors, queries, k))
    num_points, num_queries, num_candidates, dimensions = points.agg(
        F.count("*"),
        F.count_if(_is_query()),
        F.count_if(_is_candidate()),
        F.max(F.size("vector")),
    ).first()
    if not num_queries or not num_candidates:
        null_columns = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in _RESULT_TYPES.items()
        ]
        return SearchResult(points.select(*null_columns).limit(0), 0, 1.0)

    sample = bounded_sample(
        points.select("vector"), "vector", num_points, sample_rows
    ).toArrow()
    hilbert = HilbertCurves.fit(
        _normalise_rows(_to_scaled_matrix(sample["vector"], dimensions)), curves, seed
    )
    points = checkpoint.stash(
        points.join(_positions(points, hilbert, num_points, dimensions), "point")
    )
    trials = bounded_sample(
        points.filter(_is_query()).select("point", "vector"),
        "vector",
        num_queries,
        trial_queries,
    )
    distances = _min_curve_distances(
        _find_exact_neighbours(points, trials.toArrow(), k, dimensions), points
    )
    window = max(int(np.quantile(distances, target_recall, method="higher")), k + 1)

    def run_search_pass(first_curve: int) -> DataFrame:
        pass_points = points.withColumn(
            "positions", F.slice("positions", first_curve + 1, curves_per_pass)
        )
        hits = _search_windows(
            pass_points, window, num_points, k, dimensions
        ).withColumn("vec_id", F.explode("ids"))
        return stash(_top_k_distinct_hits(hits, "point", "vec_id", k + 1), "hits")

    all_hits = reduce(
        DataFrame.unionByName, map(run_search_pass, range(0, curves, curves_per_pass))
    )
    top_hits = _top_k_distinct_hits(all_hits, "point", "vec_id", k + 1)
    hit_lists = top_hits.groupBy("point").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("found")
    )
    salted_hits = (
        points.filter(_is_query())
        .join(hit_lists, "point")
        .select(*_DIGEST_COLUMNS, "found", F.explode("lanes").alias("lane"))
    )
    matches = queries.join(salted_hits, [*_DIGEST_COLUMNS, "lane"]).select(
        F.col("id").alias("query_id"), F.inline("found")
    )
    ranked = _top_k_distinct_hits(
        matches.filter("vec_id != query_id"), "query_id", "vec_id", k
    )
    return SearchResult(
        ranked.select(*_RESULT_TYPES), window, float(np.mean(distances <= window))
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and an element is null.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    infinity = F.lit(inf).cast("float")
    is_valid = (
        F.isnotnull("id")
        & (max_abs > 0)
        & (max_abs < infinity)
        & ~F.array_contains("vector", infinity)
    )
    valid_rows = rows.select(
        F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    ).filter(is_valid)
    return valid_rows.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )


def _is_query() -> Column:
    return F.size("lanes") > 0


def _is_candidate() -> Column:
    return F.size("ids") > 0


def _deduplicate_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return one `point` per distinct vector, with its `ids` and the salts (`lanes`) of queries for that vector.

    Ties go to the smaller ID and a query excludes at most one ID, so only the k + 1 smallest can ever be returned.
    """
    vector = F.first("vector").alias("vector")
    query_points = queries.groupBy(*_DIGEST_COLUMNS).agg(
        vector, F.collect_set("lane").alias("lanes")
    )
    # The aggregated query row has a null ID, so it sorts first and takes up one extra rank.
    id_rank = F.dense_rank().over(Window.partitionBy(*_DIGEST_COLUMNS).orderBy("id"))
    top_rows = (
        vectors.unionByName(query_points, allowMissingColumns=True)
        .withColumn("place", id_rank)
        .filter(f"place <= {k + 2}")
    )
    ids = F.sort_array(F.collect_set("id")).alias("ids")
    salts = F.flatten(F.collect_list("lanes")).alias("lanes")
    return (
        top_rows.groupBy(*_DIGEST_COLUMNS)
        .agg(vector, ids, salts)
        .withColumn("point", F.monotonically_increasing_id())
    )


def _positions(
    points: DataFrame, hilbert: HilbertCurves, num_points: int, dimensions: int
) -> DataFrame:
    """Return each `point`'s 0-based `positions`, one per curve. Ties on the Hilbert key are broken by hash."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                hilbert.keys(
                    _normalise_rows(_to_scaled_matrix(batch["vector"], dimensions))
                )
            ):
                curve_ids = np.full(len(keys), curve)
                yield pa.record_batch(
                    {
                        "curve": curve_ids,
                        "key": keys,
                        "tie": batch["tie"],
                        "point": batch["point"],
                    }
                )

    sort_columns = ("curve", "key", "tie")
    keyed = points.select("point", "vector", F.col(_DIGEST_COLUMNS[0]).alias("tie"))
    keyed = keyed.mapInArrow(
        compute_keys, "curve BIGINT, key BIGINT, tie BIGINT, point BIGINT"
    )
    ordered = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    entries = stash(
        ordered.select(
            "curve", "point", F.monotonically_increasing_id().alias("serial")
        ),
        "curves",
    )
    entries = entries.withColumn("range", F.shiftright("serial", SERIAL_BITS))
    # One offset per partition converts partition-local row numbers into global row numbers.
    offset = (
        F.sum("count").over(Window.orderBy("range"))
        - F.col("count")
        - F.shiftleft("range", SERIAL_BITS)
    )
    partition_offsets = (
        entries.groupBy("range").count().select("range", offset.alias("shift"))
    )
    row_numbers = F.sort_array(F.collect_list(F.col("serial") + F.col("shift")))
    positions = F.transform(
        row_numbers, lambda row_number: row_number % num_points
    ).alias("positions")
    return (
        entries.join(F.broadcast(partition_offsets), "range")
        .groupBy("point")
        .agg(positions)
    )


def _find_exact_neighbours(
    points: DataFrame, query_sample: pa.Table, k: int, dimensions: int
) -> list[tuple[int, int]]:
    """Pair each sampled query point with its `k` nearest other points, found by brute force."""
    shared_queries = share(points.sparkSession, query_sample)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared_queries()
        for batch in map(pa.table, batches):
            rows, columns, scores = _find_top_k(queries, batch, k + 1, dimensions)
            hits = (
                batch.select(["point", "ids"])
                .take(columns)
                .append_column("asker", queries["point"].take(rows))
            )
            yield from hits.append_column("score", pa.array(scores)).to_batches()

    candidates = points.filter(_is_candidate()).select("point", "ids", "vector")
    hits = candidates.mapInArrow(
        scan_partition, "point BIGINT, ids ARRAY<BIGINT>, asker BIGINT, score DOUBLE"
    )
    return (
        _rank_hits(hits.filter("point != asker"), "asker", "ids", k)
        .select("asker", "point")
        .collect()
    )


def _min_curve_distances(pairs: list[tuple[int, int]], points: DataFrame) -> np.ndarray:
    """Return the minimum distance in positions, across all curves, between the two points of each pair."""
    if not pairs:
        return np.zeros(1)
    ids = np.unique(pairs)
    ids_df = F.broadcast(points.sparkSession.createDataFrame(pa.table({"point": ids})))
    lookup = (
        points.select("point", "positions")
        .join(ids_df, "point")
        .toArrow()
        .sort_by("point")
    )
    pair_positions = (
        pc.list_flatten(lookup["positions"])
        .to_numpy()
        .reshape(len(ids), -1)[np.searchsorted(ids, pairs)]
    )
    return np.abs(pair_positions[:, 0] - pair_positions[:, 1]).min(axis=1)


def _search_windows(
    points: DataFrame, window: int, num_points: int, k: int, dimensions: int
) -> DataFrame:
    """Return the top `ids` and their `score` for each query `point`, from every curve segment within its window.

    Candidates are bucketed by position into slabs, and queries into wider bands. Each cogroup pairs one slab with one
    band, so both sides stay bounded regardless of window size or data skew.
    """
    band_size = _POINTS_PER_SLAB * _SLABS_PER_BAND

    def assign_tiles(
        predicate: Column,
        id_column: str,
        own_bucket: tuple[str, int],
        other_bucket: tuple[str, int],
    ) -> DataFrame:
        rows = points.filter(predicate).select(
            id_column, "vector", F.posexplode("positions").alias("curve", "position")
        )
        position = F.col("position")
        bounds = F.greatest(position - window, F.lit(0)), F.least(
            position + window, F.lit(num_points - 1)
        )
        rows = rows.withColumn(
            other_bucket[0],
            F.explode(F.sequence(*(F.floor(x / other_bucket[1]) for x in bounds))),
        )
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous self-join references.
        return rows.toDF(*rows.columns).withColumn(
            own_bucket[0], F.floor(position / own_bucket[1])
        )

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows, columns, scores = _find_top_k(
            queries, candidates, k + 1, dimensions, window
        )
        return pa.table(
            {
                "point": queries["point"].take(rows),
                "ids": candidates["ids"].take(columns),
                "score": scores,
            }
        )

    slab = ("slab", _POINTS_PER_SLAB)
    band = ("band", band_size)
    tile_keys = ("curve", "slab", "band")
    query_df = assign_tiles(_is_query(), "point", band, slab)
    candidate_df = assign_tiles(_is_candidate(), "ids", slab, band)
    cogrouped = query_df.groupBy(*tile_keys).cogroup(candidate_df.groupBy(*tile_keys))
    return cogrouped.applyInArrow(
        rerank, "point BIGINT, ids ARRAY<BIGINT>, score DOUBLE"
    )


def _rank_hits(
    hits: DataFrame, query_column: str, candidate_column: str, count: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_column).orderBy(F.desc("score"), candidate_column)
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= count)


def _top_k_distinct_hits(
    hits: DataFrame, query_column: str, candidate_column: str, count: int
) -> DataFrame:
    distinct = (
        hits.repartition(query_column)
        .groupBy(query_column, candidate_column)
        .agg(F.max("score").alias("score"))
    )
    return _rank_hits(distinct, query_column, candidate_column, count)


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack the vectors as rows, each scaled by a power of two to keep cosines exact and avoid overflow in squares."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row, so that a pair's score does not depend on how it is batched."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _find_top_k(
    query_table: pa.Table,
    candidate_table: pa.Table,
    count: int,
    dimensions: int,
    window: int | None = None,
) -> list[np.ndarray]:
    """Return row indices into both tables and cosines for each query's top `count` hits, within `window` if given."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not len(query_table) or not len(candidate_table):
        return list(results[0])
    queries = _to_scaled_matrix(query_table["vector"], dimensions)
    candidates = _to_scaled_matrix(candidate_table["vector"], dimensions)
    unit_candidates = _normalise_rows(candidates)
    min_ids = pc.list_element(candidate_table["ids"], 0).to_numpy()
    step = max(_PRODUCTS_PER_BLOCK // len(candidates), 1)
    kth = -min(count, len(candidates))
    for start in range(0, len(queries), step):
        block = queries[start : start + step]
        similarities = _normalise_rows(block) @ unit_candidates.T
        if window is not None:
            offsets = (
                query_table["position"][start : start + step].to_numpy()[:, None]
                - candidate_table["position"].to_numpy()
            )
            similarities[np.abs(offsets) > window] = -np.inf
        rows, columns = np.nonzero(
            similarities
            > np.partition(similarities, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        chunks = np.array_split(np.arange(len(rows)), len(rows) // _PAIRS_PER_BLOCK + 1)
        scores = np.concatenate(
            [
                _cosine_similarities(block[rows[chunk]], candidates[columns[chunk]])
                for chunk in chunks
            ]
        )
        order = np.lexsort((min_ids[columns], -scores, rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        results.append(
            (start + rows[top_indices], columns[top_indices], scores[top_indices])
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]
