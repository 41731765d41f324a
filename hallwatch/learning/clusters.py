"""K-means clustering of hourly sensor means into the site's typical climate states.

Centroids are initialized from equal-sized temperature buckets, the baseline one would define by hand. No
iteration increases the cost, so the fit is never worse than that baseline. MLlib's `KMeans` does not accept
initial centroids, hence the custom loop: one aggregation per iteration, collecting one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.measures import has_valid_measures
from hallwatch.functions.times import SECONDS_PER_HOUR, period_start
from hallwatch.operators.ordered import OrderedRows, WindowFrame, row_count
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize, new_scratch_path

Point = tuple[float, float]

_FEATURE_COLUMNS = ("t_mean", "h_mean")
_CONVERGENCE_TOLERANCE = 0.02


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(has_valid_measures())
        .groupBy(
            "sensor_id",
            period_start("event_time", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(F.avg("temperature").alias("t_mean"), F.avg("humidity").alias("h_mean"))
    )


def assign_clusters(
    points: DataFrame, cluster_count: int = 5, most_steps: int = 1000
) -> DataFrame:
    """Run k-means with both features scaled to unit variance and add a `cluster_id` column.

    Converges when no cluster is empty and the fraction of points that would be reassigned is at most
    `_CONVERGENCE_TOLERANCE`. Returns fewer than `cluster_count` clusters only if there are fewer distinct
    points. Raises `RuntimeError` if it does not converge within `most_steps` iterations.
    """
    points = materialize(points)
    weights = _compute_feature_weights(points)
    centroids = _init_centroids_by_temperature(points, cluster_count)
    if not centroids:
        return points.withColumn("cluster_id", F.lit(0))
    # The cluster assignment that produced the current `centroids`, if any.
    assignment = None
    for _ in range(most_steps):
        nearest = _nearest_centroid(centroids, weights)
        is_reassigned = (
            F.lit(True) if assignment is None else nearest["id"] != assignment
        )
        count_aggs = [
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("strays"),
        ]
        clusters = sorted(
            points.groupBy(nearest["id"].alias("id"))
            .agg(*_feature_means(), *count_aggs)
            .collect()
        )
        if sum(cluster.strays for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return points.withColumn("cluster_id", assignment)
        replacement = (
            _find_replacement_centroid(points, nearest)
            if len(clusters) < cluster_count
            else []
        )
        assignment = (
            nearest["id"]
            if len(clusters) == len(centroids) and not replacement
            else None
        )
        centroids = [
            (cluster.t_mean, cluster.h_mean) for cluster in clusters
        ] + replacement
    raise RuntimeError(f"the clusters have not settled after {most_steps} steps")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's centroid, in degrees and percent, and its row count."""
    return clustered.groupBy("cluster_id").agg(
        *_feature_means(), F.count("*").alias("row_count")
    )


def _feature_means() -> list[Column]:
    return [F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS]


def _compute_feature_weights(points: DataFrame) -> Point:
    """Compute inverse-variance weights. A constant feature gets weight 0."""
    weights = [
        F.when(
            F.min(feature) < F.max(feature), F.try_divide(F.lit(1), F.var_pop(feature))
        )
        for feature in _FEATURE_COLUMNS
    ]
    return tuple(weight or 0.0 for weight in points.agg(*weights).collect()[0])


def _init_centroids_by_temperature(
    points: DataFrame, cluster_count: int
) -> list[Point]:
    by_temperature = OrderedRows.of(points, [], ["t_mean", "sensor_id", "hour_start"])
    ranked = by_temperature.scan(
        rank=row_count(WindowFrame.BEFORE), size=row_count(WindowFrame.ALL)
    ).result()
    buckets = ranked.groupBy(
        F.expr(f"rank * {cluster_count} DIV size").alias("band")
    ).agg(*_feature_means())
    return sorted({(bucket.t_mean, bucket.h_mean) for bucket in buckets.collect()})


def _nearest_centroid(centroids: Sequence[Point], weights: Point) -> Column:
    """Return a struct of the weighted squared `distance` to the nearest centroid and that centroid's `id`."""
    candidates = []
    for index, centroid in enumerate(centroids):
        terms = zip(_FEATURE_COLUMNS, weights, centroid, strict=True)
        distance = sum(
            weight * (F.col(feature) - coordinate) ** 2
            for feature, weight, coordinate in terms
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(index).alias("id"))
        )
    return F.array_min(F.array(*candidates))


def _find_replacement_centroid(points: DataFrame, nearest: Column) -> list[Point]:
    """Reseed an empty cluster with the point furthest from its centroid, among clusters that can be split."""
    point = F.struct(*_FEATURE_COLUMNS)
    clusters = points.groupBy(nearest["id"]).agg(
        F.max(F.struct(nearest["distance"].alias("distance"), *_FEATURE_COLUMNS)).alias(
            "furthest"
        ),
        (F.min(point) < F.max(point)).alias("can_split"),
    )
    candidates = sorted(
        cluster.furthest for cluster in clusters.filter("can_split").collect()
    )
    return [(candidate.t_mean, candidate.h_mean) for candidate in candidates[-1:]]


def fit_climate_clusters(
    readings: DataFrame, centroids_path: str, cluster_count: int = 5
) -> DataFrame:
    """Cluster the hourly sensor means, write the centroids to `centroids_path` and return the clustered means."""
    clustered = assign_clusters(compute_hourly_means(readings), cluster_count)
    compute_centroids(clustered).write.parquet(centroids_path)
    return clustered


@job
def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly sensor means into five climate states, whose centroids help in choosing rule bands.

    Returns one row per sensor and hour, with its mean measures and cluster id. The centroids are written to shared
    storage.
    """
    return fit_climate_clusters(
        read_table(spark, data_dir, "readings"),
        new_scratch_path(spark, "climate-centres"),
    )
