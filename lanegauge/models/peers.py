"""K-means clustering of lanes into peer groups by volume, distance, load and price.

K-means is implemented with aggregations because MLlib's initialisation depends on how the rows are
partitioned, and MLlib fails when there are fewer distinct points than clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    log,
    max_by,
    stddev_pop,
    struct,
    width_bucket,
)

from lanegauge.cluster import materialize
from lanegauge.operators.lanes import aggregate_shipments

_FEATURES = ["trips", "mean_km", "density", "rate"]
_SCALED_FEATURES = [f"scaled_{feature}" for feature in _FEATURES]
_MIN_STDDEV = 1e-12

# Initialisation histogram: half-width in standard deviations, and number of bins per feature.
_HISTOGRAM_BOUND = 4.0
_HISTOGRAM_BINS = 12
_NUM_RESTARTS = 20
_ITERATIONS_PER_RESTART = 25

_Centroid = Sequence[float]


def cluster_lanes(
    shipments: DataFrame, num_clusters: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Cluster lanes on the standardised logarithms of their four features.

    Lloyd's algorithm stops once the fraction of lanes that would be reassigned to another cluster
    is at most ``tolerance``. The result is deterministic for a given set of lanes.
    """
    totals = aggregate_shipments(shipments, ["lane"]).filter("trips > 0 AND kg > 0")
    lanes = materialize(totals.select("lane", *_FEATURES))
    log_features = [log(feature) for feature in _FEATURES]
    lane_count, means, stddevs = lanes.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).collect()[0]
    if not lane_count:
        return lanes.withColumn("peer_group", lit(0))
    points = lanes.withColumns(
        dict(zip(_SCALED_FEATURES, map(_standardise, log_features, means, stddevs)))
    )

    centroids = _add_farthest_centroids(
        points, _init_centroids(points, num_clusters), num_clusters
    )
    assignment = lit(-1)
    while True:
        nearest = _nearest_centroid(centroids)
        cluster_stats = points.groupBy(nearest).agg(
            _mean_feature_vector(), count_if(nearest != assignment)
        )
        _, cluster_means, reassigned_counts = zip(*sorted(cluster_stats.collect()))
        if sum(reassigned_counts) <= tolerance * lane_count:
            return points.select(*lanes.columns, assignment.alias("peer_group"))
        # Reject any assignment that leaves a cluster empty, and reinitialise that centroid.
        assignment = nearest if len(cluster_means) == len(centroids) else lit(-1)
        centroids = _add_farthest_centroids(points, list(cluster_means), len(centroids))


def _init_centroids(points: DataFrame, num_clusters: int) -> list[_Centroid]:
    """Return the best centroids from multiple k-means restarts on a fixed-size histogram of lanes.

    A single run often converges to a poor local optimum, and each restart on the full dataset
    would take many passes.
    """
    bound = lit(_HISTOGRAM_BOUND)
    bins = [
        width_bucket(feature, -bound, bound, _HISTOGRAM_BINS)
        for feature in _SCALED_FEATURES
    ]
    histogram = points.groupBy(array(*bins)).agg(_mean_feature_vector(), count("*"))
    _, means, counts = map(np.array, zip(*sorted(histogram.collect())))
    rng = np.random.default_rng(0)
    num_centroids = min(num_clusters, len(means))
    candidates = [
        rng.choice(means, num_centroids, False, counts / counts.sum())
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        _run_weighted_kmeans(centroids, means, counts) for centroids in candidates
    )[1]


def _run_weighted_kmeans(
    centroids: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> tuple[float, list]:
    """Run Lloyd's algorithm on the histogram and return the cost and the centroids."""
    for _ in range(_ITERATIONS_PER_RESTART):
        distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        weights = (nearest == np.unique(nearest)[:, None]) * counts
        centroids = weights @ means / weights.sum(axis=1, keepdims=True)
    return round(counts @ distances.min(axis=1) / counts.sum(), 9), sorted(
        centroids.tolist()
    )


def _add_farthest_centroids(
    points: DataFrame, centroids: list[_Centroid], num_clusters: int
) -> list[_Centroid]:
    """Add centroids farthest-first, up to ``num_clusters`` or until every lane coincides with one."""
    while len(centroids) < num_clusters:
        distance = array_min(_squared_distances(centroids))
        candidates = points.filter(distance > _MIN_STDDEV**2)
        farthest = candidates.agg(
            max_by(array(*_SCALED_FEATURES), struct(distance, "lane"))
        ).collect()[0][0]
        if farthest is None:
            break
        centroids = [*centroids, farthest]
    return centroids


def _nearest_centroid(centroids: Sequence[_Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Sequence[_Centroid]) -> Column:
    def squared_distance(centroid: _Centroid) -> Column:
        return expr(
            " + ".join(
                f"pow({feature} - {coord!r}D, 2)"
                for feature, coord in zip(_SCALED_FEATURES, centroid)
            )
        )

    return array(*map(squared_distance, centroids))


def _mean_feature_vector() -> Column:
    return array(*map(avg, _SCALED_FEATURES))


def _standardise(value: Column, mean: float, deviation: float) -> Column:
    return (value - mean) / deviation if deviation > _MIN_STDDEV else lit(0.0)
