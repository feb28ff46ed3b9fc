"""Deterministic 2-D k-means that is independent of row order and partitioning.

MLlib initialises its centroids by sampling partitions, so repartitioning the same customers would change their
clusters. This implementation initialises them from a coarse density grid instead.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.numbers import square

Centroid = tuple[float, float]

# The grid has at most 41 by 41 cells; out-of-range points are clamped to the border cells.
GRID_STEP = 0.25
GRID_EXTENT = 5.0
SEEDING_RESTARTS = 16
SEEDING_ITERATIONS = 40
CONVERGENCE_FRACTION = 0.002
# Floating-point sums depend on the order of addition; rounding hides the differences in the last bits.
_DECIMALS = 9
# Within this squared distance a point equals its centroid up to rounding, so it cannot seed a new cluster.
_SQUARED_DISTANCE_EPSILON = (10 * 10.0**-_DECIMALS) ** 2


def nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` from ``(x, y)`` to the nearest centroid and its ``cluster`` id."""
    candidates = (
        F.struct(
            (square(F.col("x") - x) + square(F.col("y") - y)).alias("distance"),
            F.lit(i).alias("cluster"),
        )
        for i, (x, y) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Fit up to ``k`` centroids to standardised ``(x, y)`` points, iterating until the assignments converge.

    Each iteration runs one aggregation over ``points``, so it should be cheap to rescan.
    """
    centroids = _init_centroids(points, k)
    prev_centroids = None
    while True:
        nearest = nearest_centroid(centroids)
        is_reassigned = (
            nearest["cluster"]
            != nearest_centroid(prev_centroids or centroids)["cluster"]
        )
        cluster_stats = (
            points.select(
                "x", "y", nearest.alias("nearest"), is_reassigned.alias("moved")
            )
            .groupBy("nearest.cluster")
            .agg(
                *_centroid_aggregates(),
                F.count_if("moved").alias("moved"),
                F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
            )
            .collect()
        )
        if not cluster_stats:
            return centroids
        means = [(row.x, row.y) for row in sorted(cluster_stats)]
        outlier = max(row.farthest for row in cluster_stats)
        num_reassigned = sum(row.moved for row in cluster_stats)
        num_points = sum(row.size for row in cluster_stats)
        if len(cluster_stats) < k and outlier.distance > _SQUARED_DISTANCE_EPSILON:
            active_centroids = [centroids[row.cluster] for row in sorted(cluster_stats)]
            centroids, prev_centroids = [
                *active_centroids,
                (outlier.x, outlier.y),
            ], None
        elif (
            prev_centroids and num_reassigned <= CONVERGENCE_FRACTION * num_points
        ) or len(set(means)) < len(means):
            return prev_centroids or centroids
        else:
            centroids, prev_centroids = means, centroids


def _centroid_aggregates() -> list[Column]:
    return [
        *(F.round(F.avg(axis), _DECIMALS).alias(axis) for axis in "xy"),
        F.count("*").alias("size"),
    ]


def _init_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Return the best centroids from several k-means++ runs over the grid cells, weighted by point count."""
    bins = [
        F.floor(
            F.greatest(F.least(axis, F.lit(GRID_EXTENT)), F.lit(-GRID_EXTENT))
            / GRID_STEP
        )
        for axis in "xy"
    ]
    cells = sorted(
        points.groupBy(*bins)
        .agg(*_centroid_aggregates())
        .select("x", "y", "size")
        .collect()
    )
    if len(cells) <= k:
        return [(x, y) for x, y, _ in cells] or [(0.0, 0.0)]
    grid = np.array(cells)
    rng = np.random.default_rng(0)
    runs = [
        _cluster_cells(grid[:, :2], grid[:, 2], k, rng) for _ in range(SEEDING_RESTARTS)
    ]
    return min(runs)[1]


def _cluster_cells(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Centroid]]:
    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * sq_distances(centroids).min(axis=1)
    for _ in range(SEEDING_ITERATIONS):
        labels = sq_distances(centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                coords[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return float(weights @ sq_distances(centroids).min(axis=1)), [
        (x, y) for x, y in centroids.tolist()
    ]
