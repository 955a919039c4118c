"""Deterministic k-means for low-dimensional, standardised features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from harvane.functions.columns import clamp, make_struct

# Coordinates are summed as fixed-point integers so that means do not depend on row order.
_FIXED_POINT_SCALE = 10**6

# The initialisation grid has cells 0.25 standard deviations wide and spans -4 to +4.
_CELLS_PER_UNIT = 4
_MAX_CELL_INDEX = 16

_NUM_RESTARTS = 24

# The fit has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-4


def with_cluster(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add each point's cluster ID, from 1 to `k`. `points` is read once per iteration.

    MLlib's k-means results depend on partitioning, and every restart requires full scans. Here
    the points are first aggregated on a coarse grid (at most 33 cells per dimension), where
    restarts are cheap. Lloyd's algorithm then refines the best centroids over all points, usually
    in only a few passes. Raises ArithmeticError if it does not converge within `max_iterations`.
    """
    scaled_means = [
        F.sum(F.round(col(c) * _FIXED_POINT_SCALE).cast("long")) / count("*")
        for c in feature_cols
    ]
    mean = array(
        *(scaled_mean / _FIXED_POINT_SCALE for scaled_mean in scaled_means)
    ).alias("mean")
    cells = points.groupBy(*map(_grid_cell, feature_cols)).agg(
        mean, count("*").alias("weight")
    )
    centroids = _fit_initial_centroids(
        sorted(cells.select("mean", "weight").collect()), k
    )
    if not centroids:
        return points.withColumn(output_col, lit(1))

    for _ in range(max_iterations):
        distance_and_point = struct(
            "nearest.distance", array(*feature_cols).alias("point")
        )
        clusters = (
            points.withColumn("nearest", _nearest_centroid(feature_cols, centroids))
            .groupBy("nearest.cluster")
            .agg(mean, F.max(distance_and_point).alias("farthest"))
            .collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        max_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if (
            len(new_centroids) < k
            and max_distance > len(feature_cols) / _FIXED_POINT_SCALE**2
        ):
            new_centroids.append(
                [
                    round(value * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
                    for value in farthest_point
                ]
            )
        previous = centroids
        centroids = sorted(new_centroids)
        if len(previous) == len(centroids) and np.allclose(
            previous, centroids, 0, _CONVERGENCE_TOLERANCE
        ):
            return points.withColumn(
                output_col, _nearest_centroid(feature_cols, centroids)["cluster"]
            )
    raise ArithmeticError(f"The clusters did not settle in {max_iterations} iterations")


def _grid_cell(coordinate: str) -> Column:
    return clamp(
        F.round(col(coordinate) * _CELLS_PER_UNIT).cast("long"), _MAX_CELL_INDEX
    )


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: list[list[float]]
) -> Column:
    """Return `struct<distance, cluster>` for the nearest centroid, using squared distance."""

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        distance = sum(
            (col(c) - value) ** 2 for c, value in zip(feature_cols, centroid)
        )
        return make_struct(distance=distance, cluster=lit(cluster_id))

    return array_min(
        array(*(build_candidate(*entry) for entry in enumerate(centroids, start=1)))
    )


def _fit_initial_centroids(
    cells: list[tuple[list[float], int]], k: int
) -> list[list[float]]:
    """Run weighted k-means++ on the grid cells and return the best run's centroids, sorted."""
    if len(cells) <= k:
        return [mean for mean, _ in cells]
    means, weights = (np.array(column, dtype=float) for column in zip(*cells))
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[list[float]]]:
        centroids = np.empty((0, means.shape[1]))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        cost = np.inf
        while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
            cost = new_cost
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ means / member_weights.sum(axis=1, keepdims=True)
            )
        return cost, sorted(centroids.tolist())

    return min(run_kmeans() for _ in range(_NUM_RESTARTS))[1]
