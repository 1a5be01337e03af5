"""K-means helpers: fit centroids on a bounded summary of the data and assign rows to them in SQL."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from kerbstone.functions.sql import literal
from kerbstone.operators.reshape import derive_columns

MAX_ITERATIONS = 300


def with_nearest_centre(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the zero-based index of the nearest centroid (``centre_no``) and the ``squared_distance`` to it."""

    def squared_distance_expr(centroid: list[float]) -> str:
        deltas = [
            f"({name} - {literal(value)})"
            for name, value in zip(columns, centroid, strict=True)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances_sql = ", ".join(map(squared_distance_expr, centroids.tolist()))
    return derive_columns(df, _distances=f"array({distances_sql})").selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances))) - 1 AS centre_no",
        "array_min(_distances) AS squared_distance",
    )


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int = 0
) -> np.ndarray:
    """Fit up to ``k`` centroids to distinct weighted points.

    Return the centroids of the best of ``restarts`` k-means++ runs, sorted by descending cluster weight.
    """
    rng = np.random.default_rng(seed)
    runs = [
        _refine_centroids(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(restarts)
    ]
    best_centroids = min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )
    cluster_weights = np.bincount(
        _squared_distances(points, best_centroids).argmin(axis=1),
        weights,
        len(best_centroids),
    )
    return best_centroids[np.argsort(-cluster_weights, kind="stable")]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until the centroids converge or ``MAX_ITERATIONS`` is reached."""
    for _ in range(MAX_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        cluster_weights, *sums = (
            np.bincount(assignments, weights * factor, len(centroids))
            for factor in (1, *points.T)
        )
        new_centroids = np.divide(
            np.transpose(sums),
            cluster_weights[:, None],
            out=centroids.copy(),
            where=cluster_weights[:, None] > 0,
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroid_indices = []
    min_sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    while len(centroid_indices) < k and sampling_weights.sum() > 0:
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            _squared_distances(points, points[centroid_indices[-1:]])[:, 0],
        )
        sampling_weights = weights * min_sq_distances
    return points[centroid_indices]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(points[:, axis], centroids[:, axis]) ** 2
        for axis in range(points.shape[1])
    )
