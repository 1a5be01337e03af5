"""Cluster collision locations into compact zones using k-means over all rows.

Centroids are initialised on a histogram of bounded size, which gets them close enough to converge in a few
passes over the distinct points. Only non-empty cells count towards that size, so a distant outlier does not
coarsen the histogram. Sums are exact and the seed is fixed, so results are deterministic.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import literal_at
from kerbstone.operators.centres import fit_kmeans, with_nearest_centre
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.parquet import materialise_with_metrics

NUM_ZONES = 20
TOLERANCE_METRES = 900
HISTOGRAM_CELLS = 12_000
NUM_RESTARTS = 4

_POINT_COLUMNS = ("easting", "northing")


def assign_zones(
    collisions: DataFrame,
    num_zones: int = NUM_ZONES,
    tolerance: float = TOLERANCE_METRES,
) -> DataFrame:
    """Assign each collision with coordinates to its nearest centroid.

    There are fewer than ``num_zones`` zones only if there are fewer distinct points. No zone is empty, and every
    centroid lies within ``tolerance`` of the mean position of its collisions.
    """
    rows = collisions.select(ROW_ORDER, *_POINT_COLUMNS).dropna()
    centroids = _fit_zone_centroids(rows, num_zones, tolerance)
    return with_nearest_centre(rows, _POINT_COLUMNS, centroids).selectExpr(
        *rows.columns,
        "centre_no + 1L AS zone_id",
        f"{literal_at(centroids[:, 0], 'centre_no')} AS centre_easting",
        f"{literal_at(centroids[:, 1], 'centre_no')} AS centre_northing",
    )


def _fit_zone_centroids(
    rows: DataFrame, num_zones: int, tolerance: float
) -> np.ndarray:
    points, num_points, *extents = materialise_with_metrics(
        aggregate(rows, _POINT_COLUMNS, weight="count(*)"),
        "count(*)",
        *(f"max({axis}) - double(min({axis}))" for axis in _POINT_COLUMNS),
    )
    if not num_points:
        return np.zeros((1, len(_POINT_COLUMNS)))
    cells = derive_columns(
        points,
        cell=_grid_cell_expr(_find_finest_grid_level(points, max(extents))),
        squared_distance="0D",
    )
    centroids = fit_kmeans(
        *_summarise_groups(cells, "cell")[:2], num_zones, NUM_RESTARTS
    )
    while True:
        means, _, outliers = _summarise_groups(
            with_nearest_centre(points, _POINT_COLUMNS, centroids), "centre_no"
        )
        new_seeds = outliers[: num_zones - len(means)]
        if (
            not new_seeds
            and len(means) == len(centroids)
            and np.hypot(*(means - centroids).T).max() <= tolerance
        ):
            return centroids
        centroids = np.array([*means, *new_seeds], float)


def _grid_cell_expr(level: int) -> str:
    return f"struct({', '.join(f'shiftright({axis}, {level})' for axis in _POINT_COLUMNS)})"


def _find_finest_grid_level(points: DataFrame, extent: float) -> int:
    """Return the lowest level (cell size ``2**level``) with at most roughly ``HISTOGRAM_CELLS`` non-empty cells."""
    levels = range(min(int(extent).bit_length(), 63) + 1)
    cell_hashes = points.selectExpr(
        f"posexplode(array({', '.join(f'xxhash64({_grid_cell_expr(level)})' for level in levels)}))"
    )
    cell_counts = aggregate(
        cell_hashes, ["pos"], cells="approx_count_distinct(col)"
    ).collect()
    return min(
        level for level, num_cells in cell_counts if num_cells <= HISTOGRAM_CELLS
    )


def _summarise_groups(
    points: DataFrame, group_column: str
) -> tuple[np.ndarray, np.ndarray, list]:
    """Collect each group's mean and weight, ordered by group key. The number of groups must be bounded.

    Also return each group's farthest point from its centroid, by descending distance. Missing centroids are
    reseeded at those points, so no two share a zone.
    """
    weighted_sums = {
        axis: f"double(sum(cast({axis} AS DECIMAL(20, 0)) * cast(weight AS DECIMAL(17, 0))))"
        for axis in _POINT_COLUMNS
    }
    farthest_expr = f"max(struct(squared_distance, {', '.join(_POINT_COLUMNS)}))"
    groups = sorted(
        aggregate(
            points,
            [group_column],
            worst=farthest_expr,
            size="sum(weight)",
            **weighted_sums,
        ).collect()
    )
    totals = np.array([row[2:] for row in groups])
    outliers = sorted(
        (row.worst for row in groups if row.worst.squared_distance > 0), reverse=True
    )
    return (
        totals[:, 1:] / totals[:, :1],
        totals[:, 0],
        [point[1:] for point in outliers],
    )


def collision_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collisions by location into 20 compact zones."""
    return assign_zones(read_clean_collisions(spark, data_dir))
