"""Density-based clustering of collisions with exact DBSCAN.

Rows with identical coordinates become one weighted point. Core points are assigned to grid cells small enough that
each cell is connected, so the graph only needs edges between cell boundary points, a bounded number per cell.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.joins import lookup_join
from kerbstone.operators.proximity import (
    NO_HOT_KEYS,
    ON_CELL_BOUNDARY,
    CELL_WINDOW,
    with_cell,
    find_pairs_within_radius,
    merge_connected_labels,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import COLLISIONS
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df
from kerbstone.spatial.surroundings import DENSE_BLOCK_THRESHOLD, count_neighbours

RADIUS_METRES = 30
MIN_CORE_NEIGHBOURS = 5

_POINT_COLUMNS = ["x", "y"]


def find_clusters(
    collisions_df: DataFrame,
    radius: int = RADIUS_METRES,
    min_neighbours: int = MIN_CORE_NEIGHBOURS,
    crowded: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Label each collision that has coordinates as core, border or noise, and count its neighbours, including itself.

    A cluster's id is the row order of its first core row. Border rows join the nearest core row, ties broken by row order.
    """
    located_df = derive_columns(collisions_df, x="easting", y="northing").dropna(
        subset=_POINT_COLUMNS
    )
    points_df = checkpoint_df(
        aggregate(
            located_df, _POINT_COLUMNS, size="count(*)", first_row=f"min({ROW_ORDER})"
        )
    )

    # Most points are isolated and need no further processing, so filter them out early.
    non_isolated_df = count_neighbours(points_df, radius, crowded).filter(
        f"neighbours >= {min(2, min_neighbours)}"
    )
    candidates_df = checkpoint_df(points_df.join(non_isolated_df, _POINT_COLUMNS))
    is_core = f"neighbours >= {min_neighbours}"
    assignments_df = _assign_cluster_ids(
        candidates_df.filter(is_core), candidates_df.filter(f"NOT {is_core}"), radius
    )
    return lookup_join(
        located_df,
        candidates_df.join(assignments_df, _POINT_COLUMNS, "left"),
        _POINT_COLUMNS,
    ).selectExpr(
        ROW_ORDER,
        *COLLISIONS.key,
        "coalesce(neighbours, 1) AS neighbours",
        f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS point_kind",
        "cluster_id",
    )


def _assign_cluster_ids(
    core_df: DataFrame, non_core_df: DataFrame, radius: int
) -> DataFrame:
    core_df = derive_columns(
        with_cell(core_df, radius),
        cluster_id=f"min(first_row) OVER ({CELL_WINDOW})",
        on_rim=ON_CELL_BOUNDARY,
    )
    core_df = checkpoint_df(
        core_df.select(*_POINT_COLUMNS, "first_row", "cluster_id", "on_rim")
    )
    border_df = aggregate(
        find_pairs_within_radius(non_core_df, core_df, radius, hot=NO_HOT_KEYS),
        _POINT_COLUMNS,
        cluster_id="min_by(near.cluster_id, struct(squared_distance, near.first_row))",
    )
    cell_boundary_df = core_df.filter("on_rim")
    edges_df = find_pairs_within_radius(
        cell_boundary_df, cell_boundary_df, radius, hot=NO_HOT_KEYS
    ).filter("cluster_id < near.cluster_id")
    return merge_connected_labels(
        union_all([core_df.select(*border_df.columns), border_df]),
        edges_df,
        "cluster_id",
        NO_HOT_KEYS,
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group collisions into dense clusters of any shape to identify dangerous junctions and road segments."""
    return find_clusters(read_clean_collisions(spark, data_dir))
