"""Distance joins and proximity clustering for points with integer ``x`` and ``y`` coordinates in metres."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.functions.sql import identifiers
from kerbstone.functions.values import floor_div
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import HotKeys, lookup_join
from kerbstone.operators.reshape import derive_columns

BLOCK_COLUMNS = ("block_x", "block_y")
CELL_WINDOW = "PARTITION BY cell_x, cell_y"

# True for the outermost points in each row and column of a cell. These include the cell's nearest point to
# any point outside it.
ON_CELL_BOUNDARY = " OR ".join(
    f"{axis} = {agg}({axis}) OVER ({CELL_WINDOW}, {other_axis})"
    for axis, other_axis in ("xy", "yx")
    for agg in ("min", "max")
)

# Offsets from a cell to itself and its eight neighbours.
NEIGHBOUR_OFFSETS = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))

# Pass as ``hot`` to skip skew detection when each block or label is known to have a modest number of points.
NO_HOT_KEYS: HotKeys = {}


def with_block(points: DataFrame, radius: int, width: int = 2) -> DataFrame:
    """Add each point's grid block. Blocks are squares of side ``width * radius``; ``width`` must be at least 2."""
    return derive_columns(
        points,
        block_x=floor_div("x", width * radius),
        block_y=floor_div("y", width * radius),
    )


def explode_to_nearby_blocks(
    points: DataFrame, radius: int, width: int = 2
) -> DataFrame:
    """Replicate each point to every block its search area overlaps: at most four, and fewer with wider blocks."""
    block_size = width * radius
    for axis, block_column in zip("xy", BLOCK_COLUMNS, strict=True):
        offset = f"pmod({axis}, {block_size})"
        block_deltas = f"""CASE
            WHEN {offset} < {radius} THEN array(-1, 0) WHEN {offset} >= {block_size - radius} THEN array(0, 1) ELSE array(0)
        END"""
        exploded = points.selectExpr("*", f"explode_outer({block_deltas}) AS _step")
        points = exploded.selectExpr(
            "* EXCEPT (_step)",
            f"{floor_div(axis, block_size)} + _step AS {block_column}",
        )
    return points


def find_pairs_within_radius(
    points: DataFrame,
    other_points: DataFrame,
    radius: int,
    join_keys: Sequence[str] = (),
    hot: HotKeys | None = None,
    width: int = 2,
) -> DataFrame:
    """Join each point to all ``other_points`` within ``radius``, adding a ``near`` struct and ``squared_distance``.

    Deduplicate rows by coordinates before calling this. The integer grid then bounds the matches per point by
    the area of the search circle, regardless of row count. Hot blocks are salted across several tasks. Wider
    blocks suit sparse points: they shuffle fewer copies but compare more candidates.
    """
    keys = [*join_keys, *BLOCK_COLUMNS]
    neighbour_struct = f"struct({identifiers(other_points.columns)}) AS near"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast millions of rows.
    replicated = (
        explode_to_nearby_blocks(other_points, radius, width)
        .selectExpr(*keys, neighbour_struct)
        .hint("merge")
    )
    candidates = lookup_join(
        with_block(points, radius, width),
        replicated,
        keys,
        "inner",
        hot=hot,
        spread_by=["x", "y"],
    )
    distance_sq = "(x - near.x) * (x - near.x) + (y - near.y) * (y - near.y)"
    return derive_columns(
        candidates.drop(*BLOCK_COLUMNS), squared_distance=distance_sq
    ).filter(f"squared_distance <= {radius * radius}")


def with_cell(points: DataFrame, radius: int) -> DataFrame:
    """Add each point's cell on the coarsest grid where any two points in a cell are at most ``radius`` apart."""
    cell_size = math.isqrt(radius * radius // 2) + 1
    return derive_columns(
        points, cell_x=floor_div("x", cell_size), cell_y=floor_div("y", cell_size)
    )


def merge_connected_labels(
    points: DataFrame, pairs: DataFrame, label: str, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each point's ``label`` with the minimum in its connected component, using ``pairs`` as edges."""
    components = connected_components(
        pairs.selectExpr(f"{label} AS a", f"near.{label} AS b")
    ).toDF(label, "_lowest")
    joined = lookup_join(points, components, [label], hot=hot, spread_by=["x", "y"])
    return derive_columns(joined, **{label: f"coalesce(_lowest, {label})"}).drop(
        "_lowest"
    )
