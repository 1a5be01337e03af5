"""Collision counts aggregated over regular grids and map tiles."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import in_years
from kerbstone.functions.sql import literal, explode_rows
from kerbstone.functions.values import floor_div
from kerbstone.operators.dedupe import top_n_per_key
from kerbstone.operators.proximity import NEIGHBOUR_OFFSETS
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.operators.statistics import Z_95
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import RELEASE_YEARS, SEVERE_COLLISION
from kerbstone.sources.parquet import publish_table

HOTSPOT_CELL_METRES = 500
HOTSPOTS_PER_FORCE = 10
SIGNIFICANCE_CELL_METRES = 1000
ZOOMS = (6, 9, 12, 15)

_CELL = ("cell_x", "cell_y")


def with_grid_cell(collisions: DataFrame, cell_metres: int) -> DataFrame:
    """Add the square grid cell of each collision, dropping rows without grid coordinates."""
    located = collisions.dropna(subset=["easting", "northing"])
    return derive_columns(
        located,
        cell_x=floor_div("easting", cell_metres),
        cell_y=floor_div("northing", cell_metres),
    )


def find_hotspot_cells(
    collisions: DataFrame,
    years: range = RELEASE_YEARS,
    cell_metres: int = HOTSPOT_CELL_METRES,
    top_n: int = HOTSPOTS_PER_FORCE,
) -> DataFrame:
    """Return each force's top cells by collision count, with the least-squares slope of their yearly counts.

    The slope is computed by summing each row's offset from the mean year, so empty years need no zero-filling.
    """
    mean_year = fmean(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    filtered = collisions.filter(
        f"police_force IS NOT NULL AND {in_years('collision_year', years)}"
    )
    cells = aggregate(
        with_grid_cell(filtered, cell_metres),
        ["police_force", *_CELL],
        collisions="count(*)",
        severe=f"count_if({SEVERE_COLLISION})",
        active_years=f"bigint(bit_count(bit_or(shiftleft(1L, int(collision_year - {years[0]})))))",
        yearly_slope=f"try_divide(sum(collision_year - {literal(mean_year)}), {literal(sum_of_squares)})",
    )
    top_cells = top_n_per_key(
        cells,
        ["police_force"],
        "collisions DESC, severe DESC, cell_x, cell_y",
        top_n,
        "cell_rank",
    )
    return top_cells.selectExpr(
        "police_force", "cell_rank", "* EXCEPT (police_force, cell_rank)"
    )


def score_cells(
    collisions: DataFrame,
    cell_metres: int = SIGNIFICANCE_CELL_METRES,
    threshold: float = Z_95,
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of every non-empty cell, over the non-empty cells of its 3x3 block."""
    cells = aggregate(with_grid_cell(collisions, cell_metres), _CELL, size="count(*)")
    neighbour_exprs = [
        (f"cell_x + {dx}", f"cell_y + {dy}", "size", str(dx == dy == 0))
        for dx, dy in NEIGHBOUR_OFFSETS
    ]
    blocks = aggregate(
        cells.selectExpr(explode_rows(neighbour_exprs, *_CELL, "size", "central")),
        _CELL,
        collisions="sum(IF(central, size, 0))",
        block_cells="count(*)",
        block_collisions="sum(size)",
    ).filter("collisions > 0")
    global_stats = cells.selectExpr(
        "struct(count(*) AS n, avg(size) AS mean, IF(min(size) < max(size), stddev_pop(size), 0) AS deviation)"
    )
    standard_error = "map.deviation * sqrt(try_divide((map.n - block_cells) * block_cells, map.n - 1))"
    z_score = f"try_divide(block_collisions - map.mean * block_cells, {standard_error})"
    scored = blocks.withColumn("map", global_stats.scalar()).selectExpr(
        "* EXCEPT (map)", f"{z_score} AS z_score"
    )
    return derive_columns(
        scored, is_hot=f"coalesce(z_score > {literal(threshold)}, false)"
    )


def count_tiles(collisions: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Compute counts and mean position per Web Mercator tile. Lower zoom levels are rolled up from the highest."""
    max_zoom = max(zooms)
    tiles_per_axis = literal(2.0**max_zoom)
    mercator_y = "ln(tan(radians(latitude)) + 1 / cos(radians(latitude)))"
    tiled = derive_columns(
        collisions.dropna(subset=["latitude", "longitude"]),
        x=f"floor({tiles_per_axis} * (longitude + 180) / 360)",
        y=f"floor({tiles_per_axis} * (1 - {mercator_y} / pi()) / 2)",
    )
    tiles = aggregate(
        tiled,
        ["x", "y"],
        size="count(*)",
        severe=f"count_if({SEVERE_COLLISION})",
        latitudes="sum(latitude)",
        longitudes="sum(longitude)",
    )
    zoom_exprs = [
        (
            f"{zoom}L",
            f"shiftright(x, {max_zoom - zoom})",
            f"shiftright(y, {max_zoom - zoom})",
        )
        for zoom in zooms
    ]
    return aggregate(
        tiles.selectExpr("*", explode_rows(zoom_exprs, "zoom", "tile_x", "tile_y")),
        ["zoom", "tile_x", "tile_y"],
        collisions="sum(size)",
        severe="sum(severe)",
        mean_latitude="sum(latitudes) / sum(size)",
        mean_longitude="sum(longitudes) / sum(size)",
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each police force's top ten 500-metre cells by collision count, with their five-year trend."""
    return find_hotspot_cells(read_clean_collisions(spark, data_dir))


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell by how far its neighbourhood's collision count exceeds that expected from the global mean."""
    return score_cells(read_clean_collisions(spark, data_dir))


def map_tile_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write heat map tiles, partitioned by zoom level."""
    return publish_table(
        count_tiles(read_clean_collisions(spark, data_dir)),
        out_dir,
        "map_tiles",
        partition_by="zoom",
    )
