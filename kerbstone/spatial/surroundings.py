"""Aggregations over the events within a radius of a point.

In sparse areas, points are joined to their neighbours. In dense blocks that join would be quadratic, so a task
runs a raster sweep instead, at a fixed cost per point. Both strategies are exact.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import explode_rows
from kerbstone.functions.values import floor_div
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.operators.proximity import (
    NEIGHBOUR_OFFSETS,
    BLOCK_COLUMNS,
    NO_HOT_KEYS,
    with_block,
    explode_to_nearby_blocks,
    find_pairs_within_radius,
)
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.sources.parquet import materialise_with_metrics
from kerbstone.spatial import raster
from kerbstone.spatial.raster import (
    EVENT_COLUMNS,
    HISTORY_COLUMNS,
    SWEEP_COLUMNS,
    sweep_blocks,
)

DENSE_BLOCK_THRESHOLD = 1_000

cloudpickle.register_pickle_by_value(raster)


def aggregate_prior_events(
    query_points: DataFrame,
    events: DataFrame,
    radius: int,
    lookback_days: int,
    dense_threshold: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """For each query point (x, y, day), aggregate events within ``radius`` from 1 to ``lookback_days`` days earlier.

    Points with no such events are omitted. An event summarises all rows for one point and day, with their total
    (``size``) and ``severe`` counts. Both DataFrames are read several times and should be checkpointed.
    """
    dense_blocks, num_dense_blocks = materialise_with_metrics(
        _find_dense_blocks(events, radius, dense_threshold)
    )
    if not num_dense_blocks:
        return _aggregate_by_join(query_points, events, radius, lookback_days)
    sparse_points = materialise_and_lookup(
        with_block(query_points, radius),
        dense_blocks,
        BLOCK_COLUMNS,
        "left_anti",
        spread_by=EVENT_COLUMNS,
    ).drop(*BLOCK_COLUMNS)
    return _aggregate_by_join(sparse_points, events, radius, lookback_days).unionByName(
        _aggregate_by_sweep(query_points, events, dense_blocks, radius, lookback_days)
    )


def count_neighbours(
    points: DataFrame, radius: int, dense_threshold: int = DENSE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return each distinct point with ``neighbours``, the total ``size`` within ``radius``, including its own.

    Reuses the lookback aggregation by treating every point as an event on day 0 and querying it on day 1.
    """
    totals = aggregate_prior_events(
        derive_columns(points, day="1L"),
        derive_columns(points, day="0L", severe="0L"),
        radius,
        1,
        dense_threshold,
    )
    return totals.selectExpr("x", "y", "priors AS neighbours")


def _find_dense_blocks(
    events: DataFrame, radius: int, dense_threshold: int
) -> DataFrame:
    """Return the blocks with more than ``dense_threshold`` events, plus their adjacent blocks."""
    dense_blocks = aggregate(
        with_block(events, radius), BLOCK_COLUMNS, events="count(*)"
    ).filter(f"events > {dense_threshold}")
    neighbour_exprs = [
        (f"block_x + {dx}", f"block_y + {dy}") for dx, dy in NEIGHBOUR_OFFSETS
    ]
    return dense_blocks.selectExpr(
        explode_rows(neighbour_exprs, *BLOCK_COLUMNS)
    ).distinct()


def _with_period(points: DataFrame, lookback_days: int) -> DataFrame:
    return derive_columns(points, period=floor_div("day", lookback_days))


def _explode_to_lookback_periods(events: DataFrame, lookback_days: int) -> DataFrame:
    """Replicate each event to every period of ``lookback_days`` days whose queries can include it (at most two)."""
    first_period, last_period = (
        floor_div(f"(day + {offset})", lookback_days) for offset in (1, lookback_days)
    )
    return derive_columns(
        events, period=f"explode(sequence({first_period}, {last_period}))"
    )


def _aggregate_by_join(
    query_points: DataFrame, events: DataFrame, radius: int, lookback_days: int
) -> DataFrame:
    pairs = find_pairs_within_radius(
        _with_period(query_points, lookback_days),
        _explode_to_lookback_periods(events, lookback_days),
        radius,
        ["period"],
        NO_HOT_KEYS,
    )
    return aggregate(
        pairs.filter(f"day - near.day BETWEEN 1 AND {lookback_days}"),
        EVENT_COLUMNS,
        priors="sum(near.size)",
        severe_priors="sum(near.severe)",
        last_day="max(near.day)",
        squared_distance="min(squared_distance)",
    )


def _aggregate_by_sweep(
    query_points: DataFrame,
    events: DataFrame,
    dense_blocks: DataFrame,
    radius: int,
    lookback_days: int,
) -> DataFrame:
    """Sort events and queries by time within each dense block and period, then stream them through the sweep."""

    def filter_to_dense_blocks(df: DataFrame) -> DataFrame:
        return materialise_and_lookup(
            df, dense_blocks, BLOCK_COLUMNS, "left_semi", spread_by=EVENT_COLUMNS
        )

    queries = derive_columns(
        _with_period(
            filter_to_dense_blocks(with_block(query_points, radius)), lookback_days
        ),
        time="day",
        size="0L",
        severe="0L",
    )
    nearby_events = _explode_to_lookback_periods(
        filter_to_dense_blocks(explode_to_nearby_blocks(events, radius)), lookback_days
    )
    deltas_expr = explode_rows(
        [
            ("day + 1", "size", "severe"),
            (f"day + {lookback_days + 1}", "-size", "-severe"),
        ],
        "time",
        *SWEEP_COLUMNS[-2:],
    )
    deltas = nearby_events.selectExpr(*SWEEP_COLUMNS[:-2], deltas_expr).filter(
        f"time < (period + 1) * {lookback_days}"
    )
    # Groups are small in bytes but CPU-intensive, so their partitions must not be coalesced.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sweep_rows = deltas.unionByName(queries.select(*deltas.columns)).repartition(
        num_partitions, *BLOCK_COLUMNS, "period"
    )
    sorted_rows = sweep_rows.sortWithinPartitions(
        *BLOCK_COLUMNS, "period", "time", F.expr("size = 0")
    ).select(*SWEEP_COLUMNS)
    schema = ", ".join(f"{name} bigint" for name in (*EVENT_COLUMNS, *HISTORY_COLUMNS))
    return sorted_rows.mapInArrow(lambda batches: sweep_blocks(batches, radius), schema)
