"""Executor-side raster sweep that computes lookback aggregates for points in dense blocks.

This module is pickled by value and shipped with the task, so it imports nothing else from the package.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

EVENT_COLUMNS = ("x", "y", "day")
HISTORY_COLUMNS = ("priors", "severe_priors", "last_day", "squared_distance")

# Each sweep row adds an event (positive size), removes it (negative size), or queries a point (size 0).
SWEEP_COLUMNS = ("block_x", "block_y", "period", *EVENT_COLUMNS, "size", "severe")

# Number of pairwise comparisons that cost about as much as scanning the raster for one day.
COMPARISONS_PER_DAY = 200_000

_NO_DAY_SENTINEL = np.iinfo(np.int32).min


def sweep_blocks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Evaluate the point queries in a stream of sweep rows sorted by block, period and time.

    Only one block's raster is held at a time, so memory use does not depend on the number of rows in a block.
    """
    raster = group_key = None
    for batch in batches:
        rows = np.column_stack([batch[name].to_numpy() for name in SWEEP_COLUMNS])
        is_query = rows[:, 6] == 0
        run_keys = np.column_stack([rows[:, :3], is_query, is_query * rows[:, 5]])
        results = [np.empty((0, len(EVENT_COLUMNS) + len(HISTORY_COLUMNS)), np.int64)]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(run_keys, axis=0).any(axis=1)) + 1, len(rows)]
        ):
            run = rows[start:end]
            if group_key != tuple(run[0, :3]):
                raster = _Raster(radius)
                group_key = tuple(run[0, :3])
            points = run[:, 3:5] - (2 * run[0, :2] - 1) * radius
            if is_query[start]:
                results.append(np.column_stack([run[:, 3:6], raster.around(points)]))
            else:
                raster.count(points, run[:, 6:], run[:, 5])
        history = np.concatenate(results)
        yield pa.record_batch(
            list(history[history[:, len(EVENT_COLUMNS)] > 0].T),
            [*EVENT_COLUMNS, *HISTORY_COLUMNS],
        )


class _Raster:
    """Counts and latest day per square metre of a block and its margin. A radius query scans one strip per x."""

    def __init__(self, radius: int):
        self._reach = radius
        self._side = 4 * radius
        self._counts = np.zeros((self._side, self._side, 2), np.int64)
        self._latest = np.full((self._side, self._side), _NO_DAY_SENTINEL, np.int32)
        self._offsets = np.arange(-radius, radius + 1)
        self._half_lengths = np.sqrt(radius**2 - self._offsets**2).astype(np.int64)

    def count(self, points: np.ndarray, counts: np.ndarray, days: np.ndarray) -> None:
        """Add events to the raster, or remove them if their counts are negative."""
        np.add.at(self._counts, tuple(points.T), counts)
        np.maximum.at(self._latest, tuple(points.T), days)

    def around(self, points: np.ndarray) -> np.ndarray:
        """Return the total and severe counts, latest day and minimum squared distance within each point's radius."""
        occupied = np.divmod(np.flatnonzero(self._counts[:, :, 0] > 0), self._side)
        if len(points) * len(occupied[0]) <= COMPARISONS_PER_DAY:
            return self._compared(points, *occupied)
        x = points[:, :1] + self._offsets
        y = points[:, 1:]
        low = y - self._half_lengths
        high = y + self._half_lengths
        prefix_sums = self._counts.cumsum(axis=1)
        totals = (
            prefix_sums[x, high] - prefix_sums[x, low] + self._counts[x, low]
        ).sum(axis=1)
        min_squared_distances = (self._offsets**2 + self._gaps()[x, y] ** 2).min(axis=1)
        return np.column_stack(
            [totals, self._latest_in_strips(x, low, high), min_squared_distances]
        )

    def _compared(self, points: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        squared_distances = (points[:, :1] - x) ** 2 + (points[:, 1:] - y) ** 2
        in_radius = squared_distances <= self._reach**2
        latest = np.where(in_radius, self._latest[x, y], _NO_DAY_SENTINEL).max(
            axis=1, initial=_NO_DAY_SENTINEL
        )
        return np.column_stack(
            [
                in_radius @ self._counts[x, y],
                latest,
                squared_distances.min(axis=1, initial=self._reach**2),
            ]
        )

    def _gaps(self) -> np.ndarray:
        """Return the distance along y from each cell to the nearest occupied cell."""
        y = np.arange(self._side)
        occupied = self._counts[:, :, 0] > 0
        below = np.maximum.accumulate(np.where(occupied, y, -self._side), axis=1)
        above = np.minimum.accumulate(
            np.where(occupied, y, 2 * self._side)[:, ::-1], axis=1
        )[:, ::-1]
        return np.minimum(y - below, above - y)

    def _latest_in_strips(
        self, x: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the latest day across each point's strips, using a sparse table for range maximum queries.

        Any strip is covered by two ranges whose length is a power of two.
        """
        levels = np.log2(2 * self._half_lengths + 1).astype(np.int64)
        range_maxima = [self._latest]
        for level in range(levels.max()):
            range_maxima.append(
                np.maximum(
                    range_maxima[-1], np.roll(range_maxima[-1], -(2**level), axis=1)
                )
            )
        sparse_table = np.stack(range_maxima)
        return np.maximum(
            sparse_table[levels, x, low], sparse_table[levels, x, high + 1 - 2**levels]
        ).max(axis=1)
