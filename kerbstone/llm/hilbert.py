"""Hilbert curve keys for randomly projected and shifted vectors."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 62

# Each iteration aligns a random projection more closely with the directions of highest variance.
POWER_ITERATIONS = 2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = axis >> bit & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curves:
    """Projections into the unit cube, one per Hilbert curve.

    Neighbours separated by a cell boundary on one curve tend to stay close on another.
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fitted(
        cls, sample: np.ndarray, count: int, dimensions: int, seed: int
    ) -> "Curves":
        """Fit random orthogonal projections and shifts, scaled so that most of the sample spans half of each axis.

        Power iteration (Halko, Martinsson and Tropp, 2011) preserves structure and suppresses noise, while random
        initialisation keeps the projections diverse. It runs on unit vectors, so outliers carry no extra weight.
        """
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        dimensions = min(dimensions, sample.shape[1])
        centred = sample - centre
        unit_vectors = centred / np.hypot.reduce(
            centred, axis=1, keepdims=True, initial=np.finfo(float).tiny
        )
        projections = rng.normal(size=(count, sample.shape[1], dimensions))
        for _ in range(POWER_ITERATIONS):
            projections = np.linalg.qr(unit_vectors.T @ (unit_vectors @ projections)).Q
        scale = np.quantile(np.abs(centred @ projections), 0.99) or 1.0
        return cls(
            centre,
            projections / (4 * scale),
            rng.uniform(0.25, 0.75, (count, dimensions)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve. Outliers are clipped to the unit cube."""
        bits = min(KEY_BITS // self.shifts.shape[1], 31)
        projected = (
            np.nan_to_num((vectors - self.centre) @ self.projections)
            + self.shifts[:, None, :]
        )
        cells = np.clip(projected, 0, 1) * ((1 << bits) - 1)
        return np.stack(
            [hilbert_keys(curve_cells, bits) for curve_cells in cells], axis=1
        )
