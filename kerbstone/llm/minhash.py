"""Shingle sets, their MinHash signatures, and exact comparisons of the sets. All of it runs inside tasks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import (
    GOLDEN_GAMMA,
    dictionary_encode,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    ranges,
    records,
    run_offsets,
    mix64,
)
from kerbstone.llm.words import WHITESPACE_TABLE, Words

# The chance that the signatures of a pair right on the threshold agree too little to be looked at again.
VERIFICATION_ERROR_RATE = 1e-7

_COLUMNS_PER_BLOCK = 1_024


@dataclass(frozen=True)
class MinHash:
    """When two texts are near copies, and the signature that finds them.

    Texts are near copies if the Jaccard similarity of their sets of word shingles is ``min_percent`` or more.
    With the defaults, a pair right on the threshold shares no band three times in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_width: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """The ascending, distinct shingle hashes of each text. Fewer words than a shingle has make one shingle."""
        words = Words.of(texts, WHITESPACE_TABLE)
        padded_starts = sizes_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(padded_starts[-1] + self.shingle_words, np.uint64)
        padded[ranges(padded_starts[:-1], words.counts)] = words.hashes().view(
            np.uint64
        )
        folded = np.zeros(padded_starts[-1], np.uint64)
        for step in range(self.shingle_words):
            folded *= GOLDEN_GAMMA
            folded += padded[step : step + len(folded)]

        sizes = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = mix64(folded[ranges(padded_starts[:-1], sizes)]).view(np.int64)
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        firsts = run_offsets(parent_indices(sizes), shingles)[:-1]
        return to_list_array(shingles[firsts], np.searchsorted(firsts, offsets))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Each text's ``n_shingles``, its ``buckets`` (one per band) and a ``signature`` of one byte per minimum."""
        shingles, offsets = flatten_list_array(self.shingle_sets(texts))
        minima = self._minima(shingles.astype(np.uint32), offsets)
        buckets = mix64(np.arange(1, self.bands + 1))
        for step in range(self.band_width):
            buckets = mix64(buckets + minima[:, step :: self.band_width])
        return records(
            {
                "n_shingles": np.diff(offsets),
                "buckets": to_list_array(
                    buckets.ravel().view(np.int64), np.arange(len(offsets)) * self.bands
                ),
                "signature": pa.array(
                    [row.tobytes() for row in minima.astype(np.uint8)], pa.binary()
                ),
            }
        )

    def _minima(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per set, the minimum under each of many multiply-add hash functions."""
        functions = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.bands * self.band_width, 2)
        )
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[filled]
        hashed = np.empty_like(keys)
        minima = np.zeros((len(offsets) - 1, len(functions)), np.uint32)
        for place, (factor, addend) in enumerate(functions.astype(np.uint32)):
            np.multiply(keys, factor | 1, out=hashed)
            hashed += addend
            minima[filled, place] = np.minimum.reduceat(hashed, starts)
        return minima

    def signatures_agree(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Whether each two signatures have as many equal minima as near copies almost surely do."""
        count = self.bands * self.band_width
        share = self.min_percent / 100
        chances = (
            math.comb(count, equal) * share**equal * (1 - share) ** (count - equal)
            for equal in range(count)
        )
        needed = sum(
            chance <= VERIFICATION_ERROR_RATE for chance in accumulate(chances)
        )
        own, other = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, count)
            for side in (left, right)
        )
        return pa.array((own == other).sum(axis=1) >= needed)

    def sets_agree(self, left: pa.ListArray, right: pa.ListArray) -> pa.Array:
        """Whether each two whole shingle sets are similar enough."""
        verdicts = []
        for own, other in zip(left, right, strict=True):
            both = np.sort(
                np.concatenate([own.values.to_numpy(), other.values.to_numpy()]),
                kind="stable",
            )
            verdicts.append(
                bool(self._similar(np.count_nonzero(both[1:] == both[:-1]), len(both)))
            )
        return pa.array(verdicts, pa.bool_())

    def linked_groups(
        self, left: pa.ListArray, right: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare two blocks of sets exactly. Yields the rows, left and right, of each group joined by links."""
        overlaps = _intersection_sizes(left, right)
        right_sizes = right.value_lengths().to_numpy().astype(np.int64)
        linked = np.empty(overlaps.shape, bool)
        for row, size in enumerate(left.value_lengths().to_pylist()):
            linked[row] = self._similar(
                overlaps[row].astype(np.int64), size + right_sizes
            )

        open_rows = linked.any(axis=1)
        open_columns = linked.any(axis=0)
        while open_rows.any():
            rows = [np.flatnonzero(open_rows)[:1]]
            columns = []
            while len(rows[-1]):
                open_rows[rows[-1]] = False
                columns.append(
                    np.flatnonzero(linked[rows[-1]].any(axis=0) & open_columns)
                )
                open_columns[columns[-1]] = False
                rows.append(
                    np.flatnonzero(linked[:, columns[-1]].any(axis=1) & open_rows)
                )
            yield np.concatenate(rows), np.concatenate(columns)

    def _similar(
        self, shared: np.ndarray | int, both_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * shared >= self.min_percent * (both_sizes - shared)


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """The size of the intersection of each left with each right set, as a product of incidence matrices.

    Shingles that the same sets hold, such as those of one passage, make a single weighted column.
    """
    shingles, offsets = flatten_list_array(pa.concat_arrays([left, right]))
    holders, (known, codes) = parent_indices(np.diff(offsets)), dictionary_encode(
        shingles
    )
    sides = np.zeros((2, len(known)), bool)
    sides[(holders >= len(left)).astype(np.int8), codes] = True
    shared = sides.all(axis=0)
    holders = holders[shared[codes]]
    codes = (np.cumsum(shared) - 1)[codes[shared[codes]]]

    holder_sums = np.zeros(np.count_nonzero(shared), np.uint64)
    np.add.at(holder_sums, codes, mix64(holders + 1))
    column_of = dictionary_encode(holder_sums)[1]
    weights = np.bincount(column_of)
    columns = column_of[codes]

    exact = np.float32 if len(holder_sums) < 1 << 24 else np.float64
    overlaps = np.zeros((len(left), len(right)), exact)
    for first in range(0, len(weights), _COLUMNS_PER_BLOCK):
        slab_weights = weights[first : first + _COLUMNS_PER_BLOCK].astype(exact)
        inside = (columns >= first) & (columns < first + _COLUMNS_PER_BLOCK)
        slab = np.zeros((len(offsets) - 1, len(slab_weights)), exact)
        slab[holders[inside], columns[inside] - first] = 1
        overlaps += (slab[: len(left)] * slab_weights) @ slab[len(left) :].T
    return overlaps
