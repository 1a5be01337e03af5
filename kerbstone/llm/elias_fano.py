"""Compressed integer sequences with vectorised in-place lookups, and trie levels built on them."""

from collections.abc import Iterator

import numpy as np

from kerbstone.llm.arrays import read_uint64_at, sizes_to_offsets


class PackedIntegers:
    """Bit-packed integers that use the minimum bit width for their range, up to 56 bits."""

    def __init__(self, buffers: Iterator[np.ndarray]):
        data = next(buffers)
        self.width, self._least = np.frombuffer(data[:16].tobytes(), "<i8").tolist()
        self._bits = data[16:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> list[bytes]:
        """Encode the values into buffers as offsets from their minimum, or from zero if ``width`` is given."""
        base = 0
        if width is None:
            base = int(values.min())
            width = (int(values.max()) - base).bit_length()
        value_bytes = (values - base).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        return [np.array([width, base], "<i8").tobytes() + bits.tobytes() + bytes(8)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        values = read_uint64_at(self._bits, bit_offsets >> 3).view(np.int64)
        values >>= bit_offsets & 7
        values &= (1 << self.width) - 1
        return values + self._least if self._least else values


class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, using about 2 + log2(u / n) bits each.

    The low bits are bit-packed and read directly from their buffer. The high bits are unary-coded; their two
    select indexes are built on load.
    """

    def __init__(self, buffers: Iterator[np.ndarray]):
        self._lows = PackedIntegers(buffers)
        unary = np.unpackbits(next(buffers)).view(bool)
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._highs = (ones - np.arange(len(ones))).astype(np.uint32)
        self._bucket_starts = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [len(ones)]]
        ).astype(np.uint32)

    @staticmethod
    def encode(values: np.ndarray) -> list[bytes]:
        """Encode a non-empty sorted array into buffers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        ones = (values >> width) + np.arange(len(values))
        unary = np.zeros(ones[-1] + 2, bool)
        unary[ones] = True
        return [
            *PackedIntegers.encode(values & (1 << width) - 1, width),
            np.packbits(unary).tobytes(),
        ]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._highs[indices].astype(np.int64) << self._lows.width
            | self._lows[indices]
        )

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none."""
        buckets = np.minimum(values >> self._lows.width, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[buckets].astype(np.int64)
        ends = self._bucket_starts[buckets + 1]
        active = np.flatnonzero(indices < ends)
        lo = indices[active]
        hi = ends[active].astype(np.int64)
        targets = values[active] & (1 << self._lows.width) - 1
        while len(active):
            mid = (lo + hi) >> 1
            below_target = self._lows[mid] < targets
            lo = np.where(below_target, mid + 1, lo)
            hi = np.where(below_target, hi, mid)
            indices[active] = lo
            pending = np.flatnonzero(lo < hi)
            active = active[pending]
            lo = lo[pending]
            hi = hi[pending]
            targets = targets[pending]
        return indices


class TrieLevel:
    """One level of an Elias-Fano trie (Pibiri and Venturini, 2017), holding the children of the previous level.

    Monotone pointers give each parent's range of children. Each child's label is offset by the last value of
    the previous range, which makes the whole level one sorted sequence.
    """

    def __init__(self, buffers: Iterator[np.ndarray]):
        self._pointers = EliasFano(buffers)
        self._labels = EliasFano(buffers)

    @staticmethod
    def encode(pointers: np.ndarray, labels: np.ndarray) -> list[bytes]:
        """Encode a level into buffers. Every parent must have children, with positive labels in ascending order."""
        bases = sizes_to_offsets(labels[pointers[1:] - 1])[:-1]
        offset_labels = np.concatenate(
            [[0], np.repeat(bases, np.diff(pointers)) + labels]
        )
        return [*EliasFano.encode(pointers), *EliasFano.encode(offset_labels)]

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label, or -1 if absent or the parent is -1."""
        child_indices = np.full(len(parents), -1)
        valid = np.flatnonzero((parents >= 0) & (labels > 0))
        parents = parents[valid]
        last = self._pointers[parents + 1]
        targets = self._labels[self._pointers[parents]] + labels[valid]
        indices = np.minimum(self._labels.successors(targets), last)
        child_indices[valid] = np.where(
            self._labels[indices] == targets, indices - 1, -1
        )
        return child_indices
