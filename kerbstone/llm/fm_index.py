"""FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with vectorised pattern search."""

import numpy as np

from kerbstone.llm.arrays import sizes_to_offsets, run_offsets

# Suffix array sampling interval, in sequence positions. Locating a match takes fewer steps than this.
SAMPLE_STEP = 8


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Pointerless wavelet tree (wavelet matrix) for symbol rank queries, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range(max(alphabet_size - 1, 1).bit_length()):
            is_set = symbols & 1 << bit != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = run_offsets(symbols)[:-1]
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Each symbol must occur in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, symbols >> bit & 1, positions)
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_set = level[positions]
            symbols |= is_set.astype(np.int64) << bit
            positions = self._descend(level, is_set, positions)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, is_set: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        rank = level.rank(positions)
        return np.where(is_set, level.zeros + rank, positions - rank)


def suffix_array(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    The first sort uses as many symbols as fit in a 63-bit key. Later passes sort only the suffixes still tied.
    """
    length = len(symbols)
    bits = alphabet_size.bit_length()
    prefix_length = min(63 // bits, length)
    keys = np.zeros(length, np.int64)
    for step in range(prefix_length):
        keys <<= bits
        keys[: length - step] |= symbols[step:]

    suffixes = np.arange(length)
    ranks = np.empty(length, np.int64)
    tied = np.arange(length)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
        runs = run_offsets(keys[order])
        run_lengths = np.diff(runs)
        ranks[sorted_suffixes] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] * length + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class FMIndex:
    """The Burrows-Wheeler transform of a sequence, stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        """Build the index over zero-based symbols. The last symbol must be unique."""
        counts = np.bincount(symbols)
        suffixes = suffix_array(symbols, len(counts))
        self._smaller = sizes_to_offsets(counts)
        self._preceding = WaveletTree(
            symbols.astype(np.int32)[suffixes - 1], len(counts)
        )
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for patterns given as ranges of ``symbols``. A symbol of -1 never matches.

        Returns the first matching suffix array row and the match count for each pattern.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._smaller[-1]
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            targets = symbols[starts[active] + lengths[active] - step]
            bounds[:, active[targets < 0]] = 0
            active = active[targets >= 0]
            targets = targets[targets >= 0]
            bounds[:, active] = self._smaller[targets] + self._preceding.rank(
                targets, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the sequence position of each suffix array row by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbols_and_ranks(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._smaller[symbols] + ranks
        return positions
