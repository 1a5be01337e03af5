"""Tokenisation of text columns into words identified by 64-bit hashes."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_at,
    sizes_to_offsets,
    ranges,
    mix64,
)

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_separator_table(separators: Iterable[int]) -> bytes:
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lower-case A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_separator_table(b"\t\n\v\f\r ")
PUNCTUATION_TABLE = _build_separator_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in a single concatenated buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator_table: bytes) -> "Words":
        """Split each text into words. Null texts are treated as empty."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(separator_table), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._leading(self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            num_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, num_blocks)
            offsets = 8 * ranges(np.ones_like(num_blocks), num_blocks)
            blocks = self._leading(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                mix64(blocks ^ mix64(offsets)), sizes_to_offsets(num_blocks)[:-1]
            )
        return hashes.view(np.int64)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most 8) of each word. Stem hashes differ from full-word hashes."""
        stems = self._leading(self.starts, np.minimum(self.ends - self.starts, length))
        return mix64(mix64(stems) + np.uint64(length)).view(np.int64)

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the buffer to code-point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            read_uint64_at(self.data, starts)
            & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
