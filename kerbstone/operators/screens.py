"""Bitmap prefilters that rule out non-matching keys during the scan, so only candidate rows are shuffled."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import identifiers
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.workspace import checkpoint_df

# Number of hash bits used to index a 64-bit word. This caps a bitmap at about a million rows.
WORD_BITS = 20


class KeyBitmap:
    """A bitmap of key hashes that is small enough to broadcast regardless of the number of keys.

    There are no false negatives, but the false positive rate grows with the number of keys, so an exact check
    must follow. The filtered rows must have the same key types as those used to build the bitmap.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        words = hashes.selectExpr(
            f"{_word('hash')} AS _word", f"{_bit_mask_expr('hash')} AS bit"
        )
        self._words = F.broadcast(
            checkpoint_df(aggregate(words, ["_word"], _bits="bit_or(bit)"))
        )
        self._is_set = F.expr(
            f"_word = {_word(_hash(keys))} AND (_bits & {_bit_mask_expr(_hash(keys))}) != 0"
        )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a bitmap of all keys in ``rows``."""
        return cls(rows.selectExpr(f"{_hash(keys)} AS hash"), keys)

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a bitmap of the duplicate keys in ``rows``."""
        return cls(
            rows.groupBy(F.expr(f"{_hash(keys)} AS hash")).count().filter("count > 1"),
            keys,
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the bitmap."""
        return rows.join(self._words, self._is_set, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the bitmap."""
        return rows.join(self._words, self._is_set, "left_anti")


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({identifiers(keys)})"


def _word(hash_expr: str) -> str:
    return f"shiftrightunsigned({hash_expr}, {64 - WORD_BITS})"


def _bit_mask_expr(hash_expr: str) -> str:
    return f"shiftleft(1L, int({hash_expr} & 63))"
