"""Corpus vocabulary with token ids assigned in descending order of frequency."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    dictionary_encode,
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
)
from kerbstone.llm.batches import text_slices
from kerbstone.llm.words import WHITESPACE_TABLE, Words
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.ordering import with_global_rank
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise

# Number of most frequent tokens to broadcast, at 16 bytes each. The rest are resolved with a join.
BROADCAST_TOKENS = 3_000_000

_END_HASH = 0
_SLICE_BYTES = 4 << 20
_BATCHES_PER_GROUP = 32


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token appended to each text, and the per-text offsets."""
    words = Words.of(texts, WHITESPACE_TABLE)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), sizes_to_offsets(
        words.counts + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = (batch["text"][chunk] for chunk in text_slices(batch["text"]))
        hashes, counts = zip(
            *(
                np.unique(_token_hashes(chunk)[0], return_counts=True)
                for chunk in chunks
            ),
            strict=True,
        )
        unique_hashes, codes = dictionary_encode(np.concatenate(hashes))
        yield pa.record_batch(
            {
                "hash": unique_hashes,
                "count": np.bincount(codes, np.concatenate(counts)).astype(np.int64),
            }
        )


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts by token id. Id 0 is reserved for out-of-vocabulary tokens.

    Ids are ordered by count, so the counts are run-length encoded. A corpus of N tokens has at most sqrt(2 N)
    distinct counts, regardless of vocabulary size.
    """

    first_ids: np.ndarray
    step_counts: np.ndarray
    tokens: int
    distinct: int
    end_id: int

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of each token id."""
        return self.step_counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for the counts. Unseen tokens share one extra vocabulary entry."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


class Trigrams(NamedTuple):
    """Dictionary-encoded trigrams (w1, w2, w3).

    ``ids`` holds the ids of the distinct tokens, ``places`` holds indices into ``ids`` as rows w2, w3 and w1, and
    ``keys`` holds the text key of each trigram.
    """

    ids: np.ndarray
    places: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids on the executors. Tokens outside the broadcast vocabulary get id 0."""

    frequent: Broadcast
    complete: bool

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct tokens' hashes and ids, each token's index into them, and the per-text offsets."""
        hashes, offsets = _token_hashes(texts)
        (unique_hashes, codes), (vocab_hashes, ids) = (
            dictionary_encode(hashes),
            self.frequent.value,
        )
        return (
            unique_hashes,
            ids[lookup_indices(vocab_hashes, unique_hashes)],
            codes,
            offsets,
        )

    def known_trigrams(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Trigrams]:
        """Yield the trigrams whose tokens need no lookup beyond the broadcast vocabulary."""
        return map(self._known, _slice_batches(batches))

    def open_trigrams(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield unresolved trigrams as rows with the text ``key``, token ``ids`` and ``hashes`` still to look up."""
        return map(self._open, _slice_batches(batches))

    def _known(self, batch: pa.RecordBatch) -> Trigrams:
        _, (ids, codes, keys) = self._trigrams(batch)
        resolved = slice(None) if self.complete else (ids > 0).take(codes).all(axis=0)
        return Trigrams(ids, np.stack([row[resolved] for row in codes]), keys[resolved])

    def _open(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, (ids, codes, keys) = self._trigrams(batch)
        unresolved = np.flatnonzero((ids == 0).take(codes).any(axis=0))
        flat_codes = codes[:, unresolved].T.ravel()
        offsets = 3 * np.arange(len(unresolved) + 1)
        missing_hashes = pa.array(hashes[flat_codes], mask=ids[flat_codes] > 0)
        return pa.record_batch(
            {
                "key": keys[unresolved],
                "ids": to_list_array(ids[flat_codes], offsets),
                "hashes": to_list_array(missing_hashes, offsets),
            }
        )

    def _trigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Trigrams]:
        hashes, ids, tokens, offsets = self.encode(batch["text"])
        # Every text finishes with the end token, so rolling the array also puts one before each text.
        codes = np.stack(
            [np.roll(tokens, 1), tokens, np.roll(tokens, 2)], dtype=np.int32
        )
        codes[2, offsets[:-1]] = tokens[-1]
        return hashes, Trigrams(
            ids, codes, np.repeat(batch["key"].to_numpy(), np.diff(offsets))
        )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], _SLICE_BYTES)
    )


def trigrams_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Trigrams]:
    """Convert rows with a ``key`` and three ``ids`` to trigrams, coalescing batches to fill downstream chunks."""
    for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_GROUP)):
        ids, codes = dictionary_encode(batch["ids"].flatten().to_numpy())
        yield Trigrams(ids, codes.reshape(-1, 3).T, batch["key"].to_numpy())


@dataclass(frozen=True)
class Vocabulary:
    """A table of each token's ``hash``, ``count`` and ``id``, with the unigram counts and encoder used by tasks."""

    table: DataFrame
    unigrams: Unigrams
    encoder: Encoder
    broadcast_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS
    ) -> "Vocabulary":
        """Build a vocabulary, splitting on ASCII whitespace, lower-casing A-Z and adding one end token per text."""
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "hash bigint, count bigint"
        )
        counts = aggregate(partial_counts, ["hash"], count="sum(count)")
        table = materialise(with_global_rank(counts, [F.desc("count"), "hash"], "id"))

        runs = (
            aggregate(table, ["count"], first_id="min(id)", words="count(*)")
            .toArrow()
            .sort_by("first_id")
        )
        frequencies, first_ids, run_lengths = (
            np.append(0, column.to_numpy()) for column in runs.columns
        )
        frequent = (
            table.filter(f"id <= {broadcast_tokens} OR hash = {_END_HASH}")
            .select("hash", "id")
            .toArrow()
        )
        order = np.argsort(frequent["hash"].to_numpy())
        hashes = frequent["hash"].to_numpy()[order]
        ids = np.append(frequent["id"].to_numpy()[order], 0)
        (end_id,) = ids[lookup_indices(hashes, np.array([_END_HASH]))].tolist()
        unigrams = Unigrams(
            first_ids,
            frequencies,
            int(frequencies @ run_lengths),
            int(run_lengths.sum()),
            end_id,
        )
        encoder = Encoder(
            docs.sparkSession.sparkContext.broadcast((hashes, ids)),
            len(hashes) == unigrams.distinct,
        )
        return cls(table, unigrams, encoder, broadcast_tokens)

    def rare_trigrams(self, texts: DataFrame) -> DataFrame | None:
        """Materialise the trigrams that contain a non-broadcast token, or return None if all tokens were broadcast.

        Each row has the text ``key``, three ``ids`` and ``rare_count``, the count of the predicted token if it was
        resolved by the join. Only these few trigrams are shuffled, never the texts.
        """
        if self.encoder.complete:
            return None
        unresolved = texts.mapInArrow(
            self.encoder.open_trigrams, "key long, ids array<long>, hashes array<long>"
        )
        unresolved = materialise(
            unresolved.withColumn("entry", F.monotonically_increasing_id())
        )
        lookups = unresolved.selectExpr(
            "entry", "key", "ids", "posexplode(hashes) AS (slot, hash)"
        ).dropna()
        joined = lookup_join(
            lookups,
            self.table.filter(f"id > {self.broadcast_tokens}"),
            ["hash"],
            spread_by=["entry"],
        )
        ids = ", ".join(
            f"max(greatest(ids[{slot}], IF(slot = {slot}, id, 0)))" for slot in range(3)
        )
        resolved = aggregate(
            joined,
            ["entry", "key"],
            ids=f"array({ids})",
            rare_count="max(IF(slot = 1, count, NULL))",
        )
        return materialise(resolved.sortWithinPartitions("key").drop("entry"))
