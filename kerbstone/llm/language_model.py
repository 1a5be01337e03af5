"""Trigram language model over all tokens of a corpus, stored as sharded Elias-Fano tries.

The model is unpruned, and the shard count grows with the corpus. Trigrams are shuffled to their shards as
compressed payloads, once for counting and again for scoring, so no task holds more than one shard at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import sizes_to_offsets, records, run_offsets, mix64
from kerbstone.llm.batches import group_sorted_batches, text_function
from kerbstone.llm.parcels import group_indices, pack, sum_by_key, unpack_batches
from kerbstone.llm.trigram_trie import Smoothing, TrigramTrie
from kerbstone.llm.vocabulary import (
    BROADCAST_TOKENS,
    Trigrams,
    Unigrams,
    Vocabulary,
    trigrams_from_batches,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.session import default_settings
from kerbstone.sources.files import Folder
from kerbstone.sources.workspace import new_temp_path

# Training tokens per shard. Building a shard takes about 200 bytes of memory per token.
SHARD_TOKENS = 600_000

# To limit skew, a frequent word's trigrams are spread across shards in slices. This many slices fill one shard.
SLICES_PER_SHARD = 16

# Training persists all its results, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TOKENS_PER_BATCH = 1 << 16
_SUMS_PER_BATCH = 1 << 19

Packer = Callable[[Iterable[Trigrams]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with its distinct trigram count and total file size."""

    vocabulary: Vocabulary
    shards: "_Shards"
    trigrams: int
    stored_bytes: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the full text including its end token: ``base_score`` under an
        add-one smoothed unigram model, ``score`` under the trigram model. ``n_known`` counts the tokens seen in
        training. A null text is treated as empty and has only the end token. Null and duplicate ids are
        preserved, other columns are ignored, and empty input returns an empty DataFrame.
        """
        keyed = docs.selectExpr("doc_id", "text", f"{_text_key(docs)} AS key")
        base = keyed.select("doc_id", "key", self._base_scores().alias("base")).select(
            "doc_id", "key", "base.*"
        )
        if not self.trigrams:
            return derive_columns(base, score="base_score").drop("key")

        texts, shards = keyed.drop("doc_id"), self.shards
        rare = self.vocabulary.rare_trigrams(texts)
        requests = _build_trigram_payloads(
            self.vocabulary,
            texts,
            rare,
            shards.ask,
            "shard long, trigrams binary, askers binary",
        )
        # Any task can open any shard, so Spark is free to split the requests for a skewed shard across tasks.
        requests = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        responses = requests.mapInArrow(
            lambda batches: shards.answer(batches, num_buckets),
            "desk long, sums binary",
        )
        sums = responses.repartition("desk").mapInArrow(
            _merge_partial_sums, "key long, asked long, steps long"
        )
        parts = [
            derive_columns(sums, rare_count="bigint(NULL)"),
            *([] if rare is None else [rare.drop("ids").dropna()]),
        ]
        totals = aggregate(
            union_all(parts),
            ["key"],
            asked="sum(asked)",
            steps="sum(steps)",
            more_known="count(rare_count)",
            more_base="coalesce(sum(log10(rare_count + 1)), 0)",
        )
        return derive_columns(
            base.join(totals, "key"), copies="asked DIV n_tokens"
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + more_known DIV copies AS n_known",
            "base_score + more_base / copies AS base_score",
            f"steps / copies / {shards.smoothing.steps_per_decade} AS score",
        )

    def _base_scores(self) -> Column:
        """Compute token counts and the unigram score of ``text``, treating non-broadcast tokens as unseen."""
        encoder = self.vocabulary.encoder
        unigrams = self.vocabulary.unigrams

        def score_unigrams(texts: pa.Array) -> pa.StructArray:
            _, ids, indices, offsets = encoder.encode(texts)
            log_probs = np.log10(unigrams.probabilities(unigrams.counts(ids)))
            n_known, score = (
                np.add.reduceat(values[indices], offsets[:-1])
                for values in (np.sign(ids), log_probs)
            )
            return records(
                {"n_tokens": np.diff(offsets), "n_known": n_known, "base_score": score}
            )

        return text_function(
            score_unigrams, "struct<n_tokens: long, n_known: long, base_score: double>"
        )("text")


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Count all trigrams in the ``text`` column and write the tries to shared storage.

    A null text is treated as empty, and duplicate rows are counted each time. A model trained on no rows gives
    every text probability one. ``shard_tokens`` and ``broadcast_tokens`` bound task memory and do not affect
    scores. Tasks memory-map the tries if the shared storage is mounted, and otherwise fetch them one at a time.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("text", "0L AS key")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        vocabulary = Vocabulary.of(texts, broadcast_tokens)
        folder = Folder(spark, new_temp_path(spark)).qualified_path()
        shards = _Shards(folder, shard_tokens, vocabulary.unigrams, smoothing)
        rare = vocabulary.rare_trigrams(texts)
        payloads = _build_trigram_payloads(
            vocabulary, texts, rare, shards.count, "shard long, counts binary"
        )
        # A sentinel trigram with an unused id makes every shard write a file, so a missing file is an error
        # rather than an empty trie.
        sentinel = pack(np.array([[vocabulary.unigrams.distinct + 1]] * 3 + [[0]]))
        payloads = payloads.union(
            spark.range(shards.number).select("id", F.lit(sentinel))
        ).repartition("shard")
        stats = payloads.sortWithinPartitions("shard").mapInArrow(
            shards.build, "trigrams long, size long"
        )
        ((num_trigrams, size),) = stats.selectExpr(
            "coalesce(sum(trigrams - 1), 0)", "coalesce(sum(size), 0)"
        ).collect()
    return LanguageModel(vocabulary, shards, num_trigrams, size)


def _text_key(docs: DataFrame) -> str:
    """Return a SQL expression for a numeric join key shared only by duplicate rows.

    Uses ``doc_id`` if it casts to a unique integer, because ids compress far better than hashes.
    """
    (has_unique_ids,) = docs.selectExpr(
        "count(DISTINCT try_cast(doc_id AS bigint)) = count(*)"
    ).first()
    return "try_cast(doc_id AS bigint)" if has_unique_ids else "xxhash64(doc_id, text)"


def _build_trigram_payloads(
    vocabulary: Vocabulary,
    texts: DataFrame,
    rare: DataFrame | None,
    packer: Packer,
    schema: str,
) -> DataFrame:
    encoder = vocabulary.encoder
    payloads = texts.mapInArrow(
        lambda batches: packer(encoder.known_trigrams(batches)), schema
    )
    if rare is None:
        return payloads
    return payloads.union(
        rare.select("key", "ids").mapInArrow(
            lambda batches: packer(trigrams_from_batches(batches)), schema
        )
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (sums,) in unpack_batches(batches, ["sums"], _SUMS_PER_BATCH):
        yield pa.record_batch(list(sum_by_key(sums, keys=1)), ["key", "asked", "steps"])


@dataclass(frozen=True)
class _Shards:
    """Executor-side operations for building and querying the shards."""

    folder: str
    shard_tokens: int
    unigrams: Unigrams
    smoothing: Smoothing

    @property
    def number(self) -> int:
        """The number of shards."""
        return math.ceil(self.unigrams.tokens / self.shard_tokens)

    def count(self, trigram_batches: Iterable[Trigrams]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard payloads of partial trigram counts."""
        for shard_ids, groups, trigrams, _ in self._routed(trigram_batches):
            counts = (
                sum_by_key(
                    np.vstack([trigrams.take(idx, axis=1), np.ones_like(idx)]), keys=3
                )
                for idx in groups
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "counts": [pack(rows, rising=1) for rows in counts],
                }
            )

    def build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each shard's partial counts and write its trie."""
        for shard_id, payloads in group_sorted_batches(batches, "shard"):
            trigrams = np.empty((4, 0), np.int64)
            for (partial_counts,) in unpack_batches(
                payloads, ["counts"], self.shard_tokens * 3 // 2
            ):
                trigrams = sum_by_key(np.hstack([trigrams, partial_counts]), keys=3)
            size = TrigramTrie.write(
                self._path(shard_id), trigrams, self.unigrams, self.smoothing
            )
            yield pa.record_batch({"trigrams": [trigrams.shape[1]], "size": [size]})

    def ask(self, trigram_batches: Iterable[Trigrams]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard scoring requests: packed trigrams with their document keys and token counts."""
        for shard_ids, groups, trigrams, keys in self._routed(trigram_batches):
            key_counts = []
            for idx in groups:
                runs = run_offsets(keys[idx])
                key_counts.append(
                    pack(np.stack([keys[idx[runs[:-1]]], np.diff(runs)]), rising=1)
                )
            packed = [pack(trigrams.take(idx, axis=1)) for idx in groups]
            yield pa.record_batch(
                {"shard": shard_ids, "trigrams": packed, "askers": key_counts}
            )

    def answer(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Score the requests and yield payloads of keys, token counts and score sums, hash-partitioned by key."""
        for sums in self._sums(batches):
            bucket_ids, groups = group_indices(mix64(sums[0]) % np.uint64(num_buckets))
            yield pa.record_batch(
                {
                    "desk": bucket_ids,
                    "sums": [pack(sums[:, idx], rising=1) for idx in groups],
                }
            )

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for shard_id, payloads in group_sorted_batches(batches, "shard"):
            trie = TrigramTrie(self._path(shard_id), self.unigrams, self.smoothing)
            for trigrams, key_counts in unpack_batches(
                payloads, ["trigrams", "askers"], _TOKENS_PER_BATCH
            ):
                buffer.append(
                    np.vstack(
                        [
                            key_counts,
                            np.add.reduceat(
                                trie.scores(*trigrams),
                                sizes_to_offsets(key_counts[1])[:-1],
                            ),
                        ]
                    )
                )
                if sum(part.shape[1] for part in buffer) >= _SUMS_PER_BATCH:
                    yield sum_by_key(np.hstack(buffer), keys=1)
                    buffer = []
        if buffer:
            yield sum_by_key(np.hstack(buffer), keys=1)

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id // 1000}/{shard_id}.arrow"

    def _routed(
        self, trigram_batches: Iterable[Trigrams]
    ) -> Iterator[tuple[np.ndarray, list, np.ndarray, np.ndarray]]:
        """Yield the shard ids, per-shard trigram indices, token ids and document keys of each non-empty batch."""
        for ids, indices, keys in trigram_batches:
            num_slices = (
                self.unigrams.counts(ids) * SLICES_PER_SHARD // self.shard_tokens + 1
            ).astype(np.uint32)
            hashes, (prev_idx, token_idx, _) = mix64(ids).astype(np.uint32), indices
            shard_ids = (
                hashes.take(prev_idx)
                + hashes.take(token_idx) % num_slices.take(prev_idx)
            ) % self.number
            if len(keys):
                yield *group_indices(shard_ids), ids.take(indices), keys
