"""A shard of a smoothed trigram model, stored as an Elias-Fano trie in a single file."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from kerbstone.llm.arrays import dictionary_encode, run_offsets
from kerbstone.llm.elias_fano import PackedIntegers, TrieLevel
from kerbstone.llm.vocabulary import Unigrams


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing: P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a).

    For a one-word context, a is ``bigram_strength`` times sqrt(c(h) + 1), because frequent words have more
    distinct successors. For a two-word context, a is ``trigram_strength``. Stored log10 values are quantised to
    a resolution of 1 / ``steps_per_decade``.
    """

    bigram_strength: float = 50.0
    trigram_strength: float = 200.0
    steps_per_decade: int = 128

    def bigram_probabilities(
        self,
        unigrams: Unigrams,
        context_counts: np.ndarray,
        tokens: np.ndarray,
        bigram_counts: np.ndarray | int,
    ) -> np.ndarray:
        """Return the smoothed P(token | previous word), given the context and bigram counts."""
        alpha = self.bigram_strength * np.sqrt(context_counts + 1)
        return (
            bigram_counts + alpha * unigrams.probabilities(unigrams.counts(tokens))
        ) / (context_counts + alpha)

    def quantised(self, values: np.ndarray) -> np.ndarray:
        """Return the log10 of each value, quantised to integer steps."""
        return np.rint(np.log10(values) * self.steps_per_decade).astype(np.int64)


class TrigramTrie:
    """A trie that stores each trigram (w1, w2, w3) under the path w2, w3, w1.

    A trigram's probability is (P(w3 | w2) + count / a) times the back-off weight a / (c(context) + a). The weight
    is stored on the context bigram and applied when scoring the preceding token, so each shard can be built and
    queried independently of the others.
    """

    def __init__(self, path: str, unigrams: Unigrams, smoothing: Smoothing):
        fs, fs_path = _resolve(path)
        source = (
            pa.memory_map(fs_path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(fs_path)
        )
        with source:
            raw_buffers = pa.ipc.open_file(source).get_batch(0)["buffer"]
        buffers = (
            np.frombuffer(buffer.as_buffer(), np.uint8) for buffer in raw_buffers
        )
        self._words, self._pairs, self._triples = (TrieLevel(buffers) for _ in range(3))
        self._pair_scores, self._backoffs, self._triple_scores = (
            PackedIntegers(buffers) for _ in range(3)
        )
        self._unigrams = unigrams
        self._smoothing = smoothing

    @staticmethod
    def write(
        path: str, trigrams: np.ndarray, unigrams: Unigrams, smoothing: Smoothing
    ) -> int:
        """Write sorted, distinct trigrams, given as array rows w2, w3, w1 and count. Return the size in bytes."""
        previous, tokens, second_previous, counts = trigrams
        bigram_offsets = run_offsets(previous, tokens)
        starts = bigram_offsets[:-1]
        run_lengths = np.diff(bigram_offsets)
        left_ids = previous[starts]
        right_ids = tokens[starts]
        bigram_counts = np.add.reduceat(counts, starts)
        word_offsets = run_offsets(left_ids)
        words = left_ids[word_offsets[:-1]]

        alpha = smoothing.trigram_strength
        context_counts = np.repeat(unigrams.counts(words), np.diff(word_offsets))
        bigram_probs = smoothing.bigram_probabilities(
            unigrams, context_counts, right_ids, bigram_counts
        )
        # The end token is the only context of a text's first token, and a text's last token is never a context.
        backoff = np.where(
            right_ids == unigrams.end_id, 1, alpha / (bigram_counts + alpha)
        )
        trigram_scores = np.repeat(bigram_probs, run_lengths) + np.where(
            previous == unigrams.end_id, 0, counts / alpha
        )
        buffers = [
            *TrieLevel.encode(np.array([0, len(words)]), words),
            *TrieLevel.encode(word_offsets, right_ids),
            *TrieLevel.encode(bigram_offsets, second_previous),
        ]
        for values in (bigram_probs, backoff, trigram_scores):
            buffers += PackedIntegers.encode(smoothing.quantised(values))

        # Safe to retry: every task attempt writes identical bytes to a temporary file, renamed only once complete.
        fs, fs_path = _resolve(path)
        batch = pa.record_batch({"buffer": pa.array(buffers, pa.large_binary())})
        tmp_path = f"{fs_path}.{uuid.uuid4().hex}"
        fs.create_dir(fs_path.rpartition("/")[0])
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, fs_path)
        return batch.nbytes

    def scores(
        self, previous: np.ndarray, tokens: np.ndarray, second_previous: np.ndarray
    ) -> np.ndarray:
        """Return each token's contribution to the log10 probability of its text, in quantised steps."""
        words, word_indices = dictionary_encode(previous)
        bigram_nodes = self._pairs.children(
            self._words.children(np.zeros_like(words), words)[word_indices], tokens
        )
        trigram_nodes = self._triples.children(bigram_nodes, second_previous)

        scores = np.zeros(len(tokens), np.int64)
        bigram_hits = np.flatnonzero(bigram_nodes >= 0)
        trigram_hits = np.flatnonzero(trigram_nodes >= 0)
        bigram_only = np.flatnonzero((bigram_nodes >= 0) & (trigram_nodes < 0))
        scores[trigram_hits] = self._triple_scores[trigram_nodes[trigram_hits]]
        scores[bigram_only] = self._pair_scores[bigram_nodes[bigram_only]]
        scores[bigram_hits] += self._backoffs[bigram_nodes[bigram_hits]]

        smoothing = self._smoothing
        unseen = np.flatnonzero(bigram_nodes < 0)
        counts = self._unigrams.counts(previous[unseen])
        scores[unseen] = smoothing.quantised(
            smoothing.bigram_probabilities(self._unigrams, counts, tokens[unseen], 0)
        )
        return scores


def _resolve(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
