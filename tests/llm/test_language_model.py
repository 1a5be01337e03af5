"""Test Elias-Fano encoding, and compare the sharded language model with a dictionary-based reference."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.elias_fano import EliasFano, PackedIntegers, TrieLevel
from kerbstone.llm.language_model import train_language_model
from kerbstone.llm.trigram_trie import Smoothing
from tests.llm.texts import generate_text, spaced_words, table

END_TOKEN = b" "


def load_from_buffers(cls, buffers):
    return cls(np.frombuffer(buffer, np.uint8) for buffer in buffers)


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 1 << 50), min_size=1),
    st.lists(st.integers(0, 1 << 51)),
)
def test_sequences_round_trip_and_find_successors(values, queries):
    signed = np.array(values) - 25
    assert np.array_equal(
        load_from_buffers(PackedIntegers, PackedIntegers.encode(signed))[
            np.arange(len(values))
        ],
        signed,
    )
    values = np.sort(values)
    sequence = load_from_buffers(EliasFano, EliasFano.encode(values))
    queries = np.array([*queries, *values, *(values + 1)])
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(
        sequence.successors(queries), np.searchsorted(values, queries)
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2_048, 100_000))
    assert 8 * sum(map(len, EliasFano.encode(values))) / len(values) < 12.1


def test_trie_finds_label_only_under_its_parent():
    level = load_from_buffers(
        TrieLevel, TrieLevel.encode(np.array([0, 2, 3, 5]), np.array([2, 5, 1, 1, 9]))
    )
    parents, labels = np.array(
        [(0, 2), (0, 5), (0, 6), (1, 1), (1, 0), (2, 9), (2, 99), (-1, 2)]
    ).T
    assert level.children(parents, labels).tolist() == [0, 1, -1, 2, -1, 4, -1, -1]


@dataclass
class PlainModel:
    """A dictionary-based reference model with the same smoothing as the sharded model."""

    counts: Counter
    tokens: int
    distinct: int

    @classmethod
    def of(cls, texts: list[str | None]) -> "PlainModel":
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        return cls(counts, len(ngrams), len({ngram[2] for ngram in ngrams}))

    def unigram(self, token: bytes) -> float:
        return (self.counts[token,] + 1) / (self.tokens + self.distinct + 1)

    def trigram(self, first: bytes, second: bytes, token: bytes) -> float:
        counts = self.counts
        bigram_strength = Smoothing.bigram_strength
        trigram_strength = Smoothing.trigram_strength
        bigram_strength *= math.sqrt(counts[second,] + 1)
        bigram_prob = (
            counts[second, token] + bigram_strength * self.unigram(token)
        ) / (
            counts[second,] + bigram_strength
        )
        if second == END_TOKEN:
            return bigram_prob
        return (counts[first, second, token] + trigram_strength * bigram_prob) / (
            counts[first, second] + trigram_strength
        )


def trigrams(text: str | None) -> list[tuple[bytes, bytes, bytes]]:
    tokens = [END_TOKEN, END_TOKEN, *spaced_words(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def test_smoothed_probabilities_sum_to_one():
    model = PlainModel.of(["a b c a b a", "b c", None])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"new", b"c"),
        (b"a", b"new"),
    ]:
        assert sum(
            model.trigram(*context, token)
            for token in (b"a", b"b", b"c", END_TOKEN, b"new")
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_tokens": 3_000, "broadcast_tokens": 20}],
    ids=["whole", "split"],
)
def test_scores_match_reference_model(spark, limits):
    training_texts = [
        *(generate_text(seed, seed, 60) for seed in range(150)),
        "la " * 9_000,
        None,
        "",
        "É é\tA\na",
        "É é\tA\na",
    ]
    rows = [
        *enumerate(training_texts),
        (None, "never seen w1 w2"),
        (None, None),
        *[(7, generate_text(-1, 5_000, 90))] * 2,
    ]
    smoothing = Smoothing(steps_per_decade=1 << 24)
    model = train_language_model(
        table(spark, [(None, text) for text in training_texts]), smoothing, **limits
    )
    reference = PlainModel.of(training_texts)
    assert model.trigrams == sum(len(ngram) == 3 for ngram in reference.counts)

    def compute_metrics(ngrams: list) -> tuple:
        base_score = sum(math.log10(reference.unigram(token)) for *_, token in ngrams)
        score = sum(math.log10(reference.trigram(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(reference.counts[token,] > 0 for *_, token in ngrams),
            base_score,
            score,
        )

    actual = model.score(table(spark, rows)).collect()
    expected = [(key, *compute_metrics(trigrams(text))) for key, text in rows]
    for row, expected_row in zip(
        *(
            sorted(results, key=lambda row: str(row[:3]))
            for results in (actual, expected)
        ),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=1e-7 * row.n_tokens)
    assert model.score(table(spark, [])).collect() == []


def test_learned_word_order_beats_unigram_baseline_and_long_text_is_not_truncated(
    spark,
):
    sentence = "the cat sat on the mat and the dog lay by the door "
    model = train_language_model(
        table(spark, [(1, sentence * 60_000), (2, generate_text(0, 500))])
    )
    rows = [
        (1, sentence * 5),
        (2, " ".join(sorted(sentence.split() * 5))),
        (3, sentence * 60_000),
    ]
    fluent_doc, reordered_doc, long_doc = sorted(
        model.score(table(spark, rows)).collect()
    )
    assert (
        reordered_doc.score
        < reordered_doc.base_score
        == pytest.approx(fluent_doc.base_score)
    )
    assert (
        fluent_doc.score > fluent_doc.base_score / 4
        and long_doc.n_tokens == 13 * 60_000 + 1
    )


def test_empty_training_corpus(spark):
    assert tuple(
        train_language_model(table(spark, [])).score(table(spark, [(1, "a b")])).first()
    ) == (1, 3, 0, 0, 0)
