"""Tests for word tokenisation and hashing, and for the operators that handle large groups."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.arrays import parent_indices
from kerbstone.llm.batches import group_sorted_batches, text_slices
from kerbstone.llm.groups import with_group_totals, with_shuffled_offsets
from kerbstone.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words
from tests.llm.texts import bare_words, spaced_words

TEXTS = st.lists(
    st.none()
    | st.text("aAb \n\x0b\x00_.É\u00a0😀", max_size=60)
    | st.text("ab", max_size=40),
    max_size=6,
)


@settings(max_examples=200)
@given(
    TEXTS,
    st.sampled_from(
        [(WHITESPACE_TABLE, spaced_words), (PUNCTUATION_TABLE, bare_words)]
    ),
)
def test_hashes_are_equal_iff_words_are_equal(texts, tokeniser_case):
    lookup_table, reference_tokeniser = tokeniser_case
    words = Words.of(pa.array(texts, pa.string()), lookup_table)
    expected = [word for text in texts for word in reference_tokeniser(text)]
    assert words.counts.tolist() == [len(reference_tokeniser(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )

    text_indices = parent_indices(words.counts)
    starts, ends = (
        words.characters_before(byte_offsets, text_indices)
        for byte_offsets in (words.starts, words.ends)
    )
    assert [
        texts[i][start:end].encode().lower()
        for i, start, end in zip(text_indices, starts, ends)
    ] == expected


def test_slices_cover_column_without_splitting_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "f"])
    assert text_slices(texts, 10) == [slice(0, 3), slice(3, 6)]


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [
        (key, sum(map(len, group)))
        for key, group in group_sorted_batches(batches, "key")
    ] == [(1, 2), (2, 3), (3, 1)]


def test_totals_and_offsets_with_skewed_group(spark, as_at_scale):
    df = spark.range(0, 4_000, 1, 2).selectExpr(
        "id", "IF(id % 2 = 0, -1, id % 7) AS team", "id % 5 AS weight"
    )
    result_df = with_shuffled_offsets(
        with_group_totals(df, ["team"], "id", total="sum(weight)"),
        ["team"],
        "id",
        "weight",
    )
    for _, group in result_df.toPandas().groupby("team"):
        sorted_group = group.sort_values(["offset", "weight"])
        assert set(group["total"]) == {group["weight"].sum()}
        assert np.array_equal(
            sorted_group["offset"],
            sorted_group["weight"].cumsum() - sorted_group["weight"],
        )
