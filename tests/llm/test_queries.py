"""Tests for the built-in jobs not covered by operator tests, run on the small dataset."""

import zlib
from collections import Counter

from kerbstone.llm import queries
from tests.llm.texts import spaced_words, read_table_rows


def test_shards_include_document_size_and_checksum(spark, small_dir):
    actual = {
        row.doc_id: row[1:4]
        for row in queries.balanced_shards(spark, small_dir).collect()
    }
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(small_dir, "documents")
    }
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    }


def test_every_page_is_allowed_or_blocked(spark, small_dir):
    verdict_counts = Counter(
        row.verdict for row in queries.url_verdicts(spark, small_dir).collect()
    )
    assert verdict_counts.keys() == {
        "allow",
        "block",
    } and verdict_counts.total() == len(read_table_rows(small_dir, "pages"))


def test_every_hundredth_embedding_gets_ten_neighbours(spark, small_dir):
    query_ids = [
        row["vec_id"]
        for row in read_table_rows(small_dir, "embeddings")
        if row["vec_id"] % 100 == 0
    ]
    actual = sorted(
        row[:2] for row in queries.nearest_embeddings(spark, small_dir).collect()
    )
    assert actual == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 11)
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    scores_by_id = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, small_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, row in scores_by_id.items()
    )
    train_texts = [
        doc["text"]
        for doc in read_table_rows(small_dir, "documents")
        if not scores_by_id[doc["doc_id"]].held_out
    ]
    assert {row.train_tokens for row in scores_by_id.values()} == {
        sum(len(spaced_words(text)) + 1 for text in train_texts)
    }
    assert (
        sum(row.score - row.base_score for row in scores_by_id.values() if row.held_out)
        > 0
    )
