"""Test the FM-index and benchmark contamination detection against brute-force searches."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.decontamination import drop_contaminated, find_contamination
from kerbstone.llm.fm_index import FMIndex, suffix_array
from kerbstone.llm.queries import benchmark_overlap
from kerbstone.sources.workspace import create_small_df
from tests.compare import get_physical_plan
from tests.llm.texts import bare_words, generate_text, read_table_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, PASSAGE),
    (3, "Où est-il?"),
    (None, "nameless item"),
    (4, "?!"),
    (5, None),
]


@settings(max_examples=200)
@given(
    st.text("ab", max_size=150) | st.integers(0, 90).map("abc".__mul__),
    st.text("abc", min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    text += "$"
    alphabet, symbols = np.unique(list(text), return_inverse=True)
    assert suffix_array(symbols, len(alphabet)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(symbols)
    encoded_pattern = np.array(["".join(alphabet).find(char) for char in pattern])
    (first,), (count,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    positions = sorted(index.locate(np.arange(first, first + count)))
    assert positions == [
        start for start in range(len(text)) if text.startswith(pattern, start)
    ]


def brute_force_search(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    ids_by_ngram = {}
    for item_id, item_text in items:
        words = bare_words(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    results = []
    for words in map(bare_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    words = PASSAGE.split()
    texts = [
        f"😀 before, {PASSAGE.upper()}; où EST il — après",
        " ".join(words[:12]),
        " ".join(words[12:24]),
        *[
            "; ".join(words[5:18]) + " " + generate_text(2, n_filler_words)
            for n_filler_words in (247, 248)
        ],
        f"{generate_text(3, 400_000)} {PASSAGE}",
        *["nameless item " * 3] * 2,
        None,
        "",
    ]
    docs = table(spark, [(None, text) for text in texts])
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    results = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    metrics = [
        (row.n_words, row.n_hit, row["items"], row.contaminated) for row in results
    ]
    assert sorted(metrics) == sorted(brute_force_search(texts, BENCHMARK_ITEMS))
    assert {"😀 before,  — après", " ", "", None} <= {row.clean_text for row in results}


def test_drops_only_contaminated_rows_without_shuffle(spark):
    clean_rows = [
        (1, f"{generate_text(2, 900)} {PASSAGE}"),
        (None, None),
        (2, "a"),
        (2, "a"),
    ]
    result = drop_contaminated(
        table(spark, [(0, PASSAGE), *clean_rows]),
        create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert "Exchange" not in get_physical_plan(result)
    assert result.collect() == table(spark, clean_rows).collect()


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), create_small_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        table(spark, [(1, "a b")]), create_small_df(spark, [], BENCHMARK_SCHEMA)
    ).first()[:3] == (1, 2, 0)


def test_benchmark_overlap_matches_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    items = [tuple(item.values()) for item in read_table_rows(medium_dir, "benchmark")]
    actual = {
        row.doc_id: row[1:6] for row in benchmark_overlap(spark, medium_dir).collect()
    }
    for doc, (n_words, n_hit, ids, is_contaminated) in zip(
        docs, brute_force_search([doc["text"] for doc in docs], items), strict=True
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert actual[doc["doc_id"]] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            is_contaminated,
        )
