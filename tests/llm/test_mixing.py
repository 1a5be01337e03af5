"""Test mixing data sources according to their target sizes."""

import re
from collections import Counter

import pytest

from kerbstone.llm.groups import ROWS_PER_CHUNK
from kerbstone.llm.mixing import (
    Mixture,
    PackingConfig,
    with_capped_targets,
    compute_document_sizes,
    permute_index,
    source_sizes,
)
from kerbstone.llm.queries import cyclic_mixture
from kerbstone.sources.workspace import create_small_df
from tests.compare import get_physical_plan
from tests.llm.texts import generate_text, spaced_words, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Compute targets by repeatedly capping them and redistributing the excess until none exceeds its cap."""
    capped: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[source] for source in capped)
        remaining_weight = sum(weights) - sum(weights[source] for source in capped)
        targets = [
            (
                3 * size
                if i in capped
                else remaining_budget * weights[i] / remaining_weight
            )
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


def test_different_keys_produce_different_permutations(spark):
    indices = spark.range(1, 41).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = indices.selectExpr(
        "size", permute_index("index", "size", "1"), permute_index("index", "size", "2")
    ).collect()
    for size in range(1, 41):
        first, second = (
            [row[key] for row in permuted if row[0] == size] for key in (1, 2)
        )
        assert sorted(first) == sorted(second) == list(range(size))
        assert size < 10 or sorted(first) != first != second


def test_sources_are_sampled_to_capped_targets(spark):
    counts = {"B": 300, "a": 9, "b": 1, "empty": 0, "é": 60, None: 40}
    rows = [
        (name, generate_text(seed, 1 + seed * 7 % 90))
        for name, count in counts.items()
        for seed in range(count)
    ]
    rows += [("empty", None), ("B", ""), ("B", "w " * 9_000)]
    rows = [(doc_id, text, name) for doc_id, (name, text) in enumerate(rows)]
    rows += [rows[0], (None, "no id", "é")]
    usage = cyclic_mixture(table(spark, rows, DOCS_SCHEMA)).usage()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(usage))

    actual = usage.collect()
    sizes = [
        sum(len(spaced_words(text)) for _, text, source in rows if source == name)
        for name in counts
    ]
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, len(spaced_words(text))) for doc_id, text, _ in rows
    )
    for name, size, target in zip(
        counts, sizes, compute_reference_targets(sizes, [1, 2, 3, 1, 2, 3]), strict=True
    ):
        source_rows = [row for row in actual if row.source == name]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = int(target / max(size, 1))
        assert all(
            epochs * row["size"] <= row.taken <= min(epochs + 1, 3) * row["size"]
            for row in source_rows
        )
    assert Counter(
        cyclic_mixture(table(spark, rows[::-1], DOCS_SCHEMA).coalesce(1))
        .usage()
        .collect()
    ) == Counter(actual)


def test_blocks_fill_shards_and_passages_contain_sampled_words(spark):
    rows = [
        (
            i,
            generate_text(i, 1 + i % 40).replace(" ", "\n ", 1),
            "large" if i % 4 else "small",
        )
        for i in range(400)
    ]
    rows += [rows[4], (None, None, None)]
    docs = table(spark, rows, DOCS_SCHEMA)
    doc_sizes = compute_document_sizes(docs)
    targets = with_capped_targets(
        source_sizes(doc_sizes).selectExpr("*", "1 AS weight")
    )
    mixture = Mixture.drawn(
        doc_sizes, targets, PackingConfig(block_words=32, shard_blocks=50)
    )

    pieces = mixture.pieces().collect()
    block_sizes = Counter()
    for piece in pieces:
        block_sizes[50 * piece.shard + piece.slot] += piece.end_word - piece.first_word
    assert (
        sorted(block_sizes) == list(range(len(block_sizes)))
        and sum(n_words != 32 for n_words in block_sizes.values()) <= 4
    )
    small_source_blocks = Counter(
        shard
        for shard, _ in {piece[:2] for piece in pieces if piece.key.doc_id % 4 == 0}
    )
    assert all(
        12 <= small_source_blocks[shard] <= 38
        for shard in range(len(block_sizes) // 50)
    )

    passages = mixture.passages(docs)
    word_counts = Counter()
    assert passages.columns == docs.columns
    for row in passages.collect():
        assert row.text in rows[row.doc_id][1] and row["_key"] == "mine"
        word_counts[row.doc_id] += len(spaced_words(row.text))
    assert word_counts == sum(
        (
            Counter({piece.key.doc_id: piece.end_word - piece.first_word})
            for piece in pieces
        ),
        Counter(),
    )


def test_heavily_duplicated_row_is_processed_in_chunks(spark, written_plans):
    rows = [(i, generate_text(i, 20), "varied") for i in range(1_000)] + [
        (None, "one two three four five", "flood")
    ] * 501
    docs = table(spark, rows, DOCS_SCHEMA)
    mixture = cyclic_mixture(docs)
    assert mixture.documents.selectExpr("max(copy)", "count(*)").first() == (
        ROWS_PER_CHUNK,
        len(rows),
    )

    passages = mixture.passages(docs)
    word_counts = Counter()
    for row in passages.collect():
        word_counts[row.source] += len(spaced_words(row.text))
    assert passages.columns == docs.columns
    assert [word_counts["flood"], word_counts["varied"]] == [
        round(target) for target in compute_reference_targets([2_505, 20_000], [1, 2])
    ]
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(passages)])
    )


def test_zero_or_null_weight_gives_zero_target_despite_unused_budget(spark):
    rows = [("a", 10, 1.0), ("b", 100, 0.0), ("c", 100, None)]
    targets = with_capped_targets(
        create_small_df(spark, rows, "source string, source_size bigint, weight double")
    )
    assert {row.source: row.target for row in targets.collect()} == {
        "a": 30,
        "b": 0,
        "c": 0,
    }


def test_empty_table(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    mixture = cyclic_mixture(docs)
    assert mixture.usage().collect() == mixture.passages(docs).collect() == []
