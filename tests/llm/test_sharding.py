"""Tests for balanced sharding that co-locates linked documents."""

import random
from collections import Counter, defaultdict

import pytest

from kerbstone.llm.sharding import LabelPropagationConfig, assign_shards
from kerbstone.sources.workspace import create_small_df
from tests.llm.texts import generate_text, table


def get_shard_loads(rows: list) -> list[int]:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_capacity(spark):
    duplicate_texts = [
        generate_text(seed, 30) for seed in range(40) for _ in range(2 + seed % 4)
    ]
    filler_texts = [generate_text(-seed, seed % 50) for seed in range(50, 1_300)]
    texts = [
        *duplicate_texts,
        *["one text for a third of the bytes " * 4] * 700,
        *filler_texts,
    ]
    edge_cases = [
        (None, None),
        (None, None),
        (None, "é"),
        (5_000, None),
        *[(5_001, "sent twice")] * 2,
        (5_002, "long " * 900),
    ]
    rows = assign_shards(table(spark, [*enumerate(texts), *edge_cases])).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*enumerate(texts), *edge_cases]
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 1 and row["_node"] == "mine"
        for row in rows
    )
    loads = get_shard_loads(rows)
    assert len(loads) == 8 and loads[-1] - loads[0] <= 0.02 * loads[0]
    assignments = {
        (row.text, row.shard) for row in rows if row.text in set(duplicate_texts)
    }
    assert len(assignments) <= len(set(duplicate_texts)) + 4


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    input_rows = [
        *((seed, generate_text(seed, 10)) for seed in range(4_000)),
        *[(7, generate_text(7, 10))] * 2_000,
        *[(None, None)] * 50,
    ]
    docs_df = table(spark, input_rows)
    sharded_df = assign_shards(docs_df)
    rows = sharded_df.collect()
    assert set(sharded_df.columns) == {*docs_df.columns, "slot"}
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    loads = get_shard_loads(rows)
    assert len(loads) == 8 and loads[-1] - loads[0] <= 0.02 * loads[0]


def test_planted_communities_have_low_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(6)
    ]
    docs_df = table(spark, [(node, f"{node:03}") for node in range(800)])
    edges_df = create_small_df(spark, [*edges, (None, 1), (1, 9_999)], "a int, b int")
    rows = assign_shards(
        docs_df,
        edges_df,
        LabelPropagationConfig(shards=4, tolerance=0.05, max_passes=6),
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert get_shard_loads(rows)[-1] <= 800 * 1.05
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.2 * len(edges)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, [])).collect() == []


def test_config_rejects_zero_shards():
    with pytest.raises(ValueError, match="shards"):
        LabelPropagationConfig(shards=0)
