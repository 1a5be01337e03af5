"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa

from kerbstone.llm import near_duplicates
from kerbstone.llm.minhash import MinHash
from kerbstone.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from kerbstone.llm.stars import find_connected_components
from kerbstone.sources.workspace import create_small_df
from tests.llm.texts import generate_text, spaced_words, table


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = spaced_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_cluster_roots(shingle_sets: list[set]) -> list[int]:
    roots = list(range(len(shingle_sets)))
    for i, j in itertools.combinations(roots.copy(), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return roots


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{seed}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Build transitive chains, variants with no original, texts sharing a passage and pairs around the threshold."""
    chain = generate_text(1, 400).split()
    passage = generate_text(2, 100)
    unique_words = [f"u{i}" for i in range(103)]
    return [
        *(" ".join(chain[start : start + 100]) for start in range(0, 240, 8)),
        *(mutate_text(generate_text(3, 120), seed, 1 + seed % 3) for seed in range(70)),
        *(
            f"{passage} {generate_text(100 + seed, 8 + seed % 30)}"
            for seed in range(70)
        ),
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:83], unique_words[21:])
        ),
        *["Copy of\ta copy\nof it", "copy OF a copy of it"] * 20,
        *(None, None, "", " \n", "two words", "TWO  words", "two", "É", "é"),
    ]


def test_clusters_match_brute_force(spark, monkeypatch, either_join):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    texts = make_edge_case_texts()
    random.Random(0).shuffle(texts)
    shingle_sets = [get_shingles(text, 4) for text in texts]
    actual = find_near_duplicates(
        table(spark, enumerate(texts)), MinHash(shingle_words=4)
    ).drop("digest")
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(brute_force_cluster_roots(shingle_sets))
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_linked_groups_match_brute_force():
    texts = [text for text in make_edge_case_texts() if spaced_words(text)]
    shingle_sets = MinHash(shingle_words=4).shingle_sets(pa.array(texts))
    roots = brute_force_cluster_roots([get_shingles(text, 4) for text in texts])
    groups = [
        sorted(indices.tolist())
        for indices, _ in MinHash().linked_groups(shingle_sets, shingle_sets)
    ]
    assert groups == [
        [i for i, doc_root in enumerate(roots) if doc_root == root]
        for root in sorted(set(roots))
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(4, 200_000)
    expected = [
        (1, long_text),
        (3, "sent twice"),
        (None, "no id"),
        (None, "none either"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicates = [
        (2, long_text + " and more"),
        (3, "sent twice"),
        (None, "SENT twice"),
        (5, None),
    ]
    result = drop_near_duplicates(table(spark, [*duplicates, *expected]))
    assert Counter(result.collect()) == Counter(table(spark, expected).collect())


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((9_999, leaf) for leaf in range(100, 3_000)),
        (50, 50),
    ]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 3_000), 9_999], 100),
    }
