"""Tests for toxic passage detection, using made-up insults."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.queries import toxicity_scores
from kerbstone.llm.segments import maximal_segments
from kerbstone.llm.toxicity import train_toxicity
from kerbstone.sources.workspace import create_small_df
from tests.llm.texts import generate_text, read_table_rows, table

INSULTS = ["grobnik", "zarnish", "muckwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(
    scores: list[int], lo: int, hi: int
) -> list[tuple[int, int, int]]:
    """Find the segment with the highest positive score (shortest on ties), then recurse on both sides."""
    spans = [
        (start, stop, sum(scores[start:stop]))
        for start, stop in combinations(range(lo, hi + 1), 2)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    return (
        [
            *brute_force_maximal_segments(scores, lo, best[0]),
            best,
            *brute_force_maximal_segments(scores, best[1], hi),
        ]
        if best[2] > 0
        else []
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        positions, [scores[i] for i in positions], -2
    ) == brute_force_maximal_segments(scores, 0, len(scores))


def test_detects_passages_at_any_position_and_ignores_training_duplicates(spark):
    def make_training_text(doc_id: int) -> str:
        words = generate_text(doc_id, 80, 300).split()
        rng = random.Random(doc_id)
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words[rng.randrange(80)] = rng.choice(INSULTS)
        return " ".join(words)

    duplicate_text = make_training_text(0) + " innocent bystanders"
    docs_df = table(
        spark,
        [
            *((doc_id, make_training_text(doc_id)) for doc_id in range(400)),
            *((-n, duplicate_text) for n in range(1, 99)),
        ],
    )
    labels = [
        *((doc_id, int(doc_id % 5 == 0 or doc_id < 0)) for doc_id in range(-98, 400)),
        (None, 1),
        (1, None),
    ]
    model = train_toxicity(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))

    filler = generate_text(-1, 300_000, 300)
    toxic_text = "Grobnik, zarnish é muckwits grobnik"
    rows = [
        (1, f"{toxic_text} {filler} {toxic_text}"),
        (2, filler),
        (None, None),
        *[(3, "")] * 2,
        (4, "innocent bystanders"),
    ]
    toxic_row, *clean_rows = model.assess(table(spark, rows)).collect()
    assert toxic_row.score > 0.5 and [
        rows[0][1][passage.start : passage.end] for passage in toxic_row.passages
    ] == [toxic_text, toxic_text]
    assert all(0 < row.score < 0.5 and not row.passages for row in clean_rows)
    assert (
        model.drop_toxic(table(spark, rows)).collect()
        == table(spark, rows[1:]).collect()
    )
    assert model.assess(table(spark, [])).collect() == []


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(table(spark, []), create_small_df(spark, [], LABELS_SCHEMA))
    assert model.assess(table(spark, [(1, "grobnik")])).first().score < 0.5


def test_held_out_accuracy(spark, large_dir):
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()
    }
    held_out = [
        label
        for label in read_table_rows(large_dir, "labels")
        if scores_by_id[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [
            (label["toxic"], scores_by_id[label["doc_id"]].predicted)
            for label in held_out
        ]
    ).T
    assert len(scores_by_id) == len(read_table_rows(large_dir, "documents"))
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01
