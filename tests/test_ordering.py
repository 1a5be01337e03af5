"""Test order-dependent operators across multiple range partitions against Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from kerbstone.operators import ordering
from kerbstone.operators.ordering import head, with_global_rank, build_state_history
from kerbstone.operators.profiling import first_values
from kerbstone.sources.workspace import create_small_df
from tests.compare import get_physical_plan, get_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.mark.parametrize("count", [0, 1, 37, 200, 5000])
def test_head_returns_first_rows_with_non_contiguous_ids(spark, count):
    row_ids = random.Random(1).sample(range(-300, 2000), 200)
    df = create_small_df(spark, [(row_id,) for row_id in row_ids], "source_row bigint")
    assert get_sorted_rows(head(df, count)) == [
        (row_id,) for row_id in sorted(row_ids)[:count]
    ]


def test_global_rank_and_cumulative_share_span_partitions(spark):
    items = [(name, name * 7 % 5 + 1) for name in range(500)]
    df = create_small_df(spark, items, "name bigint, weight bigint")
    ranked_df = with_global_rank(
        df, [F.desc("weight"), "name"], "place", shares={"share": "weight"}
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    sorted_items = sorted(items, key=lambda item: (-item[1], item[0]))
    running_totals = list(accumulate(weight for _, weight in sorted_items))
    expected = [
        (*item, i + 1, running_totals[i] / running_totals[-1])
        for i, item in enumerate(sorted_items)
    ]
    assert get_sorted_rows(ranked_df) == sorted(expected)


def test_state_history_merges_hot_key_versions_across_partitions(spark):
    rng = random.Random(2)
    states_by_key = {
        "busy": rng.choices([None, 1], k=300) + [1] * 400 + rng.choices([1, 2], k=300),
        "quiet": [None],
        None: [1, 1, 2],
    }
    events = [
        (key, time, state)
        for key, states in states_by_key.items()
        for time, state in enumerate(states)
    ]
    expected = []
    for key, states in states_by_key.items():
        starts = [
            next(run)[0]
            for _, run in groupby(enumerate(states), key=lambda event: event[1])
        ]
        intervals = zip(starts, [*starts[1:], None], strict=True)
        expected += [
            (key, start, states[start], version, start, end)
            for version, (start, end) in enumerate(intervals, 1)
        ]
    df = create_small_df(
        spark, rng.sample(events, len(events)), "key string, time bigint, state bigint"
    )
    versions = build_state_history(df, ["key"], "time", ["state"]).collect()
    assert sorted(map(tuple, versions), key=str) == sorted(expected, key=str)


def test_first_values_finds_sparse_column_value_in_last_row(spark):
    df = spark.range(9000).selectExpr(
        "id AS source_row", "id AS dense", "IF(id > 8998, 'x', NULL) AS rare"
    )
    assert get_sorted_rows(first_values(df, 2)) == [
        ("dense", 1, 0, "0"),
        ("dense", 2, 1, "1"),
        ("rare", 1, 8999, "x"),
    ]


def test_approx_head_falls_back_to_ranking_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GATHERED_ROWS", 10)
    df = spark.range(0, 900, 3).toDF("source_row")
    assert get_sorted_rows(ordering.approx_head(df, 100)) == [
        (row_id,) for row_id in range(0, 300, 3)
    ]
