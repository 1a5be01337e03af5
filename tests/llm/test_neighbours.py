"""Tests for Hilbert curve keys and approximate nearest neighbour search, validated against brute force."""

import itertools
import math

import numpy as np
import pytest

from kerbstone.llm.hilbert import Curves, hilbert_keys
from kerbstone.llm.neighbours import HilbertSearchConfig, nearest_neighbours
from tests.llm.texts import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_projections_preserve_subspace_despite_noise_and_outliers():
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(64, 4))).Q.T
    sample = rng.normal(size=(2_000, 4)) @ basis + 0.15 * rng.normal(size=(2_000, 64))
    sample[:10] = 1e100 * rng.normal(size=(10, 64))
    for projection in Curves.fitted(sample, count=4, dimensions=8, seed=0).projections:
        axes = projection / np.linalg.norm(projection, axis=0)
        assert np.allclose(axes.T @ axes, np.eye(8))
        assert (np.linalg.norm(basis @ axes, axis=1) > 0.99).all()


@pytest.mark.parametrize(("true_dimensions", "widest"), [(3, 0.1), (32, 0.9)])
def test_recall_generalises_beyond_probes_and_low_rank_data_narrows_window(
    spark, true_dimensions, widest
):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(6_000, true_dimensions))
        @ np.linalg.qr(rng.normal(size=(32, 32))).Q[:true_dimensions]
    )
    vectors_df = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    neighbours = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        search=HilbertSearchConfig(probe_rows=60),
    ).collect()

    distances = {
        query_id: np.linalg.norm(points - points[query_id], axis=1)
        for query_id in range(0, len(points), 20)
    }
    expected = {
        (query_id, vec_id)
        for query_id, row in distances.items()
        for vec_id in np.argsort(row)[1:11]
    }
    assert len(neighbours) == len(expected) and neighbours[0].window_share < widest
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(row.score, distances[row.query_id][row.vec_id], rel_tol=1e-12)
        for row in neighbours
    )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
    ]
    other_rows = [
        (None, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
        (8, [1.0, -1.0]),
        (9, [2.0]),
        (10, [1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*invalid_rows, *other_rows, *((100 + i, [9.0, 9.0]) for i in range(3_000))],
        VECTORS_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id IN (1, 2, 3, 4, 5, 6, 10, 101, 3000)"),
        count=3,
    )
    assert sorted(row[:4] for row in neighbours_df.collect()) == [
        *((10, rank, vec_id, 1.0) for rank, vec_id in enumerate([7, 8, 9], 1)),
        *((101, rank, vec_id, 0.0) for rank, vec_id in enumerate([100, 102, 103], 1)),
        *((3000, rank, vec_id, 0.0) for rank, vec_id in enumerate([100, 101, 102], 1)),
    ]


@pytest.mark.parametrize("query_type", ["float", "double"])
def test_float_vector_distances_use_double_precision(spark, query_type):
    points = (
        np.random.default_rng(0).normal(size=(20, 5)).astype(np.float32).astype(float)
    )
    vectors_df = table(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<float>"
    )
    queries_df = table(
        spark, [(99, [0.1] * 5)] * 2, f"vec_id bigint, embedding array<{query_type}>"
    )
    distances = np.linalg.norm(points - queries_df.first().embedding, axis=1)
    neighbours = sorted(nearest_neighbours(vectors_df, queries_df).collect())
    assert [row.vec_id for row in neighbours] == np.argsort(distances)[:10].tolist()
    assert all(
        math.isclose(row.score, distances[row.vec_id], rel_tol=1e-12)
        for row in neighbours
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            table(spark, rows, VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA)
        ).collect()
        == []
    )
