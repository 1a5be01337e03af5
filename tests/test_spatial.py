"""Test spatial jobs against brute-force results on dense, duplicate and negative coordinates."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from kerbstone.operators.centres import with_nearest_centre
from kerbstone.operators.components import connected_components
from kerbstone.operators.proximity import NO_HOT_KEYS, find_pairs_within_radius
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import COLLISIONS
from kerbstone.sources.workspace import create_small_df
from kerbstone.spatial import raster
from kerbstone.spatial import zones as zoning
from kerbstone.spatial.clusters import find_clusters
from kerbstone.spatial.duplicates import group_duplicate_reports
from kerbstone.spatial.history import add_location_history
from kerbstone.spatial.zones import assign_zones, collision_zones
from tests.compare import assert_tables_equal, get_physical_plan, get_sorted_rows
from tests.rows import make_collision, table


def generate_events(
    count: int, extent_metres: int, duration_minutes: int
) -> np.ndarray:
    """Generate random (x, y, minute) rows, a third of which share one location."""
    events = np.random.default_rng(7).integers(
        [-extent_metres, -extent_metres, 0],
        [extent_metres, extent_metres, duration_minutes],
        (count, 3),
    )
    events[::3, :2] = (10, -20)
    return events


def make_collisions_df(spark, events: np.ndarray):
    rows = [
        make_collision(
            "key",
            source_row=row_id,
            easting=x,
            northing=y,
            collision_severity=2 + row_id % 2,
            collision_date=f"{date(2020, 12, 31) + timedelta(days=minute // 1440):%d/%m/%Y}",
            collision_time=f"{minute // 60 % 24:02}:{minute % 60:02}",
        )
        for row_id, (x, y, minute) in enumerate(events.tolist())
    ]
    return table(spark, COLLISIONS, [*rows, make_collision("unplaced", source_row=-1)])


def compute_squared_distances(events: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(events[:, axis], events[:, axis]) ** 2 for axis in (0, 1)
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        next_labels := np.where(adjacency, labels, labels[:, None])
        .min(axis=1)
        .clip(max=labels),
    ):
        labels = next_labels
    return labels


@pytest.mark.parametrize("crowded", [0, 200, 10_000], ids=["swept", "mixed", "joined"])
def test_location_history_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(raster, "COMPARISONS_PER_DAY", crowded)
    events = generate_events(1200, 260, 1440 * 900)
    squared_distances = compute_squared_distances(events)
    day_gaps = np.subtract.outer(events[:, 2] // 1440, events[:, 2] // 1440)
    expected = []
    for row_id, is_prior in enumerate(
        (squared_distances <= 50**2) & (day_gaps >= 1) & (day_gaps <= 365)
    ):
        minimums = (
            (
                day_gaps[row_id, is_prior].min(),
                np.sqrt(squared_distances[row_id, is_prior].min()),
            )
            if is_prior.any()
            else (None, None)
        )
        expected.append((row_id, "key", is_prior.sum(), is_prior[::2].sum(), *minimums))
    assert (
        get_sorted_rows(
            add_location_history(make_collisions_df(spark, events), crowded=crowded)
        )
        == expected
    )


@pytest.mark.parametrize("crowded", [9, 10_000], ids=["mixed", "joined"])
def test_clusters_match_brute_force_dbscan(spark, crowded):
    events = generate_events(1200, 400, 1)
    squared_distances = compute_squared_distances(events)
    is_neighbour = squared_distances <= 30**2
    is_core = is_neighbour.sum(axis=1) >= 5
    cluster_ids = label_connected_components(is_neighbour & is_core & is_core[:, None])
    nearest_core_ids = np.where(is_core, squared_distances, np.inf).argmin(axis=1)
    expected = [
        (
            (
                row_id,
                "key",
                is_neighbour[row_id].sum(),
                "core" if is_core[row_id] else "border",
                cluster_ids[core_id],
            )
            if is_neighbour[row_id, core_id]
            else (row_id, "key", is_neighbour[row_id].sum(), "noise", None)
        )
        for row_id, core_id in enumerate(nearest_core_ids)
    ]
    assert {point_type for *_, point_type, _ in expected} == {"core", "border", "noise"}
    assert (
        get_sorted_rows(
            find_clusters(make_collisions_df(spark, events), crowded=crowded)
        )
        == expected
    )


def test_dense_squares_merge_only_when_edges_are_within_radius(spark):
    x_offsets = [0, 65, 131]
    events = np.array(
        [
            (x_offset + x, y + 100, 0)
            for x_offset in x_offsets
            for x in range(36)
            for y in range(36)
        ]
    )
    rows = get_sorted_rows(
        find_clusters(make_collisions_df(spark, events), crowded=500)
    )
    assert [row[2] for row in rows] == (
        compute_squared_distances(events) <= 30**2
    ).sum(axis=1).tolist()
    assert [row[-1] for row in rows] == [0] * 2 * 36**2 + [2 * 36**2] * 36**2


@pytest.mark.parametrize(
    ("metres", "minutes", "scouts"), [(300, 3000, 32), (1500, 70, 32), (700, 70, 1)]
)
def test_duplicate_report_groups_match_brute_force(spark, metres, minutes, scouts):
    events = generate_events(1200, metres, minutes)
    group_ids = label_connected_components(
        (compute_squared_distances(events) <= 100**2)
        & (abs(np.subtract.outer(events[:, 2], events[:, 2])) <= 30)
    )
    group_sizes = np.bincount(group_ids)
    expected = [
        (row_id, "key", group_id, group_sizes[group_id])
        for row_id, group_id in enumerate(group_ids)
        if group_sizes[group_id] > 1
    ]
    assert (
        get_sorted_rows(
            group_duplicate_reports(make_collisions_df(spark, events), scouts=scouts)
        )
        == expected
    )


def test_long_chain_and_large_star_each_form_one_component(spark, either_join):
    chain = random.Random(3).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(3000, 4000)),
        (7000, 7000),
    ]
    component_by_node = dict(
        get_sorted_rows(
            connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
        )
    )
    assert component_by_node == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(3000, 4000), 5000], 3000
    )


def assert_valid_zones(zoned_df, num_zones: int) -> float:
    """Assert the zoning invariants and return the ratio of within-zone to total sum of squares."""
    zoned_pdf = zoned_df.toPandas()
    points = zoned_pdf[["easting", "northing"]].to_numpy()
    assigned_centroids = zoned_pdf[["centre_easting", "centre_northing"]].to_numpy()
    zone_means = zoned_pdf.groupby("zone_id").mean()
    centroids = np.unique(assigned_centroids, axis=0)
    assert zone_means.index.tolist() == list(range(1, num_zones + 1))
    assert len(centroids) == num_zones
    assert (
        np.hypot(
            zone_means.easting - zone_means.centre_easting,
            zone_means.northing - zone_means.centre_northing,
        ).max()
        <= 1000
    )
    squared_errors = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_errors, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    return squared_errors.sum() / ((points - points.mean(axis=0)) ** 2).sum()


def test_zones_are_compact_and_deterministic(spark, odd_dir):
    zoned_df = collision_zones(spark, odd_dir)
    assert assert_valid_zones(zoned_df, 20) <= 0.06
    assert_tables_equal(assign_zones(zoned_df.repartition(5)), zoned_df)


def test_zones_converge_in_few_iterations_despite_outlier(
    spark, medium_dir, monkeypatch
):
    calls = []
    # The patch target string must match the name under which zones.py imports with_nearest_centre.
    monkeypatch.setattr(
        zoning,
        "with_nearest_centre",
        lambda *args: calls.append(1) or with_nearest_centre(*args),
    )
    points_df = read_clean_collisions(spark, medium_dir).select(
        "source_row", "easting", "northing"
    )
    zoned_df = assign_zones(
        points_df.union(create_small_df(spark, [(-1, 40_000_000, 0)], points_df.schema))
    )
    assert len(calls) <= 5
    assert assert_valid_zones(zoned_df, 20) <= 0.06


@pytest.mark.parametrize(("points", "zones"), [(3, 4), (60, 20)])
def test_zones_are_valid_with_few_points_and_outlier(spark, points, zones):
    events = np.array([(10**9, 0, 0), *[(7 * i, 3, 0) for i in range(points)] * 2])
    assert_valid_zones(assign_zones(make_collisions_df(spark, events)), zones)


def test_radius_join_does_not_broadcast_replicated_points(spark):
    points_df = spark.range(100).selectExpr("id * 40 AS x", "id % 2 AS y")
    pairs_df = find_pairs_within_radius(points_df, points_df, 50, hot=NO_HOT_KEYS)
    assert "Broadcast" not in get_physical_plan(pairs_df)
    assert pairs_df.count() == 100 + 2 * 99
