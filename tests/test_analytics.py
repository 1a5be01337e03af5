"""Tests for vehicle counts against brute-force pairing, and for the partition layout of summary outputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from kerbstone.analytics.labels import CODED_FIELDS, dimension_tables
from kerbstone.analytics.road_users import count_by_other_vehicle, count_type_pairs
from kerbstone.spatial.grids import ZOOMS, map_tile_counts
from tests.rows import make_casualty, make_collision, release, make_vehicle

_RNG = random.Random(5)
KEYS = [*map(str, range(30)), None]
NUMBERS = [1, 2, 3, 4, None]

VEHICLES = [
    make_vehicle(key, vehicle_ref, vehicle_type=_RNG.choice([1, 9, 9, 11, None]))
    for key in KEYS
    for vehicle_ref in _RNG.sample(NUMBERS, _RNG.randint(0, 5))
]
CASUALTIES = [
    make_casualty(
        _RNG.choice(KEYS),
        _RNG.choice(NUMBERS),
        1000 + i,
        casualty_type=_RNG.choice([0, 9, None]),
    )
    for i in range(200)
]


def get_vehicles_with_known_type(key: str) -> list[dict]:
    return [
        row
        for row in VEHICLES
        if row["collision_index"] == key and row["vehicle_type"] is not None
    ]


def test_vehicle_type_pair_counts_match_brute_force(spark):
    keys_by_pair = defaultdict(list)
    for key in KEYS[:-1]:
        for pair in combinations(
            sorted(row["vehicle_type"] for row in get_vehicles_with_known_type(key)), 2
        ):
            keys_by_pair[pair].append(key)
    severe_keys = set(KEYS[::3])
    collisions = [make_collision(key, collision_severity=1) for key in severe_keys] + [
        make_collision(key) for key in KEYS[:20]
    ]
    expected = [
        (*pair, len(keys), len(set(keys)), len(severe_keys & set(keys)))
        for pair, keys in keys_by_pair.items()
    ]
    assert sorted(
        count_type_pairs(release(spark, collisions, VEHICLES * 2)).collect()
    ) == sorted(expected)


def test_casualty_counts_by_other_vehicle_match_brute_force(spark):
    expected = Counter()
    for casualty in (row for row in CASUALTIES if row["collision_index"] is not None):
        other_types = {
            row["vehicle_type"]
            for row in get_vehicles_with_known_type(casualty["collision_index"])
            if casualty["casualty_type"] == 0
            or row["vehicle_reference"] != casualty["vehicle_reference"]
        }
        expected.update(
            (casualty["casualty_type"], vehicle_type)
            for vehicle_type in other_types or [None]
        )
    actual = count_by_other_vehicle(
        release(spark, [], VEHICLES, CASUALTIES * 2)
    ).collect()
    assert {row[:2]: row.casualties for row in actual} == expected


def test_dimensions_are_partitioned_by_field_and_tiles_by_zoom(
    spark, small_dir, tmp_path
):
    dimension_tables(spark, small_dir, str(tmp_path))
    map_tile_counts(spark, small_dir, str(tmp_path))
    field_partitions = {
        f"field_name={name}" for names in CODED_FIELDS.values() for name in names
    }
    assert {
        path.name for path in tmp_path.glob("*.parquet/*=*")
    } == field_partitions | {f"zoom={zoom}" for zoom in ZOOMS}
