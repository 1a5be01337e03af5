"""Test updates to stored tables: ordering, idempotency, atomicity and which files are read or rewritten."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kerbstone.operators import screens
from kerbstone.plans.processed import select_context_columns, enrich_vehicles
from kerbstone.preset import COLLISIONS, UPDATES, VEHICLES
from kerbstone.sources import versioned
from kerbstone.sources.versioned import KeyedTable, PartitionedTable
from kerbstone.sources.workspace import create_small_df
from kerbstone.updates.merge import CollisionStore
from kerbstone.updates.refresh import refresh_context
from kerbstone.updates.window import roll_window
from tests.compare import assert_tables_equal, get_physical_plan, get_sorted_rows
from tests.rows import make_collision, table, update, make_vehicle
from tests.sample_release import get_file_mtimes

RELEASED_COLLISIONS = [
    make_collision("kept"),
    make_collision("fixed"),
    make_collision("gone"),
    make_collision(None),
]
OLDER_UPDATES = [
    update(1, "fixed", 1, speed_limit=20),
    update(2, "gone", 1),
    update(3, "new", 5, speed_limit=40),
]
NEWER_UPDATES = [
    update(4, "fixed", 2, speed_limit=60),
    update(5, "gone", 2, withdrawn=True),
    update(6, "new", 5),
]


@pytest.fixture
def store(spark, tmp_path) -> CollisionStore:
    collision_store = CollisionStore(spark, str(tmp_path))
    collision_store.start(table(spark, COLLISIONS, RELEASED_COLLISIONS))
    return collision_store


@pytest.mark.parametrize(
    "portions",
    [
        [OLDER_UPDATES + NEWER_UPDATES],
        [OLDER_UPDATES, NEWER_UPDATES],
        [NEWER_UPDATES, OLDER_UPDATES],
    ],
)
def test_merge_is_order_independent_and_idempotent(spark, store, portions):
    for batch in portions:
        store.merge(table(spark, UPDATES, batch))
        store.table.compact()
    live_dirs = store.table.live_folders()
    assert store.merge(table(spark, UPDATES, OLDER_UPDATES + NEWER_UPDATES)).isEmpty()
    assert store.table.live_folders() == live_dirs
    assert get_sorted_rows(
        store.read().select("collision_index", "speed_limit", "update_id")
    ) == [
        ("fixed", 60, 4),
        ("kept", 30, None),
        ("new", 30, 6),
        (None, 30, None),
    ]


def test_failed_merge_leaves_table_unchanged(spark, store):
    snapshot = store.read().toArrow()
    failing_expr = "IF(update_id = 6, raise_error('lost'), narrative) AS narrative"
    with pytest.raises(PySparkException, match="lost"):
        store.merge(
            table(spark, UPDATES, NEWER_UPDATES)
            .repartition(2)
            .selectExpr("* EXCEPT (narrative)", failing_expr)
        )
    assert_tables_equal(store.read(), snapshot)


def test_incremental_vehicle_refresh_matches_full_rebuild(spark, store, tmp_path):
    vehicles_df = table(
        spark,
        VEHICLES,
        [make_vehicle(key) for key in ("kept", "fixed", "gone", "new", "lost", None)],
    )
    enriched_table = KeyedTable(spark, str(tmp_path / "vehicles"), ["source_row"])
    enriched_table.replace(
        enrich_vehicles(vehicles_df, select_context_columns(store.read()))
    )
    changed_counts = [
        refresh_context(
            enriched_table, store.merge(table(spark, UPDATES, batch))
        ).count()
        for batch in (NEWER_UPDATES, OLDER_UPDATES)
    ]
    assert changed_counts == [3, 0]
    assert refresh_context(enriched_table, store.decisions()).isEmpty()
    assert_tables_equal(
        enriched_table.read(),
        enrich_vehicles(vehicles_df, select_context_columns(store.read())),
    )


def test_small_change_sets_are_compacted_without_rewriting_base(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], live="value IS NOT NULL")
    keyed_table.replace(spark.range(50_000).selectExpr("id", "id AS value"))
    (base_dir,) = keyed_table.live_folders()
    for i in range(KeyedTable.MAX_CHANGE_SETS + 1):
        keyed_table.upsert(
            create_small_df(spark, [(None, i), (i, None)], "id bigint, value bigint")
        )
    assert keyed_table.live_folders()[0] == base_dir
    assert len(keyed_table.live_folders()) == 3
    assert get_sorted_rows(keyed_table.read().filter("id IS NULL OR id < 10")) == [
        (9, 9),
        (None, 8),
    ]


def test_small_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "BUCKET_ROWS", 100)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(
        spark.range(1_999).selectExpr("nullif(id, 0) AS id", "id AS value")
    )
    keyed_table.upsert(
        create_small_df(spark, [(7, -7), (8, -8)], "id bigint, value bigint")
    )
    matched_df = keyed_table.matching(
        create_small_df(spark, [(7,), (None,), (5_000,)], "id int")
    )
    assert get_sorted_rows(matched_df) == [(7, -7), (None, 0)]
    assert len(list(tmp_path.glob("*/key_bucket*"))) == 20
    assert sum("key_bucket" in path for path in matched_df.inputFiles()) <= 3


def test_roll_window_rewrites_only_changed_year_partitions(spark, tmp_path):
    def make_collisions_df(year_by_key: dict[str, int]):
        rows = [
            make_collision(key, collision_year=year)
            for key, year in year_by_key.items()
        ]
        return table(spark, COLLISIONS, rows).drop("source_row")

    old_years = range(2020, 2024)
    new_years = range(2021, 2025)
    partitioned_table = PartitionedTable(spark, str(tmp_path), "collision_year")
    partitioned_table.replace_partitions(
        make_collisions_df({"a": 2020, "b": 2021, "c": 2022, "d": 2023, "e": 2024}),
        old_years,
    )
    (unchanged_dir,) = (
        path for path in partitioned_table.live_folders() if "=2021/" in path
    )
    partition_mtimes = get_file_mtimes(unchanged_dir)

    source_df = make_collisions_df(
        {"a": 2020, "b": 2021, "c": 2023, "d": 2023, "e": 2024}
    )
    assert get_sorted_rows(
        roll_window(
            partitioned_table,
            source_df,
            old_years,
            new_years,
            updated=make_collisions_df({"c": 2023}),
        )
    ) == [
        (2020, 1, 0, 1, 0),
        (2021, 1, 1, 0, 0),
        (2022, 1, 0, 1, 0),
        (2023, 1, 2, 0, 1),
        (2024, 0, 1, 0, 1),
    ]
    assert sorted(
        Path(path).parent.name[-4:] for path in partitioned_table.live_folders()
    ) == ["2021", "2023", "2024"]
    assert unchanged_dir in partitioned_table.live_folders()
    assert get_file_mtimes(unchanged_dir) == partition_mtimes

    table_mtimes = get_file_mtimes(tmp_path)
    assert (
        roll_window(partitioned_table, source_df, old_years, new_years)
        .filter("rows_removed + rows_added > 0")
        .isEmpty()
    )
    assert get_file_mtimes(tmp_path) == table_mtimes

    partitioned_table.expire()
    assert sorted(
        path.parent.name[-4:] for path in tmp_path.glob("collision_year=*/*")
    ) == ["2021", "2023", "2024"]
    assert (
        len(list(tmp_path.glob("collision_year=*"))) == 3
        and get_file_mtimes(unchanged_dir) == partition_mtimes
    )
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_large_key_lookup_prefilters_table_without_shuffle(
    spark, tmp_path, monkeypatch, as_at_scale
):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_ROWS", -1)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    source_df = spark.range(5_000).selectExpr("nullif(id, 0) AS id", "id AS value")
    keyed_table.replace(source_df)
    lookup_df = source_df.filter("value % 10 = 0")
    prefiltered_df = keyed_table.matching(lookup_df, for_join=True)
    assert "Exchange hashpartitioning" not in get_physical_plan(prefiltered_df)
    assert (
        lookup_df.exceptAll(prefiltered_df).isEmpty() and prefiltered_df.count() < 510
    )
    monkeypatch.setattr(screens, "WORD_BITS", 2)
    assert_tables_equal(keyed_table.matching(lookup_df), lookup_df)


@pytest.mark.parametrize("word_bits", [2, 20])
def test_large_and_small_change_set_read_paths_return_same_rows(
    spark, tmp_path, monkeypatch, word_bits
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], live="value IS NOT NULL")
    keyed_table.replace(
        spark.range(1_000).selectExpr("nullif(id, 950) AS id", "id AS value")
    )
    for start in (900, 940):
        keyed_table.upsert(
            spark.range(start, start + 200).selectExpr(
                "nullif(id, 950) AS id", f"nullif({start}, id) AS value"
            )
        )
    expected_df = keyed_table.read()
    monkeypatch.setattr(KeyedTable, "SMALL_CHANGE_BYTES", 0)
    monkeypatch.setattr(screens, "WORD_BITS", word_bits)
    assert_tables_equal(keyed_table.read(), expected_df)
