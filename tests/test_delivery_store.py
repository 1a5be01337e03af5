"""Tests for appending deliveries to stored tables: incremental loads, idempotency and partial failure recovery."""

import pytest

from kerbstone.deliveries.folders import scan_deliveries
from kerbstone.deliveries.store import DeliveryStore
from kerbstone.preset import COLLISIONS
from kerbstone.sources.journal import Journal
from tests.compare import get_sorted_rows
from tests.rows import make_casualty, make_collision, release
from tests.sample_release import get_file_mtimes, write_files


def make_delivery(*keys: str) -> dict[str, str]:
    return {
        "Collisions.csv": "collision_index,Officer,Officer\n"
        + "".join(f"{key},PC {key},other\n" for key in keys),
        "Vehicles.csv": "collision_index,vehicle_reference\n"
        + "".join(f"{key},1\n" for key in keys),
        "Casualties.csv": "collision_index\n",
    }


def test_load_is_idempotent_and_does_not_overwrite_existing_keys(
    spark, tmp_path, monkeypatch
):
    store = DeliveryStore(spark, str(tmp_path / "out"))
    store.start(
        release(spark, [make_collision("old")], casualties=[make_casualty("orphan")])
    )
    write_files(tmp_path / "in/a", make_delivery("old", "orphan", "new"))
    store.load(scan_deliveries(spark, str(tmp_path / "in")))

    write_files(tmp_path / "in/b", make_delivery("new", "newer"))
    deliveries = scan_deliveries(spark, str(tmp_path / "in"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Journal, "append")
        store.load(deliveries)
    store.load(deliveries)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    store.load(deliveries)

    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert get_sorted_rows(store.summary().filter("table_name != 'Casualties'")) == [
        ("Collisions", "a", 1, 2, 1),
        ("Collisions", "b", 1, 1, 1),
        ("Collisions", None, 1, 0, 0),
        ("Vehicles", "a", 1, 2, 0),
        ("Vehicles", "b", 1, 1, 0),
        ("Vehicles", None, 0, 0, 0),
    ]
    assert store.read(COLLISIONS).filter("delivery = 'b'").first().extra_columns == {
        "Officer": "PC newer"
    }
