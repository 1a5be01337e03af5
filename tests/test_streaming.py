"""Test streaming jobs with late data, replays and failures between a batch write and its checkpoint commit."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.preset import CASUALTIES, COLLISIONS, UPDATES, VEHICLES
from kerbstone.sources import versioned
from kerbstone.streaming.arrivals import EnrichCasualties, VehicleParity
from kerbstone.streaming.feed import CleanUpdates, MergeUpdates
from kerbstone.streaming.job import read_file_stream
from kerbstone.streaming.monitors import DailyCounts, HotspotCells, QualityMonitor
from tests.compare import get_sorted_rows
from tests.rows import (
    make_arrow_table,
    make_casualty,
    make_collision,
    table,
    update,
    make_vehicle,
)

LOCATION_A = {"easting": 1500, "northing": 2500}
LOCATION_B = {"easting": -10, "northing": 2500}

FIRST_UPDATES = [
    update(1, "a", 10, collision_severity=2, **LOCATION_A),
    update(2, "b", 10, speed_limit=25, **LOCATION_A),
    update(3, "c", 10, **LOCATION_A),
    update(4, "d", 10, withdrawn=True),
    update(5, "e", 10, **LOCATION_B),
]
LATER_UPDATES = [
    FIRST_UPDATES[0],
    update(6, "c", 30, **LOCATION_B),
    update(7, "d", -1, delay=timedelta(days=8), **LOCATION_A),
    update(8, "f", 30, latitude=0.0, **LOCATION_A),
]


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that writes rows to a new file in a table's source directory and opens its stream."""

    def append_and_read_stream(spec, rows):
        source_dir = tmp_path / spec.name
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(spec, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return read_file_stream(spark, str(source_dir), spec)

    return append_and_read_stream


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def inject_failure_after(func):
    def call_then_fail(*args):
        func(*args)
        raise OSError("stopped")

    return call_then_fail


def crash_and_resume(make_job):
    """Fail a job right after it writes its next batch, then return a new job resumed from the checkpoint."""
    job = make_job()
    job.apply = inject_failure_after(job.apply)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()
    resumed_job = make_job()
    resumed_job.catch_up()
    return resumed_job


def run_feed_with_restart(inbox, make_job):
    make_job(inbox(UPDATES, FIRST_UPDATES)).catch_up()
    updates_stream = inbox(UPDATES, LATER_UPDATES)
    return crash_and_resume(lambda: make_job(updates_stream))


def test_clean_updates_deduplicates_and_validates_feed(inbox, out):
    job = run_feed_with_restart(inbox, lambda stream: CleanUpdates(stream, out))
    assert "Arrow" not in job.stream._jdf.queryExecution().analyzed().toString()
    speed_limits = get_sorted_rows(job.result().select("update_id", "speed_limit"))
    assert speed_limits == [(1, 30), (2, None), (3, 30), (5, 30), (6, 30), (7, 30)]
    assert get_sorted_rows(job.misplaced().select("update_id")) == [(8,)]


def test_late_update_does_not_restore_withdrawn_collision(spark, inbox, out):
    released_df = table(
        spark,
        COLLISIONS,
        [make_collision("d"), make_collision("f"), make_collision("z")],
    )
    job = run_feed_with_restart(
        inbox, lambda stream: MergeUpdates(stream, released_df, out)
    )
    applied_updates = get_sorted_rows(
        job.result().select("collision_index", "update_id")
    )
    assert applied_updates == [("a", 1), ("b", 2), ("c", 6), ("e", 5), ("z", None)]


def test_daily_counts_group_by_utc_event_date(inbox, out):
    assert get_sorted_rows(
        run_feed_with_restart(inbox, lambda stream: DailyCounts(stream, out)).result()
    ) == [
        (date(2024, 12, 31), 1, 1, 0, 0, 1),
        (date(2025, 1, 1), 1, 5, 1, 1, 0),
        (date(2025, 1, 2), 1, 2, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("job_type", "periods"), [(DailyCounts, 1), (QualityMonitor, 7)]
)
def test_late_file_counts_new_updates_and_ignores_replays(
    inbox, out, job_type, periods
):
    job_type(
        inbox(UPDATES, [update(1, "a"), update(1, "a"), update(2, "b", hour=24 * 400)]),
        out,
    ).catch_up()
    updates_stream = inbox(UPDATES, [update(1, "a"), update(3, "c")])
    assert (
        sum(row.updates for row in job_type(updates_stream, out).catch_up().collect())
        == 3 * periods
    )


def test_update_is_counted_in_seven_sliding_windows(inbox, out):
    windows = (
        run_feed_with_restart(inbox, lambda stream: QualityMonitor(stream, out))
        .result()
        .collect()
    )
    assert sum(window.updates for window in windows) == 7 * 7
    assert (date(2025, 1, 1), 6, 0, 1, 0, 1, 2 / 6) in windows
    assert min(windows) == (date(2024, 12, 26), 4, 0, 0, 0, 1, 1 / 4)


def test_moved_collision_is_removed_from_old_cell_despite_failure_between_table_writes(
    inbox, out
):
    assert HotspotCells(inbox(UPDATES, FIRST_UPDATES), out).catch_up().collect() == [
        (1, 2, 3, 1)
    ]
    updates_stream = inbox(UPDATES, LATER_UPDATES)
    job = HotspotCells(updates_stream, out)
    job.cells.upsert = inject_failure_after(job.cells.upsert)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()
    assert get_sorted_rows(
        crash_and_resume(lambda: HotspotCells(updates_stream, out)).result()
    ) == [(-1, 2, 2, 0), (1, 2, 2, 1)]


def test_late_casualty_with_lower_source_row_replaces_existing_row(spark, inbox, out):
    static_dfs = table(spark, COLLISIONS, [make_collision("a")]), table(
        spark, VEHICLES, [make_vehicle("a", 99, vehicle_type=3)]
    )
    first_batch = [
        make_casualty("a", None, source_row=5),
        make_casualty("b", source_row=6),
    ]
    EnrichCasualties(inbox(CASUALTIES, first_batch), *static_dfs, out).catch_up()
    casualties_stream = inbox(
        CASUALTIES,
        [make_casualty("a", -1, source_row=1), make_casualty("b", source_row=9)],
    )
    result_df = crash_and_resume(
        lambda: EnrichCasualties(casualties_stream, *static_dfs, out)
    ).result()
    assert get_sorted_rows(
        result_df.select("source_row", "speed_limit", "vehicle_type")
    ) == [(1, 30, 3), (6, None, None)]


def test_reconciliation_clears_collision_once_vehicle_count_matches(inbox, out):
    collisions = [
        make_collision("a", number_of_vehicles=2, source_row=5),
        make_collision("c", source_row=6),
        make_collision(None),
    ]
    streams = inbox(COLLISIONS, collisions), inbox(
        VEHICLES, [make_vehicle("a"), make_vehicle("b"), make_vehicle("c")]
    )
    result_df = VehicleParity(*streams, out).catch_up()
    assert get_sorted_rows(result_df) == [
        ("a", 2, 1, "waiting"),
        ("b", None, 1, "no_collision"),
    ]

    inbox(
        COLLISIONS,
        [
            make_collision("b", number_of_vehicles=99),
            make_collision("c", number_of_vehicles=0),
        ],
    )
    inbox(VEHICLES, [make_vehicle("a"), make_vehicle("a", None), make_vehicle("a", -1)])
    result_df = crash_and_resume(lambda: VehicleParity(*streams, out)).result()
    assert get_sorted_rows(result_df) == [
        ("b", None, 1, "not_declared"),
        ("c", 0, 1, "excess"),
    ]


def test_prefiltered_static_tables_return_first_row_per_key(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(versioned.KeyedTable, "BUCKET_ROWS", 2)
    collisions = [
        make_collision("a"),
        make_collision("a", speed_limit=60),
        make_collision(None, speed_limit=20),
    ]
    vehicles = [
        make_vehicle("a", vehicle_type=3),
        make_vehicle(None, vehicle_type=4),
        make_vehicle(None, vehicle_type=5),
    ]
    static_dfs = table(spark, COLLISIONS, collisions), table(spark, VEHICLES, vehicles)
    casualties_stream = inbox(
        CASUALTIES, [make_casualty("a"), make_casualty(None), make_casualty("b")]
    )
    result_df = EnrichCasualties(casualties_stream, *static_dfs, out).catch_up()
    actual_df = result_df.select("collision_index", "speed_limit", "vehicle_type")
    assert get_sorted_rows(actual_df) == [
        ("a", 30, 3),
        ("b", None, None),
        (None, 20, 4),
    ]
