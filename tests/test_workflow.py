"""Test stopping and resuming the workflow."""

import pytest

from kerbstone.plans import workflow
from kerbstone.plans.workflow import STAGES, Workflow
from kerbstone.release import Release
from tests.sample_release import (
    FILES,
    make_edited_release,
    get_file_mtimes,
    write_files,
)


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    data_dir = write_files(tmp_path / "raw", FILES)
    output_dir = tmp_path / "out"

    def make_workflow() -> Workflow:
        return Workflow(Release.open(spark, data_dir), str(output_dir))

    def fail_after_partial_write(*_):
        spark.range(1).toDF("source_row").write.parquet(
            str(output_dir / "vehicles_enriched.parquet")
        )
        raise OSError("disk full")

    assert make_workflow().run(until="collisions_clean") == [
        "columns_profile_csv",
        "collisions_clean",
    ]
    completed_mtimes = get_file_mtimes(
        output_dir / "collisions_clean.parquet"
    ) | get_file_mtimes(output_dir / "_profile")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(workflow, "write_processed", fail_after_partial_write)
        make_workflow().run()
    assert [row.row_count for row in make_workflow().status().collect()] == [
        28,
        5,
        None,
        None,
    ]

    assert make_workflow().run() == ["vehicles_enriched", "casualties_enriched"]
    assert make_workflow().run() == []
    assert [row[2:] for row in make_workflow().status().collect()] == [
        (1, 28),
        (1, 5),
        (3, 6),
        (3, 7),
    ]
    assert completed_mtimes.items() <= get_file_mtimes(output_dir).items()

    write_files(tmp_path / "raw", make_edited_release("Vehicles.csv", "C99", "C100"))
    assert make_workflow().run() == list(STAGES)
