"""Test the inspection job and its reports."""

import csv
import json

from kerbstone.plans.inspection import (
    JSON_REPORT,
    MARKDOWN_REPORT,
    PROFILE_CSV,
    run_inspection,
)
from tests.sample_release import FILES, make_edited_release, write_files


def test_inspection_writes_reports_and_capped_rerun_overwrites_them(spark, tmp_path):
    data_dir = write_files(tmp_path / "raw", FILES)
    out_dir = tmp_path / "out"
    findings = run_inspection(spark, data_dir, str(out_dir))
    assert findings.by_table("new_nulls") == {
        "Collisions": 6,
        "Vehicles": 6,
        "Casualties": 1,
    }

    report = json.loads((out_dir / JSON_REPORT).read_text(encoding="utf-8"))
    assert report["paths"]["data_root"] == data_dir
    assert report["paths"]["vehicles"].endswith("Vehicles.csv")
    assert report["shapes"] == {
        "Collisions": [6, 15],
        "Vehicles": [8, 8],
        "Casualties": [8, 5],
    }
    assert report["ranges"]["latitude"] == {
        "Collisions": 1,
        "Vehicles": 0,
        "Casualties": 0,
        "bounds": [-90, 90],
    }
    assert report["years_present"] == {
        "Collisions": [2009, 2020, 2021, 2022, 2023],
        "Vehicles": [2020, 2021, 2022],
    }
    assert report["categories_top"]["light_conditions"] == {
        "Collisions": [["1", 4], ["4", 1], [None, 1]],
        "Vehicles": [],
        "Casualties": [],
    }
    assert report["profiles"]["Collisions"]["columns"][4] == {
        "name": "longitude",
        "dtype": "double",
        "non_null": 4,
        "null_pct": 33.33,
        "nunique": 4,
        "examples": ["-0.1", "1.8", "2.3", "-3.2"],
    }
    assert report["issues"] == [
        "[Vehicles] 1 rows missing FK -> Collisions",
        "[Casualties] 1 rows missing FK -> Collisions",
        "[Vehicles] duplicate rows on ['collision_index', 'vehicle_reference']: 4",
        "[Casualties] duplicate rows on ['collision_index', 'vehicle_reference', 'casualty_reference']: 2",
    ]
    assert report["run"] == {"nrows": None, "emit_samples": False}

    lines = (out_dir / MARKDOWN_REPORT).read_text(encoding="utf-8").splitlines()
    assert "- Collisions.collision_index unique: ✅" in lines
    allowed_speeds = "[5, 10, 15, 20, 30, 40, 50, 60, 70, 80]"
    assert (
        f"- Speed limits not in {allowed_speeds}: Collisions=1, Vehicles=0, Casualties=0"
        in lines
    )
    header, *profiles = csv.reader(
        (out_dir / PROFILE_CSV).read_text(encoding="utf-8").splitlines()
    )
    assert header == [
        "table",
        "column",
        "dtype",
        "non_null",
        "null_pct",
        "nunique",
        "memory_bytes",
    ]
    assert len(profiles) == 28
    assert profiles == sorted(profiles)
    assert not (out_dir / "_profile/samples").exists()

    capped = run_inspection(spark, data_dir, str(out_dir), row_cap=2, samples=True)
    assert capped.by_table("sample_rows") == capped.by_table("rows")
    assert capped.by_table("rows") == {"Collisions": 2, "Vehicles": 2, "Casualties": 2}
    assert json.loads((out_dir / JSON_REPORT).read_text(encoding="utf-8"))["run"] == {
        "nrows": 2,
        "emit_samples": True,
    }
    assert (
        (out_dir / MARKDOWN_REPORT)
        .read_text(encoding="utf-8")
        .endswith("- None detected.\n")
    )
    assert (out_dir / "_profile/samples/vehicles_sample_1000.csv").read_text(
        encoding="utf-8"
    ).splitlines() == [
        *FILES["Vehicles.csv"].splitlines()[:2],
        "C01,2,2020,1,18,,,",
    ]


def test_fractional_values_are_validated_unrounded_and_reported(spark, tmp_path):
    files = make_edited_release("Collisions.csv", ",25,", ",25.5,")
    files["Vehicles.csv"] = files["Vehicles.csv"].replace(",110,0,", ",110.5,new,")
    findings = run_inspection(
        spark, write_files(tmp_path / "raw", files), str(tmp_path)
    )
    assert findings.metrics["Collisions", "speed_not_allowed"] == 1
    assert findings.metrics["Vehicles", "range_age_of_vehicle"] == 1
    assert (
        findings.metrics["Vehicles", "range_age_of_driver"],
        findings.metrics["Vehicles", "new_nulls"],
    ) == (2, 6)
    assert json.loads((tmp_path / JSON_REPORT).read_text(encoding="utf-8"))[
        "misfit_cells"
    ]["Collisions"]["speed_limit"]
    assert "- **Vehicles.age_of_vehicle**: 1" in (tmp_path / MARKDOWN_REPORT).read_text(
        encoding="utf-8"
    )


def test_inspection_handles_missing_columns_and_empty_tables(spark, tmp_path):
    files = {
        "Collisions.csv": "collision_index\n",
        "Vehicles.csv": "colour\nred\n",
        "Casualties.csv": "collision_index,vehicle_reference\na,1\na,1\n",
    }
    findings = run_inspection(
        spark, write_files(tmp_path / "raw", files), str(tmp_path / "out"), samples=True
    )
    assert (
        findings.metrics["Vehicles", "duplicate_rows"]
        == findings.metrics["Casualties", "duplicate_rows"]
        == -1
    )
    assert findings.issues() == ["[Casualties] 2 rows missing FK -> Collisions"]
    assert findings.years == {}
    assert [
        row.null_pct for row in findings.columns if row.table_name == "Collisions"
    ] == [None]
