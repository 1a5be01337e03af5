"""End-to-end CLI tests, from raw input files to outputs."""

import pyarrow.parquet as pq
import pytest

from kerbstone.cli import BAD_INPUT, CHECK_FAILED, OK, main
from kerbstone.config import parse_rules
from kerbstone.preset import ROAD_RULES, UPDATES
from kerbstone.rules import Range
from tests.compare import get_sorted_rows
from tests.rows import make_arrow_table, update
from tests.sample_release import FILES, make_edited_release, write_files


def test_issues_fail_run_only_with_fail_on_issues_flag(spark, tmp_path, capsys):
    data_args = ["--data", write_files(tmp_path / "raw", FILES)]
    assert main(["gate", *data_args], spark) == OK
    assert "[Vehicles] 1 rows missing FK -> Collisions" in capsys.readouterr().out
    assert main(["gate", *data_args, "--fail-on-issues"], spark) == CHECK_FAILED
    inspect_args = [
        "--out",
        str(tmp_path),
        "--nrows",
        "2",
        "--emit-samples",
        "--fail-on-issues",
    ]
    assert main(["inspect", *data_args, *inspect_args], spark) == OK
    assert (tmp_path / "_profile/samples/collisions_sample_1000.csv").is_file()


def test_build_fails_on_missing_files_and_duplicate_keys(spark, tmp_path, caplog):
    path_args = ["--data", str(tmp_path / "raw"), "--out", str(tmp_path / "out")]
    assert main(["build", *path_args], spark) == BAD_INPUT
    write_files(tmp_path / "raw", make_edited_release("Collisions.csv", "C05", "C01"))
    assert main(["build", *path_args], spark) == CHECK_FAILED
    assert "Build refused" in caplog.text
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("command", ["gate", "inspect", "build", "workflow"])
def test_all_commands_log_malformed_record(spark, tmp_path, caplog, command):
    data_args = [
        "--data",
        write_files(
            tmp_path / "raw",
            make_edited_release("Vehicles.csv", "50,10,1200", "50,10,1200,surplus"),
        ),
    ]
    out_args = [] if command == "gate" else ["--out", str(tmp_path / "out")]
    assert main(["--clean-up", command, *data_args, *out_args], spark) == BAD_INPUT
    assert "1200,surplus" in caplog.text and not (tmp_path / "out").exists()


def test_deliveries_are_built_independently(spark, tmp_path):
    write_files(tmp_path / "raw/north", FILES)
    write_files(
        tmp_path / "raw/south", make_edited_release("Collisions.csv", "C05", "C01")
    )
    assert (
        main(
            [
                "deliveries",
                "--data",
                str(tmp_path / "raw"),
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == OK
    )
    assert (
        pq.read_table(tmp_path / "out/vehicles_enriched.parquet")[
            "delivery"
        ].to_pylist()
        == ["north"] * 6
    )


def test_stream_processes_available_input_files(spark, tmp_path, capsys):
    (tmp_path / "inbox/collision_updates").mkdir(parents=True)
    pq.write_table(
        make_arrow_table(UPDATES, [update(1, "a")]),
        tmp_path / "inbox/collision_updates/1.parquet",
    )
    assert (
        main(
            [
                "stream",
                "daily-counts",
                str(tmp_path / "inbox"),
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == OK
    )
    assert "2025-01-01" in capsys.readouterr().out


def test_build_applies_rules_file_overrides(spark, tmp_path):
    rules_toml = "speeds = [25]\n[box]\nlatitude = [50, 60]\n[column_sentinels]\npolice_force = []"
    write_files(tmp_path, {"rules.toml": rules_toml})
    path_args = [
        "--data",
        write_files(tmp_path / "raw", FILES),
        "--out",
        str(tmp_path / "out"),
    ]
    assert (
        main(["build", *path_args, "--rules", str(tmp_path / "rules.toml")], spark)
        == OK
    )
    cleaned_table = pq.read_table(
        tmp_path / "out/collisions_clean.parquet",
        columns=["police_force", "speed_limit"],
    )
    assert get_sorted_rows(cleaned_table) == [(1, None), (4, 25), (4, None), (97, None)]


def test_parse_rules_adds_ranges_and_rejects_unknown_keys():
    assert parse_rules("") == ROAD_RULES
    assert parse_rules("[ranges]\nseats = [1, 9]").ranges == (
        *ROAD_RULES.ranges,
        Range("seats", 1, 9),
    )
    with pytest.raises(ValueError, match="sentinals"):
        parse_rules("sentinals = []")
