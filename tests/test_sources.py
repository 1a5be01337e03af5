"""Test file discovery, reading and writing."""

from itertools import product
from types import SimpleNamespace

import pytest

from kerbstone.deliveries.folders import scan_deliveries
from kerbstone.session import default_settings
from kerbstone.sources.csv_files import (
    VERBATIM,
    CsvFormat,
    parse_csv,
    read_csv,
    read_csv_file,
    write_csv_file,
)
from kerbstone.sources.csv_records import MalformedCsv
from kerbstone.sources.files import Folder
from kerbstone.sources.journal import Journal
from kerbstone.sources.locate import MissingTables, locate_tables
from kerbstone.sources.parquet import materialise, working_tables_removed
from kerbstone.sources.workspace import (
    new_temp_path,
    get_checkpoint_dir,
    create_small_df,
)
from tests.compare import assert_tables_equal, get_sorted_rows
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.sample_release import write_files

TABLES = ["Collisions", "Vehicles", "Casualties"]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_locate_tables_prefers_exact_name_over_substring_match(spark, tmp_path):
    root = tmp_path / "release [2025] é+"
    names = [
        "z/collisions.csv",
        "Collisions_old.csv",
        "sub/VEHICLES_2024.CSV",
        "Casualties.csv/part-0.csv",
    ]
    write_files(root, dict.fromkeys(names, "a\n1\n"))
    table_paths = locate_tables(spark, str(root), TABLES)
    relative_paths = [
        table_paths[table].removeprefix(f"file:{root}/") for table in TABLES
    ]
    assert relative_paths == [
        "z/collisions.csv",
        "sub/VEHICLES_2024.CSV",
        "Casualties.csv",
    ]
    assert [read_csv(spark, path, {}).first().a for path in table_paths.values()] == [
        1,
        1,
        1,
    ]


def test_locate_tables_reports_all_missing_tables(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["Vehicles.csv", "collisions/data.csv", "Casualties.csv.bak"], "a\n"
        ),
    )
    with pytest.raises(MissingTables, match="lacks Collisions.csv, Casualties.csv"):
        locate_tables(spark, str(tmp_path), TABLES)
    with pytest.raises(
        MissingTables, match="lacks Collisions.csv, Vehicles.csv, Casualties.csv"
    ):
        locate_tables(spark, str(tmp_path / "absent"), TABLES)


def test_read_csv_resolves_columns_by_name_and_infers_undeclared_types(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}id,speed,a.b,ratio,flag,clock,blank\n"
    write_files(
        tmp_path,
        {
            "t.csv": header
            + "20201E12,30.0,1,1,true,17:30,\n010219808,30.7,NA,2.5,FALSE,09:00,n/a\n"
        },
    )
    path = str(tmp_path / "t.csv")
    types = {"absent": "double", "speed": "bigint", "id": "string"}
    assert get_sorted_rows(read_csv(spark, path, types).drop("source_row")) == [
        ("010219808", 30.7, None, 2.5, False, "09:00", None),
        ("20201E12", 30, 1, 1.0, True, "17:30", None),
    ]
    inferred_df = read_csv(
        spark, path, types, CsvFormat(infer_types=True), identifiers=["id"]
    )
    assert get_sorted_rows(inferred_df.select("id", "speed")) == [
        ("010219808", 30.7),
        ("20201E12", 30.0),
    ]


def test_read_csv_preserves_unnamed_column(spark, tmp_path):
    write_files(tmp_path, {"t.csv": ",a\r\n0,5\r\n\r\n1,-inf\r\n"})
    df = read_csv(spark, str(tmp_path / "t.csv"), {"a": "double"}).drop("source_row")
    assert get_sorted_rows(df) == [(0, 5.0), (1, float("-inf"))]


def test_nan_is_valid_double_when_not_a_null_marker(spark, tmp_path):
    write_files(tmp_path, {"t.csv": "a\nNaN\n"})
    assert parse_csv(
        spark, str(tmp_path / "t.csv"), {"a": "double"}, VERBATIM
    ).misfits == {"a": 0}


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_files(
        tmp_path, {"t.csv/part-0.csv": "a,b\n1,2\n", "t.csv/part-1.csv": "b,a\n2,1\n"}
    )
    with pytest.raises(MalformedCsv, match="header"):
        read_csv(
            spark, str(tmp_path / "t.csv"), {"a": "bigint", "b": "bigint"}
        ).collect()


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ("1,2,3", "more fields"),
        ('"1"2,3', "badly quoted"),
        ('1,"2', "without its partner"),
    ],
)
def test_read_csv_reports_malformed_record_instead_of_truncating(
    spark, tmp_path, record, problem
):
    write_files(tmp_path, {"t.csv": f"a,b\n{record}\n4,5\n"})
    with pytest.raises(MalformedCsv, match=f"(?s){problem}.*t.csv: '{record}'"):
        read_csv(spark, str(tmp_path / "t.csv"), {"a": "bigint", "b": "bigint"})


def test_parse_csv_widens_column_types_and_counts_mismatches(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "t.csv": 'key,age,size,n,note\n1.5,120.5,new,3e1,"NA"\n01,-1,7,"NA",5" nail\n2\n'
        },
    )
    types = {**dict.fromkeys(["key", "age", "size", "n"], "bigint"), "note": "string"}
    parsed = parse_csv(spark, str(tmp_path / "t.csv"), types, keys=["key"])
    assert parsed.misfits == {"key": 1, "age": 1, "size": 1, "n": 0}
    assert [row[1:] for row in get_sorted_rows(parsed.rows)] == [
        ("1.5", 120.5, "new", 30, "NA"),
        ("01", -1.0, "7", None, '5" nail'),
        ("2", None, None, None, None),
    ]


@pytest.mark.parametrize("needed", [None, 200])
def test_read_csv_preserves_quoted_newlines_across_splits(spark, tmp_path, needed):
    notes = [
        f'say "{n}",\r\n\n' * (n % 4) + "end\n" * 400 * (n == 50) + "."
        for n in range(300)
    ]
    records = "".join(
        f'{n},"{note.replace('"', '""')}"\r\n' for n, note in enumerate(notes)
    )
    write_files(tmp_path, {"t.csv": "n,note\r\n" + records})
    with default_settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(
            spark,
            str(tmp_path / "t.csv"),
            {"note": "string"},
            CsvFormat(rows_needed=needed),
        )
    assert [row[1:] for row in get_sorted_rows(df)] == list(enumerate(notes))[:needed]


@pytest.mark.parametrize(
    "parts",
    [
        {"t.csv": range(2000)},
        {"t.csv/a b.csv": range(10), "t.csv/c+.csv": range(10, 2000)},
    ],
)
def test_read_csv_preserves_row_order_across_splits_and_part_files(
    spark, tmp_path, parts
):
    write_files(
        tmp_path,
        {
            name: "n\n" + "".join(f"{n}\n" for n in numbers)
            for name, numbers in parts.items()
        },
    )
    with default_settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path / "t.csv"), {"n": "bigint"})
        assert df.rdd.getNumPartitions() > 10
        rows = get_sorted_rows(df)
    assert [n for _, n in rows] == list(range(2000))
    assert len(dict(rows)) == 2000


def test_capped_read_returns_first_rows_without_parsing_entire_file(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}n,m",
        "",
        *(f"{n},x" for n in range(5000)),
        "a,line,broken,on,purpose",
    ]
    write_files(tmp_path, {"t.csv": "\r\n".join(lines)})
    with default_settings(spark, SMALL_SPLITS_CONF):
        rows = get_sorted_rows(
            read_csv(spark, str(tmp_path / "t.csv"), {}, CsvFormat(rows_needed=300))
        )
    assert [row[1:] for row in rows] == [(n, "x") for n in range(300)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_texts = map("".join, product('a ,"\\#\0\r\n', repeat=3))
    df = create_small_df(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, *special_texts, None])),
        "source_row bigint, text string",
    )
    folder = Folder(spark, str(tmp_path))
    write_csv_file(df, folder, "out.csv", order=["source_row"])
    assert_tables_equal(read_csv_file(spark, folder / "out.csv", df.schema), df)
    assert_tables_equal(
        read_csv(spark, folder / "out.csv", {"text": "string"}, VERBATIM), df
    )


def test_scan_deliveries_returns_files_and_numbered_lines(spark, tmp_path):
    lines = ["header", "", *map(str, range(1000))]
    write_files(
        tmp_path,
        {
            "north é/sub/Vehicles.CSV": "\r\n".join(lines),
            "south/notes.txt": "x",
            "stray.csv": "x",
        },
    )
    with default_settings(spark, SMALL_SPLITS_CONF):
        deliveries = scan_deliveries(spark, str(tmp_path))
    assert get_sorted_rows(deliveries.files.drop("file_id")) == [
        ("north é", "sub/Vehicles.CSV"),
        ("south", "notes.txt"),
    ]
    assert get_sorted_rows(deliveries.lines.drop("file_id")) == list(
        enumerate(lines, 1)
    )


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    assert journal.latest() is None
    for number in range(12):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}
    assert [entry["number"] for entry in journal.entries()] == list(range(12))


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cleanup_removes_only_temp_tables_created_in_context(spark):
    existing_df = materialise(spark.range(1))
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    names_before = checkpoint_dir.names()
    with working_tables_removed(spark):
        assert materialise(existing_df).count() == 1
    assert checkpoint_dir.names() == names_before


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
