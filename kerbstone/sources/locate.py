"""Locate each table's CSV file in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import literal, explode_rows
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.files import Folder, escape_glob

# Matches the part file name in a table that Spark wrote as a directory called NAME.csv.
_PART_FILE_PATTERN = literal(r"(?<=\.csv|\.CSV)/part-[^/]*\z")


class MissingTables(FileNotFoundError):
    """Raised when a data directory has no file for one or more tables."""

    def __init__(self, data_dir: str, tables: Sequence[str]):
        super().__init__(
            f"{data_dir} lacks {', '.join(f'{table}.csv' for table in tables)}"
        )
        self.tables = list(tables)


def choose_files(files_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Select one file per delivery and table from rows of (delivery, file_id, file_path).

    Only names ending in .csv or .CSV are candidates. Matching is case-insensitive and prefers an exact
    TABLE.csv to a substring match; directory names never match. Ties are broken by smallest path, then
    smallest id, so the result is deterministic.
    """
    candidates_df = files_df.selectExpr(
        "*",
        "IF(right(file_path, 4) IN ('.csv', '.CSV'), lower(substring_index(file_path, '/', -1)), NULL) AS name",
    )
    match_columns = {table: f"best_{index}" for index, table in enumerate(tables)}
    best_matches_df = aggregate(
        candidates_df,
        ["delivery"],
        **{
            column: f"min(struct(name != {literal(f'{table.lower()}.csv')} AS partial, file_path, file_id)) "
            f"FILTER (WHERE contains(name, {literal(table.lower())}))"
            for table, column in match_columns.items()
        },
    )
    return best_matches_df.selectExpr(
        "delivery",
        explode_rows(
            [(literal(table), column) for table, column in match_columns.items()],
            "table_name",
            "file",
        ),
        " AND ".join(f"{column} IS NOT NULL" for column in match_columns.values())
        + " AS delivery_complete",
    ).selectExpr(
        "delivery",
        "table_name",
        "CASE WHEN file IS NULL THEN 'missing' WHEN file.partial THEN 'partial' ELSE 'exact' END AS match_kind",
        "file.file_id",
        "file.file_path",
        "delivery_complete",
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path`` and ``url`` of every non-hidden, non-empty file without reading its content."""
    files_df = spark.read.load(
        escape_glob(root), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr("path", "_metadata.file_path AS url")


def locate_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, str]:
    """Find each table's CSV path recursively. A directory of part files named like a CSV file counts as one file."""
    if not Folder(spark, data_dir).exists():
        raise MissingTables(data_dir, tables)
    files_df = list_files(spark, data_dir).selectExpr(
        "'' AS delivery",
        "0 AS file_id",
        f"regexp_replace(path, {_PART_FILE_PATTERN}, '') AS file_path",
    )
    paths = {
        row.table_name: row.file_path
        for row in choose_files(files_df, tables).collect()
    }
    if missing_tables := [table for table in tables if not paths.get(table)]:
        raise MissingTables(data_dir, missing_tables)
    return paths
