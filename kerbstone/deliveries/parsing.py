"""Parse delivered CSV lines into typed rows and rejected lines.

A delivery is a folder expected to contain one CSV file per table. Lines are joined to their file's header and
parsed in parallel, so neither a very large file nor a very large number of files is collected on one node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.csv_text import (
    MISSING_MARKERS,
    split_fields,
    strip_byte_order_mark,
)
from kerbstone.functions.sql import first_matching_label, literal, literals
from kerbstone.functions.values import parse_as, null_if_in
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.operators.reshape import derive_columns
from kerbstone.preset import COLLISIONS, DELIVERY_FILES, DELIVERY_LINES, RELEASE_TABLES
from kerbstone.rules import TableSpec
from kerbstone.sources.locate import choose_files
from kerbstone.sources.parquet import publish_table, read_table, materialise
from kerbstone.sources.workspace import new_temp_path

REJECTED_LINES = "quarantine/rejected_lines"
ACCEPTED = "reason IS NULL"
EXTRA_COLUMNS = "extra_columns"


@dataclass(frozen=True)
class Deliveries:
    """Delivered files as (file_id, delivery, file_path) and their lines as (file_id, line_no, line_text)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read the files and lines tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, DELIVERY_FILES),
            read_table(spark, data_dir, DELIVERY_LINES),
        )

    def chosen(self, tables: Sequence[TableSpec] = RELEASE_TABLES) -> DataFrame:
        """Select the input file for each delivery and table. ``file_id`` is null if the file is missing."""
        return choose_files(self.files, [spec.name for spec in tables])

    def headers(self, tables: Sequence[TableSpec] = RELEASE_TABLES) -> DataFrame:
        """Return each selected file with its column ``names`` (null if the header is missing, empty or badly quoted)."""
        parsed_headers = (
            self.lines.filter("line_no = 1")
            .selectExpr("file_id", f"{strip_byte_order_mark('line_text')} AS header")
            .filter("header != ''")
            .selectExpr("file_id", f"{split_fields('header')} AS names")
        )
        return (
            self.chosen(tables)
            .filter("file_id IS NOT NULL")
            .join(parsed_headers, "file_id", "left")
        )

    def records(self, headers: DataFrame, *passthrough: str) -> DataFrame:
        """Split the non-empty data lines of the files in ``headers`` into ``fields``, with any rejection ``reason``.

        ``passthrough`` lists expressions over ``headers`` to include with every line.
        """
        file_metadata = headers.selectExpr(
            "file_id", "bigint(array_size(names)) AS header_fields", *passthrough
        )
        data_lines = self.lines.filter("line_no > 1 AND line_text != ''")
        hot_keys = find_hot_keys(self.lines, ["file_id"])
        lines = lookup_join(
            data_lines,
            file_metadata,
            ["file_id"],
            "inner",
            hot=hot_keys,
            spread_by=["line_no"],
        )
        reason = first_matching_label(
            {
                "no_header": "header_fields IS NULL",
                "bad_quoting": "fields IS NULL",
                "too_few_fields": "array_size(fields) < header_fields",
                "too_many_fields": "array_size(fields) > header_fields",
            }
        )
        parsed_lines = derive_columns(lines, fields=split_fields("line_text"))
        return derive_columns(
            parsed_lines, line_fields="bigint(array_size(fields))", reason=reason
        )

    def bound_records(
        self, headers: DataFrame, columns_expr: str, *passthrough: str
    ) -> DataFrame:
        """Return ``records`` with ``cells`` holding the columns named in the SQL array ``columns_expr``, in order.

        Each name resolves to its first occurrence in the header. Missing columns and missing-value markers
        become null. Only accepted lines have cells, and only rejected lines keep their raw text. All other
        columns go into the ``extra_columns`` map.
        """
        positions = f"transform({columns_expr}, name -> int(array_position(names, name)) - 1) AS positions"
        extra_positions = f"transform(array_except(names, {columns_expr}), name -> (name, int(array_position(names, name)) - 1))"
        cell = null_if_in("get(fields, position)", MISSING_MARKERS)
        return derive_columns(
            self.records(
                headers,
                positions,
                f"map_from_entries({extra_positions}) AS {EXTRA_COLUMNS}",
                *passthrough,
            ),
            cells=f"IF({ACCEPTED}, transform(positions, position -> {cell}), NULL)",
            line_text=f"IF({ACCEPTED}, NULL, line_text)",
            **{
                EXTRA_COLUMNS: f"IF({ACCEPTED}, transform_values({EXTRA_COLUMNS}, (name, position) -> {cell}), NULL)"
            },
        ).drop("fields", "positions")


def value_by_table(values: dict[TableSpec, str]) -> str:
    """Build a SQL CASE expression that selects a value by ``table_name``."""
    branches = " ".join(
        f"WHEN {literal(spec.name)} THEN {value}" for spec, value in values.items()
    )
    return f"CASE table_name {branches} END"


EXPECTED_COLUMNS = value_by_table(
    {spec: f"array({literals(spec.columns)})" for spec in RELEASE_TABLES}
)
_KEY_COLUMNS = value_by_table(
    {spec: f"array({literals(spec.key)})" for spec in RELEASE_TABLES}
)
KEY_COMPLETE = f"coalesce(array_size(array_except({_KEY_COLUMNS}, names)) = 0, false)"


def cast_accepted_records(
    records: DataFrame, spec: TableSpec, *passthrough: str
) -> DataFrame:
    """Cast the accepted records to the table's schema. ``cells`` must follow the table's column order."""
    cell_exprs = [
        f"cells[{index}] AS {name}" for index, name in enumerate(spec.columns)
    ]
    untyped_df = records.filter(ACCEPTED).selectExpr(*passthrough, *cell_exprs)
    return derive_columns(
        untyped_df,
        **{name: parse_as(name, dtype) for name, dtype in spec.columns.items()},
    )


def quarantine_lines(records: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the rejected lines with their source location and reason, and return the stored table."""
    rejected = records.filter(f"NOT {ACCEPTED}")
    columns = [
        "file_id",
        "line_no",
        "reason",
        "header_fields",
        "line_fields",
        "line_text",
    ]
    return publish_table(rejected.select(*columns), out_dir, REJECTED_LINES)


def deduplicate_headers(headers: DataFrame) -> DataFrame:
    """Return one header per file. A file such as ``collisions_vehicles.csv`` is selected for multiple tables."""
    return headers.select("file_id", "names").distinct()


def ingest_table(deliveries: Deliveries, spec: TableSpec, out_dir: str) -> DataFrame:
    """Parse one table's files into a single typed table, quarantining malformed lines.

    Columns are resolved by name: unknown columns are ignored and missing ones are null. Strings are preserved
    exactly, and nothing is cleaned or deduplicated.
    """
    records = materialise(
        deliveries.bound_records(deliveries.headers([spec]), EXPECTED_COLUMNS).drop(
            EXTRA_COLUMNS
        )
    )
    quarantine_lines(records, out_dir)
    return publish_table(
        cast_accepted_records(records, spec, "file_id", "line_no"),
        out_dir,
        f"delivered_{spec.name}",
    )


def locate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's CSV file in every delivery and report which are missing."""
    return choose_files(
        read_table(spark, data_dir, DELIVERY_FILES),
        [spec.name for spec in RELEASE_TABLES],
    )


def csv_ingest_collisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered collision files into one typed table, tolerating differences in their headers."""
    return ingest_table(
        Deliveries.from_parquet(spark, data_dir),
        COLLISIONS,
        out_dir or new_temp_path(spark),
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from the delivered files, with their source location and rejection reason."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    return quarantine_lines(
        deliveries.records(deduplicate_headers(deliveries.headers())), out_dir
    )
