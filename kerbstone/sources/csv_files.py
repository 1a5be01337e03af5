"""Read CSV files by column name and write them without altering values.

Spark's defaults corrupt this kind of data: schema inference reads ``20201E12`` as a number and drops leading
zeros, an explicit schema binds by position and nulls values that fail to parse, and the writer trims whitespace.
"""

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from csv import reader
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.functions.csv_text import (
    BYTE_ORDER_MARK,
    MISSING_MARKERS,
    split_raw_fields,
    unquote,
)
from kerbstone.functions.sql import literal
from kerbstone.functions.values import (
    INTEGER_TYPES,
    is_number,
    infer_narrowest_type,
    parse_as,
    null_if_in,
)
from kerbstone.operators.reshape import aggregate, derive_columns, melt
from kerbstone.rules import DECLARED_TYPE, ROW_ORDER, ColumnTypes
from kerbstone.sources.csv_records import MAX_ERROR_EXAMPLES, CsvText
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.parquet import materialise_with_metrics
from kerbstone.sources.workspace import new_temp_path, create_small_df

log = logging.getLogger(__name__)

# A Unicode noncharacter. As nullValue, it makes an empty field read as null while "" stays an empty string.
# As charToEscapeQuoteEscaping, it overrides a default that would drop NUL characters.
_UNUSED_CHAR = "\uffff"

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": _UNUSED_CHAR}
READ_OPTIONS = {**_DIALECT, "nullValue": _UNUSED_CHAR, "mode": "FAILFAST"}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFormat:
    """Options for parsing a CSV file.

    A cell matching one of the ``missing_markers`` is null, unless it is a quoted value in a declared string column
    and the file does not quote every field. ``line_end`` overrides the default of LF or CRLF. ``infer_types``
    ignores the declared schema and infers the type of every non-identifier column. ``rows_needed`` hints that only
    the first N rows will be used, so reading a single file can stop early.
    """

    missing_markers: tuple[str, ...] = MISSING_MARKERS
    line_end: str | None = None
    infer_types: bool = False
    rows_needed: int | None = None


# The format of files written with WRITE_OPTIONS, where no string is treated as a missing-value marker.
VERBATIM = CsvFormat(missing_markers=(), line_end="\n")


@dataclass(frozen=True)
class CsvTable:
    """Parsed rows, type mismatch counts per declared column, and whether the file has a row order column."""

    rows: DataFrame
    misfits: Mapping[str, int]
    numbered: bool


def parse_csv(
    spark: SparkSession,
    path: str,
    column_types: ColumnTypes,
    csv_format: CsvFormat = CsvFormat(),
    identifiers: Collection[str] = (),
    keys: Collection[str] = (),
) -> CsvTable:
    """Parse a CSV file with a header, or a directory of part files, and materialise it in the checkpoint directory.

    Columns are matched by name, and the row order column comes first. Declared columns missing from the header are
    not added, and undeclared columns get an inferred type. Quoted fields may span lines, and omitted fields are null.

    No value is discarded. A column with type mismatches is widened: to double if the mismatched values are all
    numeric and the column is not in ``keys``, otherwise to string. Extra fields, invalid quoting and inconsistent
    headers raise ``MalformedCsv``.
    """
    source = CsvText(spark, path, csv_format.line_end)
    if (header := source.header()) is None:
        return CsvTable(create_small_df(spark, [], f"{ROW_ORDER} bigint"), {}, False)
    declared_types = {
        **({} if csv_format.infer_types else column_types),
        **dict.fromkeys(identifiers, "string"),
        ROW_ORDER: "bigint",
    }
    columns = [
        _Column(index, name, declared_types.get(name))
        for index, name in enumerate(_normalise_header(header))
    ]
    has_row_order = any(column.name == ROW_ORDER for column in columns)
    records_df = source.records(
        None
        if has_row_order or csv_format.rows_needed is None
        else csv_format.rows_needed + 1
    )
    cells_df, fallback_row_count = _materialise_and_check_cells(
        source, records_df, header, columns, csv_format
    )

    columns_to_infer = [
        column
        for column in columns
        if column.declared is None or (column.is_typed and fallback_row_count)
    ]
    inferred = _infer_column_types(cells_df, columns_to_infer, keys)
    mismatch_counts = {
        column.name: inferred.get(column, (None, 0))[1]
        for column in columns
        if column.is_typed
    }
    if mismatch_counts.pop(ROW_ORDER, 0):
        raise source.error(f"has a {ROW_ORDER} column that does not hold whole numbers")
    for column in columns_to_infer:
        if mismatch_counts.get(column.name):
            log.warning(
                "%s: %s is read as %s, for %d cells that do not fit",
                path,
                column.name,
                *inferred[column],
            )

    output_columns = {
        column.name: column.read_as(inferred.get(column, [column.declared])[0])
        for column in columns
    }
    return CsvTable(
        cells_df.select(*{ROW_ORDER: F.col(ROW_ORDER), **output_columns}.values()),
        mismatch_counts,
        has_row_order,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: ColumnTypes,
    csv_format: CsvFormat = CsvFormat(),
    identifiers: Collection[str] = (),
) -> DataFrame:
    """Parse a CSV file with ``parse_csv`` and return only its rows."""
    return parse_csv(spark, path, column_types, csv_format, identifiers).rows


@dataclass(frozen=True)
class _Column:
    """A staged column: typed values, plus the original text as a fallback for cells that do not round-trip."""

    number: int
    name: str
    declared: str | None

    @property
    def is_typed(self) -> bool:
        return self.declared not in (None, "string")

    @property
    def text(self) -> str:
        return f"text_{self.number}"

    @property
    def value(self) -> str:
        return f"value_{self.number}"

    def leftover_text(self) -> str:
        is_lossless = (
            f"string({self.value}) = {self.text}"
            if self.declared in INTEGER_TYPES
            else f"{self.value} IS NOT NULL"
        )
        return f"IF({is_lossless}, NULL, {self.text})"

    def read_as(self, dtype: str) -> Column:
        parsed = parse_as(self.text, dtype, infinite=True)
        if not self.is_typed:
            return F.expr(parsed).alias(self.name)
        if dtype == self.declared:
            return F.col(self.value).alias(self.name)
        widened = F.expr(f"coalesce({parsed}, cast({self.value} AS {dtype}))")
        return widened.alias(self.name, metadata={DECLARED_TYPE: self.declared})


def _normalise_header(header: str) -> list[str]:
    """Return the header's column names, suffixing empty and duplicate names with their index."""
    names, seen = [], Counter()
    for index, name in enumerate(next(reader([header.removeprefix(BYTE_ORDER_MARK)]))):
        names.append(
            f"{name or '_c'}{index}" if seen[name.lower()] or not name else name
        )
        seen[name.lower()] += 1
    return names


def _materialise_and_check_cells(
    source: CsvText,
    records_df: DataFrame,
    header: str,
    columns: list[_Column],
    csv_format: CsvFormat,
) -> tuple[DataFrame, int]:
    """Materialise and validate the cells of all records, and count the rows where a typed column has fallback text."""

    def build_cell_expr(column: _Column) -> str:
        keep_quoted_markers = column.declared == "string" and not header.startswith('"')
        null_markers = {
            "",
            *csv_format.missing_markers,
            *(
                f'"{marker}"'
                for marker in csv_format.missing_markers
                if not keep_quoted_markers
            ),
        }
        return null_if_in(f"get(fields, {column.number})", sorted(null_markers))

    typed_columns = [column for column in columns if column.is_typed]
    fields_df = derive_columns(
        records_df,
        is_header=f"text = {literal(header)}",
        fields=split_raw_fields("text"),
    )
    cells_df = derive_columns(
        fields_df,
        text=f"IF(array_size(fields) <= {len(columns)}, NULL, text)",
        **{
            column.text: f"IF(is_header, NULL, {build_cell_expr(column)})"
            for column in columns
        },
    ).drop("fields")
    cells_df = derive_columns(
        cells_df, **{column.text: unquote(column.text) for column in columns}
    )
    cells_df = derive_columns(
        cells_df,
        **{
            column.value: parse_as(column.text, column.declared, infinite=True)
            for column in typed_columns
        },
    )
    (
        materialised_df,
        malformed_count,
        header_count,
        header_part_sum,
        fallback_row_count,
    ) = materialise_with_metrics(
        derive_columns(
            cells_df,
            **{column.text: column.leftover_text() for column in typed_columns},
        ),
        "count(text)",
        "count_if(is_header)",
        "sum(IF(is_header, part, 0))",
        f"count(coalesce({', '.join([*(column.text for column in typed_columns), 'NULL'])}))",
    )
    if (header_count, header_part_sum) != (
        len(source.parts),
        sum(range(len(source.parts))),
    ):
        raise source.error(
            "has parts whose headers differ, or a header among its records"
        )
    if malformed_count:
        examples = (
            materialised_df.filter("text IS NOT NULL")
            .orderBy(ROW_ORDER)
            .select("part", "text")
            .take(MAX_ERROR_EXAMPLES)
        )
        raise source.error(
            f"has {malformed_count} records with more fields than its header, or badly quoted ones",
            examples,
        )
    return materialised_df.filter("NOT is_header"), fallback_row_count


def _infer_column_types(
    cells_df: DataFrame, columns: list[_Column], keys: Collection[str]
) -> dict[_Column, tuple[str, int]]:
    """Infer a type that fits all cells of each column, and count the cells with no typed value, in one pass."""
    inferred = {column: (column.declared or "string", 0) for column in columns}
    if not columns:
        return inferred
    unparsed_exprs = {
        column.text: f"nvl2({column.value}, NULL, {column.text})"
        for column in columns
        if column.is_typed
    }
    unparsed_df = melt(
        derive_columns(cells_df, **unparsed_exprs), [column.text for column in columns]
    ).filter("value IS NOT NULL")
    agg_exprs = {
        "cells": "count(*)",
        "numeric": f"bool_and({is_number('value')})",
        "dtype": infer_narrowest_type("value"),
    }
    for row in aggregate(unparsed_df, ["column_no"], **agg_exprs).collect():
        column = columns[row.column_no]
        widened_type = (
            "double"
            if row.numeric
            and column.declared in INTEGER_TYPES
            and column.name not in keys
            else "string"
        )
        inferred[column] = (widened_type if column.is_typed else row.dtype, row.cells)
    return inferred


def write_csv_file(
    df: DataFrame,
    folder: Folder,
    name: str,
    order: Sequence[str],
    omit: Sequence[str] = (),
) -> None:
    """Write a small DataFrame as a single sorted CSV file, overwriting any existing file."""
    staging_dir = Folder(df.sparkSession, new_temp_path(df.sparkSession))
    df.repartition(1).sortWithinPartitions(*order).drop(*omit).write.csv(
        staging_dir.path, **WRITE_OPTIONS
    )
    (part_file,) = staging_dir.names()
    folder.copy_from(staging_dir, part_file, name)


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a file written by ``write_csv_file`` as a single partition in file order."""
    return spark.read.csv(
        escape_glob(path),
        schema,
        multiLine=True,
        lineSep=VERBATIM.line_end,
        **READ_OPTIONS,
    )
