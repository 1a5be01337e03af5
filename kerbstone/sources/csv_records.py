"""Read CSV records in parallel and track their file order, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task. This module reads each input split as lines instead. A line with an
odd number of quotes opens or closes a multiline record, so a running count of those lines groups lines into records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.csv_text import closes_quote, has_odd_quotes, opens_quote
from kerbstone.operators.joins import estimate_sort_partitions
from kerbstone.operators.ordering import head
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.files import escape_glob
from kerbstone.sources.locate import list_files
from kerbstone.sources.parquet import materialise_with_metrics, materialise
from kerbstone.sources.workspace import create_small_df

MAX_ERROR_EXAMPLES = 3

# Consecutive lines per block when counting quotes. Each task gets many blocks, which keeps tasks balanced.
LINES_PER_BLOCK = 2_048

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_IN_PARTITION = "monotonically_increasing_id() % shiftleft(1L, 33)"

# Bits reserved for byte offsets within a part file, allowing files of up to 1 TiB.
_BITS_PER_PART = 40

_QUOTE_TOGGLE_EXPR = (
    f"{has_odd_quotes('text')} AND ({opens_quote('text')} OR {closes_quote('text')})"
)


class MalformedCsv(ValueError):
    """Raised when a file cannot be parsed without losing or misaligning values."""


class CsvText:
    """Raw text reader for a CSV file, or a directory of part files ordered by name."""

    def __init__(self, spark: SparkSession, path: str, line_end: str | None = None):
        self.path = path
        self.parts = sorted(list_files(spark, path).collect())
        self._spark = spark
        self._line_end = line_end or "\n"
        self._text = (
            "text"
            if line_end
            else r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
        )

    def header(self) -> str | None:
        """Return the first non-empty line, or None if there is none."""
        for part in self.parts:
            if first_line := self._filled(self._read(part.path)).first():
                return first_line.text
        return None

    def records(self, record_limit: int | None = None) -> DataFrame:
        """Return the ``text``, ``part`` and ``source_row`` of every non-empty record, including headers.

        For a single file, ``record_limit`` selects the first records and avoids reading the rest.
        """
        lines_df = self._lines()
        probe_df = self._read(self.path)
        if record_limit is not None and len(self.parts) == 1:
            probe_df = self._opening(lines_df, record_limit)
            lines_df = probe_df.repartition(ROW_ORDER)
        if not probe_df.filter(
            f"{has_odd_quotes('text')} AND {opens_quote('text')}"
        ).isEmpty():
            lines_df = self._joined(
                materialise(derive_columns(lines_df, turn=_QUOTE_TOGGLE_EXPR))
            )
        return self._filled(lines_df.select("text", "part", ROW_ORDER))

    def error(self, message: str, records: Sequence[Row] = ()) -> MalformedCsv:
        """Build an error with the path, the message and examples of the offending records."""
        examples = "".join(
            f"\n  {self.parts[record.part].path}: {record.text[:200]!r}"
            for record in records
        )
        return MalformedCsv(f"{self.path} {message}{examples}")

    def _read(self, path: str) -> DataFrame:
        reader = self._spark.read.schema("text string")
        return reader.text(
            escape_glob(path), lineSep=self._line_end, recursiveFileLookup=True
        )

    def _filled(self, records_df: DataFrame) -> DataFrame:
        return derive_columns(records_df, text=self._text).filter("text != ''")

    def _lines(self) -> DataFrame:
        """Assign increasing, non-consecutive line numbers in file order without a shuffle.

        A split has fewer lines than bytes, so its byte offset plus a line's position increases monotonically.
        """
        lines_df = self._read(self.path).selectExpr(
            "text",
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split",
            f"{_POSITION_IN_PARTITION} AS place",
        )
        if len(self.parts) == 1:
            lines_df = derive_columns(lines_df, part="0L")
        else:
            # Safe to broadcast: one row per file, like the file listing Spark already holds in memory.
            part_index_df = create_small_df(
                self._spark,
                enumerate(part.url for part in self.parts),
                "part bigint, url string",
            )
            lines_df = derive_columns(
                lines_df.join(F.broadcast(part_index_df), "url", "left"),
                part="nvl(part, raise_error(url))",
            )
        row_order_expr = f"shiftleft(part, {_BITS_PER_PART}) + split + place"
        return lines_df.selectExpr("text", "part", f"{row_order_expr} AS {ROW_ORDER}")

    def _opening(self, lines_df: DataFrame, record_limit: int) -> DataFrame:
        """Return the lines of the first records. One task materialises a growing prefix until it contains enough."""
        line_limit = 2 * record_limit
        while True:
            prefix_df, line_count = materialise_with_metrics(
                derive_columns(
                    lines_df.coalesce(1).limit(line_limit), turn=_QUOTE_TOGGLE_EXPR
                )
            )
            record_ends_df = head(
                self._filled(
                    _with_quote_toggle_count(prefix_df).filter("turns % 2 = 0")
                ),
                record_limit,
            )
            record_count, last_row_order = record_ends_df.selectExpr(
                "count(*)", f"max({ROW_ORDER})"
            ).first()
            if record_count == record_limit or line_count < line_limit:
                return (
                    prefix_df.filter(f"{ROW_ORDER} <= {last_row_order}")
                    if record_count == record_limit
                    else prefix_df
                )
            line_limit *= 4

    def _joined(self, lines_df: DataFrame) -> DataFrame:
        """Reassemble multiline records, after checking that no unmatched quote would consume the rest of a file."""
        num_partitions = estimate_sort_partitions(lines_df)
        is_matched = f"IF(turns % 2 = 1, {opens_quote('text')} AND turns < all_turns, {closes_quote('text')})"
        if (
            unmatched_lines := _with_quote_toggle_count(
                lines_df.filter("turn"), num_partitions
            )
            .filter(f"NOT {is_matched}")
            .orderBy(ROW_ORDER)
            .take(1)
        ):
            raise self.error("has a quote without its partner", unmatched_lines)

        labelled_df = derive_columns(
            _with_quote_toggle_count(lines_df, num_partitions),
            record="IF(turn OR turns % 2 = 1, (turns + 1) DIV 2, NULL)",
        )
        ordered_lines = F.expr(
            f"sort_array(collect_list(struct({ROW_ORDER}, text))).text"
        )
        multiline_groups = _repartition_lines(
            labelled_df.filter("record IS NOT NULL"), num_partitions, "part", "record"
        ).groupBy("part", "record")
        multiline_df = multiline_groups.agg(
            F.array_join(ordered_lines, self._line_end).alias("text"),
            F.min(ROW_ORDER).alias(ROW_ORDER),
        )
        return (
            labelled_df.filter("record IS NULL")
            .select(*multiline_df.columns)
            .union(multiline_df)
        )


def _repartition_lines(
    lines_df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Repartition the lines by ``keys``, or leave partitioning to Spark if ``num_partitions`` is 0."""
    return lines_df.repartition(num_partitions, *keys) if num_partitions else lines_df


def _with_quote_toggle_count(lines_df: DataFrame, num_partitions: int = 0) -> DataFrame:
    """Add the running count (``turns``) and total (``all_turns``) of lines that open or close a quote, per part file."""
    lines_df = derive_columns(lines_df, block=f"{ROW_ORDER} DIV {LINES_PER_BLOCK}")
    block_offsets_df = aggregate(
        lines_df, ["part", "block"], own="count_if(turn)"
    ).selectExpr(
        "part",
        "block",
        "sum(own) OVER (PARTITION BY part ORDER BY block) - own AS earlier",
        "sum(own) OVER (PARTITION BY part) AS all_turns",
    )
    running_count_expr = (
        f"count_if(turn) OVER (PARTITION BY part, block ORDER BY {ROW_ORDER})"
    )
    # Apply the window first so the join reuses its partitioning and sort order.
    counted_df = derive_columns(
        _repartition_lines(lines_df, num_partitions, "part", "block"),
        turns=running_count_expr,
    )
    return derive_columns(
        counted_df.join(block_offsets_df, ["part", "block"]), turns="earlier + turns"
    )
