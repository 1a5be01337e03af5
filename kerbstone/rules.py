"""Declarative table specs and validation rules.

Each rule generates SQL expressions from a table's column types. Rules accept string columns where a number
is expected, and report no violations if their column is missing from the table.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from kerbstone.functions.sql import literal, literals, quoted
from kerbstone.functions.values import as_number, truncate_to_integer

# Unique integer column that preserves source file order. The "first" row is always the one with the lowest value.
ROW_ORDER = "source_row"

# Column metadata key that records the declared type when a column is widened to fit some of its values.
DECLARED_TYPE = "declared_type"

ColumnTypes = Mapping[str, str]


def _numeric_column_expr(column: str, types: ColumnTypes) -> str:
    return (
        as_number(quoted(column), types[column]) if column in types else "double(NULL)"
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, expected primary key and data column types."""

    name: str
    key: tuple[str, ...]
    columns: ColumnTypes
    ordered: bool = False

    @property
    def schema(self) -> str:
        """The storage schema as a DDL string, starting with the row order column if the table has one."""
        columns = (
            {ROW_ORDER: "bigint", **self.columns} if self.ordered else self.columns
        )
        return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class _ColumnRule:
    column: str

    def on(self, column: str) -> Self:
        """Return a copy of this rule for a different column."""
        return replace(self, column=column)


@dataclass(frozen=True)
class Range(_ColumnRule):
    """Inclusive bounds for a numeric column."""

    low: float
    high: float

    def holds(self, value: str) -> str:
        """Return a SQL predicate that is true if the value is within the bounds."""
        return f"({value} >= {literal(self.low)} AND {value} <= {literal(self.high)})"

    def violated(self, types: ColumnTypes) -> str:
        """Return a SQL predicate that is true for an out-of-range number and false (never null) otherwise."""
        return f"coalesce(NOT {self.holds(_numeric_column_expr(self.column, types))}, false)"

    def value_or_null(self) -> str:
        """Return a SQL expression that replaces the column's out-of-range values with null."""
        return f"IF({self.holds(quoted(self.column))}, {quoted(self.column)}, NULL)"


@dataclass(frozen=True)
class Domain(_ColumnRule):
    """The allowed integer values for a column."""

    allowed: tuple[int, ...]

    def satisfied(self, types: ColumnTypes) -> str:
        """Return a SQL predicate for an exact match with an allowed value. Cleaning keeps only these values."""
        return f"coalesce({_numeric_column_expr(self.column, types)} IN ({literals(self.allowed)}), false)"

    def violated(self, types: ColumnTypes) -> str:
        """Return a SQL predicate that is true if a number is not allowed even after truncation toward zero.

        Inspection reports only these values.
        """
        if self.column not in types:
            return "false"
        truncated = truncate_to_integer(quoted(self.column), types[self.column])
        is_allowed = f"coalesce({truncated} IN ({literals(self.allowed)}), false)"
        return f"({_numeric_column_expr(self.column, types)} IS NOT NULL AND NOT {is_allowed})"


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds of the expected area."""

    latitude: Range
    longitude: Range

    def holds(self, latitude: str, longitude: str) -> str:
        """Return a SQL predicate that is true if the point is within the bounding box."""
        return (
            f"({self.latitude.holds(latitude)} AND {self.longitude.holds(longitude)})"
        )

    def violated(self, types: ColumnTypes) -> str:
        """Return a SQL predicate for out-of-bounds points. It is false (never null) if a coordinate is missing."""
        latitude = _numeric_column_expr(self.latitude.column, types)
        longitude = _numeric_column_expr(self.longitude.column, types)
        return f"({latitude} IS NOT NULL AND {longitude} IS NOT NULL AND NOT {self.holds(latitude, longitude)})"


@dataclass(frozen=True)
class Rules:
    """Configuration for cleaning and inspection. Derive variants with ``dataclasses.replace``."""

    sentinels: tuple[int, ...]
    box: BoundingBox
    ranges: tuple[Range, ...]
    speeds: Domain
    context: tuple[str, ...]
    categorical: tuple[str, ...]
    column_sentinels: Mapping[str, tuple[int, ...]] = field(default_factory=dict)

    def sentinels_of(self, column: str) -> tuple[int, ...]:
        """Return the sentinel values that mean "unknown" in an integer column."""
        return (
            ()
            if column == ROW_ORDER
            else self.column_sentinels.get(column, self.sentinels)
        )

    def range_of(self, column: str) -> Range:
        """Return the range rule for a column."""
        return {rule.column: rule for rule in self.ranges}[column]
