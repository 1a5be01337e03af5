"""Helpers for quoting SQL identifiers and literals and building expressions."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def literal_at(values: Iterable[str | int | float], index: str) -> str:
    """Select the literal at a zero-based index."""
    return f"array({literals(values)})[{index}]"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. A null result or an empty list evaluates to false."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first true condition, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels of all true conditions, sorted by code point."""
    labels = [
        f"IF({conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(labels)})" if labels else "''"


def explode_rows(rows: Iterable[Iterable[str]], *column_names: str) -> str:
    """Build a ``stack`` generator that expands each input row into the given rows of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({identifiers(column_names)})"
