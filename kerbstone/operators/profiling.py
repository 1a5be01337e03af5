"""Exact profiling statistics for a table's columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.functions.sql import (
    all_matching_labels,
    literal,
    literal_at,
    quoted,
    explode_rows,
)
from kerbstone.functions.values import (
    FLOAT_TYPES,
    truncate_to_integer,
    format_plain_decimal,
)
from kerbstone.operators.cleaning import data_columns
from kerbstone.operators.dedupe import top_n_per_key
from kerbstone.operators.ordering import approx_head
from kerbstone.operators.reshape import aggregate, melt, union_all
from kerbstone.rules import ROW_ORDER, Rules

BYTES_PER_NUMBER = 8
BYTES_PER_MIB = 1024 * 1024

# Number of leading rows to search for examples before treating a column as sparse and scanning it in full.
_HEAD_ROWS = 1_000


def _logical_bytes_expr(value: str, dtype: str) -> str:
    """Build SQL for a value's size in bytes, independent of storage format. Null values yield null."""
    return (
        f"octet_length({value})"
        if dtype in ("string", "binary")
        else f"nvl2({value}, {BYTES_PER_NUMBER}, NULL)"
    )


def table_size(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, data column count and logical size."""
    size_exprs = [
        f"coalesce({_logical_bytes_expr(quoted(name), dtype)}, 0L)"
        for name, dtype in rows.drop(ROW_ORDER).dtypes
    ]
    total_bytes = f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    return aggregate(
        rows,
        [],
        row_count="count(*)",
        column_count=f"{len(size_exprs)}L",
        memory_bytes=total_bytes,
        memory_mb=f"bround({total_bytes} / {BYTES_PER_MIB}, 2)",
    )


def count_violations(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return each rule's bounds, non-null count and violation count, computed in a single pass."""
    types = dict(rows.dtypes)
    rule_bounds = [(rule, rule.low, rule.high) for rule in rules.ranges] + [
        (rules.speeds, "NULL", "NULL")
    ]
    metrics = [
        (
            literal(rule.column),
            f"double({low})",
            f"double({high})",
            f"count({quoted(rule.column)})" if rule.column in types else "0L",
            f"count_if({rule.violated(types)})",
        )
        for rule, low, high in rule_bounds
    ]
    return rows.selectExpr(
        explode_rows(
            metrics, "column_name", "low_bound", "high_bound", "checked", "violations"
        )
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type, non-null count, null percentage, exact distinct count and logical size.

    All metrics derive from one table of (column, value) counts. Map-side aggregation means only distinct
    values are shuffled, and they are partitioned by value rather than by column.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in rows.drop(ROW_ORDER).dtypes:
        columns_by_type[dtype].append(name)
    value_columns = {
        dtype: f"value_{index}" for index, dtype in enumerate(columns_by_type)
    }
    names, dtypes, melted_frames = [], [], []
    for dtype, columns in columns_by_type.items():
        column_index_expr = f"column_no + {len(names)} AS column_no"
        melted_frames.append(
            melt(rows, columns).selectExpr(
                column_index_expr, f"value AS {value_columns[dtype]}"
            )
        )
        names += columns
        dtypes += [dtype] * len(columns)

    size_exprs = [
        _logical_bytes_expr(value_column, dtype)
        for dtype, value_column in value_columns.items()
    ]
    counts = aggregate(
        union_all(melted_frames),
        ["column_no", *value_columns.values()],
        cells="count(*)",
    ).selectExpr("column_no", "cells", f"coalesce({', '.join(size_exprs)}) AS width")
    column_indices = rows.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return aggregate(
        union_all([counts, column_indices]),
        ["column_no"],
        non_null="sum(nvl2(width, cells, 0))",
        null_pct="try_divide(100D * sum(nvl2(width, 0, cells)), sum(cells))",
        nunique="count(width)",
        memory_bytes="coalesce(sum(cells * width), 0)",
    ).selectExpr(
        f"{literal_at(names, 'column_no')} AS column_name",
        f"{literal_at(dtypes, 'column_no')} AS dtype",
        "* EXCEPT (column_no)",
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``frequency`` per ``column_name`` and ``value``, including nulls. Mixed types are cast to string."""
    types = dict(rows.dtypes)
    if len({types[name] for name in columns}) > 1:
        rows = rows.selectExpr(
            *by, *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
        )
    counts = aggregate(
        melt(rows, columns, by), [*by, "column_no", "value"], frequency="count(*)"
    )
    return counts.selectExpr(
        f"string({literal_at(columns, 'column_no')}) AS column_name",
        "* EXCEPT (column_no)",
    )


def most_frequent(rows: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Return each column's ``count`` most frequent values. Ties are broken by string value, with nulls last."""
    counts = value_counts(rows, columns).selectExpr(
        "column_name", "string(value) AS value_text", "frequency"
    )
    top_values = top_n_per_key(
        counts,
        ["column_name"],
        "frequency DESC, value_text NULLS LAST",
        count,
        "value_rank",
    )
    return top_values.select("column_name", "value_rank", "value_text", "frequency")


def first_values(rows: DataFrame, count: int) -> DataFrame:
    """Return each column's first ``count`` non-null values as strings, with their position and source row.

    The leading rows provide enough values for most columns. Only sparse columns need a full scan.
    """
    types = dict(rows.dtypes)
    columns = data_columns(rows)
    head_rows = approx_head(rows, max(count, _HEAD_ROWS))
    non_null_counts = head_rows.selectExpr(
        *(f"count({quoted(name)})" for name in columns)
    ).first()
    sparse_columns = [
        name
        for name, non_null in zip(columns, non_null_counts, strict=True)
        if non_null < count
    ]
    dense_columns = [name for name in columns if name not in sparse_columns]

    def build_value_exprs(name: str) -> tuple[str, str, str]:
        if types[name] in FLOAT_TYPES:
            return literal(name), "string(NULL)", f"double({quoted(name)})"
        return literal(name), f"string({quoted(name)})", "double(NULL)"

    values = union_all(
        source.selectExpr(
            ROW_ORDER,
            explode_rows(
                map(build_value_exprs, names), "column_name", "text", "number"
            ),
        )
        for source, names in [(head_rows, dense_columns), (rows, sparse_columns)]
        if names
    ).filter("text IS NOT NULL OR number IS NOT NULL")
    return top_n_per_key(
        values, ["column_name"], ROW_ORDER, count, "position"
    ).selectExpr(
        "column_name",
        "position",
        ROW_ORDER,
        f"coalesce(text, {format_plain_decimal('number')}) AS example",
    )


def distinct_integers(rows: DataFrame, column: str) -> DataFrame:
    """Truncate a column of any type to integers and return the distinct non-null results as ``value``."""
    integer_expr = truncate_to_integer(quoted(column), dict(rows.dtypes)[column])
    return (
        rows.selectExpr(f"{integer_expr} AS value")
        .filter("value IS NOT NULL")
        .distinct()
    )


def null_patterns(rows: DataFrame) -> DataFrame:
    """Return each observed combination of null columns, with its row count and share of all rows."""
    null_conditions = {name: f"{quoted(name)} IS NULL" for name in data_columns(rows)}
    patterns = rows.selectExpr(
        f"{all_matching_labels(null_conditions)} AS pattern",
        " + ".join(f"bigint({condition})" for condition in null_conditions.values())
        + " AS missing_columns",
    )
    counts = aggregate(patterns, ["pattern", "missing_columns"], row_count="count(*)")
    return counts.withColumn(
        "row_share", counts["row_count"] / rows.selectExpr("count(*)").scalar()
    )
