"""Helpers for unioning, unpivoting and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import identifiers, literal, quoted


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(
    frames: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies the source of each row."""
    return union_all(
        frame.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, frame in frames.items()
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return a single row."""
    columns = [
        F.expr(f"{measure} AS {quoted(name)}") for name, measure in measures.items()
    ]
    return rows.groupBy(*map(quoted, keys)).agg(*columns)


def derive_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace columns in place and append new ones, evaluating every SQL expression against the input row."""
    existing_exprs = {name: quoted(name) for name in rows.columns}
    derived_exprs = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return rows.selectExpr(*(existing_exprs | derived_exprs).values())


def melt(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into rows of ``id_columns``, ``column_no`` and ``value``.

    Columns are identified by their index in ``columns``, which is cheaper to group and shuffle than a name.
    """
    return rows.selectExpr(
        *map(quoted, id_columns),
        f"posexplode(array({identifiers(columns)})) AS (column_no, value)",
    )
