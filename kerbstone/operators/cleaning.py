"""Row-level cleaning transformations. None triggers a shuffle, and each is a no-op if its columns are missing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kerbstone.functions.sql import literals, quoted
from kerbstone.functions.values import (
    FLOAT_TYPES,
    INTEGER_TYPES,
    null_if_in,
    null_if_nan,
)
from kerbstone.operators.reshape import derive_columns
from kerbstone.rules import DECLARED_TYPE, ROW_ORDER, BoundingBox, Domain, Rules


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row order column."""
    return [name for name in df.columns if name != ROW_ORDER]


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]


def has_columns(df: DataFrame, columns: Iterable[str]) -> bool:
    """Return whether ``df`` contains all of the given columns."""
    return set(columns) <= set(df.columns)


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns that exist in ``df``, in the order given."""
    return df.selectExpr(*map(quoted, existing_columns(df, columns)))


def sentinels_by_column(
    df: DataFrame, rules: Rules
) -> dict[str, tuple[int | str, ...]]:
    """Return the sentinel values of each declared integer column that has any, even if its type was widened."""
    sentinels = {}
    for field, (name, dtype) in zip(df.schema, df.dtypes, strict=True):
        if field.metadata.get(DECLARED_TYPE, dtype) in INTEGER_TYPES and (
            values := rules.sentinels_of(name)
        ):
            sentinels[name] = tuple(map(str, values)) if dtype == "string" else values
    return sentinels


def sentinel_count_expr(df: DataFrame, rules: Rules) -> str:
    """Build a SQL expression that counts the sentinel values in each row."""
    sentinels = sentinels_by_column(df, rules)
    return " + ".join(
        [
            "0L",
            *(
                f"IF({quoted(name)} IN ({literals(sentinels[name])}), 1, 0)"
                for name in sentinels
            ),
        ]
    )


def nullify_sentinels(
    df: DataFrame, rules: Rules, exclude: Iterable[str] = ()
) -> DataFrame:
    """Replace sentinel values in integer columns and NaN in floating-point columns with null."""
    exprs = {
        name: null_if_in(quoted(name), sentinels)
        for name, sentinels in sentinels_by_column(df, rules).items()
    }
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    exprs |= {name: null_if_nan(exprs.get(name, quoted(name))) for name in float_cols}
    return derive_columns(
        df, **{name: exprs[name] for name in exprs.keys() - set(exclude)}
    )


def cast_keys_to_string(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Cast key columns to string so they match across tables regardless of source type. Nulls are preserved."""
    return derive_columns(
        df, **{name: f"string({quoted(name)})" for name in existing_columns(df, keys)}
    )


def filter_by_bounding_box(df: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Drop rows outside the bounding box. Rows with a missing coordinate are kept."""
    return df.filter(f"NOT {bbox.violated(dict(df.dtypes))}")


def nullify_outside_domain(df: DataFrame, domain: Domain) -> DataFrame:
    """Replace values outside the allowed domain with null, without dropping rows."""
    if domain.column not in df.columns:
        return df
    is_valid = domain.satisfied(dict(df.dtypes))
    return derive_columns(
        df, **{domain.column: f"IF({is_valid}, {quoted(domain.column)}, NULL)"}
    )
