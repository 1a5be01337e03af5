"""Key uniqueness, completeness and referential integrity checks. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.functions.sql import all_matching_labels, any_of, identifiers, quoted
from kerbstone.operators.cleaning import data_columns
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import lookup_join, materialise_and_lookup
from kerbstone.operators.reshape import aggregate, union_all
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df


def any_null_expr(keys: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any key column is null."""
    return any_of(f"{quoted(name)} IS NULL" for name in keys)


def key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``key_rows``."""
    return aggregate(rows, keys, key_rows="count(*)")


def count_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key in each table, naming each count column after its keyword argument.

    A union and group-by replaces a full outer join, so hot keys are partially aggregated before the shuffle.
    """
    tagged = union_all(
        rows.selectExpr(*map(quoted, keys), f"1 AS {name}")
        for name, rows in tables.items()
    )
    return aggregate(tagged, keys, **{name: f"count({name})" for name in tables})


def find_orphan_rows(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows that have no matching parent key."""
    orphan_keys = count_by_key(keys, children=children, parents=parents).filter(
        "parents = 0"
    )
    return materialise_and_lookup(children, orphan_keys, keys, "left_semi")


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys that would fan out a many-to-one join, with ``key_rows`` and ``first_row``."""
    return aggregate(
        rows, keys, key_rows="count(*)", first_row=f"min({ROW_ORDER})"
    ).filter("key_rows > 1")


def key_statistics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness, completeness and skew metrics for a key.

    A key that occurs three times adds two to ``surplus_rows``, three to ``duplicate_rows`` and one to
    ``repeated_keys``.
    """
    return aggregate(
        key_counts(rows, keys),
        [],
        row_count="coalesce(sum(key_rows), 0)",
        distinct_keys="count(*)",
        surplus_rows="coalesce(sum(key_rows - 1), 0)",
        duplicate_rows="coalesce(sum(key_rows) FILTER (WHERE key_rows > 1), 0)",
        repeated_keys="count_if(key_rows > 1)",
        largest_group="coalesce(max(key_rows), 0)",
        null_key_rows=f"coalesce(sum(key_rows) FILTER (WHERE {any_null_expr(keys)}), 0)",
        is_unique="count_if(key_rows > 1) = 0",
    )


def differing_columns_expr(columns: Sequence[str], struct_column: str) -> str:
    """Build SQL listing the columns that differ (null-safe) from the same-named fields of ``struct_column``."""
    return all_matching_labels(
        {
            name: f"NOT {quoted(name)} <=> {struct_column}.{quoted(name)}"
            for name in columns
        }
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``first_per_key`` drops, with ``kept_source_row`` and ``differing_columns``."""
    value_columns = [name for name in data_columns(rows) if name not in keys]
    duplicates = checkpoint_df(
        materialise_and_lookup(rows, repeated_keys(rows, keys), keys, "left_semi")
    )
    first_rows = first_per_key(duplicates, keys).selectExpr(
        *map(quoted, keys),
        f"struct({identifiers([ROW_ORDER, *value_columns])}) AS _kept",
    )
    return (
        lookup_join(duplicates, first_rows, keys, "inner")
        .filter(f"{ROW_ORDER} != _kept.{ROW_ORDER}")
        .selectExpr(
            "* EXCEPT (_kept)",
            f"_kept.{ROW_ORDER} AS kept_{ROW_ORDER}",
            f"{differing_columns_expr(value_columns, '_kept')} AS differing_columns",
        )
    )
