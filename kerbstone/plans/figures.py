"""Inspection metrics for a raw release, as lazily evaluated DataFrames.

Sentinel values are replaced with null first. Rows are not deduplicated or filtered, so the metrics describe the
data as delivered.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import literal, literal_at, explode_rows
from kerbstone.operators.cleaning import (
    data_columns,
    has_columns,
    nullify_sentinels,
    existing_columns,
    sentinel_count_expr,
)
from kerbstone.operators.joins import group_in_bounded_partitions
from kerbstone.operators.keys import key_counts
from kerbstone.operators.profiling import (
    column_profile,
    count_violations,
    distinct_integers,
    first_values,
    most_frequent,
    table_size,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.preset import CASUALTIES, COLLISIONS, RELEASE_TABLES, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import Rules, TableSpec
from kerbstone.sources.workspace import create_small_df

TOP_VALUES = 12
MAX_EXAMPLES = 10

# Placeholder for the duplicate row count when a table is missing a key column.
NOT_CHECKED = -1

# Key metrics reported as issues when greater than zero, with their message templates, in report order.
ISSUES = (
    (COLLISIONS, "surplus_rows", "[Collisions] collision_index not unique (dups=%d)"),
    (VEHICLES, "missing_fk", "[Vehicles] %d rows missing FK -> Collisions"),
    (CASUALTIES, "missing_fk", "[Casualties] %d rows missing FK -> Collisions"),
    (
        VEHICLES,
        "duplicate_rows",
        f"[Vehicles] duplicate rows on {list(VEHICLES.key)}: %d",
    ),
    (
        CASUALTIES,
        "duplicate_rows",
        f"[Casualties] duplicate rows on {list(CASUALTIES.key)}: %d",
    ),
)


def value_metrics(release: Release) -> DataFrame:
    """Count the rows, columns, sentinel values and violations of each rule in every table."""
    return release.stack(lambda _, df: _table_metrics(df, release.rules))


def _table_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    dtypes = dict(df.dtypes)
    nullified_df = nullify_sentinels(
        derive_columns(df, _erased=sentinel_count_expr(df, rules)),
        rules,
        exclude=["_erased"],
    )
    agg_exprs = {
        "rows": "count(*)",
        "columns": f"{len(data_columns(df))}L",
        "new_nulls": "coalesce(sum(_erased), 0)",
        "speed_not_allowed": f"count_if({rules.speeds.violated(dtypes)})",
        **{
            f"range_{rule.column}": f"count_if({rule.violated(dtypes)})"
            for rule in rules.ranges
        },
    }
    return aggregate(nullified_df, [], **agg_exprs).unpivot(
        [], None, "metric", "metric_value"
    )


def key_metrics(release: Release) -> DataFrame:
    """Count surplus collision rows, plus duplicate-key rows and orphan rows in each child table.

    Child rows are counted by their full key first, then all three tables are unioned and aggregated by collision key.
    """
    release.only([COLLISIONS]).require_link()
    nullified = release.without_sentinels()
    count_dfs = [nullified.collisions.selectExpr(*COLLISIONS.key, "1L AS parents")]
    metric_exprs = {(COLLISIONS, "surplus_rows"): "sum(parents - 1)"}
    for spec in (VEHICLES, CASUALTIES):
        rows_col = f"{spec.name}_rows"
        duplicates_col = f"{spec.name}_repeats"
        metric_exprs |= {
            (spec, "missing_fk"): "0L",
            (spec, "duplicate_rows"): f"{NOT_CHECKED}L",
        }
        if has_columns(nullified[spec], COLLISIONS.key):
            keys = existing_columns(nullified[spec], spec.key)
            counts_df = group_in_bounded_partitions(
                nullified[spec].select(*keys), keys, partial(key_counts, keys=keys)
            )
            count_dfs.append(
                counts_df.selectExpr(
                    *COLLISIONS.key,
                    f"key_rows AS {rows_col}",
                    f"nullif(key_rows, 1) AS {duplicates_col}",
                )
            )
            metric_exprs[spec, "missing_fk"] = (
                f"sum({rows_col}) FILTER (WHERE parents IS NULL)"
            )
        if has_columns(nullified[spec], spec.key):
            metric_exprs[spec, "duplicate_rows"] = f"sum({duplicates_col})"

    unioned_df = union_all(count_dfs)
    sum_exprs = {
        name: f"sum({name})"
        for name in unioned_df.columns
        if name not in COLLISIONS.key
    }
    row_exprs = [
        (literal(spec.name), literal(name), f"coalesce({expr}, 0)")
        for (spec, name), expr in metric_exprs.items()
    ]
    by_collision_df = aggregate(unioned_df, COLLISIONS.key, **sum_exprs)
    return by_collision_df.selectExpr(
        explode_rows(row_exprs, "table_name", "metric", "metric_value")
    )


def find_issues(metrics_df: DataFrame) -> DataFrame:
    """Return a numbered message for each failed key check. Range and speed violations are never issues."""
    issue_keys = ", ".join(
        literal(f"{spec.name}.{metric}") for spec, metric, _ in ISSUES
    )
    template = literal_at([message for *_, message in ISSUES], "int(issue_no) - 1")
    return (
        derive_columns(
            metrics_df,
            issue_no=f"array_position(array({issue_keys}), concat(table_name, '.', metric))",
        )
        .filter("issue_no > 0 AND metric_value > 0")
        .selectExpr(
            "issue_no",
            f"format_string({template}, metric_value) AS message",
            "metric_value AS issue_count",
        )
    )


def column_profiles(release: Release) -> DataFrame:
    """Profile the data type, completeness, distinct count and logical size of every column."""
    return release.without_sentinels().stack(lambda _, df: column_profile(df))


def category_previews(release: Release, count: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent values of every categorical column present in each table."""
    columns = {
        spec: existing_columns(release[spec], release.rules.categorical)
        for spec in RELEASE_TABLES
    }
    return release.without_sentinels().stack(
        lambda spec, df: most_frequent(df, columns[spec], count)
    )


def column_examples(release: Release, count: int = MAX_EXAMPLES) -> DataFrame:
    """Return the first non-null values of every column."""
    return release.without_sentinels().stack(lambda _, df: first_values(df, count))


def tables_with_years(release: Release) -> list[TableSpec]:
    """Return the specs of the tables that have a ``collision_year`` column."""
    return [
        spec for spec in RELEASE_TABLES if "collision_year" in release[spec].columns
    ]


def years_present(release: Release) -> DataFrame:
    """Return the distinct non-null years, as ``value``, for each table with a ``collision_year`` column."""
    if not (tables := tables_with_years(release)):
        return create_small_df(release.spark, [], "table_name string, value bigint")
    return (
        release.only(tables)
        .without_sentinels()
        .stack(lambda _, df: distinct_integers(df, "collision_year"))
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key integrity issues in a raw release. The result is empty if there are none."""
    return find_issues(key_metrics(Release.open(spark, data_dir)))


def rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked value count, violation count and bounds for every table and rule."""
    release = Release.from_parquet(spark, data_dir).without_sentinels()
    return release.stack(lambda _, df: count_violations(df, release.rules))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's shape and logical size in one scan, to size a cluster before running expensive jobs."""
    return (
        Release.from_parquet(spark, data_dir)
        .without_sentinels()
        .stack(lambda _, df: table_size(df))
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most frequent values of each categorical column."""
    return category_previews(Release.from_parquet(spark, data_dir))


def example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten non-null values of every column, in file order."""
    return column_examples(Release.from_parquet(spark, data_dir))
