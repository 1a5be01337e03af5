"""Value-level checks for sentinels, rule violations and cross-field inconsistencies."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import parse_date
from kerbstone.functions.sql import (
    any_of,
    literal,
    literals,
    literal_at,
    quoted,
    explode_rows,
)
from kerbstone.functions.values import as_number
from kerbstone.operators.cleaning import (
    nullify_sentinels,
    sentinel_count_expr,
    sentinels_by_column,
)
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.profiling import null_patterns
from kerbstone.operators.reshape import aggregate, derive_columns, melt
from kerbstone.plans.processed import clean_child_table, clean_collisions
from kerbstone.preset import (
    CASUALTIES,
    COLLISIONS,
    GRADED_CASUALTY,
    RELEASE_TABLES,
    ROAD_RULES,
    VEHICLES,
)
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Domain, Range, Rules
from kerbstone.sources.parquet import read_table

# Sentinel overrides for the vehicle columns in which 97 to 999 can be valid values.
VEHICLE_SENTINELS = {
    "vehicle_reference": (-1,),
    "vehicle_type": (-1, 99),
    "age_of_driver": (-1, 999),
    "engine_capacity_cc": (-1,),
}


def count_sentinels(df: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Count each sentinel value per integer column, with null counts before and after cleaning."""
    sentinels = sentinels_by_column(df, rules)
    cases = " ".join(
        f"WHEN {i} THEN value IN ({literals(codes)})"
        for i, codes in enumerate(sentinels.values())
    )
    missing_values = melt(df, list(sentinels)).filter(
        f"value IS NULL OR CASE column_no {cases} END"
    )
    column_window = "OVER (PARTITION BY column_no)"
    counts = aggregate(missing_values, ["column_no", "value"], cells="count(*)")
    return (
        counts.withColumn("table_rows", df.selectExpr("count(*)").scalar())
        .selectExpr(
            f"{literal_at(sentinels, 'column_no')} AS column_name",
            "bigint(value) AS sentinel",
            "cells",
            "cells / table_rows AS row_share",
            f"sum(IF(value IS NULL, cells, 0)) {column_window} AS nulls_before",
            f"sum(cells) {column_window} AS nulls_after",
        )
        .filter("sentinel IS NOT NULL")
    )


def nullify_sentinels_by_column(
    df: DataFrame, overrides: Mapping[str, tuple[int, ...]], rules: Rules = ROAD_RULES
) -> DataFrame:
    """Nullify sentinels using per-column overrides, and count the values that the overrides preserve in each row."""
    cleaned = nullify_sentinels(df, replace(rules, column_sentinels=overrides))
    return derive_columns(cleaned, rescued_cells=sentinel_count_expr(cleaned, rules))


def find_violations(df: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Return one row per value that violates a range or speed rule. Sentinels must already be nullified."""
    types = dict(df.dtypes)
    applicable = [
        rule for rule in (*rules.ranges, rules.speeds) if rule.column in types
    ]

    def build_exprs(rule: Range | Domain) -> tuple[str, ...]:
        value = f"double({as_number(quoted(rule.column), types[rule.column])})"
        if isinstance(rule, Range):
            kind, bounds = (
                f"IF({value} < {literal(rule.low)}, 'too_low', 'too_high')",
                (rule.low, rule.high),
            )
        else:
            kind, bounds = "'not_allowed'", ("NULL", "NULL")
        violation = f"IF({rule.violated(types)}, {kind}, NULL)"
        return (
            literal(rule.column),
            "collision_index",
            value,
            violation,
            *(f"bigint({bound})" for bound in bounds),
        )

    columns = (
        "column_name",
        "collision_index",
        "bad_value",
        "violation",
        "low_bound",
        "high_bound",
    )
    invalid = df.filter(any_of(rule.violated(types) for rule in applicable))
    return invalid.selectExpr(
        ROW_ORDER, explode_rows(map(build_exprs, applicable), *columns)
    ).filter("violation IS NOT NULL")


def find_contradictions(release: Release) -> DataFrame:
    """Return one row per failed year, weekday, key or severity consistency check on the cleaned collisions."""
    graded_casualties = clean_child_table(
        release.casualties, CASUALTIES, release.rules
    ).filter(GRADED_CASUALTY)
    worst_injuries = aggregate(
        graded_casualties, COLLISIONS.key, worst_injury="min(casualty_severity)"
    )
    collisions = derive_columns(
        clean_collisions(release.collisions, release.rules),
        day=parse_date("collision_date"),
    )
    recorded_and_expected = {
        "year": ("collision_year", "year(day)"),
        "weekday": ("day_of_week", "dayofweek(day)"),
        "index": (
            "collision_index",
            "concat(string(collision_year), collision_ref_no)",
        ),
        "severity": ("collision_severity", "worst_injury"),
    }
    checks = [
        (literal(name), "collision_index", f"string({recorded})", f"string({expected})")
        for name, (recorded, expected) in recorded_and_expected.items()
    ]
    return (
        lookup_join(collisions, worst_injuries, COLLISIONS.key)
        .filter(
            any_of(
                f"{recorded} != {expected}"
                for recorded, expected in recorded_and_expected.values()
            )
        )
        .selectExpr(
            ROW_ORDER,
            explode_rows(
                checks, "check_name", "collision_index", "recorded", "expected"
            ),
        )
        .filter("recorded != expected")
    )


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentinels that cleaning nullifies in each column, to help spot valid values among them."""
    return Release.from_parquet(spark, data_dir).stack(
        lambda _, df: count_sentinels(df)
    )


def sentinels_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean vehicles using per-column sentinels, preserving valid values such as age 98 or 998 cc."""
    return nullify_sentinels_by_column(
        read_table(spark, data_dir, VEHICLES), VEHICLE_SENTINELS
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that violates a range or speed rule, so that it can be traced and corrected."""
    release = Release.from_parquet(spark, data_dir).without_sentinels()
    checked_columns = {
        rule.column for rule in (*release.rules.ranges, release.rules.speeds)
    }
    specs = [
        spec for spec in RELEASE_TABLES if checked_columns & set(release[spec].columns)
    ]
    return release.only(specs).stack(lambda _, df: find_violations(df))


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions whose fields are inconsistent with each other or with their casualty records."""
    return find_contradictions(
        Release.from_parquet(spark, data_dir, COLLISIONS, CASUALTIES)
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns tend to have missing values in the same rows."""
    return (
        Release.from_parquet(spark, data_dir)
        .without_sentinels()
        .stack(lambda _, df: null_patterns(df))
    )
