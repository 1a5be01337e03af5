"""Completeness and consistency checks over time and across police forces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import first_day, in_years, last_day, parse_date
from kerbstone.functions.sql import any_of
from kerbstone.operators.cleaning import existing_columns
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.operators.keys import count_by_key
from kerbstone.operators.profiling import value_counts
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import COLLISIONS, RELEASE_YEARS, ROAD_RULES, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import Rules

MIN_GAP_DAYS = 28


def summarise_years(df: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Count rows per non-null year, and report each year's date coverage if the table has a date column."""
    has_date = "collision_date" in df.columns
    date_expr = parse_date("collision_date") if has_date else "date(NULL)"
    dates = df.filter("collision_year IS NOT NULL").selectExpr(
        "collision_year", f"{date_expr} AS day"
    )
    month_count = (
        "bigint(bit_count(coalesce(bit_or(shiftleft(1, month(day))), 0)))"
        if has_date
        else "bigint(NULL)"
    )
    return aggregate(
        derive_columns(dates, day="IF(year(day) = collision_year, day, NULL)"),
        ["collision_year"],
        row_count="count(*)",
        in_range=rules.range_of("collision_year").holds("collision_year"),
        first_date="min(day)",
        last_date="max(day)",
        months_present=month_count,
        partial_year=f"{month_count} < 12",
    )


def find_reporting_gaps(
    collisions: DataFrame, years: range = RELEASE_YEARS, min_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days without a collision, per police force.

    Dates are deduplicated first, so each force's collected array has at most one element per day.
    """
    dates = collisions.selectExpr(
        "police_force", f"{parse_date('collision_date')} AS day"
    )
    reported_dates = dates.filter(
        f"police_force IS NOT NULL AND {in_years('year(day)', years)}"
    ).distinct()
    dates_by_force = aggregate(
        reported_dates, ["police_force"], days="sort_array(collect_list(day))"
    )
    date_pairs = f"arrays_zip(array_prepend(days, {first_day(years)} - 1), array_append(days, {last_day(years)} + 1))"
    return (
        dates_by_force.selectExpr(
            "police_force", f"inline({date_pairs}) AS (before, after)"
        )
        .selectExpr(
            "police_force",
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "datediff(after, before) - 1L AS gap_days",
        )
        .filter(f"gap_days >= {min_days}")
    )


def score_forces(release: Release) -> DataFrame:
    """Count invalid collision rows per force and year, and rank the forces by their fraction of valid rows."""
    rules = release.rules
    collisions = release.without_sentinels().collisions
    types = dict(collisions.dtypes)
    key_counts = count_by_key(
        COLLISIONS.key, reports=collisions, vehicles=release.vehicles
    )
    invalid_keys = key_counts.filter("reports > 1 OR vehicles = 0")
    row_defects = {
        "bad_location": f"latitude IS NULL OR longitude IS NULL OR {rules.box.violated(types)}",
        "bad_speed": f"NOT {rules.speeds.satisfied(types)}",
        "bad_date": f"{parse_date('collision_date')} IS NULL",
    }
    defects = {name: name for name in row_defects} | {
        "repeated_key": "reports > 1",
        "no_vehicles": "vehicles = 0",
    }
    scores = aggregate(
        materialise_and_lookup(
            derive_columns(collisions, **row_defects), invalid_keys, COLLISIONS.key
        ),
        ["police_force", "collision_year"],
        row_count="count(*)",
        **{name: f"count_if({defect})" for name, defect in defects.items()},
        sound_share=f"count_if(NOT {any_of(defects.values())}) / count(*)",
    )
    return derive_columns(
        scores,
        quality_rank="bigint(rank() OVER (PARTITION BY collision_year ORDER BY sound_share DESC))",
    )


def measure_drift(
    df: DataFrame, columns: Sequence[str], years: range = RELEASE_YEARS
) -> DataFrame:
    """Measure the year-over-year drift in each column's distribution as total variation distance."""
    counts = value_counts(
        df.filter(in_years("collision_year", years)), columns, by=["collision_year"]
    )
    shares = derive_columns(
        counts,
        share="frequency / sum(frequency) OVER (PARTITION BY column_name, collision_year)",
    )
    stacked = shares.selectExpr(
        "column_name",
        "value",
        "stack(2, collision_year, share, 0D, collision_year + 1, 0D, share) AS (collision_year, now, before)",
    )
    paired = aggregate(
        stacked,
        ["column_name", "collision_year", "value"],
        now="sum(now)",
        before="sum(before)",
    )
    drift = aggregate(
        paired,
        ["column_name", "collision_year"],
        distance="least(sum(abs(now - before)) / 2, 1D)",
        new_values="count_if(before = 0)",
        lost_values="count_if(now = 0)",
        comparable="sum(now) > 0 AND sum(before) > 0",
    )
    return drift.filter("comparable").drop("comparable")


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years in each table and flag partial ones, to help choose training and test periods."""
    release = Release.from_parquet(
        spark, data_dir, COLLISIONS, VEHICLES
    ).without_sentinels()
    return release.stack(lambda _, df: summarise_years(df))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of four weeks or more in which a police force reported no collisions."""
    return find_reporting_gaps(read_clean_collisions(spark, data_dir))


def force_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank police forces within each year by the quality of their collision records."""
    return score_forces(Release.from_parquet(spark, data_dir, COLLISIONS, VEHICLES))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coding or distribution changes by comparing each categorical column with the previous year."""
    release = Release.from_parquet(
        spark, data_dir, COLLISIONS, VEHICLES
    ).without_sentinels()
    return union_all(
        measure_drift(df, existing_columns(df, release.rules.categorical))
        for df in release.tables.values()
    )
