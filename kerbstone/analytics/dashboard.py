"""Dashboard aggregations and filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import in_years
from kerbstone.functions.sql import literals
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.keys import count_by_key
from kerbstone.operators.reshape import aggregate
from kerbstone.plans.processed import (
    clean_child_table,
    clean_collisions,
    read_clean_collisions,
)
from kerbstone.preset import (
    BICYCLE,
    CASUALTIES,
    COLLISIONS,
    DARK,
    RELEASE_YEARS,
    SEVERE_CASUALTY,
    VEHICLES,
)
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, TableSpec

FILTERS = (
    "collision_year",
    "police_force",
    "collision_severity",
    "urban_or_rural_area",
)
RECENT_YEARS = RELEASE_YEARS[-3:]


def build_totals_cube(
    collisions: DataFrame, dimensions: Sequence[str] = FILTERS
) -> DataFrame:
    """Compute totals for every subset of the dimensions. ``rolled_up`` is the bitmask of rolled-up dimensions.

    Rows are pre-aggregated at the finest grain, so the cube expands only the aggregates for each grouping set.
    """
    measures = {
        "collisions": "count(*)",
        "vehicles": "sum(coalesce(number_of_vehicles, 0))",
        "casualties": "sum(coalesce(number_of_casualties, 0))",
    }
    pre_aggregated = aggregate(collisions, dimensions, **measures)
    sums = [F.sum(name).alias(name) for name in measures]
    totals = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().alias("rolled_up"), *sums
    )
    return totals.select("rolled_up", *dimensions, *measures)


def filter_by_child_records(
    collisions: DataFrame,
    release: Release,
    child_filters: Mapping[str, tuple[TableSpec, str]],
) -> DataFrame:
    """Return collisions with at least one matching child record for every filter, plus the match counts.

    ``child_filters`` maps each output count column to a child table and a SQL predicate on its cleaned rows.
    """
    matches = {
        name: clean_child_table(release[spec], spec, release.rules).filter(condition)
        for name, (spec, condition) in child_filters.items()
    }
    match_counts = count_by_key(COLLISIONS.key, **matches).filter(
        " AND ".join(f"{name} > 0" for name in child_filters)
    )
    return lookup_join(collisions, match_counts, COLLISIONS.key, "inner")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's totals for every combination of its four filters."""
    return build_totals_cube(read_clean_collisions(spark, data_dir))


def filtered_collisions(
    spark: SparkSession, data_dir: str, years: range = RECENT_YEARS
) -> DataFrame:
    """List recent collisions in darkness that involve a bicycle and a severe casualty."""
    release = Release.from_parquet(spark, data_dir)
    # None of these values is a sentinel, so it is safe to filter before cleaning, which allows predicate pushdown.
    recent = release.collisions.filter(
        f"{in_years('collision_year', years)} AND light_conditions IN ({literals(DARK)})"
    )
    columns = [
        ROW_ORDER,
        *COLLISIONS.key,
        "collision_year",
        "police_force",
        "latitude",
        "longitude",
    ]
    child_filters = {
        "bicycles": (VEHICLES, f"vehicle_type = {BICYCLE}"),
        "severe_casualties": (CASUALTIES, SEVERE_CASUALTY),
    }
    return filter_by_child_records(
        clean_collisions(recent).select(*columns), release, child_filters
    )
