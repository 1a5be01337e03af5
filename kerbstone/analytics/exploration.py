"""Exploratory statistics for the cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.cleaning import nullify_sentinels, existing_columns
from kerbstone.operators.profiling import value_counts
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.operators.statistics import (
    compute_associations,
    compute_correlations,
    summarise_integers,
    wilson_bounds,
)
from kerbstone.plans.processed import read_clean_collisions, read_enriched_vehicles
from kerbstone.preset import GRADED_COLLISION, ROAD_RULES, SEVERE_COLLISION, VEHICLES
from kerbstone.sources.parquet import read_table

CONDITIONS = (
    "speed_limit",
    "light_conditions",
    "weather_conditions",
    "road_type",
    "urban_or_rural_area",
)
VEHICLE_MEASURES = ("age_of_driver", "age_of_vehicle", "engine_capacity_cc")
COLLISION_MEASURES = ("number_of_casualties", "number_of_vehicles", "speed_limit")


def compare_severity(
    collisions: DataFrame, factors: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute each factor level's severe share, 95% Wilson interval and relative risk against all other rows."""
    with_severity = derive_columns(
        collisions.filter(GRADED_COLLISION), is_severe=SEVERE_COLLISION
    )
    counts = aggregate(
        value_counts(with_severity, factors, by=["is_severe"]),
        ["column_name", "value"],
        collisions="sum(frequency)",
        severe="sum(IF(is_severe, frequency, 0))",
    )
    ci_lower, ci_upper = wilson_bounds("severe", "collisions")
    factor_window = "OVER (PARTITION BY column_name)"
    baseline_share = f"try_divide(sum(severe) {factor_window} - severe, sum(collisions) {factor_window} - collisions)"
    return counts.selectExpr(
        "column_name AS factor",
        "value AS factor_value",
        "collisions",
        "severe",
        "severe / collisions AS severe_share",
        f"{ci_lower} AS share_low",
        f"{ci_upper} AS share_high",
        f"try_divide(severe / collisions, {baseline_share}) AS relative_risk",
    )


def severity_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of severe collisions across road, light, weather and speed conditions."""
    return compare_severity(read_clean_collisions(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise driver age, vehicle age and engine size per vehicle type, including out-of-range values."""
    vehicles = nullify_sentinels(read_table(spark, data_dir, VEHICLES), ROAD_RULES)
    return summarise_integers(vehicles, VEHICLE_MEASURES, by=["vehicle_type"])


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric vehicle and collision columns, excluding out-of-range values."""
    in_range_exprs = {
        name: ROAD_RULES.range_of(name).value_or_null() for name in VEHICLE_MEASURES
    }
    vehicles = derive_columns(read_enriched_vehicles(spark, data_dir), **in_range_exprs)
    return compute_correlations(vehicles, [*VEHICLE_MEASURES, *COLLISION_MEASURES])


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each pair of categorical collision columns is associated."""
    collisions = read_clean_collisions(spark, data_dir)
    return compute_associations(
        collisions, sorted(existing_columns(collisions, ROAD_RULES.categorical))
    )
