"""Collision and casualty breakdowns by road user type.

Vehicles are pre-aggregated by collision and type before pairing, so the cost per collision depends on the
number of vehicle types instead of growing quadratically with the number of vehicles.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.values import floor_div
from kerbstone.operators.cleaning import nullify_sentinels
from kerbstone.operators.joins import deduplicate_and_lookup, count_total_rows
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import (
    clean_child_table,
    deduplicate_collisions_single_pass,
    read_enriched_vehicles,
)
from kerbstone.preset import (
    CASUALTIES,
    COLLISIONS,
    GRADED_COLLISION,
    PEDESTRIAN,
    ROAD_RULES,
    SEVERE_COLLISION,
    VEHICLES,
)
from kerbstone.release import Release
from kerbstone.rules import Rules

AGE_BAND_YEARS = 10


def profile_drivers(
    vehicles: DataFrame, rules: Rules = ROAD_RULES, band_years: int = AGE_BAND_YEARS
) -> DataFrame:
    """Count enriched vehicles by type and driver age band, with the share involved in severe collisions."""
    age = rules.range_of("age_of_driver").value_or_null()
    band_counts = aggregate(
        derive_columns(
            vehicles, age_band=f"{floor_div(age, band_years)} * {band_years}"
        ),
        ["vehicle_type", "age_band"],
        vehicles="count(*)",
        known_severity=f"count_if({GRADED_COLLISION})",
        severe=f"count_if({SEVERE_COLLISION})",
    )
    return band_counts.selectExpr(
        "vehicle_type",
        "age_band",
        "vehicles",
        "vehicles / sum(vehicles) OVER (PARTITION BY vehicle_type) AS type_share",
        "known_severity",
        "try_divide(severe, known_severity) AS severe_share",
    )


def _linked_vehicles(release: Release) -> DataFrame:
    vehicles = clean_child_table(
        release.vehicles.filter("collision_index IS NOT NULL"), VEHICLES, release.rules
    )
    return vehicles.select(*VEHICLES.key, "vehicle_type")


def collect_vehicle_type_counts(vehicles: DataFrame) -> DataFrame:
    """Collect each collision's non-null vehicle types and their counts into a ``fleet`` array sorted by type."""
    vehicles_with_type = vehicles.filter("vehicle_type IS NOT NULL")
    counts = aggregate(
        vehicles_with_type, [*COLLISIONS.key, "vehicle_type"], size="count(*)"
    )
    return aggregate(
        counts,
        COLLISIONS.key,
        fleet="sort_array(collect_list(struct(vehicle_type AS type, size)))",
    )


def count_type_pairs(release: Release) -> DataFrame:
    """Count vehicle pairs, collisions and severe collisions for each unordered pair of vehicle types."""
    collisions = collect_vehicle_type_counts(_linked_vehicles(release)).join(
        deduplicate_collisions_single_pass(release), list(COLLISIONS.key), "left"
    )
    type_pairs = (
        collisions.selectExpr(
            "collision_severity", "fleet", "posexplode(fleet) AS (place, a)"
        )
        .selectExpr(
            "collision_severity",
            "a",
            "explode(slice(fleet, place + 1, size(fleet))) AS b",
        )
        .selectExpr(
            "collision_severity",
            "a.type AS type_a",
            "b.type AS type_b",
            "IF(a.type = b.type, a.size * (a.size - 1) div 2, a.size * b.size) AS pairs",
        )
    )
    return aggregate(
        type_pairs.filter("pairs > 0"),
        ["type_a", "type_b"],
        vehicle_pairs="sum(pairs)",
        collisions="count(*)",
        severe=f"count_if({SEVERE_COLLISION})",
    )


def count_by_other_vehicle(release: Release) -> DataFrame:
    """Count casualties by casualty type and each other vehicle type in the collision (null if there is none).

    For pedestrians, every vehicle in the collision counts as another vehicle.
    """
    vehicles = _linked_vehicles(release)
    casualties = nullify_sentinels(release.casualties, release.rules).filter(
        "collision_index IS NOT NULL"
    )
    total_rows = count_total_rows(release.casualties, release.vehicles)
    casualty_counts = aggregate(
        deduplicate_and_lookup(
            casualties, CASUALTIES.key, vehicles, VEHICLES.key, size=total_rows
        ),
        [*COLLISIONS.key, "casualty_type", "vehicle_type"],
        casualties="count(*)",
        fatal="count_if(casualty_severity = 1)",
        serious="count_if(casualty_severity = 2)",
    )
    is_other = f"casualty_type <=> {PEDESTRIAN} OR kind.size > 1 OR NOT kind.type <=> vehicle_type"
    with_other_vehicles = derive_columns(
        casualty_counts.join(
            collect_vehicle_type_counts(vehicles), list(COLLISIONS.key), "left"
        ),
        other_vehicle_type=f"explode_outer(filter(fleet, kind -> {is_other}).type)",
    )
    sums = {name: f"sum({name})" for name in ("casualties", "fatal", "serious")}
    return aggregate(
        with_other_vehicles, ["casualty_type", "other_vehicle_type"], **sums
    )


def driver_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down vehicles by type and driver age, with the share in severe collisions."""
    return profile_drivers(read_enriched_vehicles(spark, data_dir))


def vehicle_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often vehicle types co-occur in a collision, and how often the outcome is severe."""
    return count_type_pairs(Release.from_parquet(spark, data_dir, COLLISIONS, VEHICLES))


def casualties_by_other_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count casualties by casualty type and the types of the other vehicles involved."""
    return count_by_other_vehicle(
        Release.from_parquet(spark, data_dir, VEHICLES, CASUALTIES)
    )
