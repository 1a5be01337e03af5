"""Collision-level features for modelling."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import clean_child_table, clean_collisions
from kerbstone.preset import CASUALTIES, COLLISIONS, PEDESTRIAN, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.parquet import publish_table

OLDEST_CHILD = 15

# Aggregate expression for each feature, evaluated over a collision's casualties and per-type vehicle aggregates.
_FEATURES = {
    "vehicle_count": "sum(vehicles)",
    "casualty_count": "count(walked)",
    "vehicle_types": "count(vehicle_type)",
    "main_vehicle_type": "min_by(vehicle_type, nvl2(vehicle_type, struct(-vehicles, vehicle_type), NULL))",
    "youngest_driver": "min(youngest)",
    "oldest_driver": "max(oldest)",
    "mean_vehicle_age": "try_divide(sum(years), sum(aged))",
    "largest_engine_cc": "max(engine)",
    "on_foot": "count_if(walked)",
    "child_casualties": "count_if(child)",
}
_COUNTS = (
    "vehicle_count",
    "casualty_count",
    "vehicle_types",
    "on_foot",
    "child_casualties",
)


def roll_up_children(release: Release) -> DataFrame:
    """Add aggregated vehicle and casualty features to each cleaned collision, ignoring out-of-range values.

    The two child tables are unioned and aggregated together to avoid join fan-out.
    """
    rules = release.rules
    driver_age, vehicle_age, engine_capacity = (
        rules.range_of(name).value_or_null()
        for name in ("age_of_driver", "age_of_vehicle", "engine_capacity_cc")
    )
    vehicles_by_type = aggregate(
        clean_child_table(release.vehicles, VEHICLES, rules),
        [*COLLISIONS.key, "vehicle_type"],
        vehicles="count(*)",
        youngest=f"min({driver_age})",
        oldest=f"max({driver_age})",
        years=f"sum({vehicle_age})",
        aged=f"count({vehicle_age})",
        engine=f"max({engine_capacity})",
    )
    casualties = clean_child_table(release.casualties, CASUALTIES, rules).selectExpr(
        *COLLISIONS.key,
        f"casualty_type <=> {PEDESTRIAN} AS walked",
        f"age_of_casualty BETWEEN 0 AND {OLDEST_CHILD} AS child",
    )
    features = aggregate(
        union_all([vehicles_by_type, casualties]), COLLISIONS.key, **_FEATURES
    )
    collisions = lookup_join(
        clean_collisions(release.collisions, rules), features, COLLISIONS.key
    )
    return derive_columns(
        collisions, **{name: f"coalesce({name}, 0)" for name in _COUNTS}
    )


def collision_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a feature table with one row per collision, aggregating its vehicles and casualties."""
    collisions = roll_up_children(Release.from_parquet(spark, data_dir))
    features = collisions.select(
        ROW_ORDER, *COLLISIONS.key, "collision_year", "collision_severity", *_FEATURES
    )
    return publish_table(features, out_dir, "collision_features")
