"""Impute missing speed limits from collisions at similar locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import in_years
from kerbstone.functions.values import floor_div, normalise_code
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import aggregate
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import RELEASE_YEARS
from kerbstone.rules import ROW_ORDER

# The first letter of a road number identifies the road class.
ROAD_CLASS = f"left({normalise_code('road_name')}, 1)"

# Grouping keys for similar collisions, from the most specific (same grid cell) to a global fallback.
SIMILARITY_KEYS = (
    (floor_div("easting", 100), floor_div("northing", 100)),
    (
        normalise_code("district_code"),
        normalise_code("road_name"),
        "urban_or_rural_area",
        "road_type",
    ),
    (ROAD_CLASS, "urban_or_rural_area", "road_type"),
    ("urban_or_rural_area", "road_type"),
    ("urban_or_rural_area",),
    (),
)

# Pseudocount added to each group's vote total, so a small unanimous group does not outrank a large clear majority.
CONFIDENCE_SMOOTHING = 0.5

# Fallback prediction when there are no known speed limits.
DEFAULT_SPEED_LIMIT = 30


def predict_speed_limits(
    train_df: DataFrame,
    target_df: DataFrame,
    similarity_keys: Sequence[Sequence[str]] = SIMILARITY_KEYS,
) -> DataFrame:
    """Return a ``predicted_limit`` for each collision in ``target_df``.

    Each similarity group predicts its most frequent known limit, and the highest-confidence prediction is used.
    """
    vote_counts = aggregate(
        _explode_similarity_groups(train_df, similarity_keys),
        ["group", "speed_limit"],
        votes="count(*)",
    )
    group_predictions = aggregate(
        vote_counts,
        ["group"],
        verdict="max(struct(votes, speed_limit)).speed_limit",
        certainty=f"max(votes) / (sum(votes) + {CONFIDENCE_SMOOTHING}D)",
    )
    return aggregate(
        lookup_join(
            _explode_similarity_groups(target_df, similarity_keys),
            group_predictions,
            ["group"],
        ),
        [ROW_ORDER, "speed_limit"],
        predicted_limit=f"coalesce(max(struct(certainty, verdict)).verdict, {DEFAULT_SPEED_LIMIT})",
    )


def _explode_similarity_groups(
    collisions: DataFrame, similarity_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per collision and similarity key, hashed as ``group``. Keys containing a null are skipped."""
    group_exprs = []
    for key_index, key_exprs in enumerate(similarity_keys):
        all_not_null = " AND ".join(
            ["true", *(f"{expr} IS NOT NULL" for expr in key_exprs)]
        )
        group_exprs.append(
            f"IF({all_not_null}, xxhash64({', '.join([str(key_index), *key_exprs])}), NULL)"
        )
    memberships = collisions.selectExpr(
        ROW_ORDER, "speed_limit", f"explode(array({', '.join(group_exprs)})) AS group"
    )
    return memberships.filter("group IS NOT NULL")


def impute_speed_limit(
    spark: SparkSession, data_dir: str, years: range = RELEASE_YEARS
) -> DataFrame:
    """Predict all missing speed limits, plus every limit in the final year as a holdout set."""
    collisions = read_clean_collisions(spark, data_dir)
    train_df = collisions.filter(
        f"speed_limit IS NOT NULL AND {in_years('collision_year', years[:-1])}"
    )
    return predict_speed_limits(
        train_df,
        collisions.filter(f"speed_limit IS NULL OR collision_year = {years[-1]}"),
    )
