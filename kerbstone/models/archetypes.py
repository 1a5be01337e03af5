"""Collision archetypes from k-means clustering of binary traits."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbstone.analytics.features import OLDEST_CHILD
from kerbstone.functions.sql import literals, literal_at
from kerbstone.operators.centres import fit_kmeans, with_nearest_centre
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import aggregate, union_all
from kerbstone.plans.processed import clean_child_table, clean_collisions
from kerbstone.preset import (
    BICYCLE,
    CASUALTIES,
    COLLISIONS,
    DARK,
    DRY,
    HEAVY_VEHICLES,
    MOTORBIKES,
    PEDESTRIAN,
    RURAL,
    VEHICLES,
)
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df

NUM_ARCHETYPES = 8
NUM_RESTARTS = 50

# A collision has a trait if it, or any of its vehicles or casualties, meets the condition.
TRAITS = {
    COLLISIONS: {
        "rural": f"urban_or_rural_area = {RURAL}",
        "fast_road": "speed_limit >= 50",
        "dark": f"light_conditions IN ({literals(DARK)})",
        "bad_weather": f"weather_conditions != {DRY}",
        "single_vehicle": "number_of_vehicles = 1",
    },
    VEHICLES: {
        "bicycle": f"vehicle_type = {BICYCLE}",
        "motorbike": f"vehicle_type IN ({literals(MOTORBIKES)})",
        "heavy_vehicle": f"vehicle_type IN ({literals(HEAVY_VEHICLES)})",
    },
    CASUALTIES: {
        "pedestrian": f"casualty_type = {PEDESTRIAN}",
        "child_hurt": f"age_of_casualty BETWEEN 0 AND {OLDEST_CHILD}",
    },
}
TRAIT_NAMES = tuple(name for traits in TRAITS.values() for name in traits)

# Labels used when most collisions in a cluster lack the trait.
_OPPOSITES = {
    "rural": "urban",
    "dark": "daylight",
    "single_vehicle": "several vehicles",
}


def collision_traits(release: Release) -> DataFrame:
    """Return cleaned collisions with a 0/1 indicator column per trait. Unknown values map to 0."""
    child_traits = union_all(
        clean_child_table(release[spec], spec, release.rules).selectExpr(
            *COLLISIONS.key,
            *(f"{condition} AS {name}" for name, condition in TRAITS[spec].items()),
        )
        for spec in (VEHICLES, CASUALTIES)
    )
    child_aggs = {
        name: f"any({name})" for name in TRAIT_NAMES if name not in TRAITS[COLLISIONS]
    }
    collisions = clean_collisions(release.collisions, release.rules)
    return lookup_join(
        collisions,
        aggregate(child_traits, COLLISIONS.key, **child_aggs),
        COLLISIONS.key,
    ).selectExpr(
        ROW_ORDER,
        *COLLISIONS.key,
        "collision_severity",
        *(
            f"IF({TRAITS[COLLISIONS].get(name, name)}, 1, 0) AS {name}"
            for name in TRAIT_NAMES
        ),
    )


def assign_archetypes(release: Release, count: int = NUM_ARCHETYPES) -> DataFrame:
    """Assign each cleaned collision to an archetype, labelled with the majority traits of its cluster.

    Spark counts the collisions per trait combination, of which there are at most 1,024. K-means weighted by those
    counts is equivalent to k-means on all rows. Archetype 1 is the largest. Severity is not a clustering feature,
    so it can be compared across archetypes.
    """
    features = checkpoint_df(collision_traits(release))
    counts = np.array(
        sorted(aggregate(features, TRAIT_NAMES, size="count(*)").collect()), float
    )
    if len(counts):
        centroids = fit_kmeans(counts[:, :-1], counts[:, -1], count, NUM_RESTARTS)
    else:
        centroids = np.zeros((1, len(TRAIT_NAMES)))
    return with_nearest_centre(features, TRAIT_NAMES, centroids).selectExpr(
        ROW_ORDER,
        *COLLISIONS.key,
        "collision_severity",
        "centre_no + 1L AS archetype_id",
        f"{literal_at(map(_describe_centroid, centroids), 'centre_no')} AS archetype",
        "sqrt(squared_distance) AS distance",
    )


def _describe_centroid(centre: np.ndarray) -> str:
    shares = dict(zip(TRAIT_NAMES, centre, strict=True))
    labels = [
        name.replace("_", " ") if share > 0.5 else _OPPOSITES.get(name)
        for name, share in shares.items()
    ]
    return ", ".join(filter(None, labels))


def collision_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collisions by conditions, vehicles and casualties, and return each collision's archetype."""
    return assign_archetypes(Release.from_parquet(spark, data_dir))
