"""Recent collision history for each collision's location."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import parse_date
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import aggregate
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import COLLISIONS, SEVERE_COLLISION
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df
from kerbstone.spatial.raster import EVENT_COLUMNS
from kerbstone.spatial.surroundings import DENSE_BLOCK_THRESHOLD, aggregate_prior_events

RADIUS_METRES = 50
LOOKBACK_DAYS = 365


def add_location_history(
    collisions: DataFrame,
    radius: int = RADIUS_METRES,
    lookback_days: int = LOOKBACK_DAYS,
    crowded: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """For each collision, summarise the collisions within ``radius`` from 1 to ``lookback_days`` days earlier.

    Collisions without coordinates or a date are dropped.
    """
    located = collisions.selectExpr(
        ROW_ORDER,
        *COLLISIONS.key,
        "collision_severity",
        "easting AS x",
        "northing AS y",
        f"bigint(unix_date({parse_date('collision_date')})) AS day",
    ).dropna(subset=list(EVENT_COLUMNS))
    events = checkpoint_df(
        aggregate(
            located,
            EVENT_COLUMNS,
            size="count(*)",
            severe=f"count_if({SEVERE_COLLISION})",
        )
    )
    return lookup_join(
        located,
        aggregate_prior_events(events, events, radius, lookback_days, crowded),
        EVENT_COLUMNS,
    ).selectExpr(
        ROW_ORDER,
        *COLLISIONS.key,
        "coalesce(priors, 0) AS prior_collisions",
        "coalesce(severe_priors, 0) AS prior_severe",
        "day - last_day AS days_since_last",
        "sqrt(squared_distance) AS nearest_metres",
    )


def prior_collisions_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each collision, summarise the collisions within 50 metres in the preceding year."""
    return add_location_history(read_clean_collisions(spark, data_dir))
