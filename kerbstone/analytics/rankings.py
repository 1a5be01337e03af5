"""Rankings of districts and road segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import in_years
from kerbstone.functions.values import normalise_code
from kerbstone.operators.joins import null_safe_join
from kerbstone.operators.ordering import with_global_rank
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import (
    clean_child_table,
    deduplicate_collisions_single_pass,
    read_clean_collisions,
)
from kerbstone.preset import (
    CASUALTIES,
    COLLISIONS,
    DISTRICTS,
    RELEASE_YEARS,
    SEVERE_CASUALTY,
    SEVERE_COLLISION,
)
from kerbstone.release import Release
from kerbstone.sources.parquet import read_table

PER_CAPITA_SCALE = 100_000


def rank_districts_by_casualty_rate(
    release: Release, districts: DataFrame, years: range = RELEASE_YEARS
) -> DataFrame:
    """Rank all districts by casualties per 100,000 inhabitants within each year.

    Casualties are pre-aggregated per collision, so a collision with many casualties is a single row in the join.
    """
    casualties = clean_child_table(release.casualties, CASUALTIES, release.rules)
    casualty_counts = aggregate(
        casualties,
        COLLISIONS.key,
        hurt="count(*)",
        badly_hurt=f"count_if({SEVERE_CASUALTY})",
    )
    collisions = derive_columns(
        deduplicate_collisions_single_pass(release),
        district_code=normalise_code("district_code"),
    )
    totals = aggregate(
        null_safe_join(
            collisions.filter(in_years("collision_year", years)),
            casualty_counts,
            COLLISIONS.key,
        ),
        ["district_code", "collision_year"],
        hurt="sum(hurt)",
        badly_hurt="sum(badly_hurt)",
    )
    district_years = derive_columns(
        districts, collision_year=f"explode(sequence({years[0]}L, {years[-1]}L))"
    )
    rates = district_years.join(
        totals, ["district_code", "collision_year"], "left"
    ).selectExpr(
        "district_code",
        "collision_year",
        "district_name",
        "coalesce(hurt, 0) AS casualties",
        "coalesce(badly_hurt, 0) AS severe",
        f"IF(population > 0, {PER_CAPITA_SCALE} * coalesce(hurt, 0) / population, NULL) AS rate_per_100k",
    )
    rank = "rank() OVER (PARTITION BY collision_year ORDER BY rate_per_100k DESC NULLS LAST)"
    return derive_columns(
        rates, rate_rank=f"IF(rate_per_100k IS NULL, NULL, bigint({rank}))"
    )


def rank_roads(collisions: DataFrame) -> DataFrame:
    """Rank road segments (roads within a district) by descending severe collision count, omitting those with none."""
    segment_key = ["district_code", "road_name"]
    normalised = derive_columns(
        collisions, **{name: normalise_code(name) for name in segment_key}
    )
    segments = aggregate(
        normalised.filter(
            " AND ".join(f"{name} NOT IN ('', '-1')" for name in segment_key)
        ),
        segment_key,
        collisions="count(*)",
        severe=f"count_if({SEVERE_COLLISION})",
    )
    order = [F.desc("severe"), F.desc("collisions"), *segment_key]
    return with_global_rank(
        segments.filter("severe > 0"),
        order,
        "road_rank",
        shares={"cumulative_share": "severe"},
    )


def district_casualty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare districts by annual casualties per 100,000 inhabitants."""
    release = Release.from_parquet(spark, data_dir, COLLISIONS, CASUALTIES)
    return rank_districts_by_casualty_rate(
        release, read_table(spark, data_dir, DISTRICTS)
    )


def road_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank road segments by severe collisions and report their cumulative share of the total."""
    return rank_roads(read_clean_collisions(spark, data_dir))
