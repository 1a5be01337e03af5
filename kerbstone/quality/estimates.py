"""Low-cost profiling for very large releases: approximate statistics, orphan checks and deterministic sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import in_years
from kerbstone.functions.sql import literal
from kerbstone.operators.cleaning import nullify_sentinels, existing_columns
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import aggregate, union_all
from kerbstone.operators.sketches import (
    BloomFilter,
    hll_sketch_expr,
    estimate_heavy_hitters,
    estimate_profile,
    estimate_quantiles,
)
from kerbstone.preset import CASUALTIES, COLLISIONS, RELEASE_YEARS, ROAD_RULES, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, TableSpec
from kerbstone.sources.parquet import publish_table, read_table
from kerbstone.sources.workspace import new_temp_path

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
SAMPLE_FRACTION = 0.05

# Columns with too many distinct values for exact frequency counts.
HIGH_CARDINALITY_COLUMNS = {
    COLLISIONS: ["road_name"],
    VEHICLES: ["collision_index", "make_model"],
    CASUALTIES: ["collision_index"],
}

# Halfway between the 0.5% that must be reported and the 0.4% that must not, to allow for sketch error.
HEAVY_HITTER_MIN_SHARE = 0.0045

_SAMPLE_RESOLUTION = 1_000_000


def sketch_collisions(vehicles: DataFrame, years: range = RELEASE_YEARS) -> DataFrame:
    """Compute a row count and an HLL sketch of distinct collisions per vehicle type and year."""
    valid = vehicles.dropna(subset=["collision_index", "vehicle_type"]).filter(
        in_years("collision_year", years)
    )
    return aggregate(
        valid,
        ["vehicle_type", "collision_year"],
        vehicle_rows="count(*)",
        sketch=hll_sketch_expr("collision_index"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sketches by type and year, by type, by year and overall. A collision counts once per group."""
    totals = [
        F.expr("coalesce(sum(vehicle_rows), 0) AS vehicle_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_collisions"),
    ]
    keys = ["vehicle_type", "collision_year"]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*totals)
    return union_all([subtotals, sketches.agg(*totals)])


def sample_release(
    release: Release, fraction: float = SAMPLE_FRACTION, seed: str = "sample"
) -> Release:
    """Sample a fraction of the collision keys, keeping all their rows in every table and excluding orphans.

    Keys are selected by hash, so the selection is stable across reruns and added rows, and each table is
    filtered during its scan.
    """
    hash_bucket = (
        f"pmod(xxhash64({literal(seed)}, collision_index), {_SAMPLE_RESOLUTION})"
    )
    in_sample = f"collision_index IS NOT NULL AND {hash_bucket} < {round(fraction * _SAMPLE_RESOLUTION)}"
    sampled_keys = (
        release.collisions.filter(in_sample).select(*COLLISIONS.key).distinct()
    )

    def sample_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        df = df.filter(in_sample)
        return (
            df
            if spec is COLLISIONS
            else lookup_join(df, sampled_keys, COLLISIONS.key, "left_semi")
        )

    return release.map(sample_table)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, using approximate distinct counts to reduce cost."""
    return (
        Release.from_parquet(spark, data_dir)
        .without_sentinels()
        .stack(lambda _, df: estimate_profile(df))
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of every range-checked column, to assess whether its bounds fit the data."""
    release = Release.from_parquet(
        spark, data_dir, COLLISIONS, VEHICLES
    ).without_sentinels()
    checked_columns = [rule.column for rule in release.rules.ranges]
    return release.stack(
        lambda _, df: estimate_quantiles(
            df, existing_columns(df, checked_columns), PERCENTS
        )
    )


def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in high-cardinality columns, such as hot keys that would skew a join."""
    release = Release.from_parquet(spark, data_dir)
    return release.stack(
        lambda spec, df: estimate_heavy_hitters(
            df, HIGH_CARDINALITY_COLUMNS[spec], HEAVY_HITTER_MIN_SHARE
        )
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches of distinct collisions per vehicle type and year, and derive all totals from them."""
    vehicles = nullify_sentinels(read_table(spark, data_dir, VEHICLES), ROAD_RULES)
    return roll_up_sketches(
        publish_table(sketch_collisions(vehicles), out_dir, "collision_sketches")
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned keys in the child tables with a Bloom filter. May miss a few, but never flags a valid key."""
    release = Release.from_parquet(spark, data_dir)
    bloom_filter = BloomFilter(release.collisions, "collision_index")
    orphans = release.only([VEHICLES, CASUALTIES]).stack(
        lambda _, df: bloom_filter.absent_keys(df)
    )
    return orphans.withColumnRenamed("key_rows", "child_rows")


def linked_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 5% sample of collisions with all their vehicles and casualties."""
    sample_dir = f"{out_dir or new_temp_path(spark)}/sample"
    sample = sample_release(Release.from_parquet(spark, data_dir))
    return sample.stack(
        lambda spec, df: publish_table(df, sample_dir, spec.name).select(
            ROW_ORDER, *COLLISIONS.key
        )
    )
