"""Key and referential integrity checks across the three tables, with row-level detail."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import first_matching_label
from kerbstone.functions.values import normalise_code
from kerbstone.operators.joins import lookup_join, make_key_prefilter
from kerbstone.operators.keys import (
    count_by_key,
    key_statistics,
    find_duplicate_rows,
    find_orphan_rows,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_with_label
from kerbstone.preset import CASUALTIES, COLLISIONS, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, TableSpec
from kerbstone.session import map_concurrently
from kerbstone.sources.workspace import checkpoint_df

# Foreign key relationships, as (child, parent) table specs.
RELATIONSHIPS = {
    "vehicle_to_collision": (VEHICLES, COLLISIONS),
    "casualty_to_collision": (CASUALTIES, COLLISIONS),
    "casualty_to_vehicle": (CASUALTIES, VEHICLES),
}


def profile_keys(release: Release) -> DataFrame:
    """Compute statistics for each table's ``primary`` key and each child table's ``parent`` key."""

    def profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        keys_by_kind = {"primary": spec.key} | (
            {} if spec is COLLISIONS else {"parent": COLLISIONS.key}
        )
        return union_with_label(
            {kind: key_statistics(df, key) for kind, key in keys_by_kind.items()},
            "key_kind",
        )

    return release.without_sentinels().stack(profile_table)


def find_dropped_duplicates(release: Release) -> DataFrame:
    """Return the duplicate child rows that the build drops, each with the retained row and the columns that differ."""
    columns = [ROW_ORDER, *COLLISIONS.key, f"kept_{ROW_ORDER}", "differing_columns"]
    children = release.only([VEHICLES, CASUALTIES]).without_sentinels()
    return children.stack(
        lambda spec, df: find_duplicate_rows(df, spec.key).select(*columns)
    )


def find_orphans(release: Release) -> DataFrame:
    """Return raw child rows with no parent, per relationship. Out-of-bounds collisions still count as parents."""
    cleaned = release.without_sentinels()

    def check_relationship(relationship: tuple[TableSpec, TableSpec]) -> DataFrame:
        child, parent = relationship
        return find_orphan_rows(cleaned[child], cleaned[parent], parent.key).select(
            ROW_ORDER, *VEHICLES.key
        )

    orphans = map_concurrently(
        release.spark, check_relationship, RELATIONSHIPS.values()
    )
    return union_with_label(dict(zip(RELATIONSHIPS, orphans, strict=True)), "link")


def suggest_key_repairs(release: Release) -> DataFrame:
    """Return orphaned keys that match exactly one collision key after trimming and case normalisation."""
    key_counts = count_by_key(
        COLLISIONS.key,
        reports=release.collisions,
        vehicle_rows=release.vehicles,
        casualty_rows=release.casualties,
    )
    keys = checkpoint_df(
        derive_columns(key_counts, spelling=normalise_code("collision_index"))
    )
    parent_keys = keys.filter("reports > 0")
    candidates = aggregate(
        parent_keys,
        ["spelling"],
        repaired_index="min(collision_index)",
        size="count(*)",
    )
    return (
        keys.filter("reports = 0")
        .join(candidates.filter("size = 1"), "spelling")
        .select(*COLLISIONS.key, "repaired_index", "vehicle_rows", "casualty_rows")
    )


def diagnose_out_of_bounds(release: Release) -> DataFrame:
    """Return each collision outside the bounding box, with the likely cause and its child row counts."""
    rules = release.rules
    is_outside = rules.box.violated(dict(release.collisions.dtypes))
    out_of_bounds = release.collisions.filter(is_outside).select(
        ROW_ORDER, *COLLISIONS.key, "latitude", "longitude"
    )
    keys = checkpoint_df(out_of_bounds.select(*COLLISIONS.key).distinct())
    prefilter = make_key_prefilter(keys)
    key_counts = count_by_key(
        COLLISIONS.key,
        dropped=keys,
        kept=prefilter(release.collisions.filter(f"NOT {is_outside}"), COLLISIONS.key),
        vehicle_rows=prefilter(release.vehicles, COLLISIONS.key),
        casualty_rows=prefilter(release.casualties, COLLISIONS.key),
    )
    child_counts = key_counts.filter("dropped > 0").selectExpr(
        *COLLISIONS.key, "kept > 0 AS key_survives", "vehicle_rows", "casualty_rows"
    )
    has_valid_coords = " AND ".join(
        rules.range_of(name).holds(name) for name in ("latitude", "longitude")
    )
    cause = first_matching_label(
        {
            "zero_point": "latitude = 0 AND longitude = 0",
            "swapped": rules.box.holds(latitude="longitude", longitude="latitude"),
            "off_globe": f"NOT ({has_valid_coords})",
            "elsewhere": "true",
        }
    )
    return lookup_join(
        out_of_bounds.selectExpr("*", f"{cause} AS cause"), child_counts, COLLISIONS.key
    )


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness, completeness and skew of every key."""
    return profile_keys(Release.from_parquet(spark, data_dir))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that keep-first deduplication drops, and the columns that differ from the retained row."""
    return find_dropped_duplicates(
        Release.from_parquet(spark, data_dir, VEHICLES, CASUALTIES)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles and casualties whose parent collision or vehicle is missing."""
    return find_orphans(Release.from_parquet(spark, data_dir))


def repairable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned keys that normalisation would repair, each with its matching collision key."""
    return suggest_key_repairs(Release.from_parquet(spark, data_dir))


def out_of_box_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each collision that the bounding box filter drops, and count its child rows."""
    return diagnose_out_of_bounds(Release.from_parquet(spark, data_dir))
