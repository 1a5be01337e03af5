"""Analysis-ready tables: cleaned collisions, plus vehicles and casualties enriched with collision context.

Cleaning is deliberately minimal. It fixes only what would break a join or distort an aggregate, and enrichment
never adds or removes rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import quoted
from kerbstone.operators.cleaning import (
    has_columns,
    filter_by_bounding_box,
    cast_keys_to_string,
    nullify_sentinels,
    existing_columns,
    nullify_outside_domain,
    select_existing,
)
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import (
    HotKeys,
    drop_known_duplicates,
    find_hot_keys_per_key_set,
    deduplicate_and_lookup,
    lookup_first,
    count_total_rows,
)
from kerbstone.operators.keys import repeated_keys
from kerbstone.preset import CASUALTIES, COLLISIONS, ROAD_RULES, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Rules, TableSpec
from kerbstone.sources.files import Folder
from kerbstone.sources.parquet import publish_table, read_table, table_path
from kerbstone.sources.workspace import checkpoint_df, new_temp_path

log = logging.getLogger(__name__)

OUTPUT_NAMES = {
    COLLISIONS: "collisions_clean",
    VEHICLES: "vehicles_enriched",
    CASUALTIES: "casualties_enriched",
}
DUPLICATE_KEYS_REPORT = "_audit/repeated_collision_keys"
TYPE_MISMATCH_REPORT = "_audit/misfit_cells"


def clean_collisions(collisions_df: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Nullify sentinels and invalid speed limits, and drop points outside the bounding box. Duplicate keys are kept."""
    return nullify_outside_domain(
        filter_by_bounding_box(nullify_sentinels(collisions_df, rules), rules.box),
        rules.speeds,
    )


def deduplicate_collisions(
    collisions_df: DataFrame, rules: Rules = ROAD_RULES
) -> DataFrame:
    """Clean and deduplicate collisions, keeping the first row per key.

    Collision rows are wide and rarely duplicated, so only their keys are shuffled. When only a few columns are
    needed, ``deduplicate_collisions_single_pass`` is cheaper.
    """
    cleaned_df = clean_collisions(collisions_df, rules)
    return drop_known_duplicates(
        cleaned_df, repeated_keys(cleaned_df, COLLISIONS.key), COLLISIONS.key
    )


def deduplicate_collisions_single_pass(release: Release) -> DataFrame:
    """Return the same rows as ``deduplicate_collisions`` in a single pass, shuffling every column used downstream."""
    return first_per_key(
        clean_collisions(release.collisions, release.rules), COLLISIONS.key
    )


def read_clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw collisions table, cleaning it on read."""
    return clean_collisions(read_table(spark, data_dir, COLLISIONS))


def clean_child_table(
    df: DataFrame, spec: TableSpec, rules: Rules = ROAD_RULES
) -> DataFrame:
    """Nullify sentinels, then keep the first row per key. Deduplication is skipped if a key column is missing."""
    df = nullify_sentinels(df, rules)
    return first_per_key(df, spec.key) if has_columns(df, spec.key) else df


def select_context_columns(
    collisions_df: DataFrame, rules: Rules = ROAD_RULES
) -> DataFrame:
    """Select the collision key and the context columns used to enrich vehicles and casualties."""
    return select_existing(collisions_df, [*COLLISIONS.key, *rules.context])


def build_collision_context(release: Release) -> DataFrame:
    """Build the context lookup from cleaned collisions, with row order so enrichment can pick the first row per key."""
    cleaned_df = clean_collisions(release.collisions, release.rules)
    return select_existing(
        cleaned_df, [ROW_ORDER, *COLLISIONS.key, *release.rules.context]
    )


def build_vehicle_type_lookup(release: Release) -> DataFrame | None:
    """Return each vehicle row's key, type and order, or None if a column needed to enrich casualties is missing."""
    columns = [ROW_ORDER, *VEHICLES.key, "vehicle_type"]
    if has_columns(release.vehicles, columns) and has_columns(
        release.casualties, VEHICLES.key
    ):
        return nullify_sentinels(release.vehicles, release.rules).select(*columns)
    return None


def enrich_vehicles(
    vehicles_df: DataFrame, context_df: DataFrame, rules: Rules = ROAD_RULES
) -> DataFrame:
    """Deduplicate raw vehicles by key and left join the collision context.

    Column names present on both sides get the suffix _x for the vehicle and _y for the collision.
    """
    enriched_df = _deduplicate_and_join_parent(
        nullify_sentinels(vehicles_df, rules), VEHICLES, context_df, COLLISIONS
    )
    return cast_keys_to_string(enriched_df, CASUALTIES.key)


def enrich_casualties(
    casualties_df: DataFrame,
    context_df: DataFrame,
    vehicle_types_df: DataFrame | None,
    rules: Rules = ROAD_RULES,
    size: int | None = None,
) -> DataFrame:
    """Deduplicate raw casualties by key and left join the collision context and vehicle type.

    The vehicle type is joined first, while rows are narrow, so the wide result is never shuffled. The number of tasks
    scales with ``size``, the total row count of the three tables, which is computed if not provided.
    """
    df = nullify_sentinels(casualties_df, rules)
    if vehicle_types_df is None:
        return cast_keys_to_string(
            _deduplicate_and_join_parent(
                df, CASUALTIES, context_df, COLLISIONS, size=size
            ),
            CASUALTIES.key,
        )

    if any(
        vehicle_types_df.schema[name].dataType != df.schema[name].dataType
        for name in VEHICLES.key
    ):
        df, vehicle_types_df = cast_keys_to_string(
            df, VEHICLES.key
        ), cast_keys_to_string(vehicle_types_df, VEHICLES.key)
    collision_hot_keys, *child_hot_keys = find_hot_keys_per_key_set(
        df, [COLLISIONS.key, VEHICLES.key, existing_columns(df, CASUALTIES.key)]
    )
    size = count_total_rows(df, vehicle_types_df, context_df) if size is None else size
    with_type_df = _deduplicate_and_join_parent(
        df, CASUALTIES, vehicle_types_df, VEHICLES, child_hot_keys, size
    )
    enriched_df = lookup_first(
        with_type_df, context_df, COLLISIONS.key, collision_hot_keys, size
    )
    type_column = quoted(with_type_df.columns[-1])
    return cast_keys_to_string(
        enriched_df.selectExpr(f"* EXCEPT ({type_column})", type_column), CASUALTIES.key
    )


def _deduplicate_and_join_parent(
    child_df: DataFrame,
    child_spec: TableSpec,
    parent_df: DataFrame,
    parent_spec: TableSpec,
    hot_keys: Sequence[HotKeys] = (),
    size: int | None = None,
) -> DataFrame:
    if has_columns(child_df, child_spec.key):
        return deduplicate_and_lookup(
            child_df, child_spec.key, parent_df, parent_spec.key, hot_keys, size
        )
    return lookup_first(child_df, parent_df, parent_spec.key, size=size)


def read_enriched_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vehicles table, enriching it on read."""
    release = Release.from_parquet(spark, data_dir, COLLISIONS, VEHICLES)
    return enrich_vehicles(release.vehicles, build_collision_context(release))


def read_enriched_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw casualties table, enriching it on read."""
    release = Release.from_parquet(spark, data_dir)
    return enrich_casualties(
        release.casualties,
        build_collision_context(release),
        build_vehicle_type_lookup(release),
    )


def build_audited_context(release: Release, out_dir: str) -> DataFrame:
    """Return the deduplicated collision context, writing any duplicate keys left after cleaning to an audit report."""
    cleaned_df = clean_collisions(release.collisions, release.rules)
    duplicate_keys_df = checkpoint_df(repeated_keys(cleaned_df, COLLISIONS.key))
    report_path = table_path(out_dir, DUPLICATE_KEYS_REPORT)
    if count := duplicate_keys_df.count():
        log.warning(
            "%d collision keys are repeated, and the first row of each is used; see %s",
            count,
            report_path,
        )
        cleaned_df = drop_known_duplicates(
            cleaned_df, duplicate_keys_df, COLLISIONS.key
        )
    if count or Folder(release.spark, report_path).exists():
        publish_table(duplicate_keys_df, out_dir, DUPLICATE_KEYS_REPORT)
    return select_context_columns(cleaned_df, release.rules)


def write_processed(
    release: Release,
    spec: TableSpec,
    out_dir: str | None = None,
    context_df: DataFrame | None = None,
) -> DataFrame:
    """Write one processed table, overwriting any existing output, and read it back.

    The output has ``source_row`` only if the input did. The type mismatch report is written along with the collisions.
    """
    out_dir = out_dir or new_temp_path(release.spark)
    if context_df is None and spec is not COLLISIONS:
        context_df = build_audited_context(release, out_dir)
    if spec is COLLISIONS:
        df = clean_collisions(release.collisions, release.rules)
        if release.misfits:
            publish_table(
                release.misfit_cells().coalesce(1), out_dir, TYPE_MISMATCH_REPORT
            )
    elif spec is VEHICLES:
        df = enrich_vehicles(release.vehicles, context_df, release.rules)
    else:
        df = enrich_casualties(
            release.casualties,
            context_df,
            build_vehicle_type_lookup(release),
            release.rules,
        )
    return publish_table(
        df.drop(ROW_ORDER) if spec in release.unnumbered else df,
        out_dir,
        OUTPUT_NAMES[spec],
    )


def collisions_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write collisions with sentinels and invalid speed limits nullified and out-of-bounds points dropped."""
    return write_processed(
        Release.from_parquet(spark, data_dir, COLLISIONS), COLLISIONS, out_dir
    )


def vehicles_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per vehicle, enriched with collision context."""
    return write_processed(
        Release.from_parquet(spark, data_dir, COLLISIONS, VEHICLES), VEHICLES, out_dir
    )


def casualties_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per casualty, enriched with collision context and vehicle type."""
    return write_processed(Release.from_parquet(spark, data_dir), CASUALTIES, out_dir)
