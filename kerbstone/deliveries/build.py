"""Build the processed tables for multiple deliveries in one batch.

Every key includes the delivery, so all deliveries share the same few shuffles while staying isolated from each other.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.deliveries.parsing import (
    EXPECTED_COLUMNS,
    EXTRA_COLUMNS,
    KEY_COMPLETE,
    Deliveries,
    quarantine_lines,
    cast_accepted_records,
)
from kerbstone.functions.sql import first_matching_label, literal
from kerbstone.operators.cleaning import cast_keys_to_string, nullify_sentinels
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import (
    find_hot_keys,
    deduplicate_and_lookup,
    lookup_join,
    materialise_and_lookup,
)
from kerbstone.operators.keys import repeated_keys
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import OUTPUT_NAMES, clean_collisions
from kerbstone.preset import (
    CASUALTIES,
    COLLISIONS,
    RELEASE_TABLES,
    ROAD_RULES,
    VEHICLES,
)
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Rules, TableSpec
from kerbstone.sources.parquet import publish_table, materialise
from kerbstone.sources.workspace import checkpoint_df, new_temp_path

STATUS_TABLE = "delivery_status"

_DELIVERY_COLLISION_KEY = ("delivery", *COLLISIONS.key)
_DELIVERY_VEHICLE_KEY = ("delivery", *VEHICLES.key)

# Flags derived from a file's header and propagated to each of its rows.
_FILE_FLAGS = ("key_complete", "names_vehicles")


def build_deliveries(
    deliveries: Deliveries, out_dir: str, rules: Rules = ROAD_RULES
) -> DataFrame:
    """Write the three processed tables for the valid deliveries and return one summary row per delivery.

    A delivery is not built if a file is missing (``missing_file``), a file lacks the collision key (``missing_key``),
    or its cleaned collisions have duplicate keys (``refused``). Within a built delivery, steps that need a missing
    column are skipped. Malformed lines from all deliveries are quarantined.
    """
    return _build_summary(*write_deliveries(deliveries, out_dir, out_dir, rules))


def write_deliveries(
    deliveries: Deliveries, report_dir: str, table_dir: str, rules: Rules = ROAD_RULES
) -> tuple[DataFrame, Release]:
    """Write and return the status of every delivery and the processed tables of those that were built.

    Columns outside the schema are preserved as strings in the ``extra_columns`` map.
    """
    headers = checkpoint_df(deliveries.headers())
    raw = _parse(deliveries, headers, report_dir, rules)
    status = publish_table(
        _compute_statuses(deliveries, headers, raw), report_dir, STATUS_TABLE
    )
    rejected = status.filter("status != 'built'")
    valid = raw.map(
        lambda _, df: materialise_and_lookup(df, rejected, ["delivery"], "left_anti")
    )
    return status, valid.map(
        lambda spec, _: publish_table(
            _format_processed_table(valid, spec), table_dir, OUTPUT_NAMES[spec]
        )
    )


def _parse(
    deliveries: Deliveries, headers: DataFrame, out_dir: str, rules: Rules
) -> Release:
    """Parse each line once, routing it to quarantine or to one of three typed tables spanning all deliveries."""
    flagged_headers = derive_columns(
        headers,
        key_complete=KEY_COMPLETE,
        names_vehicles="array_contains(names, 'vehicle_reference')",
        first_use="table_name = min(table_name) OVER (PARTITION BY file_id)",
    )
    passthrough = ("delivery", "table_name", "first_use", *_FILE_FLAGS)
    records = materialise(
        deliveries.bound_records(flagged_headers, EXPECTED_COLUMNS, *passthrough)
    )
    quarantine_lines(records.filter("first_use"), out_dir)

    def build_typed_table(spec: TableSpec) -> DataFrame:
        table_records = records.filter(f"table_name = {literal(spec.name)}")
        return materialise(
            cast_accepted_records(
                table_records,
                spec,
                "delivery",
                f"line_no AS {ROW_ORDER}",
                EXTRA_COLUMNS,
                *_FILE_FLAGS,
            )
        )

    return Release.assemble(records.sparkSession, build_typed_table, rules)


def _compute_statuses(
    deliveries: Deliveries, headers: DataFrame, raw: Release
) -> DataFrame:
    duplicate_keys = repeated_keys(
        clean_collisions(raw.collisions, raw.rules), _DELIVERY_COLLISION_KEY
    )
    status_inputs = union_all(
        [
            deliveries.files.select("delivery"),
            headers.selectExpr(
                "delivery",
                "file_id",
                "array_contains(names, 'collision_index') AS linked",
            ),
            duplicate_keys.select("delivery", "key_rows"),
        ]
    )
    status_expr = first_matching_label(
        {
            "missing_file": f"count(file_id) < {len(RELEASE_TABLES)}",
            "missing_key": f"count_if(linked) < {len(RELEASE_TABLES)}",
            "refused": "count(key_rows) > 0",
            "built": "true",
        }
    )
    return aggregate(status_inputs, ["delivery"], status=status_expr)


def _prepare_child_table(
    release: Release, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return a child table with sentinels nullified, and its deduplication key.

    If a file lacks a key column, each of its lines gets a unique key, so none is dropped as a duplicate.
    """
    df = derive_columns(
        nullify_sentinels(release[spec], release.rules),
        _line=f"IF(key_complete, NULL, {ROW_ORDER})",
    )
    return df, ["delivery", *spec.key, "_line"]


def _format_processed_table(release: Release, spec: TableSpec) -> DataFrame:
    collisions = clean_collisions(release.collisions, release.rules)
    if spec is COLLISIONS:
        return collisions.drop(*_FILE_FLAGS)
    child_df, dedupe_key = _prepare_child_table(release, spec)
    df = deduplicate_and_lookup(
        child_df,
        dedupe_key,
        collisions.select(*_DELIVERY_COLLISION_KEY, *release.rules.context),
        _DELIVERY_COLLISION_KEY,
    )
    if spec is CASUALTIES:
        # Rows match only if the files on both sides of the join have a vehicle_reference column.
        join_key = [*_DELIVERY_VEHICLE_KEY, "names_vehicles"]
        vehicle_types = (
            first_per_key(*_prepare_child_table(release, VEHICLES))
            .filter("names_vehicles")
            .select(*join_key, "vehicle_type")
        )
        df = lookup_join(
            df, vehicle_types, join_key, hot=find_hot_keys(child_df, join_key)
        )
    return cast_keys_to_string(df.drop("_line", *_FILE_FLAGS), spec.key)


def _build_summary(status: DataFrame, processed: Release) -> DataFrame:
    indicators = union_all(
        [
            status.select("delivery"),
            processed.collisions.selectExpr("delivery", "1 AS collision_rows"),
            processed.vehicles.selectExpr("delivery", "1 AS vehicle_rows"),
            processed.casualties.selectExpr(
                "delivery", "1 AS casualty_rows", "vehicle_type AS typed_casualties"
            ),
        ]
    )
    count_columns = (
        "collision_rows",
        "vehicle_rows",
        "casualty_rows",
        "typed_casualties",
    )
    counts = aggregate(
        indicators, ["delivery"], **{name: f"count({name})" for name in count_columns}
    )
    return derive_columns(
        status.join(counts, "delivery"),
        **{name: f"IF(status = 'built', {name}, NULL)" for name in count_columns},
    )


def deliveries_clean_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each delivery independently, handling missing files, missing columns and duplicate collision keys."""
    return build_deliveries(
        Deliveries.from_parquet(spark, data_dir), out_dir or new_temp_path(spark)
    )
