"""Readable labels for coded columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.sql import literal, literals
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import fits_broadcast, lookup_join
from kerbstone.operators.profiling import value_counts
from kerbstone.operators.reshape import derive_columns, union_all
from kerbstone.plans.processed import read_enriched_casualties
from kerbstone.preset import CASUALTIES, CODE_LABELS, COLLISIONS, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, TableSpec
from kerbstone.sources.parquet import publish_table, read_table
from kerbstone.sources.workspace import checkpoint_df

CODED_FIELDS = {
    COLLISIONS: (
        "police_force",
        "collision_severity",
        "day_of_week",
        "road_type",
        "light_conditions",
        "weather_conditions",
        "urban_or_rural_area",
    ),
    VEHICLES: ("vehicle_type", "vehicle_manoeuvre"),
    CASUALTIES: ("casualty_severity", "casualty_type", "casualty_class"),
}

LABELLED_CASUALTY_FIELDS = (
    "casualty_severity",
    "casualty_type",
    "vehicle_type",
    "police_force",
    "light_conditions",
    "weather_conditions",
    "urban_or_rural_area",
)


def current_labels(labels: DataFrame) -> DataFrame:
    """Return each code's trimmed label from the latest edition that has one, breaking ties by the smallest label."""
    trimmed = derive_columns(labels, code_label="nullif(trim(code_label), '')")
    order = "code_label IS NULL, edition DESC NULLS LAST, code_label"
    return first_per_key(trimmed, CODE_LABELS.key, order).select(
        *CODE_LABELS.key, "code_label"
    )


def build_dimensions(
    release: Release,
    labels: DataFrame,
    fields: Mapping[TableSpec, Sequence[str]] = CODED_FIELDS,
) -> DataFrame:
    """Return every non-sentinel code in the lookup table or the data, with its label (if any) and raw row count."""
    code_counts = union_all(
        value_counts(release[spec], columns) for spec, columns in fields.items()
    )
    field_names = [name for columns in fields.values() for name in columns]
    return (
        current_labels(labels.filter(f"field_name IN ({literals(field_names)})"))
        .join(
            code_counts.toDF(*CODE_LABELS.key, "frequency"),
            list(CODE_LABELS.key),
            "full",
        )
        .filter(f"code_value NOT IN ({literals(release.rules.sentinels)})")
        .selectExpr(
            *CODE_LABELS.key, "code_label", "coalesce(frequency, 0) AS row_count"
        )
    )


def apply_labels(df: DataFrame, labels: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace codes with their labels, preserving the row count. Unlabelled codes are cast to strings."""
    labels = checkpoint_df(current_labels(labels))
    can_broadcast = fits_broadcast(labels)
    labelled = df
    for name in fields:
        lookup = (
            labels.filter(f"field_name = {literal(name)}")
            .select("code_value", "code_label")
            .toDF(name, f"_{name}")
        )
        labelled = (
            labelled.join(F.broadcast(lookup), name, "left")
            if can_broadcast
            else lookup_join(labelled, lookup, [name])
        )
    return derive_columns(
        labelled, **{name: f"coalesce(_{name}, string({name}))" for name in fields}
    ).select(*df.columns)


def dimension_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one dimension table per coded field, including codes that have no label."""
    dimensions = build_dimensions(
        Release.from_parquet(spark, data_dir), read_table(spark, data_dir, CODE_LABELS)
    )
    return publish_table(dimensions, out_dir, "dimensions", partition_by="field_name")


def labelled_casualties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the enriched casualties with labels in place of codes."""
    casualties = read_enriched_casualties(spark, data_dir).select(
        ROW_ORDER,
        *COLLISIONS.key,
        "collision_year",
        "age_of_casualty",
        *LABELLED_CASUALTY_FIELDS,
    )
    labelled = apply_labels(
        casualties, read_table(spark, data_dir, CODE_LABELS), LABELLED_CASUALTY_FIELDS
    )
    return publish_table(labelled, out_dir, "casualties_labelled")
