"""A strict alternative to the build that splits a release into accepted and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import any_of, first_matching_label, identifiers
from kerbstone.operators.cleaning import nullify_sentinels
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.operators.keys import any_null_expr
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.preset import COLLISIONS, RELEASE_TABLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Rules, TableSpec
from kerbstone.sources.parquet import publish_table
from kerbstone.sources.workspace import checkpoint_df, new_temp_path


def split_release(release: Release, out_dir: str) -> Release:
    """Write every input row to an ``accepted`` or ``quarantine`` table, and return the quarantine tables.

    A row is quarantined with the first ``reason`` that applies: null_key, outside_box, out_of_range, no_parent
    (its collision or vehicle was not accepted) or repeated_key (an earlier row with the same key was accepted).
    Accepted rows have their sentinels nullified; quarantined rows keep their raw values.
    """
    validated = release.map(
        lambda spec, df: _with_row_level_defect(df, spec, release.rules)
    )
    invalid_keys = validated.map(
        lambda spec, _: checkpoint_df(_find_duplicate_or_missing_keys(validated, spec))
    )

    def split_and_write(spec: TableSpec, df: DataFrame) -> DataFrame:
        labelled = _with_quarantine_reason(df, spec, invalid_keys)
        accepted = nullify_sentinels(
            labelled.filter("reason IS NULL").drop("reason"), release.rules
        )
        publish_table(accepted, f"{out_dir}/accepted", spec.name)
        return publish_table(
            labelled.filter("reason IS NOT NULL"), f"{out_dir}/quarantine", spec.name
        )

    return validated.map(split_and_write)


def _with_row_level_defect(df: DataFrame, spec: TableSpec, rules: Rules) -> DataFrame:
    """Return each row's cleaned key, its raw values and the first row-level check that it fails, if any."""
    types = dict(df.dtypes)
    defect = first_matching_label(
        {
            "null_key": any_null_expr(spec.key),
            "outside_box": rules.box.violated(types),
            "out_of_range": any_of(rule.violated(types) for rule in rules.ranges),
        }
    )
    cleaned = nullify_sentinels(
        derive_columns(df, _raw=f"struct({identifiers(df.columns)})"), rules
    )
    return cleaned.selectExpr(ROW_ORDER, *spec.key, "_raw", f"{defect} AS _defect")


def _find_duplicate_or_missing_keys(validated: Release, spec: TableSpec) -> DataFrame:
    """Find keys that are duplicated in a table, or missing from it but referenced by child rows.

    Only rows that passed the row-level checks are considered.
    """
    parent, *descendants = (
        validated[table].filter("_defect IS NULL")
        for table in RELEASE_TABLES[RELEASE_TABLES.index(spec) :]
    )
    all_keys = union_all(
        [
            parent.select(*spec.key, ROW_ORDER),
            *(df.select(*spec.key) for df in descendants),
        ]
    )
    agg_exprs = {
        f"{spec.name}_holders": f"count({ROW_ORDER})",
        f"{spec.name}_first": f"min({ROW_ORDER})",
    }
    return aggregate(all_keys, spec.key, **agg_exprs).filter(
        f"{spec.name}_holders != 1"
    )


def _with_quarantine_reason(
    df: DataFrame, spec: TableSpec, invalid_keys: Release
) -> DataFrame:
    ancestors = RELEASE_TABLES[: RELEASE_TABLES.index(spec)]
    for table in (*ancestors, spec):
        df = materialise_and_lookup(df, invalid_keys[table], table.key)
    key_defect = first_matching_label(
        {
            "no_parent": any_of(f"{table.name}_holders = 0" for table in ancestors),
            "repeated_key": f"{spec.name}_first != {ROW_ORDER}",
        }
    )
    return df.selectExpr("_raw.*", f"coalesce(_defect, {key_defect}) AS reason")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split a release into accepted and quarantine tables, and list each rejected row with its reason."""
    quarantine = split_release(
        Release.from_parquet(spark, data_dir), out_dir or new_temp_path(spark)
    )
    return quarantine.stack(
        lambda _, df: df.select(ROW_ORDER, *COLLISIONS.key, "reason")
    )
