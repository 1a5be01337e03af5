"""Row-level diffs, column profile diffs and change history for the update feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import first_matching_label, identifiers
from kerbstone.operators.cleaning import nullify_sentinels
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import null_safe_join, make_key_prefilter
from kerbstone.operators.keys import differing_columns_expr
from kerbstone.operators.ordering import build_state_history
from kerbstone.operators.profiling import column_profile
from kerbstone.operators.reshape import derive_columns
from kerbstone.preset import COLLISIONS, ROAD_RULES, UPDATES
from kerbstone.rules import Rules
from kerbstone.session import map_concurrently
from kerbstone.sources.parquet import publish_table, read_table
from kerbstone.sources.workspace import new_temp_path
from kerbstone.updates.merge import (
    apply_latest_updates,
    read_collisions_and_latest_updates,
)

TRACKED_COLUMNS = ("collision_severity", "number_of_casualties")


def describe_changes(collisions: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the deduplicated collisions that the latest updates add, remove or change, comparing only updated keys."""
    value_columns = [name for name in COLLISIONS.columns if name not in COLLISIONS.key]
    candidates = make_key_prefilter(latest_updates)(collisions, COLLISIONS.key)
    before = candidates.selectExpr(
        *COLLISIONS.key, f"struct({identifiers(value_columns)}) AS before"
    )
    joined = derive_columns(
        latest_updates.join(before, list(COLLISIONS.key), "left"),
        differing=differing_columns_expr(value_columns, "before"),
    )
    change_kind = first_matching_label(
        {"added": "before IS NULL", "removed": "removed", "changed": "true"}
    )
    return joined.filter(
        "IF(before IS NULL, NOT removed, removed OR differing != '')"
    ).selectExpr(
        *COLLISIONS.key,
        f"{change_kind} AS change_kind",
        f"IF({change_kind} = 'changed', differing, NULL) AS changed_columns",
        "before.collision_severity AS severity_before",
        "IF(removed, NULL, collision_severity) AS severity_after",
    )


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two column profiles, flagging a column as ``changed`` if its non-null or distinct count differs."""
    suffixes = ("_before", "_after")
    return null_safe_join(before, after, ["column_name"], "full", suffixes).selectExpr(
        "column_name",
        *(
            metric + suffix
            for metric in ("non_null", "null_pct", "nunique")
            for suffix in suffixes
        ),
        "NOT (non_null_before <=> non_null_after AND nunique_before <=> nunique_after) AS changed",
    )


def build_change_history(
    updates: DataFrame,
    tracked_columns: tuple[str, ...] = TRACKED_COLUMNS,
    rules: Rules = ROAD_RULES,
) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a collision's tracked columns or withdrawal status.

    Validity intervals have no gaps or overlaps. Among updates with the same timestamp, the highest ``update_id`` wins.
    """
    states = nullify_sentinels(updates, rules, exclude=UPDATES.key).selectExpr(
        *COLLISIONS.key,
        "update_id",
        "changed_at",
        "withdrawn",
        *(f"IF(withdrawn, NULL, {name}) AS {name}" for name in tracked_columns),
    )
    deduplicated = first_per_key(
        states, [*COLLISIONS.key, "changed_at"], "update_id DESC"
    )
    versions = build_state_history(
        deduplicated, COLLISIONS.key, "changed_at", ["withdrawn", *tracked_columns]
    )
    return versions.select(
        *COLLISIONS.key,
        "version_no",
        "update_id",
        "withdrawn",
        *tracked_columns,
        "valid_from",
        "valid_to",
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collisions that the updates add, remove or change, along with the changed columns."""
    return describe_changes(*read_collisions_and_latest_updates(spark, data_dir))


def profile_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write column profiles of the collisions before and after the updates, and compare them."""
    out_dir = out_dir or new_temp_path(spark)
    collisions, latest_updates = read_collisions_and_latest_updates(spark, data_dir)
    snapshots = {
        "before": collisions,
        "after": apply_latest_updates(collisions, latest_updates).select(
            *COLLISIONS.columns
        ),
    }
    profiles = map_concurrently(
        spark,
        lambda name: publish_table(
            column_profile(snapshots[name]), out_dir, f"collision_profile_{name}"
        ),
        snapshots,
    )
    return compare_profiles(*profiles)


def collision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each updated collision's severity, casualty count and withdrawal status."""
    return publish_table(
        build_change_history(read_table(spark, data_dir, UPDATES)),
        out_dir,
        "collision_history",
    )
