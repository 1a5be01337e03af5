"""Merge the update feed into the cleaned collision table.

For each collision, the update with the latest ``changed_at`` wins, with ties broken by the highest ``update_id``.
Merges are therefore idempotent and independent of arrival order. An update's collision key is never null, so
null-safe joins are not needed.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.cleaning import nullify_sentinels, nullify_outside_domain
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.operators.reshape import union_all
from kerbstone.plans.processed import deduplicate_collisions
from kerbstone.preset import COLLISIONS, ROAD_RULES, UPDATES
from kerbstone.rules import Rules
from kerbstone.session import run_concurrently
from kerbstone.sources.parquet import read_table, materialise
from kerbstone.sources.versioned import KeyedTable
from kerbstone.sources.workspace import new_temp_path

MERGED_COLUMNS = (*COLLISIONS.columns, "update_id")
PRECEDENCE = "struct(changed_at, update_id)"


def clean_updates(updates: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Clean the collision columns of updates, and flag rows outside the bounding box as ``misplaced``."""
    flagged = updates.selectExpr(
        "*", f"{rules.box.violated(dict(updates.dtypes))} AS misplaced"
    )
    return nullify_outside_domain(
        nullify_sentinels(flagged, rules, exclude=UPDATES.key), rules.speeds
    )


def get_latest_updates(updates: DataFrame, rules: Rules = ROAD_RULES) -> DataFrame:
    """Return the latest cleaned update for each key, flagged as ``removed`` if withdrawn or out of bounds."""
    latest_updates = first_per_key(
        updates, COLLISIONS.key, "changed_at DESC, update_id DESC"
    )
    return clean_updates(latest_updates, rules).selectExpr(
        *MERGED_COLUMNS, "changed_at", "withdrawn OR misplaced AS removed"
    )


def apply_latest_updates(collisions: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the latest updates to deduplicated collisions without persisting the result."""
    unchanged = materialise_and_lookup(
        collisions,
        latest_updates.select(*COLLISIONS.key),
        COLLISIONS.key,
        "left_anti",
        COLLISIONS.key,
    )
    return union_all([unchanged, latest_updates.filter("NOT removed")]).select(
        *MERGED_COLUMNS
    )


def read_collisions_and_latest_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned, deduplicated collisions and the latest update per key from ``data_dir``."""
    collisions, latest_updates = run_concurrently(
        spark,
        lambda: deduplicate_collisions(read_table(spark, data_dir, COLLISIONS)),
        lambda: materialise(get_latest_updates(read_table(spark, data_dir, UPDATES))),
    )
    return collisions.select(*COLLISIONS.columns), latest_updates


class CollisionStore:
    """A persisted table of cleaned collisions that accepts update batches of any size, in any order.

    Deleted keys are kept as tombstones so that an older, late-arriving update cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = ROAD_RULES):
        self.table = KeyedTable(spark, f"{out_dir}/collisions_current", COLLISIONS.key)
        self._rules = rules

    def start(self, raw_collisions: DataFrame) -> None:
        """Initialise the table from the base release, unless it already exists."""
        if not self.table.exists():
            collisions = deduplicate_collisions(raw_collisions, self._rules)
            metadata_defaults = [
                "bigint(NULL) AS update_id",
                "timestamp(NULL) AS changed_at",
                "false AS removed",
            ]
            self.table.replace(
                collisions.selectExpr(*COLLISIONS.columns, *metadata_defaults),
                about=raw_collisions.count(),
            )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert raw updates, writing only the affected rows, and return the updates that were applied."""
        latest_updates = materialise(get_latest_updates(updates, self._rules))
        existing_updates = self.table.matching(latest_updates).filter(
            "update_id IS NOT NULL"
        )
        existing_versions = existing_updates.selectExpr(
            *COLLISIONS.key, f"{PRECEDENCE} AS _standing"
        )
        candidates = latest_updates.join(
            existing_versions, list(COLLISIONS.key), "left"
        )
        return self.table.upsert(
            candidates.filter(f"_standing IS NULL OR {PRECEDENCE} > _standing").drop(
                "_standing"
            )
        )

    def decisions(self) -> DataFrame:
        """Return the latest applied update for each updated key, including tombstones."""
        return self.table.read().filter("update_id IS NOT NULL")

    def read(self) -> DataFrame:
        """Return one row per non-deleted collision. ``update_id`` is null for rows that were never updated."""
        return self.table.read().filter("NOT removed").select(*MERGED_COLUMNS)


def merge_collision_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late reports and withdrawals into the stored table of cleaned collisions."""
    store = CollisionStore(spark, out_dir or new_temp_path(spark))
    store.start(read_table(spark, data_dir, COLLISIONS))
    store.merge(read_table(spark, data_dir, UPDATES))
    return store.read()
