"""Incrementally load deliveries into the processed tables of a release.

Each load writes its rows, quarantined records and delivery statuses to a new folder, and is committed only when a
journal entry references that folder. Partial output from a failed load is therefore never read.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbstone.deliveries.build import STATUS_TABLE, write_deliveries
from kerbstone.deliveries.parsing import EXTRA_COLUMNS, Deliveries
from kerbstone.operators.joins import lookup_with_known_count, materialise_and_lookup
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import (
    OUTPUT_NAMES,
    build_audited_context,
    write_processed,
)
from kerbstone.preset import COLLISIONS, RELEASE_TABLES, ROAD_RULES
from kerbstone.release import Release
from kerbstone.rules import Rules, TableSpec
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.journal import Journal
from kerbstone.sources.parquet import (
    materialise_with_metrics,
    publish_table,
    table_path,
)
from kerbstone.sources.workspace import new_temp_path, create_small_df

_INITIAL_RELEASE = "release"
_QUARANTINE_PATH_TEMPLATE = "quarantine/held_{}"
_DELIVERY_COLUMNS_SCHEMA = f"delivery string, {EXTRA_COLUMNS} map<string, string>"


class DeliveryStore:
    """An append-only store in which each collision key belongs to the release or the first delivery that used it."""

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = ROAD_RULES):
        self._spark, self._rules = spark, rules
        self._folder = Folder(spark, f"{out_dir}/delivery_store")
        self._journal = Journal(self._folder)

    def exists(self) -> bool:
        """Return whether the store has been initialised."""
        return self._journal.latest() is not None

    def start(self, release: Release) -> None:
        """Initialise the store by processing a raw release. This is a no-op if the store already exists."""
        if not self.exists():
            context = build_audited_context(release, self._folder / _INITIAL_RELEASE)
            release.map(
                lambda spec, _: write_processed(
                    release, spec, self._folder / _INITIAL_RELEASE, context
                )
            )
            self._journal.append({"loads": []})

    def load(self, deliveries: Deliveries) -> None:
        """Build the deliveries not yet recorded in the store and append them in name order.

        A row is quarantined if its collision key existed in any table before its delivery. A delivery that
        fails to build is also recorded, so a corrected version must be resubmitted under a new name.
        """
        new_files = materialise_and_lookup(
            deliveries.files,
            self.deliveries(),
            ["delivery"],
            "left_anti",
            spread_by=["file_id"],
        )
        if new_files.isEmpty():
            return
        load_id = f"load-{uuid.uuid4().hex}"
        load_dir = self._folder / load_id
        _, staged = write_deliveries(
            Deliveries(new_files, deliveries.lines),
            load_dir,
            new_temp_path(self._spark),
            self._rules,
        )
        conflicting_keys, conflict_count = materialise_with_metrics(
            self._contested_keys(staged)
        )

        def write_with_quarantine(spec: TableSpec, df: DataFrame) -> DataFrame:
            joined_df = lookup_with_known_count(
                df, conflicting_keys, conflict_count, COLLISIONS.key
            )
            is_quarantined = "coalesce(was_stored OR delivery != first_delivery, false)"
            publish_table(
                joined_df.filter(is_quarantined).select(*df.columns),
                load_dir,
                _QUARANTINE_PATH_TEMPLATE.format(spec.name),
            )
            return publish_table(
                joined_df.filter(f"NOT {is_quarantined}").select(*df.columns),
                load_dir,
                OUTPUT_NAMES[spec],
            )

        staged.map(write_with_quarantine)
        self._journal.append({"loads": [*self._loads(), load_id]})

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a processed table with ``delivery`` and ``extra_columns``, both null for initial release rows."""
        initial_df = self._spark.read.parquet(
            escape_glob(table_path(self._folder / _INITIAL_RELEASE, OUTPUT_NAMES[spec]))
        )
        incremental_df = self._of_loads(OUTPUT_NAMES[spec], _DELIVERY_COLUMNS_SCHEMA)
        string_columns = [
            name
            for name, dtype in initial_df.dtypes
            if dtype == "string" and name in incremental_df.columns
        ]
        return union_all(
            [
                initial_df,
                derive_columns(
                    incremental_df,
                    **{name: f"string({name})" for name in string_columns},
                ),
            ]
        )

    def held(self, spec: TableSpec) -> DataFrame:
        """Return the table's delivered rows that were quarantined because of key conflicts."""
        return self._of_loads(
            _QUARANTINE_PATH_TEMPLATE.format(spec.name), _DELIVERY_COLUMNS_SCHEMA
        )

    def deliveries(self) -> DataFrame:
        """Return every recorded ``delivery`` with its ``status``."""
        return self._of_loads(STATUS_TABLE, "delivery string, status string")

    def summary(self) -> DataFrame:
        """Count stored rows, quarantined rows and extra cells per table, for the release and each built delivery."""
        built_deliveries = (
            self.deliveries().filter("status = 'built'").select("delivery")
        )
        sources = built_deliveries.union(
            create_small_df(self._spark, [(None,)], "delivery string")
        )
        extra_count_expr = (
            f"array_size(array_compact(map_values({EXTRA_COLUMNS}))) AS extra"
        )

        def build_indicators(spec: TableSpec, df: DataFrame) -> DataFrame:
            quarantined = self.held(spec).selectExpr("delivery", "1 AS held")
            return union_all(
                [
                    sources,
                    df.selectExpr("delivery", "1 AS stored", extra_count_expr),
                    quarantined,
                ]
            )

        return aggregate(
            Release.assemble(self._spark, self.read).stack(build_indicators),
            ["table_name", "delivery"],
            rows_stored="count(stored)",
            rows_held="count(held)",
            extra_cells="coalesce(sum(extra), 0)",
        )

    def _contested_keys(self, staged: Release) -> DataFrame:
        """Find incoming keys that already exist in the store or appear in multiple deliveries.

        Hot keys are partially aggregated before the shuffle.
        """
        incoming_keys = [
            staged[spec].select(*COLLISIONS.key, "delivery") for spec in RELEASE_TABLES
        ]
        existing_keys = [
            self.read(spec).select(*COLLISIONS.key) for spec in RELEASE_TABLES
        ]
        key_usage = aggregate(
            union_all([*incoming_keys, *existing_keys]),
            COLLISIONS.key,
            was_stored="bool_or(delivery IS NULL)",
            first_delivery="min(delivery)",
            last_delivery="max(delivery)",
        )
        has_conflict = (
            "first_delivery < last_delivery OR was_stored AND last_delivery IS NOT NULL"
        )
        return key_usage.filter(has_conflict).drop("last_delivery")

    def _loads(self) -> list[str]:
        return self._journal.latest()["loads"]

    def _of_loads(self, table: str, fallback_schema: str) -> DataFrame:
        paths = [
            escape_glob(table_path(self._folder / load_id, table))
            for load_id in self._loads()
        ]
        return (
            self._spark.read.parquet(*paths)
            if paths
            else create_small_df(self._spark, [], fallback_schema)
        )


def append_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append the provisional deliveries to the processed tables, quarantining key conflicts."""
    store = DeliveryStore(spark, out_dir or new_temp_path(spark))
    store.start(Release.from_parquet(spark, data_dir))
    store.load(Deliveries.from_parquet(spark, data_dir))
    return store.summary()
