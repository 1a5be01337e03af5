"""Streaming jobs for a release whose files arrive incrementally."""

from pyspark.sql import DataFrame

from kerbstone.functions.sql import first_matching_label, quoted
from kerbstone.operators.cleaning import filter_by_bounding_box, nullify_sentinels
from kerbstone.operators.dedupe import first_per_key, deduplicate_stream
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.operators.screens import KeyBitmap
from kerbstone.plans.processed import (
    build_collision_context,
    enrich_casualties,
    build_vehicle_type_lookup,
)
from kerbstone.preset import CASUALTIES, COLLISIONS, ROAD_RULES, VEHICLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Rules
from kerbstone.session import run_concurrently
from kerbstone.sources.versioned import KeyedTable
from kerbstone.sources.workspace import checkpoint_df, create_small_df
from kerbstone.streaming.job import RunningTotals, StreamJob


class EnrichCasualties(StreamJob):
    """Deduplicate streaming casualties and enrich them from static collision and vehicle tables.

    The state store holds the first row per key in source order, so an earlier row that arrives out of order still
    replaces a later one. The collision context and vehicle type lookups are built once, on the first start.
    """

    output_mode = "update"

    def __init__(
        self,
        casualties: DataFrame,
        collisions: DataFrame,
        vehicles: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
    ):
        value_columns = [
            name for name in casualties.columns if name not in CASUALTIES.key
        ]
        first_value_exprs = {
            name: f"min_by({quoted(name)}, {ROW_ORDER})" for name in value_columns
        }
        deduplicated = aggregate(
            nullify_sentinels(casualties, rules), CASUALTIES.key, **first_value_exprs
        )
        super().__init__(
            deduplicated.selectExpr(*map(quoted, casualties.columns)), out_dir
        )

        self._rules = rules
        release = Release(
            {COLLISIONS: collisions, VEHICLES: vehicles, CASUALTIES: casualties}, rules
        )
        self._context, self._types = run_concurrently(
            self.spark,
            lambda: self._prepared(
                "collision_context", COLLISIONS.key, build_collision_context(release)
            ),
            lambda: self._prepared(
                "vehicle_types", VEHICLES.key, build_vehicle_type_lookup(release)
            ),
        )
        self.table = KeyedTable(
            self.spark, f"{out_dir}/casualties_current", CASUALTIES.key
        )
        if not self.table.exists():
            empty_df = create_small_df(self.spark, [], casualties.schema)
            self.table.declare(
                enrich_casualties(
                    empty_df, self._context.read(), self._types.read(), rules
                ).schema
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint_df(batch)
        context = self._context.matching(batch, for_join=True)
        vehicle_types = self._types.matching(batch, for_join=True)
        # Each casualty matches at most one collision and one vehicle, so the lookups need no scan to count them.
        self.table.upsert(
            enrich_casualties(
                batch, context, vehicle_types, self._rules, size=3 * batch.count()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _prepared(self, name: str, keys: tuple[str, ...], df: DataFrame) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.out_dir}/{name}", keys)
        if not table.exists():
            if (row_count := df.count()) < table.BUCKET_ROWS:
                deduplicated = first_per_key(df, keys)
            else:
                # Bucketing already shuffles all rows, so only candidate duplicates are shuffled for deduplication.
                duplicate_keys = KeyBitmap.of_repeats(df, keys)
                deduplicated = union_all(
                    [
                        duplicate_keys.others(df),
                        first_per_key(duplicate_keys.candidates(df), keys),
                    ]
                )
            table.replace(deduplicated.drop(ROW_ORDER), about=row_count)
        return table


class VehicleParity(RunningTotals):
    """Track collisions whose declared and actual vehicle counts differ, as both tables arrive in any order.

    The two streams are unioned rather than joined. The state holds one entry per vehicle and per collision
    row, so a collision with millions of vehicles is distributed across all partitions.
    """

    def __init__(
        self,
        collisions: DataFrame,
        vehicles: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
    ):
        cleaned_collisions = nullify_sentinels(
            filter_by_bounding_box(collisions, rules.box), rules
        )
        combined = union_all(
            [
                cleaned_collisions.selectExpr(
                    *COLLISIONS.key,
                    ROW_ORDER,
                    "number_of_vehicles AS declared",
                    "0L AS found",
                ),
                nullify_sentinels(vehicles, rules).selectExpr(
                    *VEHICLES.key, "1L AS found"
                ),
            ]
        )
        keyed = combined.dropna(subset=list(COLLISIONS.key))
        merge_exprs = {
            "declared": f"min_by(declared, {ROW_ORDER})",
            "found": "sum(found)",
            ROW_ORDER: f"min({ROW_ORDER})",
        }
        super().__init__(
            deduplicate_stream(keyed),
            out_dir,
            "vehicle_counts",
            COLLISIONS.key,
            merge_exprs,
        )
        self.open = KeyedTable(
            self.spark,
            f"{out_dir}/open_collisions",
            COLLISIONS.key,
            live="status IS NOT NULL",
        )
        self.open.declare(_with_status(self.stream).schema)

    def after_adding(self, batch_totals: DataFrame, batch_id: int) -> None:
        self.open.upsert(_with_status(self.table.matching(batch_totals)), batch_id)

    def result(self) -> DataFrame:
        return self.open.read()


def _with_status(counts: DataFrame) -> DataFrame:
    status = first_matching_label(
        {
            "no_collision": f"{ROW_ORDER} IS NULL",
            "not_declared": "declared IS NULL",
            "waiting": "found < declared",
            "excess": "found > declared",
        }
    )
    return derive_columns(counts, status=status).drop(ROW_ORDER)
