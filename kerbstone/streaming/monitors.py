"""Streaming jobs that maintain metrics on the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbstone.functions.dates import utc_day
from kerbstone.functions.sql import any_of
from kerbstone.functions.values import floor_div
from kerbstone.operators.cleaning import nullify_sentinels
from kerbstone.operators.dedupe import deduplicate_stream
from kerbstone.operators.joins import null_safe_join
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.preset import COLLISIONS, ROAD_RULES, SEVERE_COLLISION, UPDATES
from kerbstone.rules import Rules
from kerbstone.sources.versioned import KeyedTable
from kerbstone.sources.workspace import checkpoint_df
from kerbstone.streaming.job import RunningTotals, StreamJob, build_conditional_counts
from kerbstone.updates.merge import PRECEDENCE, get_latest_updates

LATE_AFTER_HOURS = 168
PERIOD_DAYS = 7
CELL_METRES = 1000
MIN_CELL_COLLISIONS = 2

_MICROSECONDS_PER_HOUR = 3_600_000_000


class DailyCounts(RunningTotals):
    """Count updates per police force and UTC change date. Late updates are included and also counted separately."""

    def __init__(
        self,
        updates: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
        late_after_hours: int = LATE_AFTER_HOURS,
    ):
        delay = "unix_micros(received_at) - unix_micros(changed_at)"
        flags = nullify_sentinels(updates, rules, exclude=UPDATES.key).selectExpr(
            "update_id",
            f"{utc_day('changed_at')} AS change_date",
            "police_force",
            "withdrawn",
            f"NOT withdrawn AND {SEVERE_COLLISION} AS is_severe",
            f"{delay} > {late_after_hours * _MICROSECONDS_PER_HOUR} AS is_late",
        )
        conditions = {
            "updates": "true",
            "withdrawals": "withdrawn",
            "severe": "is_severe",
            "late_updates": "is_late",
        }
        partials, merge_exprs = build_conditional_counts(
            deduplicate_stream(flags), conditions
        )
        super().__init__(
            partials,
            out_dir,
            "daily_counts",
            ["change_date", "police_force"],
            merge_exprs,
        )


class QualityMonitor(RunningTotals):
    """Count updates that fail data quality checks, over sliding arrival-time windows starting at each UTC midnight."""

    def __init__(
        self,
        updates: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
        period_days: int = PERIOD_DAYS,
    ):
        dtypes = dict(updates.dtypes)
        defects = {
            "no_location": "latitude IS NULL OR longitude IS NULL",
            "outside_box": rules.box.violated(dtypes),
            "bad_year": rules.range_of("collision_year").violated(dtypes),
            "bad_speed": rules.speeds.violated(dtypes),
        }
        flags = nullify_sentinels(
            updates.filter("NOT withdrawn"), rules, exclude=UPDATES.key
        ).selectExpr(
            "update_id",
            f"{utc_day('received_at')} AS day",
            *(f"{condition} AS {name}" for name, condition in defects.items()),
        )
        period_start_expr = f"explode(transform(sequence(0, {period_days - 1}), age -> date_sub(day, age)))"
        windowed = derive_columns(
            deduplicate_stream(flags), period_start=period_start_expr
        )
        conditions = {
            "updates": "true",
            **{name: name for name in defects},
            "flawed": any_of(defects),
        }
        partials, merge_exprs = build_conditional_counts(windowed, conditions)
        super().__init__(
            partials, out_dir, "feed_quality", ["period_start"], merge_exprs
        )

    def result(self) -> DataFrame:
        return derive_columns(super().result(), defect_share="flawed / updates").drop(
            "flawed"
        )


class HotspotCells(StreamJob):
    """Maintain collision counts per grid cell, retracting a collision when it is corrected or withdrawn.

    One table stores each collision's current cell and another stores the counts. A batch decrements the old cells
    and increments the new ones, so it writes only the affected collisions and cells. The counts are committed
    first, tagged with the batch ID, so a retry skips them and finishes updating the locations.
    """

    _CELL = ("cell_x", "cell_y")

    def __init__(
        self,
        updates: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
        cell_metres: int = CELL_METRES,
        min_collisions: int = MIN_CELL_COLLISIONS,
    ):
        super().__init__(updates, out_dir)
        self._rules = rules
        self._cell_metres = cell_metres
        self._min_collisions = min_collisions
        self.places = KeyedTable(
            self.spark, f"{out_dir}/collision_places", COLLISIONS.key
        )
        self.places.declare(
            StructType.fromDDL(
                "collision_index string, precedence struct<changed_at: timestamp, update_id: bigint>, "
                "place struct<cell_x: bigint, cell_y: bigint, severe: int>"
            )
        )
        self.cells = KeyedTable(
            self.spark, f"{out_dir}/cell_counts", self._CELL, live="collisions > 0"
        )
        self.cells.declare(
            StructType.fromDDL(
                "cell_x bigint, cell_y bigint, collisions bigint, severe bigint"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest = checkpoint_df(self._places_in(batch))
        joined = null_safe_join(
            latest,
            self.places.matching(latest),
            COLLISIONS.key,
            "left",
            ("", "_before"),
        )
        changes = checkpoint_df(
            joined.filter("precedence_before IS NULL OR precedence > precedence_before")
        )
        if not self.cells.has_batch(batch_id):
            self.cells.upsert(self._counts_after(changes), batch_id)
        self.places.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.cells.read().filter(f"collisions >= {self._min_collisions}")

    def _places_in(self, batch: DataFrame) -> DataFrame:
        location_expr = (
            f"struct({floor_div('easting', self._cell_metres)} AS cell_x, "
            f"{floor_div('northing', self._cell_metres)} AS cell_y, IF({SEVERE_COLLISION}, 1, 0) AS severe)"
        )
        return get_latest_updates(batch, self._rules).selectExpr(
            *COLLISIONS.key,
            f"{PRECEDENCE} AS precedence",
            f"IF(removed OR easting IS NULL OR northing IS NULL, NULL, {location_expr}) AS place",
        )

    def _counts_after(self, changes: DataFrame) -> DataFrame:
        row_deltas = changes.selectExpr(
            "explode(map(1, place, -1, place_before)) AS (step, spot)"
        ).filter("spot IS NOT NULL")
        cell_deltas = checkpoint_df(
            aggregate(
                row_deltas.select("step", "spot.*"),
                self._CELL,
                more="sum(step)",
                more_severe="sum(step * severe)",
            )
        )
        return null_safe_join(
            cell_deltas, self.cells.matching(cell_deltas), self._CELL, "left"
        ).selectExpr(
            *self._CELL,
            "coalesce(collisions, 0) + more AS collisions",
            "coalesce(severe, 0) + more_severe AS severe",
        )
