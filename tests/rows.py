"""Row factories with valid defaults, so tests override only the fields they need. All values are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbstone.preset import RELEASE_TABLES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, TableSpec

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_collision(key: str | None, **overrides) -> dict:
    defaults = {
        "collision_year": 2022,
        "latitude": 52.0,
        "longitude": -1.0,
        "police_force": 1,
        "collision_severity": 3,
        "number_of_vehicles": 1,
        "number_of_casualties": 1,
        "speed_limit": 30,
        "light_conditions": 1,
        "weather_conditions": 1,
        "urban_or_rural_area": 1,
        "day_of_week": 4,
        "road_type": 6,
        "collision_date": "15/06/2022",
        "collision_time": "12:00",
    }
    return {"collision_index": key, **defaults, **overrides}


def make_vehicle(key: str | None, vehicle_ref: int | None = 1, **overrides) -> dict:
    return {
        "collision_index": key,
        "vehicle_reference": vehicle_ref,
        "collision_year": 2022,
        "vehicle_type": 9,
        **overrides,
    }


def make_casualty(
    key: str | None,
    vehicle_ref: int | None = 1,
    casualty_ref: int | None = 1,
    **overrides
) -> dict:
    references = {"vehicle_reference": vehicle_ref, "casualty_reference": casualty_ref}
    return {
        "collision_index": key,
        **references,
        "casualty_severity": 3,
        "casualty_type": 9,
        **overrides,
    }


def update(
    update_id: int,
    key: str,
    hour: float = 0,
    delay: timedelta = timedelta(0),
    **overrides
) -> dict:
    changed_at = NEW_YEAR + timedelta(hours=hour)
    envelope = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
        "withdrawn": False,
    }
    return {**envelope, **make_collision(key, **overrides)}


def make_arrow_table(
    spec: TableSpec, rows: Iterable[dict], first_row: int = 1
) -> pa.Table:
    """Build an Arrow table with the spec's schema. ROW_ORDER defaults to a sequence, other missing columns to null."""
    columns = {ROW_ORDER: "bigint", **spec.columns} if spec.ordered else spec.columns
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [
            {ROW_ORDER: row_number, **row}
            for row_number, row in enumerate(rows, first_row)
        ],
        schema,
    )


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def release(spark: SparkSession, collisions=(), vehicles=(), casualties=()) -> Release:
    rows_per_table = (collisions, vehicles, casualties)
    return Release(
        {
            spec: table(spark, spec, rows)
            for spec, rows in zip(RELEASE_TABLES, rows_per_table, strict=True)
        }
    )
