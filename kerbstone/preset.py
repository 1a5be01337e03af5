"""Table specs, code values and validation rules for a road collision release."""

from kerbstone.rules import BoundingBox, Domain, Range, Rules, TableSpec

COLLISIONS = TableSpec(
    name="Collisions",
    key=("collision_index",),
    ordered=True,
    columns={
        "collision_index": "string",
        "collision_year": "bigint",
        "collision_ref_no": "string",
        "latitude": "double",
        "longitude": "double",
        "police_force": "bigint",
        "collision_severity": "bigint",
        "number_of_vehicles": "bigint",
        "number_of_casualties": "bigint",
        "speed_limit": "bigint",
        "light_conditions": "bigint",
        "weather_conditions": "bigint",
        "urban_or_rural_area": "bigint",
        "day_of_week": "bigint",
        "road_type": "bigint",
        "collision_date": "string",
        "collision_time": "string",
        "easting": "bigint",
        "northing": "bigint",
        "district_code": "string",
        "road_name": "string",
        "narrative": "string",
    },
)

VEHICLES = TableSpec(
    name="Vehicles",
    key=("collision_index", "vehicle_reference"),
    ordered=True,
    columns={
        "collision_index": "string",
        "vehicle_reference": "bigint",
        "collision_year": "bigint",
        "vehicle_type": "bigint",
        "vehicle_manoeuvre": "bigint",
        "age_of_driver": "bigint",
        "age_of_vehicle": "bigint",
        "engine_capacity_cc": "bigint",
        "sex_of_driver": "bigint",
        "make_model": "string",
    },
)

CASUALTIES = TableSpec(
    name="Casualties",
    key=("collision_index", "vehicle_reference", "casualty_reference"),
    ordered=True,
    columns={
        "collision_index": "string",
        "vehicle_reference": "bigint",
        "casualty_reference": "bigint",
        "casualty_severity": "bigint",
        "casualty_type": "bigint",
        "casualty_class": "bigint",
        "age_of_casualty": "bigint",
        "sex_of_casualty": "bigint",
    },
)

RELEASE_TABLES = (COLLISIONS, VEHICLES, CASUALTIES)

UPDATES = TableSpec(
    name="collision_updates",
    key=("update_id",),
    columns={
        "update_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "withdrawn": "boolean",
        **COLLISIONS.columns,
    },
)

DELIVERY_FILES = TableSpec(
    name="delivery_files",
    key=("file_id",),
    columns={"file_id": "bigint", "delivery": "string", "file_path": "string"},
)

DELIVERY_LINES = TableSpec(
    name="delivery_lines",
    key=("file_id", "line_no"),
    columns={"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
)

DISTRICTS = TableSpec(
    name="districts",
    key=("district_code",),
    columns={
        "district_code": "string",
        "district_name": "string",
        "police_force": "bigint",
        "population": "bigint",
    },
)

CODE_LABELS = TableSpec(
    name="code_labels",
    key=("field_name", "code_value"),
    columns={
        "field_name": "string",
        "code_value": "bigint",
        "code_label": "string",
        "edition": "bigint",
    },
)

ROAD_RULES = Rules(
    # Sentinel values that mean "unknown" in integer columns.
    sentinels=(-1, 97, 98, 99, 997, 998, 999),
    # Bounding box of the area that the release covers, in degrees.
    box=BoundingBox(Range("latitude", 49.8, 60.9), Range("longitude", -8.7, 1.8)),
    # Plausible value ranges, inclusive.
    ranges=(
        Range("latitude", -90, 90),
        Range("longitude", -180, 180),
        Range("collision_year", 2010, 2100),
        Range("age_of_driver", 0, 110),
        Range("age_of_vehicle", 0, 80),
        Range("engine_capacity_cc", 0, 12000),
    ),
    # Posted speed limits, in miles per hour.
    speeds=Domain("speed_limit", (5, 10, 15, 20, 30, 40, 50, 60, 70, 80)),
    # Collision columns that are denormalised onto vehicles and casualties.
    context=(
        "collision_year",
        "collision_ref_no",
        "latitude",
        "longitude",
        "police_force",
        "collision_severity",
        "number_of_vehicles",
        "number_of_casualties",
        "speed_limit",
        "light_conditions",
        "weather_conditions",
        "urban_or_rural_area",
    ),
    # Categorical columns whose distributions are previewed in reports.
    categorical=(
        "collision_severity",
        "day_of_week",
        "road_type",
        "speed_limit",
        "weather_conditions",
        "light_conditions",
        "urban_or_rural_area",
        "vehicle_type",
        "vehicle_manoeuvre",
        "casualty_severity",
        "casualty_type",
    ),
)

# Read these identifiers as strings: numeric parsing would drop leading zeros or treat them as scientific notation.
TEXT_IDENTIFIERS = ("collision_index", "collision_ref_no")

RELEASE_YEARS = range(2020, 2025)

# Severity codes are 1 fatal, 2 serious and 3 slight.
SEVERE_COLLISION = "(collision_severity IN (1, 2))"
GRADED_COLLISION = "(collision_severity IN (1, 2, 3))"
SEVERE_CASUALTY = "(casualty_severity IN (1, 2))"
GRADED_CASUALTY = "(casualty_severity IN (1, 2, 3))"

# Codes shared by vehicle_type and casualty_type.
PEDESTRIAN = 0
BICYCLE = 1
MOTORBIKES = (2, 3, 4, 5)
HEAVY_VEHICLES = (11, 17, 20, 21)

# Codes for light_conditions, weather_conditions and urban_or_rural_area.
DAYLIGHT = 1
DARK = (4, 5, 6, 7)
DRY = 1
URBAN = 1
RURAL = 2
