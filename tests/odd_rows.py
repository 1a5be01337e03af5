"""Synthetic edge-case rows for testing rule boundaries. Many are deliberately malformed."""

from datetime import timedelta
from math import inf, nan

from kerbstone.preset import (
    CASUALTIES,
    CODE_LABELS,
    COLLISIONS,
    DELIVERY_FILES,
    DELIVERY_LINES,
    DISTRICTS,
    UPDATES,
    VEHICLES,
)
from tests.rows import make_casualty, make_collision, update, make_vehicle

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "-1",
    ' a,"b" \\',
    '\\"',
    "#x",
    "two\nlines",
    "dos\r\nend\r",
    "é🚑\t",
    '""',
]
EDGE_CASE_DATES = [
    "29/02/2020",
    "29/02/2021",
    "1/1/2020",
    "01/01/2020\n",
    "01/01/0000",
    "01/01/1500",
    "31/12/2024",
    None,
]
EDGE_CASE_TIMES = ["00:00", "23:59", "24:00", "7:05", "07:05 ", None]

_COLLISIONS = [
    *(
        make_collision(
            f"text{i}",
            source_row=-i,
            narrative=text,
            road_name=text,
            district_code=text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ),
    *(
        make_collision(f"date{text}", collision_date=text, easting=0, northing=0)
        for text in EDGE_CASE_DATES
    ),
    *(
        make_collision(f"time{text}", collision_time=text, easting=-500, northing=-1001)
        for text in EDGE_CASE_TIMES
    ),
    make_collision("tiny", source_row=-20, latitude=None, longitude=-0.00004),
    make_collision("huge", source_row=-21, latitude=1e22, longitude=nan),
    make_collision(
        "corner",
        latitude=49.8,
        longitude=1.8,
        collision_year=2010,
        speed_limit=25,
        collision_severity=0,
    ),
    make_collision("beyond", latitude=49.799999, collision_year=2101),
    make_collision("endless", latitude=inf),
    make_collision("swapped", latitude=-1.0, longitude=52.0),
    make_collision("twice", latitude=0.0, longitude=0.0),
    make_collision(
        "twice",
        number_of_vehicles=None,
        collision_severity=1,
        district_code=" odd1 ",
        road_name="a1",
    ),
    make_collision(
        "twice", number_of_vehicles=2, collision_severity=2, light_conditions=7
    ),
    make_collision(
        "TWICE",
        number_of_vehicles=0,
        number_of_casualties=99,
        police_force=98,
        collision_year=None,
    ),
    make_collision(None, latitude=70.0),
    make_collision(
        None, collision_severity=2, light_conditions=4, district_code="ODD2"
    ),
    make_collision(None, police_force=None),
    make_collision("", collision_year=2020),
    make_collision("said", police_force=None, narrative="Éa b!  Éa c? b.c d . 12. "),
    make_collision("said", police_force=None, narrative="b éA. Z", latitude=0.0),
    make_collision("told", police_force=None, narrative="b éA. Z"),
    make_collision(
        "eve",
        collision_date="31/12/2021",
        collision_time="23:45",
        easting=5000,
        northing=5000,
    ),
    make_collision(
        "day",
        collision_date="01/01/2022",
        collision_time="00:15",
        easting=5060,
        northing=5080,
    ),
    make_collision(
        "late",
        collision_date="01/01/2022",
        collision_time="00:46",
        easting=5060,
        northing=5080,
    ),
]

_VEHICLES = [
    make_vehicle(
        "twice",
        1,
        vehicle_type=None,
        age_of_driver=110,
        age_of_vehicle=81,
        engine_capacity_cc=998,
    ),
    make_vehicle("twice", 1, vehicle_type=1, age_of_driver=98, make_model=""),
    make_vehicle("twice", 98, vehicle_type=1, collision_year=2009),
    make_vehicle("twice", None, vehicle_type=97),
    make_vehicle("twice", 2**40, engine_capacity_cc=12000),
    make_vehicle("twice ", 1),
    make_vehicle(" Corner", 1),
    make_vehicle("beyond", 1, vehicle_type=77, age_of_driver=-2),
    make_vehicle(None, 1, vehicle_type=1),
    make_vehicle(None, None),
    make_vehicle("", 1),
    make_vehicle("eve", 1, age_of_driver=111),
    make_vehicle("eve", 1, age_of_driver=11),
]

_CASUALTIES = [
    make_casualty("twice", 1, 1, casualty_severity=4, age_of_casualty=15),
    make_casualty("twice", 1, 1, casualty_severity=1),
    make_casualty("twice", 999, 1, casualty_severity=2, casualty_type=None),
    make_casualty("twice", 2**40, None, casualty_type=0, age_of_casualty=16),
    make_casualty("twice", 7, -1),
    make_casualty("beyond", 1, 1),
    make_casualty("nowhere", 1, 1),
    make_casualty(None, None, None, casualty_severity=1),
    make_casualty("", 1, 1),
    make_casualty("eve", 1, 1),
]

_UPDATES = [
    update(900_001, "twice", hour=5, collision_severity=1),
    update(900_001, "twice", hour=5, collision_severity=1),
    update(900_002, "twice", hour=5, speed_limit=99, latitude=nan),
    update(900_003, "twice", hour=4, withdrawn=True, delay=timedelta(hours=168)),
    update(
        900_004,
        "eve",
        hour=-0.5,
        latitude=10.0,
        delay=timedelta(hours=168, microseconds=1),
    ),
    update(900_005, "unknown", withdrawn=True, collision_severity=1),
    update(900_006, "back", hour=1, easting=-10, northing=-10),
    update(900_007, "back", hour=2, withdrawn=True),
    update(900_008, "back", hour=3, easting=-1000, northing=-2, collision_year=2025),
    update(
        900_009,
        "",
        hour=24,
        easting=-5,
        northing=-5,
        collision_year=2009,
        speed_limit=31,
    ),
    update(900_010, "tiny", latitude=None, longitude=-0.00004),
    update(-1, "beyond", police_force=99),
]

_VALID_FILES = {
    "Collisions.csv": [
        "collision_index,latitude,longitude",
        "a,52,-1",
        "b,0,0",
        "b,52,-1",
    ],
    "Vehicles.csv": [
        "collision_index,vehicle_reference,vehicle_type",
        "a,1,9",
        "a,1,8",
        "a,99,3",
        "NA,1,5",
    ],
    "Casualties.csv": [
        "collision_index,vehicle_reference,casualty_reference",
        "a,1,1",
        "a,1,1",
        "a,,1",
        ",1,1",
    ],
}

_DELIVERIES = {
    "sound": _VALID_FILES,
    "repeats": {
        **_VALID_FILES,
        "Collisions.csv": ["collision_index,latitude", "NA,0", ",0"],
    },
    "unnumbered_vehicles": {
        **_VALID_FILES,
        "Vehicles.csv": ["collision_index,vehicle_type", "a,9", "a,9"],
    },
    "unnumbered_casualties": {
        **_VALID_FILES,
        "Casualties.csv": ["collision_index,casualty_reference", "a,1", "a,1"],
    },
    "bad_header": {**_VALID_FILES, "Vehicles.csv": ['collision_index,"x', "a,1", 'a"']},
    "blank_header": {
        **_VALID_FILES,
        "Vehicles.csv": ["\N{BYTE ORDER MARK}", "a"],
        "Casualties.csv": [],
    },
    "one_file": {
        "collisions_vehicles_casualties.CSV": [
            "collision_index,vehicle_reference,vehicle_type",
            "a,1,2",
            "b",
        ],
    },
    "no_tables": {"Collisions.csv/notes.txt": ["x"], "Vehicles.Csv": ["x"]},
    "cells": {
        "a/COLLISIONS.csv": [
            '\N{BYTE ORDER MARK}"speed_limit",collision_index,speed_limit,"a,""b""",latitude,narrative,',
            '30.0,007,25,TRUE,.5e2," x ""y"", z",',
            "3e1,1E5,,false,-90.,#N/A N/A,9223372036854775807",
            ' 40 , NA,1,"NA",90.0001,"",9223372036854775808',
            "30.7,,2,,30d,\\,",
            "fast,,3,,Infinity,,",
            "\t30,,4,,1e400,,",
            "1e30,,true,,,,",
            "",
            " ",
            ",,,,,,,",
            '"a" ,,,,,,',
            '"' + 'x,""' * 20_000 + '",,,,,,',
        ],
        "Collisions_2025.csv": ["collision_index"],
    },
}

_FILES = [
    (name, path, lines)
    for name, files in _DELIVERIES.items()
    for path, lines in files.items()
]

EDGE_CASE_ROWS = {
    COLLISIONS: _COLLISIONS,
    VEHICLES: _VEHICLES,
    CASUALTIES: _CASUALTIES,
    UPDATES: _UPDATES,
    DELIVERY_FILES: [
        {"file_id": file_id, "delivery": name, "file_path": path}
        for file_id, (name, path, _) in enumerate(_FILES, 9000)
    ],
    DELIVERY_LINES: [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, (_, _, lines) in enumerate(_FILES, 9000)
        for line_no, line in enumerate(lines, 1)
    ],
    DISTRICTS: [
        {"district_code": "ODD1", "district_name": "Oddham", "population": 7},
        {"district_code": "ODD2", "district_name": "Nullwick", "population": 0},
    ],
    CODE_LABELS: [
        *(
            {
                "field_name": "vehicle_type",
                "code_value": 77,
                "code_label": label,
                "edition": edition,
            }
            for label, edition in [
                (" ", 2030),
                (None, 2030),
                (" b ", 2020),
                ("c", 2020),
                ("a", None),
            ]
        ),
        {"field_name": "Vehicle_Type", "code_value": 78, "code_label": "x"},
        {"field_name": "road_type", "code_value": 55},
    ],
}
