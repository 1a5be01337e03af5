"""Test reports and summaries on a small synthetic release against hand-calculated results."""

from datetime import date
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from kerbstone.catalog import QUERIES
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
from kerbstone.sources.parquet import table_path
from tests.compare import get_sorted_rows
from tests.rows import (
    make_arrow_table,
    make_casualty,
    make_collision,
    update,
    make_vehicle,
)

# Collisions a, b and c occur on Wednesday 15 June 2022 at noon, d on a Thursday a year later; e has swapped coordinates.
TABLES = {
    COLLISIONS: [
        make_collision(
            "a",
            collision_severity=2,
            light_conditions=4,
            easting=100,
            northing=100,
            district_code=" d1",
        ),
        make_collision(
            "b", speed_limit=25, easting=400, northing=499, district_code="D2"
        ),
        make_collision(
            "c", weather_conditions=-1, easting=1500, northing=0, number_of_vehicles=3
        ),
        make_collision(
            "d",
            collision_year=2023,
            collision_date="15/06/2023",
            easting=9000,
            northing=-2,
            road_type=3,
        ),
        make_collision("e", latitude=-1.0, longitude=52.0, police_force=2),
    ],
    VEHICLES: [
        make_vehicle(
            "a", 1, age_of_driver=20, age_of_vehicle=1, engine_capacity_cc=998
        ),
        make_vehicle("a", 2, vehicle_type=1, age_of_driver=12),
        make_vehicle("b", 1, age_of_driver=24, age_of_vehicle=3),
        make_vehicle("b", 1, age_of_driver=120, age_of_vehicle=3),
        make_vehicle("C ", 1, age_of_driver=28, age_of_vehicle=2),
        make_vehicle("e", 1, vehicle_type=99),
    ],
    CASUALTIES: [
        make_casualty("a", 2, casualty_severity=1, casualty_type=0, age_of_casualty=12),
        make_casualty("b", 7),
    ],
    UPDATES: [
        update(1, "b", withdrawn=True),
        update(2, "f"),
        update(3, "c", collision_severity=1, easting=1500, northing=0),
    ],
    DISTRICTS: [
        {"district_code": code, "district_name": code.lower(), "population": population}
        for code, population in [("D1", 50_000), ("D2", 10_000), ("D3", 0)]
    ],
    CODE_LABELS: [
        {
            "field_name": "vehicle_type",
            "code_value": code,
            "code_label": label,
            "edition": edition,
        }
        for code, label, edition in [
            (1, "Cycle", 2020),
            (1, " Bicycle ", 2024),
            (1, "", 2025),
            (11, "Bus", None),
        ]
    ],
    DELIVERY_FILES: [
        {"file_id": 1, "delivery": "north", "file_path": "Collisions.csv"}
    ],
    DELIVERY_LINES: [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            [
                "collision_index,speed_limit,lanes",
                "01,30.7,2",
                "02,fast,NA",
                "03,-1,1.0",
            ],
            1,
        )
    ],
}

# Query name -> (filter condition, space-separated columns to select, expected rows).
EXAMPLES = {
    "dashboard_cube": (
        "rolled_up IN (7, 15)",
        "rolled_up collision_year collisions vehicles",
        [(7, 2022, 3, 5), (7, 2023, 1, 1), (15, None, 4, 6)],
    ),
    "filtered_collisions": (
        "true",
        "collision_index bicycles severe_casualties",
        [("a", 1, 1)],
    ),
    "monthly_trends": (
        "month(month_start) = 6 AND year(month_start) IN (2020, 2022, 2023)",
        "collisions severe rolling_year year_before yearly_change",
        [(0, 0, None, None, None), (1, 0, 1, 3, approx(-2 / 3)), (3, 1, 3, 0, None)],
    ),
    "daily_spikes": ("true", "*", [(1, date(2022, 6, 15), 3, 0.0)]),
    "hour_weekday_profile": (
        "collisions > 0",
        "*",
        [(1, 4, 12, 3, 1, 0.75), (1, 5, 12, 1, 0, 0.25)],
    ),
    "district_casualty_rates": (
        "collision_year = 2022",
        "district_code casualties severe rate_per_100k rate_rank",
        [("D1", 1, 1, 2.0, 2), ("D2", 1, 0, 10.0, 1), ("D3", 0, 0, None, None)],
    ),
    "grid_hotspots": (
        "true",
        "cell_rank cell_x cell_y collisions severe yearly_slope",
        [(1, 0, 0, 2, 1, 0.0), (2, 3, 0, 1, 0, 0.0), (3, 18, -1, 1, 0, approx(0.1))],
    ),
    "hotspot_significance": (
        "true",
        "cell_x collisions block_cells block_collisions z_score",
        [
            (0, 2, 2, 3, approx(sqrt(0.5))),
            (1, 1, 2, 3, approx(sqrt(0.5))),
            (9, 1, 1, 1, approx(-sqrt(0.5))),
        ],
    ),
    "map_tile_counts": (
        "zoom < 10",
        "*",
        [(6, 31, 21, 4, 1, 52.0, -1.0), (9, 254, 169, 4, 1, 52.0, -1.0)],
    ),
    "severity_by_conditions": (
        "factor = 'light_conditions'",
        "factor_value collisions severe share_low share_high relative_risk",
        [
            (1, 3, 0, 0.0, approx(3.8416 / 6.8416), 0.0),
            (4, 1, 1, approx(1 / 4.8416), approx(1), None),
        ],
    ),
    "driver_age_profile": (
        "true",
        "*",
        [
            (1, 10, 1, 1.0, 1, 1.0),
            (9, 20, 3, 1.0, 2, 0.5),
            (None, None, 1, 1.0, 0, None),
        ],
    ),
    "numeric_summary": (
        "vehicle_type = 9 AND column_name = 'age_of_driver'",
        "value_count mean_value std_dev q1 q2 q3 outliers",
        [(4, 48.0, approx(sqrt(6944 / 3)), 23.0, 26.0, 51.0, 1)],
    ),
    "numeric_correlations": (
        "column_b = 'age_of_vehicle'",
        "row_count correlation",
        [(3, approx(0.5))],
    ),
    "category_association": (
        "column_a = 'collision_severity' AND column_b IN ('light_conditions', 'road_type', 'speed_limit')",
        "column_b row_count chi_square strength",
        [
            ("light_conditions", 4, approx(4), approx(1)),
            ("road_type", 4, approx(4 / 9), approx(1 / 3)),
            ("speed_limit", 3, None, None),
        ],
    ),
    "collision_features": (
        "collision_index IN ('a', 'c')",
        "vehicle_count vehicle_types main_vehicle_type youngest_driver largest_engine_cc on_foot child_casualties",
        [(0, 0, None, None, None, 0, 0), (2, 2, 1, 12, None, 1, 1)],
    ),
    "dimension_tables": (
        "field_name = 'vehicle_type'",
        "code_value code_label row_count",
        [(1, "Bicycle", 1), (9, None, 4), (11, "Bus", 0)],
    ),
    "labelled_casualties": (
        "true",
        "source_row vehicle_type casualty_type",
        [(1, "Bicycle", "0"), (2, None, "9")],
    ),
    "sentinel_audit": (
        "true",
        "column_name sentinel cells nulls_before nulls_after",
        [
            ("engine_capacity_cc", 998, 1, 5, 6),
            ("vehicle_type", 99, 1, 0, 1),
            ("weather_conditions", -1, 1, 0, 1),
        ],
    ),
    "sentinels_per_column": (
        "source_row IN (1, 6)",
        "vehicle_type engine_capacity_cc rescued_cells",
        [(9, 998, 1), (None, None, 0)],
    ),
    "rule_violations": (
        "true",
        "source_row column_name bad_value violation high_bound",
        [
            (2, "speed_limit", 25.0, "not_allowed", None),
            (4, "age_of_driver", 120.0, "too_high", 110),
        ],
    ),
    "cross_field_checks": (
        "true",
        "*",
        [(1, "severity", "a", "2", "1"), (4, "weekday", "d", "4", "5")],
    ),
    "missing_value_patterns": (
        "table_name = 'Casualties'",
        "pattern missing_columns row_share",
        [
            ("age_of_casualty,casualty_class,sex_of_casualty", 3, 0.5),
            ("casualty_class,sex_of_casualty", 2, 0.5),
        ],
    ),
    "year_coverage": (
        "collision_year = 2022",
        "row_count last_date months_present partial_year",
        [(4, date(2022, 6, 15), 1, True), (6, None, None, None)],
    ),
    "reporting_gaps": (
        "true",
        "gap_start gap_days",
        [
            (date(2020, 1, 1), 366 + 365 + 165),
            (date(2022, 6, 16), 364),
            (date(2023, 6, 16), 199 + 366),
        ],
    ),
    "force_quality_scorecard": (
        "collision_year = 2022",
        "police_force row_count bad_location bad_speed no_vehicles sound_share quality_rank",
        [(1, 3, 0, 1, 1, approx(1 / 3), 1), (2, 1, 1, 0, 0, 0.0, 2)],
    ),
    "category_drift": (
        "column_name IN ('road_type', 'weather_conditions')",
        "*",
        [("road_type", 2023, 1.0, 1, 1), ("weather_conditions", 2023, 0.25, 0, 1)],
    ),
    "dropped_duplicates": ("true", "*", [("Vehicles", 4, "b", 3, "age_of_driver")]),
    "orphan_rows": (
        "true",
        "*",
        [("casualty_to_vehicle", 2, "b", 7), ("vehicle_to_collision", 5, "C ", 1)],
    ),
    "repairable_keys": ("true", "*", [("C ", "c", 1, 0)]),
    "out_of_box_collisions": (
        "true",
        "*",
        [(5, "e", -1.0, 52.0, "swapped", False, 1, 0)],
    ),
    "release_diff": (
        "true",
        "*",
        [
            ("b", "removed", None, 3, None),
            (
                "c",
                "changed",
                "collision_severity,number_of_vehicles,weather_conditions",
                3,
                1,
            ),
            ("f", "added", None, None, 3),
        ],
    ),
    "profile_diff": (
        "column_name IN ('easting', 'latitude')",
        "*",
        [
            ("easting", 4, 3, 0.0, 25.0, 4, 3, True),
            ("latitude", 4, 4, 0.0, 0.0, 1, 1, False),
        ],
    ),
    "csv_header_check": (
        "true",
        "column_count extra_columns key_complete",
        [(3, "lanes", True)],
    ),
    "csv_type_inference": (
        "true",
        "position inferred_type non_null",
        [(1, "string", 3), (2, "string", 3), (3, "double", 2)],
    ),
    "csv_text_rule_checks": (
        "numbers > 0",
        "*",
        [("Collisions", "speed_limit", 2, 1, 1)],
    ),
    "rule_matrix": (
        "violations > 0",
        "column_name high_bound checked violations",
        [("age_of_driver", 110.0, 5, 1), ("speed_limit", None, 5, 1)],
    ),
    "table_sizes": (
        "table_name = 'Casualties'",
        "row_count column_count memory_bytes",
        [(2, 8, 2 + 9 * 8)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("example"))
    for spec, rows in TABLES.items():
        pq.write_table(make_arrow_table(spec, rows), table_path(data_dir, spec.name))
    return data_dir


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_results(spark, example_dir, name):
    condition, columns, expected = EXAMPLES[name]
    assert (
        get_sorted_rows(
            QUERIES[name](spark, example_dir).filter(condition).select(*columns.split())
        )
        == expected
    )
