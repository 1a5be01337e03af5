"""Tests for row-level cleaning and its validation rules."""

from math import inf, nan

from kerbstone.operators.cleaning import (
    filter_by_bounding_box,
    cast_keys_to_string,
    nullify_sentinels,
    nullify_outside_domain,
    select_existing,
)
from kerbstone.plans.processed import clean_collisions
from kerbstone.preset import COLLISIONS, ROAD_RULES
from kerbstone.sources.parquet import read_table
from kerbstone.sources.workspace import create_small_df
from tests.compare import assert_tables_equal, get_sorted_rows


def test_nullifies_only_integer_sentinels_and_nan(spark):
    schema = "source_row bigint, code int, spared bigint, `a.b` double, ratio float, note string"
    df = create_small_df(spark, [(99, 99, 99, 99.0, nan, "99")], schema)
    assert get_sorted_rows(nullify_sentinels(df, ROAD_RULES, exclude=["spared"])) == [
        (99, None, 99, 99.0, None, "99")
    ]


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = clean_collisions(read_table(spark, odd_dir, COLLISIONS))
    assert_tables_equal(clean_collisions(cleaned_df), cleaned_df)


def test_cleaning_steps_skip_missing_columns(spark):
    df = create_small_df(spark, [(95.0, 1)], "latitude double, other bigint")
    assert_tables_equal(filter_by_bounding_box(df, ROAD_RULES.box), df)
    assert_tables_equal(nullify_outside_domain(df, ROAD_RULES.speeds), df)
    assert_tables_equal(cast_keys_to_string(df, ["absent"]), df)
    assert select_existing(df, ["other", "absent", "latitude"]).columns == [
        "other",
        "latitude",
    ]


def test_inspection_truncates_speeds_but_cleaning_compares_them_exactly(spark):
    df = create_small_df(
        spark,
        [("30",), ("30.7",), ("fast",), ("30d",), ("25",), (None,)],
        "speed_limit string",
    )
    violation_flags = df.selectExpr(
        ROAD_RULES.speeds.violated(dict(df.dtypes))
    ).collect()
    assert [flag for (flag,) in violation_flags] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert [
        speed for (speed,) in nullify_outside_domain(df, ROAD_RULES.speeds).collect()
    ] == ["30", *[None] * 5]


def test_infinity_violates_rules_but_nan_does_not(spark):
    df = create_small_df(
        spark, [(inf, inf), (nan, nan)], "speed_limit double, latitude double"
    )
    rules = [ROAD_RULES.speeds, ROAD_RULES.range_of("latitude")]
    violation_flags = df.selectExpr(
        *(rule.violated(dict(df.dtypes)) for rule in rules)
    ).collect()
    assert violation_flags == [(True, True), (False, False)]
