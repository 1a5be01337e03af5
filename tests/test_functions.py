"""Test scalar SQL expressions against Python reference implementations."""

import csv
import io
import math
import re
from datetime import date
from fractions import Fraction

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from kerbstone.functions.csv_text import split_fields
from kerbstone.functions.dates import minute_of_day, parse_date
from kerbstone.functions.sql import literal, quoted
from kerbstone.functions.values import (
    floor_div,
    parse_integer,
    parse_number,
    format_plain_decimal,
)
from kerbstone.sources.workspace import create_small_df

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def evaluate(spark, expression: str, values: list, dtype: str = "string") -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.selectExpr(expression).collect()]


def large_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=200)


@given(large_lists(st.text("0019.-+e d\t", max_size=5)))
@example(["9223372036854775807", "9223372036854775808", "-9223372036854775808.0"])
@example(["1.00000000000000000000001", "120e-1", "+007", " 40 "])
def test_numeric_parsers_return_exact_value_or_null(spark, texts):
    numbers = [Fraction(text) if NUMBER.fullmatch(text) else None for text in texts]
    integers = [
        int(n) if n is not None and n.is_integer() and -(2**63) <= n < 2**63 else None
        for n in numbers
    ]
    assert evaluate(spark, parse_integer("value"), texts) == integers
    assert evaluate(spark, parse_number("value"), texts) == [
        float(t) if NUMBER.fullmatch(t) else None for t in texts
    ]


def test_parse_integer_handles_extreme_exponents_without_hanging(spark):
    texts = ["1e999999999", "1e-999999999", "0e999999999999", None]
    assert evaluate(spark, parse_integer("value"), texts) == [None, None, 0, None]


@given(large_lists(st.floats(-1000, 1000, allow_subnormal=False)))
@example([0.0, -0.0, 51.5, -0.0004, 1e7, 2e23, 1e-9, 0.1 + 0.2])
def test_format_plain_decimal_uses_shortest_positional_notation(spark, values):
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, format_plain_decimal("value"), values, "double") == expected


def test_format_plain_decimal_preserves_infinity_and_null(spark):
    assert evaluate(
        spark, format_plain_decimal("value"), [-math.inf, None], "double"
    ) == ["-Infinity", None]


@given(
    large_lists(st.lists(st.text('a,"\\ é', max_size=4), min_size=1, max_size=4)),
    st.booleans(),
)
def test_split_fields_round_trips_csv_records(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert (
        evaluate(spark, split_fields("value"), buffer.getvalue().splitlines())
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines, each intentionally malformed.
    lines = ['"', 'a"b', '"a"b', ' "a"', '"a" ,b', '"a""', 'a,"b']
    assert evaluate(spark, split_fields("value"), lines) == [None] * len(lines)


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "29/02/2023",
        "1/2/2024",
        "2024-02-01",
        " 01/02/2024",
        "01/02/2024\n",
        "01/13/2024",
        "01/01/0000",
        None,
    ]
    assert evaluate(spark, parse_date("value"), ["29/02/2024", *invalid]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_minute_of_day_requires_valid_time_in_exact_format(spark):
    texts = ["00:00", "23:59", "24:00", "12:60", "7:05", "0930"]
    assert evaluate(spark, minute_of_day("value"), texts) == [
        0,
        1439,
        None,
        None,
        None,
        None,
    ]


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [-(2**63), -501, -500, -1, 0, 499, 500, 2**63 - 1]
    assert evaluate(spark, floor_div("value", 500), values, "bigint") == [
        value // 500 for value in values
    ]


def test_literals_and_identifiers_escape_special_characters(spark):
    text = "it's `a.b` \\ c"
    assert spark.range(1).selectExpr(
        f"{literal(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}


def test_parse_integer_only_casts_plain_integers_directly(spark):
    strict_expr = parse_integer("value").replace(
        "try_cast(value AS BIGINT)", "cast(value AS BIGINT)"
    )
    assert strict_expr != parse_integer("value")
    texts = [
        "A",
        "new",
        "30.5",
        "30.0",
        "-007",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "7\n",
        None,
    ]
    assert evaluate(spark, strict_expr, texts) == [
        None,
        None,
        None,
        30,
        -7,
        2**63 - 1,
        -(2**63),
        None,
        None,
        None,
    ]
