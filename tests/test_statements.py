"""Test each query against its reference SQL."""

import re

import pytest

from kerbstone.catalog import QUERIES
from kerbstone.session import default_settings
from tests.compare import get_physical_plan

# Operators that do not scale: Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filtered_collisions", "In(collision_year"),
        ("example_values", "LessThan(source_row"),
        ("dashboard_cube", ""),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, medium_dir, name, pushed
):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(QUERIES[name](spark, medium_dir))
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: (.*?), ReadSchema", plan)
    )
    assert ("narrative" in plan) == (name == "example_values")
