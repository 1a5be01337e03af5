"""Tests that compare sketch and sampling estimates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from kerbstone.operators.sketches import (
    BloomFilter,
    estimate_heavy_hitters,
    estimate_profile,
)
from kerbstone.preset import RELEASE_TABLES
from kerbstone.quality import estimates
from kerbstone.release import Release
from kerbstone.statements import inline_dependencies
from tests.compare import assert_tables_equal, run_sql, get_sorted_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_counts_for_high_cardinality_null_and_empty_string_columns(spark):
    df = spark.range(300_000).selectExpr(
        "id / 7 AS many", "string(NULL) AS none", "'' AS blank"
    )
    profile = {row.column_name: row for row in estimate_profile(df).collect()}
    assert is_close(profile["many"].approx_distinct, 300_000)
    assert (profile["none"][1:], profile["blank"][1:]) == (
        (0, 300_000, 0),
        (300_000, 0, 1),
    )


def test_heavy_hitters_are_within_error_bounds(spark, odd_dir):
    heavy_hitters = estimates.approx_heavy_values(spark, odd_dir).collect()
    for spec, columns in estimates.HIGH_CARDINALITY_COLUMNS.items():
        for column in columns:
            exact_counts = Counter(
                run_sql(f"FROM {spec.name}", odd_dir)[column].drop_null().to_pylist()
            )
            total = exact_counts.total()
            approx_counts = {
                row.value_text: row.approx_count
                for row in heavy_hitters
                if row[:2] == (spec.name, column)
            }
            assert {
                value for value, count in exact_counts.items() if count >= 0.005 * total
            } <= approx_counts.keys()
            for value, count in approx_counts.items():
                assert exact_counts[value] >= 0.004 * total
                assert abs(count - exact_counts[value]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END AS value"
    (heavy_hitter,) = estimate_heavy_hitters(
        spark.range(400_000).selectExpr(value_expr),
        ["value"],
        estimates.HEAVY_HITTER_MIN_SHARE,
    ).collect()
    assert heavy_hitter.value_text == ""
    assert abs(heavy_hitter.approx_count - 2000) <= 400


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("max_broadcast_blocks", [0, 10_000])
def test_bloom_filter_has_few_false_positives_whether_broadcast_or_joined(
    spark, max_broadcast_blocks
):
    bloom_filter = BloomFilter(spark.range(50_000), "id", max_broadcast_blocks)
    absent_key_counts = dict(
        get_sorted_rows(
            bloom_filter.absent_keys(spark.range(200_000).selectExpr("id div 2 AS id"))
        )
    )
    assert min(absent_key_counts) >= 50_000
    assert len(absent_key_counts) >= 0.998 * 50_000
    assert set(absent_key_counts.values()) == {2}


def test_sample_includes_all_related_rows_and_is_deterministic_per_key(
    spark, medium_dir, tmp_path
):
    full_release = Release.from_parquet(spark, medium_dir)
    manifest_df = estimates.linked_sample(spark, medium_dir, str(tmp_path))
    sample = Release.from_parquet(spark, str(tmp_path / "sample"))
    sampled_keys_df = sample.collisions.select("collision_index").distinct()
    total_keys = (
        full_release.collisions.select("collision_index").dropna().distinct().count()
    )
    assert abs(sampled_keys_df.count() - 0.05 * total_keys) <= 1 + 5 * math.sqrt(
        0.0475 * total_keys
    )
    for spec in RELEASE_TABLES:
        expected_df = (
            full_release[spec]
            .join(sampled_keys_df, "collision_index", "left_semi")
            .select(*full_release[spec].columns)
        )
        assert_tables_equal(sample[spec], expected_df)
    assert manifest_df.count() == sum(sample[spec].count() for spec in RELEASE_TABLES)

    even_row_filter = "source_row % 2 = 0"
    resampled = estimates.sample_release(
        full_release.map(lambda _, df: df.filter(even_row_filter))
    )
    assert_tables_equal(resampled.collisions, sample.collisions.filter(even_row_filter))
