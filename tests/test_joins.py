"""Test null-safe joins, including skew handling when one key accounts for a third of all rows."""

import pytest
from pyspark.sql import functions as F

from kerbstone.operators import joins
from kerbstone.operators.dedupe import first_per_key, deduplicate_stream
from kerbstone.operators.joins import (
    find_hot_keys,
    deduplicate_and_lookup,
    null_safe_join,
    lookup_join,
    lookup_first,
    materialise_and_lookup,
)
from kerbstone.operators.keys import key_statistics
from kerbstone.plans.processed import read_enriched_casualties
from kerbstone.sources.workspace import create_small_df
from tests.compare import assert_tables_equal, get_physical_plan, get_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")

ROWS = 90_000


def make_skewed_df(spark, hot_key: str, member: str = "id"):
    key_expr = f"IF(id % 3 = 0, {hot_key}, string(id % 5000))"
    return spark.range(ROWS).selectExpr(
        "id AS source_row", f"{key_expr} AS key", f"{member} AS member"
    )


def make_parent_df(spark):
    return spark.range(4000).selectExpr(
        "CASE id WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key", "id"
    )


def reference_join(df, lookup_df, how):
    return df.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")


def get_max_partition_size(df) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("id").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("hot", "how"), [("'hot'", "left"), ("NULL", "inner"), ("'lost'", "left_anti")]
)
def test_salting_hot_key_preserves_join_result(spark, hot, how):
    df = make_skewed_df(spark, hot)
    lookup_df = make_parent_df(spark)
    assert len(find_hot_keys(df, ["key"])) == 1
    assert_tables_equal(
        lookup_join(df, lookup_df, ["key"], how), reference_join(df, lookup_df, how)
    )


def test_hot_key_is_spread_across_partitions(spark):
    df = make_skewed_df(spark, "'hot'")
    lookup_df = make_parent_df(spark)
    assert (
        get_max_partition_size(null_safe_join(df, lookup_df, ["key"], "left"))
        > ROWS / 3
    )
    assert get_max_partition_size(lookup_join(df, lookup_df, ["key"])) < ROWS / 5
    assert (
        get_max_partition_size(
            deduplicate_and_lookup(df, ["key", "member"], lookup_df, ["key"])
        )
        < ROWS / 5
    )


@pytest.mark.parametrize(
    ("member", "listed", "shuffles"),
    [("id div 7", 9, 2), ("nullif(id % 2, 0) * id", 9, 2), ("id div 7", 1, 3)],
)
def test_deduplication_shares_join_shuffle_when_all_hot_keys_are_known(
    spark, monkeypatch, member, listed, shuffles
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", listed)
    df = make_skewed_df(spark, "'hot'", member)
    lookup_df = make_parent_df(spark)
    joined_df = deduplicate_and_lookup(df, ["key", "member"], lookup_df, ["key"])
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == shuffles
    deduped_df = (
        df.groupBy("key", "member")
        .agg(F.min("source_row").alias("source_row"))
        .select(*df.columns)
    )
    assert_tables_equal(joined_df, reference_join(deduped_df, lookup_df, "left"))


def test_lookup_table_is_partially_deduplicated_then_shuffled_once(spark):
    df = make_skewed_df(spark, "'hot'")
    lookup_df = make_skewed_df(spark, "'hot'").toDF("source_row", "key", "id")
    joined_df = lookup_first(df, lookup_df, ["key"])
    assert get_physical_plan(joined_df).count(
        "Exchange hashpartitioning"
    ) == 2 and "Partial" in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < ROWS / 5
    assert_tables_equal(
        joined_df,
        reference_join(
            df, lookup_df.groupBy("key").agg(F.min("id").alias("id")), "left"
        ),
    )


def test_enriching_casualties_shuffles_vehicles_and_collisions_once(spark, large_dir):
    plan = get_physical_plan(read_enriched_casualties(spark, large_dir))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 4)
    assert "Generate explode(sequence" in plan, "the holding record is not sliced"


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        first_per_key(make_skewed_df(spark, "'hot'"), ["key"])
    )


def test_deduplicate_stream_matches_distinct(spark):
    df = make_skewed_df(spark, "NULL", member="nullif(id % 2, 0)").drop("source_row")
    assert_tables_equal(deduplicate_stream(df), df.distinct())


@pytest.mark.parametrize(("bound", "broadcast"), [(4000, True), (3999, False)])
def test_materialised_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, bound, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", bound)
    df = make_skewed_df(spark, "NULL")
    lookup_df = make_parent_df(spark)
    matched_df = materialise_and_lookup(df, lookup_df, ["key"], "left_semi")
    assert ("Broadcast" in get_physical_plan(matched_df)) == broadcast
    assert_tables_equal(matched_df, reference_join(df, lookup_df, "left_semi"))


def test_distinct_keys_with_same_hash_do_not_match(spark):
    schema = "a bigint, b bigint, side string"
    left_df = create_small_df(spark, [(None, 1, "l")], schema)
    right_df = create_small_df(spark, [(1, None, "r")], schema)
    joined_df = null_safe_join(left_df, right_df, ["a", "b"], "full")
    assert joined_df.columns == ["a", "b", "side_x", "side_y"]
    assert get_sorted_rows(joined_df) == [(1, None, None, "r"), (None, 1, "l", None)]


def test_rejects_mismatched_key_types_and_unsupported_join_type(spark):
    with pytest.raises(TypeError, match="type of id"):
        null_safe_join(spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"])
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_key_statistics_distinguishes_surplus_and_duplicate_rows(spark):
    df = create_small_df(
        spark, [("a",), ("a",), ("a",), (None,), (None,), ("b",)], "key string"
    )
    stats = key_statistics(df, ["key"]).first()
    assert (
        stats.surplus_rows,
        stats.duplicate_rows,
        stats.repeated_keys,
        stats.null_key_rows,
    ) == (3, 5, 2, 2)
