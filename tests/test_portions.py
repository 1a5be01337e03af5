"""Test key checks and joins that limit the number of rows per partition."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbstone.operators import joins
from kerbstone.plans import figures
from kerbstone.plans.processed import (
    build_collision_context,
    enrich_casualties,
    enrich_vehicles,
    build_vehicle_type_lookup,
)
from kerbstone.preset import COLLISIONS
from kerbstone.sources import csv_records
from kerbstone.sources.parquet import materialise
from tests.compare import assert_tables_equal, get_physical_plan
from tests.rows import make_casualty, make_collision, release, make_vehicle

REPARTITION_MARKER = "REPARTITION_BY_NUM"


@pytest.fixture
def raw(spark):
    return release(
        spark,
        [
            make_collision("a"),
            make_collision("a", number_of_vehicles=2),
            make_collision(None),
        ],
        [
            make_vehicle("a"),
            make_vehicle("a"),
            make_vehicle("a", None),
            make_vehicle("a", -1),
            make_vehicle(None),
            make_vehicle("b"),
        ],
        [
            make_casualty("a"),
            make_casualty("a"),
            make_casualty("a", 2),
            make_casualty(None, None, None),
            make_casualty("b"),
        ],
    )


def assert_same_when_partitioned(
    monkeypatch, check, raw, expected_repartitions: int
) -> None:
    expected_df = check(raw)
    monkeypatch.setattr(joins, "GROUPED_ROWS_PER_TASK", 2)
    partitioned_df = check(raw)
    assert (
        get_physical_plan(partitioned_df).count(REPARTITION_MARKER)
        == expected_repartitions
    )
    assert_tables_equal(partitioned_df, expected_df)


def test_grouping_bounds_partition_size_and_aggregates_hot_keys_map_side(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "GROUPED_ROWS_PER_TASK", 2_000)
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    counts_df = joins.group_in_bounded_partitions(
        df, ["key"], lambda subset_df: subset_df.groupBy("key").count()
    )
    assert "Union" in get_physical_plan(counts_df)
    assert (
        max(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2_000
    )
    assert_tables_equal(counts_df, df.groupBy("key").count())


def test_key_metrics_are_unchanged_by_repartitioning(monkeypatch, raw):
    assert_same_when_partitioned(monkeypatch, figures.key_metrics, raw, 2)


def get_max_rows_per_task(df) -> int:
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.fixture
def crowded(spark):
    """Build a synthetic release of 40,000 collisions. The first has 20,000 extra vehicles, each with one casualty."""
    template = release(
        spark,
        [make_collision("0", number_of_vehicles=2)],
        [make_vehicle("0")],
        [make_casualty("0")],
    )
    keys_df = spark.range(60_000).selectExpr(
        "id AS source_row",
        "string(IF(id < 40000, id, 0)) AS collision_index",
        "IF(id < 40000, 1, id) AS vehicle_reference",
    )

    def replicate_row(spec, row_df):
        table_keys_df = (
            keys_df.filter("source_row < 40000") if spec is COLLISIONS else keys_df
        )
        return materialise(
            table_keys_df.crossJoin(F.broadcast(row_df.drop(*keys_df.columns))).select(
                *row_df.columns
            )
        )

    return template.map(replicate_row)


def test_enrichment_respects_sorted_rows_per_task_limit(monkeypatch, crowded):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 6_000)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 400)
    context = build_collision_context(crowded)
    for enriched_df in (
        enrich_vehicles(crowded.vehicles, context),
        enrich_casualties(
            crowded.casualties, context, build_vehicle_type_lookup(crowded)
        ),
    ):
        assert get_max_rows_per_task(enriched_df) <= 6_000
        assert enriched_df.groupBy("vehicle_type", "speed_limit").count().collect() == [
            (9, 30, 60_000)
        ]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("listed", [1, 9])
def test_partitioned_join_keeps_first_row_per_key_when_both_sides_are_skewed(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 20_000)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", listed)
    keys_df = spark.range(30_000).selectExpr(
        "-id AS source_row", "IF(id % 3 = 0, NULL, id % 5000) AS key", "id"
    )
    df = keys_df.selectExpr(
        "source_row", "key", "IF(key IS NULL, NULL, id % 7) AS member"
    )
    joined_df = joins.deduplicate_and_lookup(df, ["key", "member"], keys_df, ["key"])
    plan = get_physical_plan(joined_df)
    assert (
        plan.count("Exchange hashpartitioning") == plan.count(REPARTITION_MARKER) == 2
    )
    deduped_df = (
        df.groupBy("key", "member")
        .agg(F.min("source_row").alias("source_row"))
        .select(*df.columns)
    )
    lookup_df = keys_df.groupBy(F.col("key").alias("other")).agg(
        F.max("id").alias("id")
    )
    assert_tables_equal(
        joined_df,
        deduped_df.join(lookup_df, F.expr("key <=> other"), "left").drop("other"),
    )


@pytest.mark.parametrize(
    ("bound", "size"),
    [("SORTED_ROWS_PER_TASK", 500), ("SORTED_BYTES_PER_TASK", 30_000)],
)
def test_multiline_records_are_reassembled_in_bounded_partitions(
    spark, monkeypatch, tmp_path, bound, size
):
    monkeypatch.setattr(joins, bound, size)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 8)
    # Synthetic notes of 1 to 20 lines, so that records start at, end at and span block boundaries.
    notes = [
        "\n".join(['a ""long"" skid mark'] * line_count)
        for line_count in (1, 2, 1, 3, 1, 1, 20, 1)
    ]
    records = [
        "id,note",
        *(f'{number},"{notes[number % len(notes)]}"' for number in range(2_400)),
    ]
    path = tmp_path / "notes.csv"
    path.write_text("\n".join(records))
    records_df = csv_records.CsvText(spark, str(path)).records()
    assert get_max_rows_per_task(records_df) <= 500
    assert [row.text for row in records_df.orderBy("source_row").collect()] == records

    path.write_text("\n".join([*records, '2400,"never closed', "2401,plain"]))
    with pytest.raises(csv_records.MalformedCsv, match="never closed"):
        csv_records.CsvText(spark, str(path)).records()
