"""Test the output tables written by the quality and delivery jobs."""

import pytest
from kerbstone.deliveries.build import deliveries_clean_enrich
from kerbstone.deliveries.parsing import REJECTED_LINES
from kerbstone.plans.figures import find_issues, key_metrics
from kerbstone.plans.processed import DUPLICATE_KEYS_REPORT, write_processed
from kerbstone.preset import RELEASE_TABLES, VEHICLES
from kerbstone.quality.links import find_orphans
from kerbstone.quality.quarantine import split_release
from kerbstone.release import Release
from kerbstone.sources.parquet import table_path
from kerbstone.statements import get_statement
from tests.compare import assert_tables_equal, run_sql, get_sorted_rows
from tests.rows import make_collision, release, make_vehicle


def test_split_release_accepts_valid_rows_and_quarantines_the_rest(
    spark, odd_dir, tmp_path
):
    raw = Release.from_parquet(spark, odd_dir)
    quarantine = split_release(raw, str(tmp_path))
    accepted = Release.from_parquet(spark, str(tmp_path / "accepted"))
    assert find_issues(key_metrics(accepted)).isEmpty()
    assert find_orphans(accepted).isEmpty()
    for spec in RELEASE_TABLES:
        assert_tables_equal(
            quarantine[spec].drop("reason"),
            raw[spec].join(accepted[spec], "source_row", "left_anti"),
        )


def test_duplicate_collision_keys_are_reported_until_resolved(spark, tmp_path):
    def process_and_read_report(collisions: list[dict]) -> list[tuple]:
        enriched_df = write_processed(
            release(spark, collisions, [make_vehicle("a")]), VEHICLES, str(tmp_path)
        )
        assert [row.speed_limit for row in enriched_df.collect()] == [30]
        return get_sorted_rows(
            spark.read.parquet(table_path(str(tmp_path), DUPLICATE_KEYS_REPORT))
        )

    assert process_and_read_report(
        [make_collision("a"), make_collision("a", speed_limit=60)]
    ) == [("a", 2, 1)]
    assert process_and_read_report([make_collision("a")]) == []


def test_writes_only_built_deliveries_and_quarantines_all_rejected_lines(
    spark, odd_dir, tmp_path
):
    summary_df = deliveries_clean_enrich(spark, odd_dir, str(tmp_path))
    casualties_df = spark.read.parquet(table_path(str(tmp_path), "casualties_enriched"))
    assert (
        casualties_df.join(summary_df, "delivery").filter("status != 'built'").isEmpty()
    )
    valid_df = casualties_df.filter("delivery = 'sound'").select(
        "source_row", "vehicle_reference", "latitude", "vehicle_type"
    )
    assert get_sorted_rows(valid_df) == [
        (2, "1", 52.0, 9),
        (4, None, 52.0, 3),
        (5, "1", None, 5),
    ]
    rejected_df = spark.read.parquet(table_path(str(tmp_path), REJECTED_LINES))
    assert_tables_equal(
        rejected_df, run_sql(get_statement("csv_rejected_lines"), odd_dir)
    )
