"""Maintain a rolling window of collisions in a table partitioned by year."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import in_years
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.operators.reshape import aggregate, union_all
from kerbstone.preset import COLLISIONS, RELEASE_YEARS
from kerbstone.sources.parquet import materialise
from kerbstone.sources.versioned import PartitionedTable
from kerbstone.sources.workspace import new_temp_path, create_small_df
from kerbstone.updates.merge import (
    apply_latest_updates,
    read_collisions_and_latest_updates,
)

YEAR = "collision_year"


def roll_window(
    store: PartitionedTable,
    collisions: DataFrame,
    old_years: range,
    new_years: range,
    updated: DataFrame | None = None,
) -> DataFrame:
    """Sync a store covering ``old_years`` to the collisions in ``new_years`` and return change counts per year.

    Years entering or leaving the window are only counted, while retained years are diffed row by row. Pass
    ``updated`` to limit the diff to its keys when no other rows can differ. Unchanged partitions are not rewritten.
    Expired partitions are dropped in the same operation that replaces the changed ones.
    """
    before = store.read()
    target = collisions.filter(in_years(YEAR, new_years)).select(*before.columns)
    signed = union_all(
        [before.selectExpr("*", "-1 AS _sign"), target.selectExpr("*", "1 AS _sign")]
    )
    in_retained_year = signed[YEAR].isin(
        [year for year in store.values() if year in new_years]
    )
    candidates = signed.filter(in_retained_year)
    if updated is not None:
        candidates = materialise_and_lookup(
            candidates,
            updated.select(*COLLISIONS.key),
            COLLISIONS.key,
            "left_semi",
            COLLISIONS.key,
        )
    deltas = union_all(
        aggregate(df, keys, surplus="sum(_sign)")
        .select(YEAR, "surplus")
        .filter("surplus != 0")
        for df, keys in (
            (candidates, before.columns),
            (signed.filter(~in_retained_year), [YEAR]),
        )
    )
    totals = aggregate(
        deltas,
        [YEAR],
        removed="sum(greatest(-surplus, 0))",
        added="sum(greatest(surplus, 0))",
    )
    change_counts = totals.collect()
    store.replace_partitions(target, [row[YEAR] for row in change_counts])

    zero_counts = [(year, 0, 0) for year in {*old_years, *new_years}]
    report_input = union_all(
        [
            create_small_df(
                store.spark,
                [*change_counts, *zero_counts],
                f"{YEAR} bigint, removed bigint, added bigint",
            ),
            before.selectExpr(YEAR, "1 AS before"),
            store.read().selectExpr(YEAR, "1 AS after"),
        ]
    )
    return aggregate(
        report_input,
        [YEAR],
        rows_before="count(before)",
        rows_after="count(after)",
        rows_removed="sum(removed)",
        rows_added="sum(added)",
    )


def roll_five_year_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: range = RELEASE_YEARS,
) -> DataFrame:
    """Roll the year-partitioned store forward by one year, rewriting only the partitions that changed."""
    store = PartitionedTable(
        spark, f"{out_dir or new_temp_path(spark)}/collisions_by_year", YEAR
    )
    collisions, latest_updates = read_collisions_and_latest_updates(spark, data_dir)
    if not store.exists():
        store.replace_partitions(collisions, years)
    merged = apply_latest_updates(collisions, latest_updates).select(
        *COLLISIONS.columns
    )
    report = materialise(
        roll_window(
            store, merged, years, range(years.start + 1, years.stop + 1), latest_updates
        )
    )
    store.expire()
    return report
