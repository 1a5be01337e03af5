"""Collision time series. Rows are pre-aggregated by day, month or hour to keep window function inputs small."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import (
    first_day,
    in_years,
    last_day,
    minute_of_day,
    parse_date,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import RELEASE_YEARS, RURAL, SEVERE_COLLISION, URBAN
from kerbstone.sources.workspace import create_small_df

BASELINE_WEEKS = 8
MIN_SPIKE = 3
SPIKE_FACTOR = 2


def filter_to_years(collisions: DataFrame, years: range) -> DataFrame:
    """Return collisions with a valid date in the given years, adding the parsed date as ``day``."""
    return derive_columns(collisions, day=parse_date("collision_date")).filter(
        in_years("year(day)", years)
    )


def monthly_counts(collisions: DataFrame, years: range = RELEASE_YEARS) -> DataFrame:
    """Count total and severe collisions per police force and ``month_start``, zero-filling missing months."""
    counts = aggregate(
        derive_columns(filter_to_years(collisions, years), month="trunc(day, 'month')"),
        ["police_force", "month"],
        counts=f"struct(count(*) AS collisions, count_if({SEVERE_COLLISION}) AS severe)",
    )
    counts_by_force = aggregate(
        counts,
        ["police_force"],
        calendar="map_from_entries(collect_list(struct(month, counts)))",
    )
    months = f"sequence({first_day(years)}, {last_day(years)}, INTERVAL 1 MONTH)"
    return derive_columns(counts_by_force, month_start=f"explode({months})").selectExpr(
        "police_force",
        "month_start",
        *(
            f"coalesce(try_element_at(calendar, month_start).{name}, 0) AS {name}"
            for name in ("collisions", "severe")
        ),
    )


def add_annual_trend_metrics(monthly_totals: DataFrame) -> DataFrame:
    """Add a rolling 12-month total and year-over-year change. The monthly counts must have no gaps."""
    force_window = "PARTITION BY police_force ORDER BY month_start"
    rolling_window = f"OVER ({force_window} ROWS 11 PRECEDING)"
    trends = derive_columns(
        monthly_totals,
        rolling_year=f"IF(count(*) {rolling_window} = 12, sum(collisions) {rolling_window}, NULL)",
        year_before=f"lag(collisions, 12) OVER ({force_window})",
    )
    return derive_columns(
        trends, yearly_change="try_divide(collisions - year_before, year_before)"
    )


def find_spikes(
    collisions: DataFrame,
    years: range = RELEASE_YEARS,
    weeks: int = BASELINE_WEEKS,
    min_collisions: int = MIN_SPIKE,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Find days when a force's count exceeds ``factor`` times its median for that weekday in the preceding weeks.

    Days with no collisions count as 0.
    """
    with_known_force = filter_to_years(collisions, years).filter(
        "police_force IS NOT NULL"
    )
    daily_counts = aggregate(
        with_known_force, ["police_force", "day"], collisions="count(*)"
    )
    prior_counts = (
        "collect_list(collisions) OVER (PARTITION BY police_force, dayofweek(day) ORDER BY unix_date(day) "
        f"RANGE BETWEEN {7 * weeks} PRECEDING AND 1 PRECEDING)"
    )
    zero_filled_counts = (
        f"concat(array_repeat(0L, {weeks} - size(usual)), sort_array(usual))"
    )
    padded = derive_columns(
        derive_columns(daily_counts, usual=prior_counts), usual=zero_filled_counts
    )
    return (
        derive_columns(
            padded, baseline=f"(usual[{(weeks - 1) // 2}] + usual[{weeks // 2}]) / 2"
        )
        .filter(f"day >= {first_day(years)} + {7 * weeks}")
        .filter(f"collisions >= {min_collisions} AND collisions > {factor} * baseline")
        .selectExpr("police_force", "day AS spike_date", "collisions", "baseline")
    )


def count_by_hour_of_week(collisions: DataFrame) -> DataFrame:
    """Count urban and rural collisions for each of the 168 hours of the week. Weekday 1 is Sunday."""
    group_columns = ["urban_or_rural_area", "weekday", "hour_of_day"]
    with_time_parts = collisions.filter(
        f"urban_or_rural_area IN ({URBAN}, {RURAL})"
    ).selectExpr(
        "urban_or_rural_area",
        f"dayofweek({parse_date('collision_date')}) AS weekday",
        f"{minute_of_day('collision_time')} div 60 AS hour_of_day",
        "collision_severity",
    )
    counts = aggregate(
        with_time_parts,
        group_columns,
        seen="count(*)",
        seen_severe=f"count_if({SEVERE_COLLISION})",
    ).dropna()
    zero_counts = create_small_df(
        collisions.sparkSession,
        [
            (area, weekday, hour, 0, 0)
            for area in (URBAN, RURAL)
            for weekday in range(1, 8)
            for hour in range(24)
        ],
        ", ".join(f"{name} bigint" for name in counts.columns),
    )
    totals = aggregate(
        union_all([counts, zero_counts]),
        group_columns,
        collisions="sum(seen)",
        severe="sum(seen_severe)",
    )
    return derive_columns(
        totals,
        area_share="try_divide(collisions, sum(collisions) OVER (PARTITION BY urban_or_rural_area))",
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each police force's monthly collision count, rolling annual total and year-over-year change."""
    return add_annual_trend_metrics(
        monthly_counts(read_clean_collisions(spark, data_dir))
    )


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a police force had far more collisions than usual for that weekday."""
    return find_spikes(read_clean_collisions(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions by weekday and hour on urban and rural roads."""
    return count_by_hour_of_week(read_clean_collisions(spark, data_dir))
