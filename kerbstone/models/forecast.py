"""A year-ahead forecast of each police force's monthly collisions."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.analytics.trends import monthly_counts
from kerbstone.operators.reshape import derive_columns
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import RELEASE_YEARS

# Monthly collision count at which a force's own seasonality and the pooled seasonality have equal weight.
MIN_SEASONALITY_COLLISIONS = 1_000


def forecast_last_year(monthly_df: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` as level times seasonality, using the earlier years of a gap-free monthly series.

    Both components are medians across years, so a lockdown or reporting outage is not projected forward. A small
    force's seasonality is mostly noise, so it is shrunk towards the pooled seasonality of all forces.
    """

    def historical_median_sql(column: str, partition_by: str) -> str:
        return f"median(IF(year(month_start) < {year}, {column}, NULL)) OVER (PARTITION BY {partition_by})"

    totals = derive_columns(
        monthly_df,
        year_before="lag(collisions, 12) OVER (PARTITION BY police_force ORDER BY month_start)",
        history=f"sum(IF(year(month_start) < {year}, collisions, 0)) OVER (PARTITION BY police_force)",
        in_year="sum(collisions) OVER (PARTITION BY police_force, year(month_start))",
        in_all_forces="sum(collisions) OVER (PARTITION BY month_start)",
    )
    components = derive_columns(
        totals,
        level=f"{historical_median_sql('in_year', 'police_force')} / 12",
        own=historical_median_sql("collisions", "police_force, month(month_start)"),
        season=historical_median_sql(
            "in_all_forces", "police_force, month(month_start)"
        ),
    ).filter(f"year(month_start) = {year} AND history > 0")
    pooled = "level * coalesce(try_divide(season, avg(season) OVER (PARTITION BY police_force)), 1)"
    forecast = f"(level * own + {MIN_SEASONALITY_COLLISIONS} * {pooled}) / (level + {MIN_SEASONALITY_COLLISIONS})"
    columns = ["police_force", "month_start", "collisions AS actual", "year_before"]
    return components.selectExpr(*columns, f"{forecast} AS forecast")


def monthly_forecast(
    spark: SparkSession, data_dir: str, years: range = RELEASE_YEARS
) -> DataFrame:
    """Return forecast and actual monthly collisions per police force for the final year in ``years``."""
    collisions = read_clean_collisions(spark, data_dir).filter(
        "police_force IS NOT NULL"
    )
    return forecast_last_year(monthly_counts(collisions, years), years[-1])
