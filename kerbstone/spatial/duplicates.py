"""Detect duplicate collision reports as connected components of reports close in space and time.

Time is bucketed into spans and the map into cells, both small enough that all reports from one police force in
the same span and cell are guaranteed to match. Reports that also share coordinates are collapsed into one site,
for which only the first and last minute matter. The problem then reduces to finding which cells are connected.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.dates import minute_of_day, parse_date
from kerbstone.functions.sql import identifiers
from kerbstone.functions.values import floor_div
from kerbstone.operators.joins import lookup_join, materialise_and_lookup
from kerbstone.operators.proximity import (
    BLOCK_COLUMNS,
    NO_HOT_KEYS,
    CELL_WINDOW,
    with_cell,
    explode_to_nearby_blocks,
    find_pairs_within_radius,
    merge_connected_labels,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.preset import COLLISIONS
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.workspace import checkpoint_df

RADIUS_METRES = 100
MAX_GAP_MINUTES = 30
REPRESENTATIVES_PER_CELL = 32

# Few representatives share a police force and time span, so their blocks can be wide.
_REPRESENTATIVE_BLOCK_WIDTH = 6

_BLOCKING_KEY = ["police_force", "span"]
_SITE_KEY = [*_BLOCKING_KEY, "x", "y"]


def group_duplicate_reports(
    collisions: DataFrame,
    radius: int = RADIUS_METRES,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    scouts: int = REPRESENTATIVES_PER_CELL,
) -> DataFrame:
    """Return reports in groups of two or more, each with its group's ID (the first row) and size.

    Cells are first linked through up to ``scouts`` representative sites each, which connects dense clusters
    without comparing all pairs. If a cell has more sites than that, a second pass finds every missed link.
    """
    minute_expr = f"1440L * unix_date({parse_date('collision_date')}) + {minute_of_day('collision_time')}"
    located = derive_columns(
        collisions, x="easting", y="northing", minute=minute_expr
    ).dropna(subset=["police_force", "x", "y"])
    checkpointed = checkpoint_df(
        located.select(ROW_ORDER, *COLLISIONS.key, "police_force", "x", "y", "minute")
    )
    reports = derive_columns(
        checkpointed.filter("minute IS NOT NULL"),
        span=floor_div("minute", max_gap_minutes + 1),
    )

    sites = aggregate(
        reports,
        _SITE_KEY,
        size="count(*)",
        site=f"min({ROW_ORDER})",
        start="min(minute)",
        end="max(minute)",
    )
    window = f"OVER ({CELL_WINDOW}, {identifiers(_BLOCKING_KEY)} ORDER BY site)"
    sites = derive_columns(
        with_cell(sites, radius),
        group_id=f"first(site) {window}",
        scout=f"row_number() {window} <= {scouts}",
    )
    sites = checkpoint_df(sites.drop("cell_x", "cell_y"))
    representatives = sites.filter("scout")
    edges = _find_matching_pairs(
        representatives,
        representatives,
        radius,
        max_gap_minutes,
        hot=NO_HOT_KEYS,
        width=_REPRESENTATIVE_BLOCK_WIDTH,
    )
    grouped = checkpoint_df(
        merge_connected_labels(sites, edges, "group_id", NO_HOT_KEYS)
    )
    if not sites.filter("NOT scout").isEmpty():
        grouped = checkpoint_df(
            _merge_remaining_groups(grouped, radius, max_gap_minutes)
        )

    group_sizes = aggregate(grouped, ["group_id"], group_size="sum(size)").filter(
        "group_size > 1"
    )
    members = materialise_and_lookup(
        grouped, group_sizes, ["group_id"], "inner", spread_by=["site"]
    )
    return materialise_and_lookup(reports, members, _SITE_KEY, "inner").select(
        ROW_ORDER, *COLLISIONS.key, "group_id", "group_size"
    )


def _explode_to_adjacent_spans(sites: DataFrame) -> DataFrame:
    return derive_columns(sites, span="explode(array(span, span + 1))")


def _find_matching_pairs(
    later: DataFrame,
    earlier: DataFrame,
    radius: int,
    max_gap_minutes: int,
    **blocking_options,
) -> DataFrame:
    pairs = find_pairs_within_radius(
        later,
        _explode_to_adjacent_spans(earlier),
        radius,
        _BLOCKING_KEY,
        **blocking_options,
    )
    return pairs.filter(
        f"group_id != near.group_id AND start - near.end <= {max_gap_minutes}"
    )


def _merge_remaining_groups(
    sites: DataFrame, radius: int, max_gap_minutes: int
) -> DataFrame:
    """Merge groups connected by links that the representatives missed.

    If two matching sites are in different groups, at least one is outside the largest group of a block near both.
    Only those sites are compared with their neighbours, which avoids self-joining a dense cluster.
    """
    block_key = [*_BLOCKING_KEY, *BLOCK_COLUMNS]
    exploded = explode_to_nearby_blocks(_explode_to_adjacent_spans(sites), radius)
    site_counts = aggregate(exploded, [*block_key, "group_id"], sites="count(*)")
    largest_groups = aggregate(
        site_counts, block_key, largest="max(struct(sites, group_id)).group_id"
    )
    outside_largest = lookup_join(
        exploded, largest_groups, block_key, spread_by=["site"]
    ).filter("group_id != largest")
    candidates = checkpoint_df(
        sites.join(outside_largest, "site", "left_semi").select(*sites.columns)
    )
    edges = union_all(
        [
            _find_matching_pairs(candidates, sites, radius, max_gap_minutes),
            _find_matching_pairs(sites, candidates, radius, max_gap_minutes),
        ]
    )
    return merge_connected_labels(sites, edges, "group_id")


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions that were probably reported under several keys, and pick the report to keep."""
    return group_duplicate_reports(read_clean_collisions(spark, data_dir))
