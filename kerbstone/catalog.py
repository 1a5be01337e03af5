"""Registry of queries that run on a directory of Parquet tables, keyed by name."""

from kerbstone.analytics.dashboard import dashboard_cube, filtered_collisions
from kerbstone.analytics.exploration import (
    category_association,
    numeric_correlations,
    numeric_summary,
    severity_by_conditions,
)
from kerbstone.analytics.features import collision_features
from kerbstone.analytics.labels import dimension_tables, labelled_casualties
from kerbstone.analytics.rankings import district_casualty_rates, road_ranking
from kerbstone.analytics.road_users import (
    casualties_by_other_vehicle,
    driver_age_profile,
    vehicle_type_pairs,
)
from kerbstone.analytics.trends import (
    daily_spikes,
    hour_weekday_profile,
    monthly_trends,
)
from kerbstone.deliveries.build import deliveries_clean_enrich
from kerbstone.deliveries.checks import (
    csv_header_check,
    csv_text_rule_checks,
    csv_type_inference,
)
from kerbstone.deliveries.parsing import (
    csv_ingest_collisions,
    csv_rejected_lines,
    locate_input_files,
)
from kerbstone.deliveries.store import append_deliveries
from kerbstone.models.anomalies import unusual_vehicle_records
from kerbstone.models.archetypes import collision_archetypes
from kerbstone.models.forecast import monthly_forecast
from kerbstone.models.imputation import impute_speed_limit
from kerbstone.models.severity import (
    casualty_severity_model,
    collision_severity_model,
    severity_backtest,
    severity_odds_ratios,
)
from kerbstone.models.summaries import narrative_summaries
from kerbstone.models.topics import narrative_topics
from kerbstone.plans.figures import (
    example_values,
    quality_gate,
    rule_matrix,
    table_sizes,
    top_values,
)
from kerbstone.plans.inspection import (
    columns_profile_csv,
    profile_json_report,
    profile_markdown_report,
    sample_csv_export,
)
from kerbstone.plans.parity import count_parity
from kerbstone.plans.processed import (
    casualties_enriched,
    collisions_clean,
    vehicles_enriched,
)
from kerbstone.plans.workflow import inspect_then_build_restart
from kerbstone.quality.cells import (
    cross_field_checks,
    missing_value_patterns,
    rule_violations,
    sentinel_audit,
    sentinels_per_column,
)
from kerbstone.quality.coverage import (
    category_drift,
    force_quality_scorecard,
    reporting_gaps,
    year_coverage,
)
from kerbstone.quality.estimates import (
    approx_column_profile,
    approx_distinct_rollup,
    approx_heavy_values,
    approx_numeric_quantiles,
    approx_orphan_screen,
    linked_sample,
)
from kerbstone.quality.links import (
    dropped_duplicates,
    key_integrity,
    orphan_rows,
    out_of_box_collisions,
    repairable_keys,
)
from kerbstone.quality.quarantine import quarantine_bad_rows
from kerbstone.quality.validation import validate_processed
from kerbstone.spatial.clusters import hotspot_clusters
from kerbstone.spatial.duplicates import duplicate_report_groups
from kerbstone.spatial.grids import grid_hotspots, hotspot_significance, map_tile_counts
from kerbstone.spatial.history import prior_collisions_nearby
from kerbstone.spatial.zones import collision_zones
from kerbstone.updates.changes import collision_history, profile_diff, release_diff
from kerbstone.updates.merge import merge_collision_updates
from kerbstone.updates.refresh import refresh_enriched_vehicles
from kerbstone.updates.window import roll_five_year_window

_ALL_QUERIES = (
    collisions_clean,
    vehicles_enriched,
    casualties_enriched,
    inspect_then_build_restart,
    deliveries_clean_enrich,
    append_deliveries,
    locate_input_files,
    csv_ingest_collisions,
    csv_rejected_lines,
    csv_type_inference,
    csv_header_check,
    csv_text_rule_checks,
    columns_profile_csv,
    profile_json_report,
    profile_markdown_report,
    sample_csv_export,
    quality_gate,
    rule_matrix,
    table_sizes,
    sentinel_audit,
    key_integrity,
    dropped_duplicates,
    orphan_rows,
    repairable_keys,
    count_parity,
    rule_violations,
    out_of_box_collisions,
    cross_field_checks,
    validate_processed,
    quarantine_bad_rows,
    top_values,
    example_values,
    year_coverage,
    reporting_gaps,
    missing_value_patterns,
    force_quality_scorecard,
    profile_diff,
    category_drift,
    sentinels_per_column,
    merge_collision_updates,
    release_diff,
    collision_history,
    refresh_enriched_vehicles,
    roll_five_year_window,
    dimension_tables,
    labelled_casualties,
    dashboard_cube,
    filtered_collisions,
    monthly_trends,
    daily_spikes,
    hour_weekday_profile,
    district_casualty_rates,
    road_ranking,
    grid_hotspots,
    hotspot_significance,
    map_tile_counts,
    prior_collisions_nearby,
    hotspot_clusters,
    duplicate_report_groups,
    collision_zones,
    severity_by_conditions,
    driver_age_profile,
    vehicle_type_pairs,
    casualties_by_other_vehicle,
    numeric_summary,
    numeric_correlations,
    category_association,
    collision_features,
    approx_column_profile,
    approx_numeric_quantiles,
    approx_heavy_values,
    approx_distinct_rollup,
    approx_orphan_screen,
    linked_sample,
    collision_severity_model,
    casualty_severity_model,
    severity_odds_ratios,
    severity_backtest,
    impute_speed_limit,
    monthly_forecast,
    collision_archetypes,
    unusual_vehicle_records,
    narrative_topics,
    narrative_summaries,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
