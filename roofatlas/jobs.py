"""Registry of the jobs available from the CLI, keyed by name."""

from roofatlas.models import low_score, missing_scores, shrinkage, zone_profiles
from roofatlas.plans import (
    annotation_tables,
    annotations,
    carrier_hexes,
    carrier_points,
    carrier_tables,
    defect_maps,
    defect_patterns,
    duplicates,
    footprint_store,
    footprints,
    point_exports,
    property_defects,
    publishing,
    score_history,
    territories,
    unit_surroundings,
    zone_assignment,
    zone_maps,
    zone_neighbours,
    zone_outlines,
    zone_reports,
    zone_runs,
    zone_summary,
)
from roofatlas.streaming import defects, points, zones

_ALL_JOBS = (
    zone_summary.zone_score_summary,
    zone_summary.resume_zone_summary,
    zone_summary.repair_zone_summary,
    zone_summary.listed_zone_summary,
    footprint_store.footprint_spatial_store,
    zone_runs.zone_file_audit,
    zone_runs.compact_zone_files,
    zone_runs.zone_run_progress,
    zone_runs.zone_export_gaps,
    zone_runs.zone_score_drift,
    zone_maps.ingest_zone_shapes,
    zone_maps.zone_features,
    zone_maps.zip_map_build,
    zone_maps.zone_choropleth_layer,
    zone_reports.zip_prefix_rollup,
    zone_reports.zone_score_quantiles,
    zone_reports.worst_zones_per_region,
    zone_reports.worst_roofs_per_zone,
    zone_reports.zone_footprint_density,
    zone_reports.carrier_zone_exposure,
    zone_reports.zone_defect_rates,
    zone_reports.zone_rates_from_tallies,
    zone_assignment.footprint_zone_pairs,
    zone_assignment.footprint_overlap_shares,
    zone_assignment.unmatched_footprint_nearest_zone,
    zone_assignment.zone_hex_crosswalk,
    zone_neighbours.zone_neighbour_contrast,
    zone_neighbours.low_score_zone_clusters,
    zone_neighbours.zone_score_gap_fill,
    zone_outlines.simplified_zone_shapes,
    zone_outlines.zip_prefix_outlines,
    zone_outlines.zone_vector_tiles,
    territories.inspection_territories,
    footprints.footprint_score_bands,
    footprints.footprint_geometry_audit,
    footprints.footprint_hex_summary,
    footprints.survey_score_percentiles,
    footprints.approx_score_band_edges,
    duplicates.duplicate_footprint_groups,
    duplicates.distinct_building_zone_summary,
    score_history.zone_score_trend,
    score_history.roof_score_changes,
    point_exports.ingest_point_files,
    point_exports.hex_counts,
    point_exports.hex_column_counts,
    point_exports.defect_hexes_from_point_files,
    carrier_tables.ingest_carrier_files,
    carrier_tables.unit_score_upsert,
    carrier_hexes.low_score_hexes,
    carrier_hexes.republish_carrier_maps,
    carrier_hexes.low_score_hex_pyramid,
    carrier_hexes.smoothed_low_score_hexes,
    carrier_hexes.carrier_against_market,
    carrier_points.score_points,
    carrier_points.score_point_legend,
    carrier_points.score_point_tiles,
    carrier_points.thinned_score_points,
    unit_surroundings.stacked_positions,
    unit_surroundings.unit_accumulation,
    unit_surroundings.unit_building_match,
    unit_surroundings.unit_position_audit,
    unit_surroundings.carrier_bin_calibration,
    unit_surroundings.carrier_defect_exposure,
    annotations.classifier_defect_lookup,
    annotations.location_hex_index,
    annotations.defect_area_points,
    annotation_tables.database_snapshot,
    annotation_tables.hex_count_merge,
    defect_maps.defect_hexes_from_counts,
    defect_maps.defect_hexes_from_annotations,
    defect_maps.clamped_defect_hexes,
    defect_maps.defect_hex_quantile_classes,
    defect_maps.hex_tally_rollup,
    defect_maps.hex_outline_features,
    defect_patterns.defect_hot_spots,
    defect_patterns.defect_hex_patches,
    defect_patterns.defect_density_clusters,
    property_defects.property_defect_profile,
    property_defects.defect_cooccurrence,
    property_defects.classifier_agreement,
    property_defects.defect_rate_by_score_band,
    property_defects.approx_properties_per_hex,
    publishing.publish_all_layers,
    zones.stream_zone_summary,
    points.stream_hex_counts,
    points.stream_current_low_score_hexes,
    defects.stream_weekly_defect_rates,
    defects.stream_new_defect_alerts,
    low_score.low_score_from_defects,
    missing_scores.missing_score_estimates,
    zone_profiles.zone_profile_clusters,
    shrinkage.shrunk_defect_rates,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
