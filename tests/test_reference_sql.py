"""Every job with a reference statement in DuckDB SQL must return the same rows."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from contrail import schemas
from contrail.operators import aircraft, clean, drift, enrich, models, position_loss, quality, spatial, summary, tracks
from contrail.plans import publish, reports, streams
from contrail.sources import polls
from contrail.streaming import jobs as stream_jobs

CASES = {
    "measurement_drift": (reports.measurement_drift_job, drift.MEASUREMENT_DRIFT_SQL),
    "operator_daily_report": (reports.operator_daily_report_job, tracks.OPERATOR_DAILY_REPORT_SQL),
    "origin_destination_flows": (reports.origin_destination_flows_job, tracks.ORIGIN_DESTINATION_FLOWS_SQL),
    "gold_change_feed": (reports.gold_change_feed_job, summary.GOLD_CHANGE_FEED_SQL),
    "silver_reconciliation": (reports.silver_reconciliation_job, quality.RECONCILIATION_SQL),
    "position_loss_map": (reports.position_loss_map_job, position_loss.POSITION_LOSS_MAP_SQL),
    "receiver_gaps": (reports.receiver_gaps_job, aircraft.RECEIVER_GAPS_SQL),
    "flight_phase_durations": (reports.flight_phase_durations_job, tracks.FLIGHT_PHASE_DURATIONS_SQL),
    "country_normalised_summary": (reports.country_normalised_summary_job, summary.COUNTRY_NORMALISED_SUMMARY_SQL),
    "conform_declared": (reports.conform_declared_job, schemas.CONFORM_DECLARED_SQL),
    "write_append": (publish.write_append_job, publish.WRITE_APPEND_SQL),
    "write_overwrite": (publish.write_overwrite_job, publish.WRITE_OVERWRITE_SQL),
    "write_merge_schema": (publish.write_merge_schema_job, enrich.ENRICH_SQL),
    "schema_drift_guard": (publish.schema_drift_guard_job, publish.SCHEMA_DRIFT_GUARD_SQL),
    "poll_triage": (reports.poll_triage_job, polls.POLL_TRIAGE_SQL),
    "ingest_counts": (reports.ingest_counts_job, polls.INGEST_COUNTS_SQL),
    "poll_replays": (reports.poll_replays_job, polls.POLL_REPLAYS_SQL),
    "filter_required": (reports.filter_required_job, clean.FILTER_REQUIRED_SQL),
    "filter_coordinates": (reports.filter_coordinates_job, clean.FILTER_COORDINATES_SQL),
    "filter_altitude": (reports.filter_altitude_job, clean.FILTER_ALTITUDE_SQL),
    "filter_aircraft_id": (reports.filter_aircraft_id_job, clean.FILTER_AIRCRAFT_ID_SQL),
    "quarantine_rejects": (publish.quarantine_rejects_job, clean.QUARANTINE_SQL),
    "rejection_counts": (reports.rejection_counts_job, clean.REJECTION_COUNTS_SQL),
    "horizontal_speed": (reports.horizontal_speed_job, enrich.HORIZONTAL_SPEED_SQL),
    "time_fields": (reports.time_fields_job, enrich.TIME_FIELDS_SQL),
    "flight_phase": (reports.flight_phase_job, enrich.FLIGHT_PHASE_SQL),
    "threshold_flags": (reports.threshold_flags_job, enrich.THRESHOLD_FLAGS_SQL),
    "enrich_reports": (reports.enrich_reports_job, enrich.ENRICH_SQL),
    "hourly_summary": (publish.hourly_summary_job, summary.HOURLY_SUMMARY_SQL),
    "hourly_summary_nan_safe": (reports.hourly_summary_nan_safe_job, summary.HOURLY_SUMMARY_NAN_SAFE_SQL),
    "gold_refresh_incremental": (publish.gold_refresh_incremental_job, summary.HOURLY_SUMMARY_SQL),
    "write_partitioned": (publish.write_partitioned_job, summary.HOURLY_SUMMARY_SQL),
    "daily_country_summary": (reports.daily_country_summary_job, summary.DAILY_COUNTRY_SUMMARY_SQL),
    "summary_rollup": (reports.summary_rollup_job, summary.SUMMARY_ROLLUP_SQL),
    "distinct_aircraft_hourly": (reports.distinct_aircraft_hourly_job, summary.DISTINCT_AIRCRAFT_HOURLY_SQL),
    "busiest_hours_top_k": (reports.busiest_hours_top_k_job, summary.BUSIEST_HOURS_SQL),
    "position_source_mix": (reports.position_source_mix_job, summary.POSITION_SOURCE_MIX_SQL),
    "grid_density": (reports.grid_density_job, summary.GRID_DENSITY_SQL),
    "altitude_discrepancy": (reports.altitude_discrepancy_job, summary.ALTITUDE_DISCREPANCY_SQL),
    "stale_positions": (reports.stale_positions_job, summary.STALE_POSITIONS_SQL),
    "arrival_lateness": (reports.arrival_lateness_job, summary.ARRIVAL_LATENESS_SQL),
    "aircraft_activity": (reports.aircraft_activity_job, aircraft.AIRCRAFT_ACTIVITY_SQL),
    "emergency_squawks": (reports.emergency_squawks_job, aircraft.EMERGENCY_SQUAWKS_SQL),
    "sensor_coverage": (reports.sensor_coverage_job, aircraft.SENSOR_COVERAGE_SQL),
    "current_positions_upsert": (streams.current_positions_upsert_job, aircraft.CURRENT_POSITIONS_SQL),
    "flight_segments": (reports.flight_segments_job, tracks.FLIGHT_SEGMENTS_SQL),
    "callsign_history": (reports.callsign_history_job, tracks.CALLSIGN_HISTORY_SQL),
    "track_distance": (reports.track_distance_job, tracks.TRACK_DISTANCE_SQL),
    "phase_transitions": (reports.phase_transitions_job, tracks.PHASE_TRANSITIONS_SQL),
    "implied_speed_outliers": (reports.implied_speed_outliers_job, tracks.IMPLIED_SPEED_OUTLIERS_SQL),
    "duplicate_audit": (reports.duplicate_audit_job, quality.DUPLICATE_AUDIT_SQL),
    "country_name_variants": (reports.country_name_variants_job, quality.COUNTRY_NAME_VARIANTS_SQL),
    "proximity_pairs": (reports.proximity_pairs_job, spatial.PROXIMITY_PAIRS_SQL),
    "altitude_gap_fill": (reports.altitude_gap_fill_job, models.ALTITUDE_GAP_FILL_SQL),
    "stream_hourly_windows": (streams.stream_hourly_windows_job, stream_jobs.HOURLY_WINDOWS_SQL),
    "stream_sliding_traffic": (streams.stream_sliding_traffic_job, stream_jobs.SLIDING_TRAFFIC_SQL),
    "stream_flight_sessions": (streams.stream_flight_sessions_job, stream_jobs.FLIGHT_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
