"""Batch jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read whole
tables, let Catalyst prune columns and push filters into the Parquet scan,
and leave the action (write, collect) to the caller unless the job's purpose
is to publish a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aircraft, drift, models, position_loss, quality, simplify, sketches, spatial, summary, tracks
from contrail.operators import clean as cleaning
from contrail.operators import enrich as enriching
from contrail.plans import tables_dir as tables
from contrail.schemas import STATE_VECTOR, conform_declared
from contrail.sources import polls as poll_ops
from contrail.sources.tables import SCHEMA_CHECK_COLUMNS, schema_check, stored_schema, table_path


# Validation and cleaning of the raw table.

def filter_required_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows whose id, position time and coordinates are present and not NaN."""
    return cleaning.filter_required(tables.raw(spark, tables_dir))


def filter_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows with latitude in [-90, 90] and longitude in [-180, 180]."""
    return cleaning.filter_coordinates(tables.raw(spark, tables_dir))


def filter_altitude_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows whose barometric altitude is unknown, NaN or not negative."""
    return cleaning.filter_altitude(tables.raw(spark, tables_dir))


def filter_aircraft_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rows whose aircraft id is exactly six hexadecimal digits."""
    return cleaning.filter_aircraft_id(tables.raw(spark, tables_dir))


def dedup_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per (icao24, time_position, last_contact), without validation."""
    return cleaning.deduplicate(tables.raw(spark, tables_dir))


def clean_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, deduplicate on (icao24, time_position, last_contact) and stamp."""
    return cleaning.clean(tables.raw(spark, tables_dir))


def rejection_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each cleaning step, in order, plus input and kept totals."""
    return cleaning.rejection_counts(tables.raw(spark, tables_dir))


def raw_to_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summary straight from the raw table: validate, deduplicate, enrich, roll up."""
    return summary.hourly_summary(cleaning.clean(tables.raw(spark, tables_dir)))


# Derived columns of silver reports.

def conform_declared_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project written silver rows onto the declared silver layout."""
    return conform_declared(tables.silver(spark, tables_dir))


def horizontal_speed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, inputs and horizontal speed of each report."""
    return enriching.with_horizontal_speed(tables.silver(spark, tables_dir))


def time_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and UTC text, date and hour of each report's contact time."""
    return enriching.with_time_fields(tables.silver(spark, tables_dir))


def flight_phase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, vertical rate and phase label of each report."""
    return enriching.with_flight_phase(tables.silver(spark, tables_dir))


def threshold_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, inputs and the high-altitude and fast flags of each report."""
    return enriching.with_threshold_flags(tables.silver(spark, tables_dir))


def enrich_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the seven derived columns in one projection (Catalyst collapses it)."""
    return enriching.enrich(tables.silver(spark, tables_dir))


# Roll-ups of silver reports.

def hourly_summary_nan_safe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary with impossible horizontal speeds counted as unknown."""
    return summary.hourly_summary(tables.silver(spark, tables_dir), nan_as_null=True)


def daily_country_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin country and UTC date: reports, distinct aircraft, high and fast reports,"""
    return summary.daily_country_summary(tables.silver(spark, tables_dir))


def summary_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report counts and mean velocity at country-date-hour, country-date, country and overall."""
    return summary.summary_rollup(tables.silver(spark, tables_dir))


def distinct_aircraft_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft and reports per origin country, UTC date and hour."""
    return summary.distinct_aircraft_hourly(tables.silver(spark, tables_dir))


def busiest_hours_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country, its k UTC hours with the most reports (ties to the earlier hour)."""
    return summary.busiest_hours_top_k(tables.silver(spark, tables_dir))


def position_source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reports per position source within each origin country and UTC day."""
    return summary.position_source_mix(tables.silver(spark, tables_dir))


def grid_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct aircraft per one-degree cell and UTC hour."""
    return summary.grid_density(tables.silver(spark, tables_dir))


def altitude_discrepancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometric minus barometric altitude per origin country and UTC day."""
    return summary.altitude_discrepancy(tables.silver(spark, tables_dir))


def stale_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often contact arrives without a fresh position, per origin country and day."""
    return summary.stale_positions(tables.silver(spark, tables_dir))


def arrival_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reports reach silver, per UTC ingestion day and lateness band."""
    return summary.arrival_lateness(tables.silver(spark, tables_dir))


# Landed polls.

def poll_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per poll: its status, outcome and number of vectors."""
    return poll_ops.triage(tables.polls(spark, tables_dir))


def decode_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed state vectors of all ok polls, one row per element of ``states``."""
    return poll_ops.decode(tables.polls(spark, tables_dir))


def ingest_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of polling: polls by outcome and vectors fetched."""
    return poll_ops.ingest_counts(tables.polls(spark, tables_dir))


def poll_replays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok polls whose body repeats an earlier ok poll's body byte for byte."""
    return poll_ops.poll_replays(tables.polls(spark, tables_dir))


# Aircraft profiles.

def aircraft_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft id: reports, first and last position time, callsigns and countries used,"""
    return aircraft.aircraft_activity(tables.silver(spark, tables_dir))


def emergency_squawks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft that set an emergency transponder code: when, how often, and what it means."""
    return aircraft.emergency_squawks(tables.silver(spark, tables_dir))


def sensor_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver id named in the sensors lists: reports heard, distinct aircraft, time range."""
    return aircraft.sensor_coverage(tables.silver(spark, tables_dir))


# Sequences of one aircraft's reports.

def callsign_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each aircraft flew under one (trimmed) callsign."""
    return tracks.callsign_history(tables.silver(spark, tables_dir))


def flight_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight: start and end position time, reports, top altitude, airborne reports."""
    return tracks.flight_segments(tables.silver(spark, tables_dir))


def track_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance flown per aircraft and UTC day, along consecutive positions."""
    return tracks.track_distance(tables.silver(spark, tables_dir))


def phase_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often consecutive reports (less than ``gap_seconds`` apart) switch flight phase."""
    return tracks.phase_transitions(tables.silver(spark, tables_dir))


def implied_speed_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive reports whose positions imply a speed above ``max_speed_ms``."""
    return tracks.implied_speed_outliers(tables.silver(spark, tables_dir))


def resample_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position per whole minute of every flight."""
    return tracks.resample_tracks(tables.silver(spark, tables_dir))


# Spatial.

def proximity_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of airborne aircraft within ``distance_m`` and ``altitude_m`` in the same time bucket."""
    return spatial.proximity_pairs(tables.silver(spark, tables_dir))


def airspace_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of dense one-degree cells, touching by side or corner (across +-180 too)."""
    return spatial.airspace_clusters(tables.silver(spark, tables_dir))


# Data quality of the raw table.

def duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of position time: rows, distinct rows, exact repeats, keys and conflicting keys."""
    return quality.duplicate_audit(tables.raw(spark, tables_dir))


def country_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names that differ only in case, surrounding white space or Unicode form."""
    return quality.country_name_variants(tables.raw(spark, tables_dir))


# Approximate answers and samples.

def approx_distinct_aircraft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per origin country and UTC day."""
    return sketches.approx_distinct_aircraft(tables.silver(spark, tables_dir))


def altitude_quantiles_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile barometric altitude per country, date and hour."""
    return sketches.altitude_quantiles_hourly(tables.silver(spark, tables_dir))


def heavy_hitter_aircraft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k aircraft ids with the most raw reports."""
    return sketches.heavy_hitter_aircraft(tables.raw(spark, tables_dir))


def stratified_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ``fraction`` sample of rows, drawn independently within every stratum."""
    return sketches.stratified_sample(tables.silver(spark, tables_dir))


# Models.

def altitude_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict missing barometric altitudes from geometric altitude, per origin country."""
    return models.altitude_gap_fill(tables.silver(spark, tables_dir))


def anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each report is for its aircraft and flight phase."""
    return models.anomaly_scores(tables.silver(spark, tables_dir))


def traffic_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead hourly report forecasts per origin country."""
    return models.traffic_forecast(tables.silver(spark, tables_dir))


def kmeans_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic hotspots: k-means centres of report positions, with reports per centre."""
    return models.kmeans_hotspots(tables.silver(spark, tables_dir))


# Table layout checks.

def declared_schema_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the raw table's stored schema with the declared raw layout before reading it.

    Only the table's metadata is read (its schema), never its rows.
    """
    stored = stored_schema(spark, table_path(tables_dir, tables.RAW))
    rows = schema_check(stored, STATE_VECTOR) if stored is not None else []
    return spark.createDataFrame(rows, SCHEMA_CHECK_COLUMNS)


# Further views of the same data.

def flight_phase_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each flight spent climbing, level and descending."""
    return tracks.flight_phase_durations(tables.silver(spark, tables_dir))


def country_normalised_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary with country spelling variants merged under their normal form."""
    silver = tables.silver(spark, tables_dir)
    return summary.country_normalised_summary(silver, quality.normal_country_names(silver))


def receiver_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods longer than ``gap_seconds`` in which a receiver id named in sensors lists hears nothing."""
    return aircraft.receiver_gaps(tables.silver(spark, tables_dir))


def gold_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row that each five-minute refresh added or revised, as it stood then."""
    return summary.gold_change_feed(tables.silver(spark, tables_dir))


def silver_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver compared with the raw table by day: missing, unexpected and altered reports."""
    return quality.reconciliation(tables.raw(spark, tables_dir), tables.silver(spark, tables_dir))


def position_loss_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when aircraft stay in contact but lose their position."""
    return position_loss.position_loss_map(tables.raw(spark, tables_dir))


def origin_destination_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, aircraft and median duration between the places where flights took off and landed."""
    return tracks.origin_destination_flows(tables.silver(spark, tables_dir))


def landing_time_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds until each descending aircraft lands, with a prediction learned from earlier flights."""
    return models.landing_time_model(tables.silver(spark, tables_dir))


def simplified_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight's track, thinned to the points that a map needs."""
    return simplify.simplified_tracks(tables.silver(spark, tables_dir))


def operator_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, aircraft, hours and distance flown per airline and UTC day."""
    return tracks.operator_daily_report(tables.silver(spark, tables_dir))


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which aircraft appeared or vanished at each poll of the feed."""
    return poll_ops.snapshot_changes(tables.polls(spark, tables_dir))


def measurement_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's readings drift from the day before, per measurement."""
    return drift.measurement_drift(tables.raw(spark, tables_dir))
