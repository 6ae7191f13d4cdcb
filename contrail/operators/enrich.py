"""Derived columns of silver reports: horizontal speed, UTC time fields, phase and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight, time

ENRICHED_COLUMNS = ["horizontal_speed", "timestamp_utc", "date", "hour", "flight_phase",
                    "is_high_altitude", "is_fast"]


def derived_columns(climb_rate: float = flight.CLIMB_RATE, high_altitude: float = flight.HIGH_ALTITUDE,
                    fast: float = flight.FAST_VELOCITY, nan_as_null: bool = False) -> dict:
    """The seven derived expressions, by output name."""
    return {
        "horizontal_speed": flight.horizontal_speed(nan_as_null=nan_as_null),
        "timestamp_utc": time.utc_text("last_contact"),
        "date": time.utc_date("last_contact"),
        "hour": time.utc_hour("last_contact"),
        "flight_phase": flight.flight_phase(climb_rate=climb_rate),
        "is_high_altitude": flight.is_high_altitude(threshold=high_altitude),
        "is_fast": flight.is_fast(threshold=fast),
    }


def enrich(clean: DataFrame, **thresholds) -> DataFrame:
    """Append the seven derived columns in one projection (Catalyst collapses it)."""
    return clean.withColumns(derived_columns(**thresholds))


def with_horizontal_speed(clean: DataFrame) -> DataFrame:
    """Key, inputs and horizontal speed of each report."""
    return clean.select("icao24", "time_position", "last_contact", "velocity", "vertical_rate",
                        flight.horizontal_speed().alias("horizontal_speed"))


def with_time_fields(clean: DataFrame) -> DataFrame:
    """Key and UTC text, date and hour of each report's contact time."""
    return clean.select("icao24", "time_position", "last_contact",
                        time.utc_text("last_contact").alias("timestamp_utc"),
                        time.utc_date("last_contact").alias("date"),
                        time.utc_hour("last_contact").alias("hour"))


def with_flight_phase(clean: DataFrame) -> DataFrame:
    """Key, vertical rate and phase label of each report."""
    return clean.select("icao24", "time_position", "last_contact", "vertical_rate",
                        flight.flight_phase().alias("flight_phase"))


def with_threshold_flags(clean: DataFrame) -> DataFrame:
    """Key, inputs and the high-altitude and fast flags of each report."""
    return clean.select("icao24", "time_position", "last_contact", "baro_altitude", "velocity",
                        flight.is_high_altitude().alias("is_high_altitude"),
                        flight.is_fast().alias("is_fast"))


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``).

HORIZONTAL_SPEED_SQL = """
SELECT icao24, time_position, last_contact, velocity, vertical_rate,
       sqrt(velocity * velocity - vertical_rate * vertical_rate) AS horizontal_speed
FROM clean_vectors
"""

TIME_FIELDS_SQL = f"""
SELECT icao24, time_position, last_contact, {sql.utc_text('last_contact')} AS timestamp_utc,
       {sql.utc_date('last_contact')} AS date, {sql.utc_hour('last_contact')} AS hour
FROM clean_vectors
"""

FLIGHT_PHASE_SQL = f"""
SELECT icao24, time_position, last_contact, vertical_rate, {sql.phase()} AS flight_phase FROM clean_vectors
"""

THRESHOLD_FLAGS_SQL = """
SELECT icao24, time_position, last_contact, baro_altitude, velocity,
       baro_altitude > 10000 AS is_high_altitude, velocity > 250 AS is_fast
FROM clean_vectors
"""

ENRICH_SQL = f"""
SELECT *, sqrt(velocity * velocity - vertical_rate * vertical_rate) AS horizontal_speed,
       {sql.utc_text('last_contact')} AS timestamp_utc, {sql.utc_date('last_contact')} AS date,
       {sql.utc_hour('last_contact')} AS hour, {sql.phase()} AS flight_phase,
       baro_altitude > 10000 AS is_high_altitude, velocity > 250 AS is_fast
FROM {sql.SILVER}
"""
