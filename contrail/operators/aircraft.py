"""Per-aircraft, per-code and per-receiver profiles of silver reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import flight


def aircraft_activity(clean: DataFrame) -> DataFrame:
    """Per aircraft id: reports, first and last position time, callsigns and countries used,
    top altitude and airborne reports."""
    return (clean.select("icao24", "time_position", "origin_country", "baro_altitude", "on_ground",
                         flight.trimmed_callsign().alias("cs"))
            .groupBy("icao24")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.min("time_position").alias("first_seen"),
                 F.max("time_position").alias("last_seen"),
                 F.count_distinct("cs").alias("callsigns"),
                 F.count_distinct("origin_country").alias("countries"),
                 F.max("baro_altitude").alias("max_altitude"),
                 F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne_reports")))


def emergency_squawks(clean: DataFrame) -> DataFrame:
    """Aircraft that set an emergency transponder code: when, how often, and what it means."""
    codes = list(flight.EMERGENCY_SQUAWKS)
    return (clean.filter(F.col("squawk").isin(codes))
            .groupBy("icao24", "squawk")
            .agg(F.min("time_position").alias("first_time"), F.max("time_position").alias("last_time"),
                 F.count(F.lit(1)).alias("reports"))
            .select("icao24", "squawk", flight.squawk_meaning().alias("meaning"),
                    "first_time", "last_time", "reports"))


def sensor_coverage(clean: DataFrame) -> DataFrame:
    """Per receiver id named in the sensors lists: reports heard, distinct aircraft, time range.

    A report counts once per receiver even when the id repeats in its list.
    """
    heard = (clean.filter(F.col("sensors").isNotNull())
             .select("icao24", "time_position", F.explode(F.array_distinct("sensors")).alias("sensor"))
             .filter(F.col("sensor").isNotNull()))
    return (heard.groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"),
                 F.min("time_position").alias("first_time"), F.max("time_position").alias("last_time")))


def receiver_gaps(clean: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``gap_seconds`` in which a receiver id named in sensors lists hears nothing.

    One row per gap: the receiver, the position time of the last report it
    heard before the gap and of the first after it, and the gap length.
    Reports are bucketed by position time in buckets ``gap_seconds`` wide,
    so two reports in one bucket are never a gap apart: gaps follow from the
    first and last time per (receiver, bucket), aggregates that combine
    map-side, and only those rows are windowed per receiver.
    """
    heard = (clean.filter(F.col("sensors").isNotNull() & F.col("time_position").isNotNull())
             .select("time_position", F.explode(F.array_distinct("sensors")).alias("sensor"))
             .filter(F.col("sensor").isNotNull()))
    per_bucket = (heard.groupBy("sensor", F.floor(F.col("time_position") / gap_seconds).alias("_bucket"))
                  .agg(F.min("time_position").alias("first_t"), F.max("time_position").alias("last_t")))
    before = F.lag("last_t").over(Window.partitionBy("sensor").orderBy("_bucket"))
    gaps = per_bucket.select("sensor", before.alias("silent_from"), F.col("first_t").alias("silent_to"))
    return (gaps.filter(F.col("silent_to") - F.col("silent_from") > gap_seconds)
            .withColumn("gap_seconds", F.col("silent_to") - F.col("silent_from")))


def latest_positions(clean: DataFrame) -> DataFrame:
    """Each aircraft's newest report: largest time_position, then largest last_contact (null smallest).

    ``max_by`` is an ordinary aggregate with a map-side partial step, so an
    aircraft with many reports is reduced before the shuffle. Applying it to
    the union of a stored table and new rows is an upsert that never lets an
    older report replace a newer one, whatever order batches arrive in.
    """
    cols = clean.columns
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct(F.col("time_position"), F.col("last_contact")))
    return clean.groupBy("icao24").agg(newest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``).

AIRCRAFT_ACTIVITY_SQL = """
SELECT icao24, count(*) AS reports, min(time_position) AS first_seen, max(time_position) AS last_seen,
       count(DISTINCT NULLIF(trim(callsign), '')) AS callsigns, count(DISTINCT origin_country) AS countries,
       max(baro_altitude) AS max_altitude, count(*) FILTER (WHERE on_ground = false) AS airborne_reports
FROM clean_vectors GROUP BY icao24
"""

EMERGENCY_SQUAWKS_SQL = """
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                   ELSE 'general_emergency' END AS meaning,
       min(time_position) AS first_time, max(time_position) AS last_time, count(*) AS reports
FROM clean_vectors WHERE squawk IN ('7500', '7600', '7700') GROUP BY icao24, squawk
"""

SENSOR_COVERAGE_SQL = """
WITH h AS (SELECT icao24, time_position, unnest(list_distinct(sensors)) AS sensor
           FROM clean_vectors WHERE sensors IS NOT NULL)
SELECT sensor, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       min(time_position) AS first_time, max(time_position) AS last_time
FROM h WHERE sensor IS NOT NULL GROUP BY sensor
"""

CURRENT_POSITIONS_SQL = f"""
SELECT * FROM {sql.SILVER}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, last_contact DESC NULLS LAST) = 1
"""

RECEIVER_GAPS_SQL = """
WITH h AS (SELECT DISTINCT icao24, time_position, last_contact, unnest(list_distinct(sensors)) AS sensor
           FROM clean_vectors WHERE sensors IS NOT NULL AND time_position IS NOT NULL),
t AS (SELECT DISTINCT sensor, time_position FROM h WHERE sensor IS NOT NULL),
o AS (SELECT sensor, lag(time_position) OVER (PARTITION BY sensor ORDER BY time_position) AS silent_from,
             time_position AS silent_to FROM t)
SELECT sensor, silent_from, silent_to, silent_to - silent_from AS gap_seconds FROM o
WHERE silent_to - silent_from > 3600
"""
