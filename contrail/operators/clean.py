"""Cleaning raw state vectors into silver rows: validate, deduplicate, stamp.

Every function takes and returns a DataFrame and works on batch and streaming
input alike, except where noted. Filters come before deduplication so that an
invalid copy of a report can never displace a valid one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import duckdb_sql as sql
from contrail.functions import validity
from contrail.schemas import REPORT_KEY, STATE_VECTOR_COLUMNS

# Largest epoch second a TIMESTAMP (microseconds in a long) can hold.
_MAX_TIMESTAMP_SECONDS = 9223372036854


def filter_required(raw: DataFrame) -> DataFrame:
    """Keep rows whose id, position time and coordinates are present and not NaN."""
    return raw.filter(validity.required_present())


def filter_coordinates(raw: DataFrame) -> DataFrame:
    """Keep rows with latitude in [-90, 90] and longitude in [-180, 180]."""
    return raw.filter(validity.coordinates_in_range())


def filter_altitude(raw: DataFrame) -> DataFrame:
    """Keep rows whose barometric altitude is unknown, NaN or not negative."""
    return raw.filter(validity.altitude_not_negative())


def filter_aircraft_id(raw: DataFrame) -> DataFrame:
    """Keep rows whose aircraft id is exactly six hexadecimal digits."""
    return raw.filter(validity.aircraft_id_valid())


def validate(raw: DataFrame) -> DataFrame:
    """Apply the four cleaning rules in order."""
    return filter_aircraft_id(filter_altitude(filter_coordinates(filter_required(raw))))


def event_time(epoch_col: str = "time_position"):
    """Epoch seconds as a TIMESTAMP for watermarking; null beyond the TIMESTAMP range."""
    e = F.col(epoch_col)
    return F.when(F.abs(e) <= _MAX_TIMESTAMP_SECONDS, F.timestamp_seconds(e))


def deduplicate(df: DataFrame, keys: list[str] | None = None, watermark: str | None = None,
                event_time_col: str = "time_position") -> DataFrame:
    """One row per key; null key parts compare equal.

    In batch the survivor is the smallest row by the other columns in layout
    order (nulls first), so the result does not depend on input order or
    partitioning; it is a partial and final aggregate, so exact replays
    collapse before the shuffle. On a stream the earliest micro-batch wins:
    every key seen stays in the state store and later copies are never
    emitted. With ``watermark`` (e.g. ``"10 minutes"``) a stream only
    remembers keys for that long past their event time and drops rows behind
    the watermark, which bounds the state.
    """
    keys = keys or REPORT_KEY
    cols = df.columns
    if not df.isStreaming:
        others = [c for c in cols if c not in keys]
        smallest = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in others])).alias("_row"))
        return smallest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])
    if watermark is None:
        return df.dropDuplicates(keys)
    marked = df.withColumn("_event_time", event_time(event_time_col)).withWatermark("_event_time", watermark)
    return marked.dropDuplicatesWithinWatermark(keys).select(*cols)


def stamp(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: processing time, one value per query or micro-batch."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingestion_timestamp", value)


def clean(raw: DataFrame, at: _dt.datetime | None = None, watermark: str | None = None) -> DataFrame:
    """Validate, deduplicate on (icao24, time_position, last_contact) and stamp."""
    kept = deduplicate(validate(raw.select(*STATE_VECTOR_COLUMNS)), REPORT_KEY, watermark)
    return stamp(kept, at)


def quarantine(raw: DataFrame) -> DataFrame:
    """Every row the rules reject, with ``reject_reason``: the first rule it fails."""
    labelled = raw.select(*STATE_VECTOR_COLUMNS, validity.first_failed_rule().alias("reject_reason"))
    return labelled.filter(F.col("reject_reason").isNotNull())


def repair(raw: DataFrame) -> DataFrame:
    """Raw rows with the faults mended that have one obvious repair.

    White space around the aircraft id goes, a longitude beyond 180 degrees
    is turned back by whole turns, and a negative altitude becomes unknown.
    """
    lon, altitude = F.col("longitude"), F.col("baro_altitude")
    beyond = (F.abs(lon) > 180) & (F.abs(lon) < float("inf"))
    return raw.withColumns({
        "icao24": F.regexp_replace("icao24", r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""),
        "longitude": F.when(beyond, F.pmod(lon + 180, F.lit(360.0)) - 180).otherwise(lon),
        "baro_altitude": F.when(altitude < 0, None).otherwise(altitude)})


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning step, in order, plus input and kept totals.

    One aggregation pass: each row is labelled with its first failing rule, and
    the duplicates step is the passing rows minus the distinct keys among them.
    """
    reason = validity.first_failed_rule()
    key = F.struct(*[F.col(k) for k in REPORT_KEY])
    totals = raw.select(reason.alias("r"), key.alias("k")).agg(
        F.count(F.lit(1)).alias("input"),
        *[F.count_if(F.col("r") == rule).alias(rule) for rule in validity.RULES],
        F.count_if(F.col("r").isNull()).alias("passing"),
        F.count_distinct(F.when(F.col("r").isNull(), F.col("k"))).alias("kept"),
    )
    stages = ["input", *validity.RULES, "duplicate", "kept"]
    with_dup = totals.withColumn("duplicate", F.col("passing") - F.col("kept"))
    stacked = with_dup.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages
    ])).alias("s"))
    return stacked.select("s.stage", "s.rows")


# Reference SQL (DuckDB, over the raw table as view ``state_vectors``).

FILTER_REQUIRED_SQL = f"SELECT * FROM state_vectors WHERE {sql.REQUIRED}"
FILTER_COORDINATES_SQL = f"SELECT * FROM state_vectors WHERE {sql.COORDINATES}"
FILTER_ALTITUDE_SQL = f"SELECT * FROM state_vectors WHERE {sql.ALTITUDE}"
FILTER_AIRCRAFT_ID_SQL = f"SELECT * FROM state_vectors WHERE {sql.AIRCRAFT_ID}"

QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, {sql.REJECT_REASON} AS reject_reason FROM state_vectors)
WHERE reject_reason IS NOT NULL
"""

REJECTION_COUNTS_SQL = f"""
WITH l AS (SELECT {sql.REJECT_REASON} AS r, icao24, time_position, last_contact FROM state_vectors),
t AS (
  SELECT count(*) AS input,
         count(*) FILTER (WHERE r = 'required') AS required,
         count(*) FILTER (WHERE r = 'coordinates') AS coordinates,
         count(*) FILTER (WHERE r = 'altitude') AS altitude,
         count(*) FILTER (WHERE r = 'aircraft_id') AS aircraft_id,
         count(*) FILTER (WHERE r IS NULL) AS passing,
         (SELECT count(*) FROM (SELECT DISTINCT icao24, time_position, last_contact FROM l WHERE r IS NULL)) AS kept
  FROM l)
SELECT 'input' AS stage, input AS rows FROM t
UNION ALL SELECT 'required', required FROM t
UNION ALL SELECT 'coordinates', coordinates FROM t
UNION ALL SELECT 'altitude', altitude FROM t
UNION ALL SELECT 'aircraft_id', aircraft_id FROM t
UNION ALL SELECT 'duplicate', passing - kept FROM t
UNION ALL SELECT 'kept', kept FROM t
"""
