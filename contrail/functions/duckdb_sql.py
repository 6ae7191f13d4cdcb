"""DuckDB SQL fragments for the reference queries that test the Spark operators.

Each reference query is an independent statement of what an operator
returns, run by DuckDB over the same tables registered as views. These
helpers spell the shared rules once, in DuckDB's dialect, without any
session time zone.
"""

from __future__ import annotations

from contrail.functions.time import MAX_EPOCH, MIN_EPOCH


def in_range(c: str) -> str:
    return f"{c} BETWEEN {MIN_EPOCH} AND {MAX_EPOCH}"


def utc_date(c: str) -> str:
    return f"CASE WHEN {in_range(c)} THEN CAST(make_timestamp({c} * 1000000) AS DATE) END"


def utc_hour(c: str) -> str:
    return f"CASE WHEN {in_range(c)} THEN CAST(floor((({c} % 86400) + 86400) % 86400 / 3600) AS INTEGER) END"


def utc_text(c: str) -> str:
    return f"CASE WHEN {in_range(c)} THEN strftime(make_timestamp({c} * 1000000), '%Y-%m-%d %H:%M:%S') END"


def instant(seconds: str) -> str:
    """Epoch seconds as a UTC TIMESTAMP (no time zone attached, like Spark's result)."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


# The silver table with its stamp as a UTC TIMESTAMP, the type Spark returns.
SILVER = "(SELECT * REPLACE (timezone('UTC', ingestion_timestamp) AS ingestion_timestamp) FROM clean_vectors)"


def phase(c: str = "vertical_rate") -> str:
    return f"CASE WHEN {c} > 1 THEN 'climbing' WHEN {c} < -1 THEN 'descending' ELSE 'level' END"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371008.8 * asin(sqrt(least(1.0, {a}))))"


def lat_cell(c: str = "latitude") -> str:
    return f"CASE WHEN {c} >= 90 THEN 89 ELSE CAST(floor({c}) AS INTEGER) END"


def lon_cell(c: str = "longitude") -> str:
    return f"CASE WHEN {c} >= 180 THEN -180 ELSE CAST(floor({c}) AS INTEGER) END"


REQUIRED = ("icao24 IS NOT NULL AND time_position IS NOT NULL AND latitude IS NOT NULL"
            " AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)")
COORDINATES = ("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
               " AND NOT isnan(latitude) AND NOT isnan(longitude)")
ALTITUDE = "(baro_altitude IS NULL OR isnan(baro_altitude) OR baro_altitude >= 0)"
AIRCRAFT_ID = "regexp_full_match(icao24, '[0-9a-fA-F]{6}')"

REJECT_REASON = (
    f"CASE WHEN NOT coalesce({REQUIRED}, false) THEN 'required'"
    f" WHEN NOT coalesce({COORDINATES}, false) THEN 'coordinates'"
    f" WHEN NOT coalesce({ALTITUDE}, false) THEN 'altitude'"
    f" WHEN NOT coalesce({AIRCRAFT_ID}, false) THEN 'aircraft_id' END"
)

POLL_OUTCOME = """CASE WHEN status_code = 429 THEN 'rate_limited'
     WHEN status_code <> 200 THEN 'error'
     WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
     WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
     WHEN json_type(body, '$.states') IS NULL OR json_type(body, '$.states') = 'NULL' THEN 'empty'
     WHEN json_type(body, '$.states') <> 'ARRAY' THEN 'malformed'
     WHEN json_array_length(body, '$.states') = 0 THEN 'empty'
     ELSE 'ok' END"""

TRIAGED_POLLS = f"""SELECT poll_id, requested_at, status_code, body, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.states') ELSE 0 END AS INTEGER) AS vector_count
FROM (SELECT *, {POLL_OUTCOME} AS outcome FROM polls)"""
