"""Declared layouts of the three table layers.

Raw (bronze) vectors carry the 17 positional fields of a feed snapshot in
feed order; the cleaned (silver) table appends the ingestion stamp; the
hourly (gold) table is keyed by country, UTC date and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING, _BIGINT, _INT, _DOUBLE, _BOOL, _TS, _DATE = (
    StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType(), DateType())


def _layout(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, data_type, True) for name, data_type in fields])


# The 17 fields of a state vector, in the feed's positional order.
STATE_VECTOR = _layout(
    ("icao24", _STRING), ("callsign", _STRING), ("origin_country", _STRING),
    ("time_position", _BIGINT), ("last_contact", _BIGINT),
    ("longitude", _DOUBLE), ("latitude", _DOUBLE), ("baro_altitude", _DOUBLE),
    ("on_ground", _BOOL), ("velocity", _DOUBLE), ("true_track", _DOUBLE), ("vertical_rate", _DOUBLE),
    ("sensors", ArrayType(IntegerType(), True)), ("geo_altitude", _DOUBLE), ("squawk", _STRING),
    ("spi", _BOOL), ("position_source", _INT),
)

# Silver as the cleaning job writes it: the raw fields plus the stamp.
CLEAN = _layout(*[(f.name, f.dataType) for f in STATE_VECTOR.fields], ("ingestion_timestamp", _TS))

# Silver as declared for consumers: heading instead of true_track, no
# sensors list, and the stamp named ingestion_time.
CLEAN_DECLARED = _layout(
    ("icao24", _STRING), ("callsign", _STRING), ("origin_country", _STRING),
    ("time_position", _BIGINT), ("last_contact", _BIGINT),
    ("longitude", _DOUBLE), ("latitude", _DOUBLE), ("baro_altitude", _DOUBLE),
    ("on_ground", _BOOL), ("velocity", _DOUBLE), ("heading", _DOUBLE), ("vertical_rate", _DOUBLE),
    ("geo_altitude", _DOUBLE), ("squawk", _STRING), ("spi", _BOOL), ("position_source", _INT),
    ("ingestion_time", _TS),
)

# Renames that take the written silver layout to the declared one.
CLEAN_DECLARED_RENAMES = {"true_track": "heading", "ingestion_timestamp": "ingestion_time"}

# The hourly summary (gold) layout.
HOURLY = _layout(
    ("origin_country", _STRING), ("date", _DATE), ("hour", _INT),
    ("total_flights", _BIGINT), ("high_altitude_flights", _BIGINT), ("fast_flights", _BIGINT),
    ("avg_horizontal_speed", _DOUBLE), ("avg_velocity", _DOUBLE), ("avg_altitude", _DOUBLE),
    ("avg_vertical_rate", _DOUBLE), ("max_altitude", _DOUBLE), ("min_altitude", _DOUBLE),
    ("flight_phases_detected", _BIGINT), ("climbing_flights", _BIGINT), ("descending_flights", _BIGINT),
    ("level_flights", _BIGINT),
)

# Landed poll responses, one row per HTTP poll of the feed.
POLL = _layout(("poll_id", _BIGINT), ("requested_at", _TS), ("status_code", _INT), ("body", _STRING))


def from_ddl(text: str) -> StructType:
    """A layout from DDL text (``name TYPE, ...``; newlines and LONG accepted), parsed by Spark.

    Needs an active Spark session, which does the parsing.
    """
    return StructType.fromDDL(text)


def ddl(schema: StructType) -> str:
    """The layout as DDL text, e.g. for readers and writers that take a schema string."""
    return ", ".join(f"{f.name} {type_spelling(f.dataType)}" for f in schema.fields)


STATE_VECTOR_COLUMNS = STATE_VECTOR.fieldNames()
CLEAN_COLUMNS = CLEAN.fieldNames()
HOURLY_COLUMNS = HOURLY.fieldNames()

# Deduplication key of raw and cleaned vectors.
REPORT_KEY = ["icao24", "time_position", "last_contact"]
# Grouping key of the hourly summary.
HOURLY_KEY = ["origin_country", "date", "hour"]


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, drop, order and cast columns to a declared layout.

    Columns absent from ``schema`` are dropped; a declared column missing from
    ``df`` is an error, so a layout mismatch fails loudly instead of silently
    producing nulls.
    """
    if renames:
        df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared layout: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_declared(clean: DataFrame) -> DataFrame:
    """Project written silver rows onto the declared silver layout."""
    return conform(clean, CLEAN_DECLARED, CLEAN_DECLARED_RENAMES)


def type_spelling(data_type) -> str:
    """DDL spelling of a type, with LONG written as BIGINT."""
    return data_type.simpleString().upper().replace("LONG", "BIGINT")


# Reference SQL (DuckDB, over the silver table as view ``clean_vectors``).

CONFORM_DECLARED_SQL = """
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude,
       on_ground, velocity, true_track AS heading, vertical_rate, geo_altitude, squawk, spi, position_source,
       timezone('UTC', ingestion_timestamp) AS ingestion_time
FROM clean_vectors
"""
