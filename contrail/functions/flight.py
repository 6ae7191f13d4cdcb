"""Per-report derived measures: speed, phase, thresholds, distance and grid cells.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Spark orders NaN above every number, which the thresholds rely on: a NaN
altitude is "high" and a NaN vertical rate is "climbing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds of the hourly summary.
CLIMB_RATE = 1.0          # m/s; above is climbing, below its negative is descending
HIGH_ALTITUDE = 10000.0   # m, barometric
FAST_VELOCITY = 250.0     # m/s, ground speed

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# Emergency transponder codes and what each one means.
EMERGENCY_SQUAWKS = {
    "7500": "unlawful_interference",
    "7600": "radio_failure",
    "7700": "general_emergency",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def horizontal_speed(velocity="velocity", vertical_rate="vertical_rate", nan_as_null: bool = False) -> Column:
    """sqrt(velocity^2 - vertical_rate^2).

    Null when either input is null. A vertical rate larger in magnitude than
    the velocity gives NaN, or null with ``nan_as_null``.
    """
    v, vr = _col(velocity), _col(vertical_rate)
    radicand = v * v - vr * vr
    if nan_as_null:
        # Spark orders NaN above every number, so NaN >= 0 holds: exclude it explicitly.
        return F.when((radicand >= 0) & ~F.isnan(radicand), F.sqrt(radicand))
    return F.sqrt(radicand)


def flight_phase(vertical_rate="vertical_rate", climb_rate: float = CLIMB_RATE) -> Column:
    """'climbing' above +climb_rate, 'descending' below -climb_rate, else 'level' (null too)."""
    vr = _col(vertical_rate)
    return (F.when(vr > climb_rate, F.lit("climbing"))
            .when(vr < -climb_rate, F.lit("descending"))
            .otherwise(F.lit("level")))


def is_high_altitude(baro_altitude="baro_altitude", threshold: float = HIGH_ALTITUDE) -> Column:
    """Strictly above the altitude threshold; null in, null out."""
    return _col(baro_altitude) > threshold


def is_fast(velocity="velocity", threshold: float = FAST_VELOCITY) -> Column:
    """Strictly above the speed threshold (ground speed, not horizontal speed)."""
    return _col(velocity) > threshold


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def lat_cell(latitude="latitude") -> Column:
    """One-degree latitude cell; latitude 90 falls in cell 89."""
    lat = _col(latitude)
    return F.when(lat >= 90, F.lit(89)).otherwise(F.floor(lat).cast("int"))


def lon_cell(longitude="longitude") -> Column:
    """One-degree longitude cell; longitude 180 falls in cell -180."""
    lon = _col(longitude)
    return F.when(lon >= 180, F.lit(-180)).otherwise(F.floor(lon).cast("int"))


def squawk_meaning(squawk="squawk") -> Column:
    """Meaning of an emergency squawk, null for any other code."""
    sq = _col(squawk)
    expr = None
    for code, meaning in EMERGENCY_SQUAWKS.items():
        expr = (F.when(sq == code, F.lit(meaning)) if expr is None
                else expr.when(sq == code, F.lit(meaning)))
    return expr


def trimmed_callsign(callsign="callsign") -> Column:
    """Callsign without surrounding spaces; null when null or empty after trimming."""
    t = F.trim(_col(callsign))
    return F.when(F.length(t) > 0, t)
