"""Column expressions shared by the operators: time, flight measures and validity rules."""

from contrail.functions.flight import (
    EARTH_RADIUS_M,
    EMERGENCY_SQUAWKS,
    flight_phase,
    haversine_m,
    horizontal_speed,
    is_fast,
    is_high_altitude,
    lat_cell,
    lon_cell,
    squawk_meaning,
    trimmed_callsign,
)
from contrail.functions.time import MAX_EPOCH, utc_date, utc_hour, utc_text, utc_timestamp
from contrail.functions.validity import first_failed_rule, passes, passes_all

__all__ = [
    "EARTH_RADIUS_M", "EMERGENCY_SQUAWKS", "MAX_EPOCH",
    "first_failed_rule", "flight_phase", "haversine_m", "horizontal_speed", "is_fast",
    "is_high_altitude", "lat_cell", "lon_cell", "passes", "passes_all", "squawk_meaning",
    "trimmed_callsign", "utc_date", "utc_hour", "utc_text", "utc_timestamp",
]
